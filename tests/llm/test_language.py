"""Tests for GRU gradients and language identification, including held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmart.llm.gru import PADDING, ByteTagger
from feedmart.llm.language import split_into_windows, fit_language, identify_language
from feedmart.llm.queries import language_predictions
from tests.comparing import collect_sorted
from tests.llm.building import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
# Alphabets for two synthetic languages.
ALPHABETS = {"aa": "aeiklmt", "uu": "ouüклмt"}


@pytest.fixture
def tagger():
    return ByteTagger.untrained(3, 2, np.random.default_rng(1), np.float64)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(80, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["aa", "uu"] * 20)
    ]
    rows += [(50, None, "xx"), (51, "123", "xx"), (52, "unlabelled", None), rows[0]]
    return fit_language(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), steps=40
    )


def test_backpropagation_through_time_matches_finite_differences(tagger):
    windows = np.array([[1, 2, 1, 3, 0], [2, 3, 1, PADDING, PADDING]])
    classes = np.array([0, 1])

    def compute_loss():
        true_class_probs = tagger.probabilities(windows)[:, classes, [0, 1]]
        return -np.log(true_class_probs[windows.T != PADDING]).mean()

    for weights, gradient in zip(tagger.parameters, tagger.gradients(windows, classes)):
        for idx in np.ndindex(weights.shape):
            if weights is tagger.inputs and idx[1] % (PADDING + 1) > 4:
                assert gradient[idx] == 0
                continue
            base_loss = compute_loss()
            weights[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-5
            )
            weights[idx] -= 1e-7


def test_tagger_is_bidirectional_and_ignores_padding(tagger):
    def predict_middle(*window):
        return tagger.probabilities(np.array([window]))[1, 0, 0]

    assert (
        len({predict_middle(1, 2, 3), predict_middle(9, 2, 3), predict_middle(1, 2, 9)})
        == 3
    )
    assert predict_middle(1, 2, 3, PADDING, PADDING) == pytest.approx(
        predict_middle(1, 2, 3)
    )


def test_windows_cover_each_byte_exactly_once():
    texts = ["", "é" * 32, "x" * 65, "", "abc"]
    windows, text_indices = split_into_windows(pa.array(texts))
    for idx, text in enumerate(texts):
        window_bytes = windows[text_indices == idx].ravel()
        assert bytes(window_bytes[window_bytes != PADDING].tolist()) == text.encode()


def test_distinguishes_languages_by_character_order(spark):
    rows = [
        (n, ("abc", "cba")[n % 2] * (100 + n), ("up", "down")[n % 2]) for n in range(20)
    ]
    order_model = fit_language(spark.createDataFrame(rows, SCHEMA), steps=80)
    predictions = order_model.predict(pa.array(["bca" * 30, "acb" * 30])).to_pylist()
    assert [pred["language"] for pred in predictions if pred["score"] > 0.9] == [
        "up",
        "down",
    ]


def test_identify_language_uses_full_text_and_handles_edge_cases(spark, model):
    short_text = prose(20, 1, ALPHABETS["aa"])
    long_text = prose(5000, 2, ALPHABETS["aa"]) + prose(100_000, 3, ALPHABETS["uu"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, short_text),
        (4, short_text),
        (None, long_text),
    ]
    prediction = identify_language(F.col("text"), model)
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted(
        docs_df.select("doc_id", prediction["language"], F.round(prediction["score"]))
    ) == [
        (None, "uu", 1),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "aa", 1),
        (4, "aa", 1),
    ]
    assert (
        model.languages == ("aa", "uu")
        and documents(spark, []).select(prediction).collect() == []
    )


def test_empty_training_set_predicts_undetermined(spark):
    untrained = fit_language(spark.createDataFrame([], SCHEMA))
    assert untrained.predict(pa.array(["text"])).to_pylist() == [
        {"language": "und", "score": 0}
    ]


def test_accuracy_on_held_out_documents(spark, corpus_folder):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(corpus_folder, "documents")
    }
    predictions = language_predictions(spark, corpus_folder).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
