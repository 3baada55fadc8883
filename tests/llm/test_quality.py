"""Tests for the line-level CRF against brute force, and quality scoring on held-out labels."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmart.llm.crf import ChainField, ChainLayout
from feedmart.llm.quality import fit_quality, quality_score
from feedmart.llm.queries import quality_scores
from feedmart.llm.training import sample_labelled_examples
from tests.comparing import collect_sorted
from tests.llm.building import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(count, seed):
    """Generate ``count`` words of synthetic spam, 20 per line."""
    words = [f"{word.upper()}!!!" for word in random_words(count, seed)]
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, count, 20)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (junk, prose)[n % 2](30 + n, n)) for n in range(100)] + [
        (100, None),
        (101, ""),
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(102)] + [(3, 1), (7, None)], LABELS_SCHEMA
    )
    return fit_quality(with_conflicting_columns(documents(spark, rows)), labels_df)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 6, 2])
    crf = ChainField(rng.normal(size=4), rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 4))
    marginals, transitions = [], np.zeros((2, 2))
    for emissions in np.split(features @ crf.weights, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(emissions))), int)
        potentials = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals.extend(potentials @ paths / potentials.sum())
        np.add.at(
            transitions,
            (paths[:, :-1], paths[:, 1:]),
            (potentials / potentials.sum())[:, None],
        )
    actual = crf.posterior(features, ChainLayout(lengths))
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transitions
    )


def test_mixed_document_score_is_fraction_of_clean_text(model):
    clean, spam = prose(600, 500), junk(200, 501)
    scores = model.scores(pa.array([clean, spam, f"{clean}\n\n{spam}"]))
    assert scores == pytest.approx(
        [1, 0, len(clean) / (len(clean) + len(spam))], abs=0.05
    )


def test_quality_score_handles_edge_cases(spark, model):
    duplicate_text = prose(50, 1)
    long_text = prose(1000, 2) + "\n" + junk(200_000, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, duplicate_text),
        (5, long_text),
    ]
    score = F.round(quality_score(F.col("text"), model), 1)
    scored_df = with_conflicting_columns(documents(spark, rows)).select("doc_id", score)
    assert collect_sorted(scored_df) == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (5, 0),
    ]
    assert documents(spark, []).select(score).collect() == []


def test_empty_training_set_accepts_non_empty_text(spark):
    untrained = fit_quality(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert untrained.scores(pa.array(["a\nb", ""])).tolist() == [0.5, 0]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'x' AS text", "id % 30 = 0 AS rare"
    )
    sample = collect_sorted(
        sample_labelled_examples(docs_df, docs_df, "rare", 100), "doc_id", "label"
    )
    assert len(sample) == 100 and 35 < sum(is_rare for _, is_rare in sample) < 65
    duplicated_df = docs_df.union(docs_df).repartition(5)
    assert (
        collect_sorted(
            sample_labelled_examples(duplicated_df, docs_df, "rare", 100),
            "doc_id",
            "label",
        )
        == sample
    )


def test_accuracy_on_held_out_documents(spark, corpus_folder):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(corpus_folder, "labels")
    }
    predictions = quality_scores(spark, corpus_folder).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    is_correct = [row.predicted == true_labels[row.doc_id] for row in held_out_rows]
    assert np.mean(is_correct) >= 0.98
