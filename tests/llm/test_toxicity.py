"""Toxicity tests on hand-computed cases and held-out labels. Insults and obfuscations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from feedmart.llm.lexicon import TermMatch, TermMatcher, normalise_words
from feedmart.llm.queries import toxicity_scores
from feedmart.llm.toxicity import Lexicon, fit_toxicity, toxicity_score
from tests.comparing import assert_same_rows
from tests.llm.building import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def find_matched_terms(
    text,
    matcher=TermMatcher(["idiot", "loser", "scum", "trash", "get lost"], ["trash can"]),
):
    return [hit.term for hit in matcher.hits(normalise_words(text))]


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("IDIOT!! 1d10t іdіоt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id\u200biot idiot$$$", ["idiot"] * 7),
        ("1o53r $cum tr@sh", ["loser", "scum", "trash"]),
        ("Get\n  LOST.", ["get lost"]),
        ("idiotic closer ídiot", []),
        ("The tr4sh can is trash.", ["trash"]),
        ("", []),
    ],
)
def test_obfuscated_terms_match_as_whole_words(text, terms):
    assert find_matched_terms(text) == terms


def test_automaton_matches_brute_force_scan():
    terms = ["a", "a b", "b a c", "c"]
    exceptions = ["c a b", "c c"]
    rng = random.Random(1)
    matcher = TermMatcher(terms, exceptions)
    for _ in range(300):
        words = rng.choices("abcd", k=rng.randint(0, 12))

        def find_spans(phrase):
            size = len(phrase.split())
            starts = (
                idx
                for idx in range(len(words))
                if words[idx : idx + size] == phrase.split()
            )
            return [(start, start + size) for start in starts]

        exception_spans, padded = [
            span for phrase in exceptions for span in find_spans(phrase)
        ], ["", *words, ""]
        assert sorted(matcher.hits(words)) == sorted(
            TermMatch(term, padded[start], padded[end + 1])
            for term in terms
            for start, end in find_spans(term)
            if not any(
                span_start <= start and end <= span_end
                for span_start, span_end in exception_spans
            )
        )


def test_score_reflects_weighted_term_density_over_full_text(spark):
    lexicon = Lexicon({"idiot": 1.0, "wimp": 0.5}, threshold=0.1, extra_words=8)
    long_text = prose(99_991, 1) + " idiot"
    rows = [
        (1, None),
        (2, ""),
        (3, "you idiot"),
        (3, "you idiot"),
        (None, "wimp you"),
        (5, long_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_df = docs_df.select("doc_id", toxicity_score(F.col("text"), lexicon) * 1e4)
    expected = [(1, 0.0), (2, 0.0), (3, 5000.0), (3, 5000.0), (None, 2000.0), (5, 1e-4)]
    assert_same_rows(scored_df.collect(), expected)
    assert (
        documents(spark, []).select(toxicity_score(F.col("text"), lexicon)).collect()
        == []
    )


def test_fit_learns_terms_and_exceptions_without_overfitting_to_duplicates(spark):
    vocabulary = random_words(300, 1)
    rng = random.Random(2)

    def make_text(*injected_phrases):
        words = rng.choices(vocabulary, k=60)
        for phrase in injected_phrases:
            words.insert(rng.randrange(60), phrase)
        return " ".join(words)

    duplicate_text = make_text("zounds", "zounds", "bystander")
    toxic = [
        *(make_text(*rng.choices(["Z0unds", "varlet"], k=3)) for _ in range(80)),
        *[duplicate_text] * 30,
    ]
    clean = [
        *(make_text() for _ in range(600)),
        *(make_text("varlet street") for _ in range(4)),
        None,
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (0, 1),
        (9999, None),
    ]
    docs_df = documents(spark, enumerate(toxic + clean))
    lexicon = fit_toxicity(
        with_conflicting_columns(docs_df), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    high_weight_terms = {
        term for term, weight in lexicon.weights.items() if weight > 0.1
    }
    assert high_weight_terms == {"zounds", "varlet"}
    assert lexicon.exceptions == ("varlet street",)
    flagged_df = docs_df.filter(toxicity_score(F.col("text"), lexicon) >= 0.5)
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(range(len(toxic)))


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, None)]])
def test_scores_are_zero_unless_trained_on_both_classes(spark, labels):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    lexicon = fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert docs_df.select(toxicity_score(F.col("text"), lexicon)).collect() == [
        (0.0,),
        (0.0,),
    ]


def test_recall_and_specificity_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(data_dir / "sf0.1", "labels")
    }
    predictions = toxicity_scores(spark, str(data_dir / "sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    label_pairs = [
        (true_labels.get(row.doc_id), row.predicted)
        for row in predictions
        if row.held_out
    ]
    assert label_pairs.count((1, 1)) >= 9 * label_pairs.count((1, 0))
    assert label_pairs.count((0, 0)) >= 99 * label_pairs.count((0, 1))
