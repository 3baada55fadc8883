"""Tests for each pipeline stage on a synthetic corpus with injected data quality issues."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedmart.llm.queries import get_tokenizer_path
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.building import prose, with_conflicting_columns, random_words

SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int"
CLEAN_DOCS = {n: prose(100 + n, n) for n in range(60)} | {60: prose(30_000, 60)}
JUNK_DOCS = {
    n: " ".join(f"{word}$$$" for word in random_words(80, n)) for n in range(100, 120)
}
EMPTY_DOCS = {200: None, 201: ""}
EXACT_DUPLICATES = {
    300 + n: CLEAN_DOCS[n][0].lower() + CLEAN_DOCS[n][1:] for n in range(5)
}
NEAR_DUPLICATES = {400 + n: CLEAN_DOCS[n] + " One more." for n in range(3, 9)}


def write_corpus(spark, folder, texts, labels):
    rows = [
        (n, text, None, ("web", "web", "books", None)[n % 4])
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows + rows[:2], SCHEMA))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, int(n in CLEAN_DOCS)) for n in [*CLEAN_DOCS, *JUNK_DOCS] if n % 2] + [
        (2, None)
    ]
    write_corpus(
        spark,
        folder,
        CLEAN_DOCS | JUNK_DOCS | EMPTY_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES,
        labels,
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{folder}/{name}")
    return results | {"run": corpus_pipeline.run(spark, folder)}


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", [0, 1, *CLEAN_DOCS, *EXACT_DUPLICATES, *NEAR_DUPLICATES]),
        ("exact_dedup", [*CLEAN_DOCS, *NEAR_DUPLICATES]),
        ("near_dedup", [*CLEAN_DOCS]),
    ],
)
def test_each_filter_drops_only_targeted_documents(results, stage, kept):
    assert collect_sorted(results[stage], "doc_id") == [
        (doc_id,) for doc_id in sorted(kept)
    ]


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_documents_pass_through_unchanged(results, stage):
    assert results[stage].dtypes == results["input"].dtypes
    assert set(results[stage].collect()) <= set(results["input"].collect())


def test_every_sampled_row_is_packed(results):
    sampled_rows = collect_sorted(results["mixing"], "doc_id", "text")
    assert (
        len(set(sampled_rows)) < len(sampled_rows)
        and set(sampled_rows) < CLEAN_DOCS.items()
    )
    chunks = results["packing"].drop("sequence_id", "offset").collect()
    assert_same_rows(
        chunks, brute_force.pieces(sampled_rows, get_tokenizer_path(), 4096)
    )
    assert results["packing"].filter(F.col("offset") + F.col("length") > 4096).isEmpty()


def test_full_run_matches_stage_by_stage_output(results):
    assert collect_sorted(results["run"]) == collect_sorted(results["packing"])


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
