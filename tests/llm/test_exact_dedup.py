"""Tests for exact deduplication against SQL and pure-Python reference implementations."""

import bisect
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedmart.llm.exact_dedup import deduplicate_exact, mark_duplicates
from feedmart.llm.queries import exact_duplicates
from feedmart.llm.splitters import range_partition_id
from feedmart.statements import load_statement
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.brute_force import ascii_lower
from tests.llm.building import (
    documents,
    max_partition_size,
    prose,
    query_table,
    with_conflicting_columns,
)

OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def compute_expected_groups(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    return [
        (
            doc_id,
            select_id(ids),
            len(ids),
            doc_id == select_id(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_query_matches_reference_sql(spark, corpus_folder):
    expected = query_table(
        corpus_folder, "documents", load_statement("exact_duplicates")
    )
    assert_same_rows(exact_duplicates(spark, corpus_folder).collect(), expected)


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_ignores_case_for_ascii_letters_only(spark, keep, best):
    long_text = prose(200_000, 1)
    texts = [
        None,
        "",
        " ",
        "Abc",
        "aBC",
        "abc ",
        "École",
        "école",
        "ÉCOLE",
        "K",
        "K",
        "İ",
        "i",
    ]
    rows = list(
        enumerate(
            [
                *texts,
                long_text,
                long_text.upper(),
                long_text + "!",
                long_text[:-1] + "!",
            ],
            -3,
        )
    )
    marked_df = mark_duplicates(with_conflicting_columns(documents(spark, rows)), keep)
    assert_same_rows(
        marked_df.select(*OUTPUT_COLUMNS).collect(), compute_expected_groups(rows, best)
    )


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_spreads_hot_keys_across_partitions_with_exact_group_sizes(spark, keep, best):
    common_prefix = prose(30, 2)
    texts = [
        ("Hot", "hOT", None, f"{common_prefix} {n // 8}")[n % 4] for n in range(4000)
    ]
    rows = [(n * 7919 % 4001, text) for n, text in enumerate(texts)]
    marked_df = mark_duplicates(documents(spark, rows), keep)
    assert_same_rows(
        marked_df.select(*OUTPUT_COLUMNS).collect(), compute_expected_groups(rows, best)
    )
    assert max_partition_size(marked_df) <= 1300


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [(4, "a"), (4, "a"), (None, "A"), (None, "b"), (None, "b")]
    assert collect_sorted(
        mark_duplicates(documents(spark, rows)), *OUTPUT_COLUMNS[:4]
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 4, 3, False),
        (4, 4, 3, False),
        (4, 4, 3, True),
    ]


def test_deduplication_preserves_input_columns(spark):
    input_df = with_conflicting_columns(
        documents(spark, [(2, "Same"), (1, "SAME"), (3, None)])
    )
    deduplicated_df = deduplicate_exact(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_sorted(deduplicated_df) == collect_sorted(
        input_df.filter("doc_id <> 2")
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(documents(spark, [])).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, plan_of):
    plan = plan_of(
        mark_duplicates(
            spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8])
def test_range_partition_id_matches_bisect_right(spark, count):
    boundaries = list(range(-6, 3 * count - 6, 3))
    partition_ids_df = spark.range(-8, 20).select(
        "id", range_partition_id(F.col("id"), boundaries)
    )
    assert collect_sorted(partition_ids_df) == [
        (n, bisect.bisect_right(boundaries, n)) for n in range(-8, 20)
    ]
