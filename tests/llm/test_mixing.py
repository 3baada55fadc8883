"""Tests that source mixing follows the Poisson distribution and the target weights."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from feedmart.llm.mixing import mix_sources, poisson_quantile
from feedmart.llm.queries import source_mixture
from tests.comparing import collect_sorted
from tests.llm.building import (
    max_partition_size,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def uneven(spark):
    """Return a skewed corpus: 9,000 web, 900 books and 100 null-source documents of size 10."""
    source_expr = (
        "CASE WHEN id % 100 = 0 THEN NULL WHEN id % 10 = 0 THEN 'books' ELSE 'web' END"
    )
    columns = ("id AS doc_id", "'123456789' AS text", f"{source_expr} AS source")
    return spark.range(10_000).selectExpr(*columns)


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(probability, mean):
        pmf = (
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count()
        )
        return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = list(
        product((1e-9, 0.01, 0.3, 0.5, 0.9, 0.999999), (0.001, 1.0, 7.5, 2000.0))
    )
    cases_df = spark.createDataFrame([*cases, (0.7, 0.0)], "p double, m double")
    result_df = cases_df.withColumn("n", poisson_quantile(F.col("p"), F.col("m")))
    assert collect_sorted(result_df) == sorted(
        [*((p, m, compute_quantile(p, m)) for p, m in cases), (0.7, 0.0, 0)]
    )


def test_poisson_sampling_matches_source_weights(uneven):
    mixed_rows = mix_sources(
        uneven, {"web": 2, "books": 1, None: 1, "absent": 9}, epochs=2
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 10_000, "books": 5_000, None: 5_000}, rel=0.05
    )
    rate = 10_000 / 9_000
    copy_histogram = Counter(
        Counter(row.doc_id for row in mixed_rows if row.source == "web").values()
    )
    for num_copies in (1, 2, 3):
        expected = (
            9_000 * math.exp(-rate) * rate**num_copies / math.factorial(num_copies)
        )
        assert copy_histogram[num_copies] == pytest.approx(expected, rel=0.12)
    assert len({(row.doc_id, row["copy"]) for row in mixed_rows}) == len(mixed_rows)


def test_shuffle_is_global_balanced_and_independent_of_partitioning(
    uneven, no_broadcasts
):
    mixed_df = mix_sources(uneven)
    rows = mixed_df.collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert max_partition_size(mixed_df) < len(rows) / 6
    order = [row.doc_id for row in rows]
    assert [row.doc_id for row in mix_sources(uneven.repartition(3)).collect()] == order
    assert [row.doc_id for row in mix_sources(uneven, seed=1).collect()] != order


def test_query_upsamples_small_sources_and_preserves_documents(
    spark, corpus_folder, plan_of
):
    originals = {
        row["doc_id"]: row for row in read_table_rows(corpus_folder, "documents")
    }
    sizes = Counter()
    for row in originals.values():
        sizes[row["source"]] += len(row["text"]) + 1
    mixed_df = source_mixture(spark, corpus_folder)
    for row in mixed_df.collect():
        assert originals[row.doc_id].items() <= row.asDict().items()
        share = sizes[row.source] ** 0.5 / sum(size**0.5 for size in sizes.values())
        assert row.rate == pytest.approx(share * sizes.total() / sizes[row.source])
    assert "Python" not in plan_of(mixed_df)


def test_mixing_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (2, "", "a"),
        (None, "x", "a"),
        (3, "y" * 10**6, "b"),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    mixed_rows = mix_sources(docs_df, {"a": 1}, epochs=0.0002).collect()
    assert {(row.doc_id, row.text, row.identity) for row in mixed_rows} == {
        (1, None, "mine"),
        (2, "", "mine"),
        (None, "x", "mine"),
    }
    assert set(
        Counter(row["copy"] for row in mixed_rows if row.doc_id == 2).values()
    ) == {2}


def test_empty_input_and_unmatched_or_negative_weights(spark, uneven):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mix_sources(uneven, {"absent": 1}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(uneven, {"web": -1})
