"""Test distributed operators against brute-force results, using inputs with many partitions."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmart.operators import ranges
from feedmart.operators.decoding import rebalance_scan
from feedmart.operators.dedup import dedup_first, dedup_last
from feedmart.operators.joins import find_hot_keys, lookup_join
from feedmart.operators.ordered import running_max, running_sum, with_running_aggregates
from feedmart.operators.quantiles import median, quantile, with_ranks
from feedmart.operators.spans import in_spans, key_span, refine_spans
from feedmart.operators.tallies import bitmap_cardinality, bitmap_agg, bitmap_word_index
from tests.building import MAX_BIGINT, make_df
from tests.comparing import assert_same_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")

RANGE_SCHEMA = {"name": "bigint", "low": "bigint", "high": "bigint"}


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def line(spark):
    """Return sparse points, ranges, and the expected points in each range.

    Includes nested, duplicate, reversed and very wide ranges.
    """
    rng = random.Random(3)
    positions = [*range(-5, 200), *range(2**45, 2**45 + 50), MAX_BIGINT - 1, MAX_BIGINT]
    points = sorted({*rng.sample(positions, 150), MAX_BIGINT})
    lows = rng.choices(positions, k=60)
    bounds = [(low, min(low + rng.randrange(-3, 9), MAX_BIGINT)) for low in lows]
    bounds += [(rng.choice(positions[120:]), rng.choice(positions)) for _ in range(40)]
    bounds += [(2**45 + 20, MAX_BIGINT)] * 30 + [(5, None)]
    spans = [(name, *pair) for name, pair in enumerate(bounds)]
    points_by_range = {
        name: [point for point in points if high is not None and low <= point <= high]
        for name, low, high in spans
    }
    return (
        make_df(spark, {"at": "bigint"}, zip(points)),
        make_df(spark, RANGE_SCHEMA, spans),
        points_by_range,
    )


def test_rebalance_scan_repartitions_only_when_cores_would_be_idle(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for num_files in (1, cores):
        spark.range(1000, numPartitions=num_files).write.mode("ignore").parquet(
            f"{tmp_path}/{num_files}"
        )
    single_file_df, multi_file_df = (
        spark.read.parquet(f"{tmp_path}/{n}") for n in (1, cores)
    )
    assert rebalance_scan(multi_file_df) is multi_file_df
    assert max_partition_size(rebalance_scan(single_file_df)) <= 1000 // cores + 1


def test_dedup_keeps_one_row_per_key_and_preserves_nulls(spark):
    rows = [(1, 2, "later"), (1, 1, None), (1, 1, None), (None, 4, "b"), (None, 3, "a")]
    df = make_df(
        spark, {"key": "int", "seq": "int", "value": "string"}, rows
    ).repartition(3)
    assert collect_sorted(dedup_first(df, ["key"], "seq")) == [
        (None, 3, "a"),
        (1, 1, None),
    ]
    assert collect_sorted(dedup_last(df, ["key"], "seq")) == [
        (None, 4, "b"),
        (1, 2, "later"),
    ]


@pytest.mark.parametrize("within", [[], ["kind"]])
def test_running_aggregates_match_brute_force(spark, within):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, "hot", "hot", "hot", f"k{i % 17}"]), i**5, value)
        for i, value in enumerate(
            rng.choices([None, None, *range(-9, 99)], k=400), -200
        )
    ]
    expected, values_by_group = [], {}
    for kind, position, value in rows:
        preceding = values_by_group.setdefault(kind if within else "all", [])
        expected.append(
            (kind, position, value, sum(preceding), max(preceding, default=None))
        )
        preceding += [] if value is None else [value]

    df = make_df(spark, {"kind": "string", "at": "bigint", "value": "int"}, rows)
    value = F.col("value")
    result = with_running_aggregates(
        df, ["at"], within, sum=running_sum(value), max=running_max(value)
    )
    assert_same_rows(result.collect(), expected)
    assert max_partition_size(result) < len(rows) / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast", [True, False])
def test_lookup_join_matches_plain_join(spark, request, how, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    df = make_df(
        spark, {"key": "int"}, zip([7] * 300 + [None] * 100 + list(range(600)))
    )
    lookup_rows = [(7, "a"), (7, "b"), (8, None), (None, "c")]
    lookup_df = make_df(spark, {"key": "int", "name": "string"}, lookup_rows)
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_lookup_join_mitigates_skew_without_broadcast(spark, no_broadcasts):
    key = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 40000, numPartitions=16).select(key)
    joined_df = lookup_join(skewed_df, spark.range(40000).toDF("key"), "key")
    assert max_partition_size(joined_df) < 12000


def test_find_hot_keys_detects_keys_at_end_of_partition(spark):
    key = F.when(F.col("id") % 10000 > 9880, -1).otherwise(F.col("id")).alias("key")
    candidates = find_hot_keys(
        spark.range(0, 50000, numPartitions=5).select(key), "key", 0.01
    )
    assert -1 in candidates and len(candidates) <= 100


@pytest.mark.parametrize("strays", [[], [7], [-(2**63), 7, MAX_BIGINT]])
def test_spans_cover_all_keys_and_exclude_gaps_between_outliers(spark, strays):
    keys = [*strays, *range(2**62, 2**62 + 100)]
    df = make_df(spark, {"key": "bigint"}, zip([*keys, None]))
    spans = refine_spans(df, "key", *df.agg(key_span("key"), F.count("key")).first())
    assert sum(high - low + 1 for low, high in spans) == len(keys)
    assert collect_sorted(df.filter(in_spans("key", spans))) == sorted(zip(keys))


def test_filter_covered_points(line):
    points_df, ranges_df, points_by_range = line
    covered = {point for members in points_by_range.values() for point in members}
    assert 0 < len(covered) < points_df.count()
    assert collect_sorted(
        ranges.filter_covered_points(points_df, "at", ranges_df)
    ) == sorted(zip(covered))


def test_count_in_ranges(line):
    points_df, ranges_df, points_by_range = line
    conditions = {"all": F.lit(True), "even": F.col("at") % 2 == 0}
    result = ranges.count_in_ranges(points_df, "at", ranges_df, "name", **conditions)
    assert collect_sorted(result, "name", *conditions) == [
        (name, len(members), sum(point % 2 == 0 for point in members))
        for name, members in points_by_range.items()
    ]


def test_first_covering_range(line):
    points_df, ranges_df, points_by_range = line
    expected = {
        point: name
        for name in reversed(points_by_range)
        for point in points_by_range[name]
    }
    result = ranges.first_covering_range(points_df, "at", ranges_df, ["name"])
    assert collect_sorted(result) == sorted(expected.items())


def test_disjoint_ranges_expand_without_duplicates(spark):
    bounds = [(1, 5), (1, 2), (2, 3), (5, 9), (10, 10), (30, 20), (-2, -1), (40, None)]
    bounds += [(MAX_BIGINT - 3, MAX_BIGINT), (MAX_BIGINT - 1, MAX_BIGINT)]
    expected = {
        num for low, high in bounds if high is not None for num in range(low, high + 1)
    }
    disjoint_df = ranges.to_disjoint_ranges(
        make_df(spark, {"low": "bigint", "high": "bigint"}, bounds)
    )
    assert collect_sorted(ranges.expand_ranges(disjoint_df, "num")) == sorted(
        zip(expected)
    )


def test_large_range_is_expanded_across_partitions(spark):
    size = 1_000_000
    result = ranges.expand_ranges(make_df(spark, RANGE_SCHEMA, [(1, 1, size)]), "num")
    assert collect_sorted(result.agg(F.count("*"), F.sum("num"))) == [
        (size, size * (size + 1) // 2)
    ]
    assert max_partition_size(result) < size / 4


def test_repeat_rows(spark):
    df = make_df(
        spark, {"name": "string", "times": "bigint"}, [("a", 0), ("b", 1), (None, 3)]
    )
    assert collect_sorted(ranges.repeat_rows(df, "times")) == [(None,)] * 3 + [("b",)]


def test_weighted_order_statistics(spark):
    rng = random.Random(2)
    values = [None, -(2**31), -65537, -1, 0, 1, 2, 65535, 65536, 2**31 - 2, 2**31 - 1]
    counts = [
        (group, value, rng.randrange(1, 6))
        for group in [None, *range(30)]
        for value in rng.sample(values, rng.randrange(2, 8))
    ]
    expected = [(99, None, None)]
    for group in {row[0] for row in counts}:
        samples = sorted(
            v for g, v, n in counts if g == group and v is not None for _ in range(n)
        )
        upper_quartile = samples[(3 * len(samples) + 3) // 4 - 1]
        expected.append((group, float(statistics.median(samples)), upper_quartile))

    df = make_df(
        spark, {"g": "int", "v": "int", "n": "bigint"}, [*counts, (99, None, 4)]
    )
    result = (
        with_ranks(df, ["g"], "v", "n")
        .groupBy("g")
        .agg(median("v"), quantile("v", 0.75))
    )
    assert_same_rows(result.collect(), expected)


def test_bitmap_cardinality_counts_distinct_values(spark):
    numbers = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        0,
        1,
        63,
        63,
        64,
        2**40,
        MAX_BIGINT,
        MAX_BIGINT,
    ]
    events_df = make_df(spark, {"delivery": "int", "seq": "bigint"}, enumerate(numbers))
    grouped = events_df.groupBy("delivery", bitmap_word_index("seq").alias("word"))
    bitmaps_df = grouped.agg(bitmap_agg("seq").alias("seen"))
    expected = Counter(number >> 6 for number in set(numbers))
    assert collect_sorted(
        bitmaps_df.groupBy("word").agg(bitmap_cardinality("seen"))
    ) == sorted(expected.items())
