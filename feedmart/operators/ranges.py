"""Operators on inclusive ranges of 64-bit integers, stored in the columns ``low`` and ``high``.

Ranges may overlap arbitrarily and be far wider than the number of points they cover. To avoid
range joins, the operators use a sweep line: they sort range endpoints and points together and
scan them once. A range with ``low > high`` is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.joins import lookup_join
from feedmart.operators.ordered import running_max, running_sum, with_running_aggregates
from feedmart.operators.reshaping import build_struct, explode_cases, union_by_name
from feedmart.sources.scratch import checkpoint_eagerly

# Sort order for events at the same position: range start, then point, then range end.
_START, _POINT, _END = -1, 0, 1

# Ranges are split into chunks of each size in turn before being exploded into rows.
_CHUNK_SIZES = (1 << 26, 1 << 13)


def to_disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """Return non-overlapping ranges that cover the same integers as the input."""
    longest = _drop_empty_ranges(ranges).groupBy("low").agg(F.max("high").alias("high"))
    prev_max_high = F.col("reach")
    return (
        with_running_aggregates(longest, ["low"], reach=running_max(F.col("high")))
        .filter(prev_max_high.isNull() | (F.col("high") > prev_max_high))
        .select(
            F.greatest("low", F.try_add(prev_max_high, F.lit(1))).alias("low"), "high"
        )
    )


def expand_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    """Explode each range into one row per integer in ``output_col``, keeping its other columns.

    Long ranges are chunked and repartitioned first to spread the work across the cluster.
    """
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = _drop_empty_ranges(ranges)
    for chunk_size in _CHUNK_SIZES:
        chunks = (
            chunks.withColumn(
                "low", F.explode(F.sequence("low", "high", F.lit(chunk_size)))
            )
            .withColumn(
                "high", F.least("high", F.try_add("low", F.lit(chunk_size - 1)))
            )
            .repartition(num_partitions, *ranges.columns)
        )
    return chunks.withColumn(output_col, F.explode(F.sequence("low", "high"))).drop(
        "low", "high"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column."""
    ranges = df.withColumnRenamed(count_col, "high").withColumn(
        "low", F.lit(1).cast("bigint")
    )
    return expand_ranges(ranges, "_copy").drop("_copy")


def filter_covered_points(
    points: DataFrame, position: str, ranges: DataFrame
) -> DataFrame:
    """Return the points that fall in at least one range. Points must be unique on ``position``."""
    longest = _drop_empty_ranges(ranges).groupBy("low").agg(F.max("high").alias("high"))
    starts = longest.select(
        F.col("low").alias(position), F.lit(_START).alias("_kind"), "high"
    )
    events = union_by_name([starts, _point_events(points)])
    return (
        with_running_aggregates(
            events, [position, "_kind"], _reach=running_max(F.col("high"))
        )
        .filter((F.col("_kind") == _POINT) & (F.col(position) <= F.col("_reach")))
        .select(*points.columns)
    )


def count_in_ranges(
    points: DataFrame, position: str, ranges: DataFrame, key: str, **conditions: Column
) -> DataFrame:
    """Add one column per condition, counting the matching points within each range.

    Points must be unique on ``position`` and ranges on ``key``. Each count is the running count
    at the range's end minus the running count at its start.
    """
    flags = [F.when(condition, 1).alias(name) for name, condition in conditions.items()]
    point_events = _point_events(points.select(position, *flags))
    events = union_by_name([_end_events(ranges, position, [key]), point_events])
    running_counts = {f"_{name}": running_sum(F.col(name)) for name in conditions}
    counts = (
        with_running_aggregates(events, [position, "_kind", key], **running_counts)
        .filter(F.col("_kind") != _POINT)
        .groupBy(key)
        .agg(
            *(
                F.sum(F.col("_kind") * F.col(f"_{name}")).alias(name)
                for name in conditions
            )
        )
    )
    return ranges.join(counts, key, "left").fillna(0, list(conditions))


def first_covering_range(
    points: DataFrame, position: str, ranges: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each covered point with the ``order_by`` columns of the first range covering it.

    Points must be unique on ``position`` and ranges on ``order_by``. Range endpoints split the
    number line into numbered segments whose points share the same result. Each range is
    decomposed into aligned, power-of-two blocks of segments. Only the first range per block is
    kept, and each segment takes the first range among the blocks that contain it. This needs
    ``r log r`` rows for ``r`` ranges, even if all of them overlap.
    """
    events = union_by_name(
        [_end_events(ranges, position, order_by), _point_events(points)]
    )
    segment_id = running_sum(F.abs("_kind"))
    segmented = with_running_aggregates(
        events, [position, "_kind", *order_by], _segment=segment_id
    )
    is_point = F.col("_kind") == _POINT
    spans = (
        segmented.filter(~is_point)
        .groupBy(F.struct(*order_by).alias("_claim"))
        .agg((F.min("_segment") + 1).alias("low"), F.max("_segment").alias("high"))
    )
    blocks = (
        _split_into_aligned_ranges(spans)
        .groupBy("low", "high")
        .agg(F.min("_claim").alias("_claim"))
    )
    first_ranges = (
        expand_ranges(blocks, "_segment")
        .groupBy("_segment")
        .agg(F.min("_claim").alias("_claim"))
        .select("_segment", "_claim.*")
    )
    point_segments = segmented.filter(is_point).select(*points.columns, "_segment")
    return lookup_join(
        point_segments, checkpoint_eagerly(first_ranges), "_segment"
    ).drop("_segment")


def _split_into_aligned_ranges(ranges: DataFrame) -> DataFrame:
    """Split ranges of positive integers into power-of-two blocks aligned to their own length."""
    length = F.col("_length")
    low = F.col("low")
    stop = F.col("high") + 1
    lengths = F.filter(
        F.lit([1 << bits for bits in range(48)]), lambda size: size <= stop - low
    )
    inner_low = low + F.pmod(-low, length)
    inner_stop = stop - F.pmod(stop, length)
    # A block at either edge is needed if and only if no block of twice its length contains it.
    edge_blocks = [
        (
            inner_low.bitwiseAND(length) != 0,
            build_struct(low=inner_low, high=inner_low + length - 1),
        ),
        (
            inner_stop.bitwiseAND(length) != 0,
            build_struct(low=inner_stop - length, high=inner_stop - 1),
        ),
    ]
    other_cols = [name for name in ranges.columns if name not in ("low", "high")]
    return (
        ranges.withColumn("_length", F.explode(lengths))
        .filter(inner_low < inner_stop)
        .select(*other_cols, explode_cases(edge_blocks))
    )


def _drop_empty_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.filter(F.col("low") <= F.col("high"))


def _point_events(points: DataFrame) -> DataFrame:
    return points.withColumn("_kind", F.lit(_POINT))


def _end_events(
    ranges: DataFrame, position: str, keep_cols: Sequence[str]
) -> DataFrame:
    endpoints = F.create_map(F.lit(_START), "low", F.lit(_END), "high")
    return _drop_empty_ranges(ranges).select(
        F.explode(endpoints).alias("_kind", position), *keep_cols
    )
