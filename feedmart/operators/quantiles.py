"""Exact order statistics of weighted 32-bit integers, without loading a group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.sources.scratch import checkpoint_eagerly


def with_ranks(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``last_rank`` and ``value_count`` to a table with one row per group and value.

    ``weight_col`` holds each value's frequency. ``last_rank`` is the 1-based position of its last
    occurrence among the group's sorted values, and ``value_count`` is the group's total frequency;
    both exclude nulls. Values are bucketed by their upper 16 bits and ordered within a bucket by
    their lower 16, so no window partition exceeds 65,537 rows.
    """
    occurrences = F.when(F.col(value_col).isNotNull(), F.col(weight_col)).otherwise(0)
    # Wrap the key in a struct to make the join null-safe.
    bucket_key = F.struct(
        F.struct(*group_cols).alias("group"),
        F.shiftright(value_col, 16).alias("number"),
    )
    bucketed = checkpoint_eagerly(counts).withColumn("_band", bucket_key)

    group_window = Window.partitionBy("_band.group")
    cumulative_weight = F.sum("_weight").over(group_window.orderBy("_band.number"))
    bucket_offsets = (
        bucketed.groupBy("_band")
        .agg(F.sum(occurrences).alias("_weight"))
        .select(
            "_band",
            (cumulative_weight - F.col("_weight")).alias("_below"),
            F.sum("_weight").over(group_window).alias("value_count"),
        )
    )
    rank_in_bucket = F.sum(occurrences).over(
        Window.partitionBy("_band").orderBy(value_col)
    )
    return bucketed.join(bucket_offsets, "_band").select(
        *counts.columns,
        (F.col("_below") + rank_in_bucket).alias("last_rank"),
        "value_count"
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate ``with_ranks`` output to the group's value at ``rank`` in ascending order."""
    return F.min(F.when(F.col("last_rank") >= rank, F.col(value_col)))


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate ``with_ranks`` output to a discrete quantile.

    This is the smallest value with at least ``fraction`` of the group's values at or below it.
    """
    return value_at_rank(value_col, F.col("value_count") * fraction)


def median(value_col: str) -> Column:
    """Aggregate ``with_ranks`` output to the median, averaging the middle two for even counts."""
    count = F.col("value_count")
    lower = value_at_rank(value_col, F.shiftright(count + 1, 1)).cast("double")
    upper = value_at_rank(value_col, F.shiftright(count, 1) + 1)
    return (lower + upper) / 2
