"""Running aggregates over a whole table or very large group without a single-partition window."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedmart.sources.scratch import checkpoint_eagerly


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be combined with ``merge``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    @property
    def partial(self) -> Column:
        """The partial aggregate expression for a subset of rows."""
        return self.aggregate(self.value)


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum of ``value`` over the preceding rows; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum of ``value`` over the preceding rows; null if there are none.

    For a struct that starts with the ordering columns, this gives the previous row, like ``lag``.
    """
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over the strictly preceding rows.

    ``order_cols`` must be unique, or unique within each group if ``group_cols`` is given.

    Rows are range-partitioned into evenly sized blocks regardless of key skew, so a large group
    spans many blocks. Each block computes its own window and merges in the carry-over from
    earlier blocks. Only a block's first group can start in an earlier block, so the broadcast
    carry-over has at most one row per partition. The blocks are checkpointed because range
    boundaries are sampled, and both passes must see the same ones.
    """
    blocks = checkpoint_eagerly(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    num_partitions = max(blocks.rdd.getNumPartitions(), 1)
    # Wrap the group key in a struct to make the join null-safe.
    group_key = ["_group"] if group_cols else []
    if group_cols:
        blocks = blocks.withColumn("_group", F.struct(*group_cols))

    cross_block_window = Window.partitionBy(*group_key).orderBy("_block")
    carry_over = (
        blocks.groupBy("_block", *group_key)
        .agg(*(agg.partial.alias(name) for name, agg in aggregates.items()))
        .select(
            "_block",
            *group_key,
            F.row_number().over(cross_block_window).alias("_place"),
            F.struct(
                *(
                    agg.aggregate(F.col(name))
                    .over(_preceding_frame(cross_block_window))
                    .alias(name)
                    for name, agg in aggregates.items()
                )
            ).alias("_carried"),
        )
        .filter(F.col("_place") > 1)
    )

    block_window = _preceding_frame(
        Window.partitionBy("_block", *group_key).orderBy(*order_cols)
    )
    result_cols = (
        agg.merge(F.col("_carried")[name], agg.partial.over(block_window)).alias(name)
        for name, agg in aggregates.items()
    )
    return (
        blocks.repartitionById(num_partitions, "_block")
        .join(F.broadcast(carry_over), ["_block", *group_key], "left")
        .select(*df.columns, *result_cols)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
