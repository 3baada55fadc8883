"""Range partitioning with explicit boundaries that are stable across passes and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 32


def sample_splitters(df: DataFrame, key: Column, num_ranges: int) -> list:
    """Return up to ``num_ranges - 1`` sorted keys that split ``df`` into roughly equal ranges.

    Collects about ``SAMPLES_PER_RANGE`` keys per range, regardless of the row count.
    """
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1))
    keys = sorted(row[0] for row in df.sample(fraction, seed=0).select(key).collect())
    return (
        sorted({keys[i * len(keys) // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )


def range_partition_id(key: Column, splitters: Sequence[int] | Sequence[str]) -> Column:
    """Count the splitters <= ``key`` by binary search. String splitters must not contain commas."""
    if not splitters:
        return F.lit(0)
    bounds = F.split(F.lit(",".join(map(str, splitters))), ",")
    if isinstance(splitters[0], int):
        bounds = bounds.cast("array<bigint>")
    strides = F.lit(
        [1 << power for power in reversed(range(len(splitters).bit_length()))]
    )

    def advance(state: Column, stride: Column) -> Column:
        next_index = state["passed"] + stride
        can_advance = F.try_element_at(bounds, next_index) <= state["key"]
        return state.withField(
            "passed", F.when(can_advance, next_index).otherwise(state["passed"])
        )

    # Store the key in the accumulator so that it is evaluated once rather than at every stride.
    initial_state = F.struct(key.alias("key"), F.lit(0).alias("passed"))
    return F.aggregate(strides, initial_state, advance)["passed"]
