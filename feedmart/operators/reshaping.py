"""Helpers for unioning DataFrames and unpivoting columns into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the plan, avoiding Python tasks."""
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def build_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def explode_cases(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Return a generator column with one row per matching ``(condition, struct)`` pair."""
    return F.inline(
        F.array_compact(F.array(*(F.when(condition, row) for condition, row in cases)))
    )


def diff_columns(
    df: DataFrame, key: Column, other_values: Mapping[str, Column], other_alias: str
) -> DataFrame:
    """Compare stored columns with ``other_values`` and return one row per mismatch.

    The result contains ``key``, ``column_name``, and both values as strings in ``stored_value``
    and ``other_alias``. The comparison is null-safe.
    """
    differs = {
        name: ~F.col(name).eqNullSafe(other) for name, other in other_values.items()
    }
    mismatch_cases = [
        (
            differs[name],
            build_struct(
                column_name=F.lit(name),
                stored_value=F.col(name).cast("string"),
                **{other_alias: other.cast("string")},
            ),
        )
        for name, other in other_values.items()
    ]
    return df.filter(any_of(differs.values())).select(
        key, explode_cases(mismatch_cases)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(lambda left, right: left | right, conditions)
