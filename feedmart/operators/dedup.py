"""Deduplication by key, within a DataFrame and against existing records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the smallest ``order_col`` value for each key."""
    return _dedup_by_key(df, keys, order_col, F.min_by)


def dedup_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the largest ``order_col`` value for each key."""
    return _dedup_by_key(df, keys, order_col, F.max_by)


def _dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_fn: Callable[[Column, str], Column],
) -> DataFrame:
    """Deduplicate by aggregation, so each task shuffles one row per key regardless of skew."""
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), order_col).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def filter_new_rows(batch_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in ``existing_df``, reading only its key column."""
    return batch_df.join(existing_df.select(key), key, "left_anti")
