"""Joins that handle skewed keys through broadcasting or salting."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_SHARE = 0.002


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join an arbitrarily skewed ``df`` to a ``lookup_df`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table is broadcast
    if its size (``table_bytes``, measured if omitted) is within the broadcast threshold. Otherwise
    a shuffle join is used, with the hot keys of ``df`` salted. Both inputs may be read twice, so
    checkpoint any that are expensive to compute.
    """
    size_bytes = _measure_size_bytes(lookup_df) if table_bytes is None else table_bytes
    if size_bytes <= _get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup_df), key, how)
    return _salted_join(df, lookup_df, key, how)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a table of flat columns fits in ``spark.sql.autoBroadcastJoinThreshold``.

    The size is measured, at eight bytes a field plus its text. Spark only estimates it, and has
    begun to shuffle the large side of a join by the time it knows better.
    """
    return _measure_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def find_hot_keys(df: DataFrame, key: str, support: float) -> list:
    """Return the non-null keys that appear in more than a ``support`` fraction of rows.

    The result may include false positives, but has at most ``1 / support`` keys.
    """
    return df.filter(F.col(key).isNotNull()).freqItems([key], support).first()[0]


def _measure_size_bytes(df: DataFrame) -> int:
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in variable_width_cols),
        fixed_bytes,
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _salted_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join with hot keys salted across partitions and their lookup rows replicated per salt.

    The salt comes from the input partition id. Unlike a random salt it is stable across task
    retries, and unlike a row hash it also separates identical rows. Hot keys are identified by
    their hash, which works for any key type and for null.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hashes = df.select(F.xxhash64(key).alias("hash"))
    is_hot_key = F.xxhash64(key).isin(find_hot_keys(key_hashes, "hash", HOT_KEY_SHARE))
    salted = df.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot_key, num_salts - 1).otherwise(0)
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")
