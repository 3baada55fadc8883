"""DataFrame and column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_IDS = 1_000_000


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def wrap_rows(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo ``wrap_rows`` and append ``new_columns``, replacing originals with the same name."""
    original_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def filter_by_ids(
    df: DataFrame, ids_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids_df``, or exclude them with ``left_anti``.

    Up to ``BROADCAST_IDS`` ids are broadcast to avoid shuffling the texts; larger sets use a
    shuffle join. ``ids_df`` is evaluated twice, so materialise it first.
    """
    ids_df = ids_df.select("doc_id")
    return df.join(
        F.broadcast(ids_df) if ids_df.count() <= BROADCAST_IDS else ids_df,
        "doc_id",
        how,
    )
