"""Sort-based exact deduplication.

Normalised texts are range-partitioned using sampled splitters (partition boundaries). Spark's
external sort makes equal texts adjacent within a partition, and each text is compared in full with
the previous one, so equality never depends on a hash. Rows are shuffled once, and all processing
runs in the JVM.

Splitters stay short regardless of text length: each is a byte prefix plus a hash that
distinguishes texts with the same prefix. For hot keys, meaning texts with enough duplicates to
fill a partition, the splitter also includes the id to spread the rows across partitions.
"""

from collections import Counter
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.frames import (
    wrap_rows,
    get_shuffle_partitions,
    text_or_empty,
    unwrap_rows,
)
from feedmart.llm.splitters import range_partition_id, sample_splitters

KeepPolicy = Literal["smallest", "largest"]

_SPLITTER_BYTES = 24
_KEEP_POLICIES = {
    "smallest": (F.asc_nulls_last, F.min),
    "largest": (F.desc_nulls_last, F.max),
}


def normalise_text(text: Column) -> Column:
    """Lowercase ASCII letters only and return the text as UTF-8 bytes."""
    text = text_or_empty(text)
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(lowercased).cast("binary")


def mark_duplicates(documents: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Annotate each row with its duplicate group, using ``keep`` to choose the id to retain.

    Adds ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the normalised
    text, which identifies the group.

    Null text is treated as empty, and long texts are compared in full. Exactly one row per group
    is kept, even if that row is repeated. A null id is kept only if the group has no non-null id.
    Empty input returns an empty result.
    """
    sort_order, _ = _KEEP_POLICIES[keep]
    wrapped_df = wrap_rows(documents).withColumn("doc_id", F.col("row.doc_id"))
    content = normalise_text(F.col("row.text"))
    keyed_df = wrapped_df.withColumn("content", content)
    splitters, hot_keys = _choose_splitters(keyed_df)
    ranged_df = keyed_df.withColumn("range", range_partition_id(_row_key(), splitters))

    # Normalising again after the shuffle is cheaper than shuffling each text twice.
    partitioned_df = ranged_df.drop("content").repartitionById(
        len(splitters) + 1, "range"
    )
    sorted_window = Window.partitionBy("range").orderBy("content", sort_order("doc_id"))
    cumulative_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    runs_df = (
        partitioned_df.withColumn("content", content)
        .withColumn(
            "kept", ~F.col("content").eqNullSafe(F.lag("content").over(sorted_window))
        )
        .withColumn("run", F.count_if("kept").over(cumulative_window))
        .withColumn("text_sha256", F.sha2("content", 256))
        .drop("content")
        .withColumn(
            "keep_id", F.max(F.when(F.col("kept"), F.col("doc_id"))).over(run_window)
        )
        .withColumn("group_size", F.count("*").over(run_window))
    )
    if hot_keys:
        runs_df = _merge_split_groups(
            runs_df, ranged_df.filter(_text_key().isin(hot_keys)), keep
        )
    new_columns = ("keep_id", "group_size", "kept", "text_sha256")
    return unwrap_rows(runs_df, **{name: F.col(name) for name in new_columns})


def deduplicate_exact(documents: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows kept by ``mark_duplicates``, with the input columns unchanged."""
    aliases = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(documents.columns)
    ]
    marked_df = mark_duplicates(documents.toDF(*aliases), keep)
    return marked_df.filter("kept").select(aliases).toDF(*documents.columns)


def _text_key() -> Column:
    prefix = F.hex(F.substring("content", 1, _SPLITTER_BYTES))
    return F.concat_ws(" ", prefix, F.hex(F.xxhash64("content")))


def _row_key() -> Column:
    return F.concat_ws("#", _text_key(), "doc_id")


def _choose_splitters(keyed_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the splitters and the hot text keys whose duplicates span partitions."""
    row_keys = sample_splitters(keyed_df, _row_key(), get_shuffle_partitions(keyed_df))
    text_keys = [key.partition("#")[0] for key in row_keys]
    hot_keys = {key for key, count in Counter(text_keys).items() if count > 1}
    return [
        row if text in hot_keys else text for row, text in zip(row_keys, text_keys)
    ], sorted(hot_keys)


def _merge_split_groups(
    runs_df: DataFrame, skewed_df: DataFrame, keep: KeepPolicy
) -> DataFrame:
    """Merge duplicate groups that span partitions, so each has one total size and one kept row.

    These runs touch a partition boundary, so at most two small rows per partition are broadcast.
    """
    sort_order, id_agg = _KEEP_POLICIES[keep]
    group_window = Window.partitionBy("content")
    group_summary = F.struct(
        id_agg("keep_id").over(group_window).alias("keep_id"),
        F.sum("size").over(group_window).alias("size"),
        (F.row_number().over(group_window.orderBy(sort_order("keep_id"))) == 1).alias(
            "holds_keeper"
        ),
    )
    summary_df = (
        skewed_df.groupBy("content", "range")
        .agg(id_agg("doc_id").alias("keep_id"), F.count("*").alias("size"))
        .select(
            "range",
            F.sha2("content", 256).alias("text_sha256"),
            group_summary.alias("whole"),
        )
    )
    return runs_df.join(
        F.broadcast(summary_df), ["range", "text_sha256"], "left"
    ).withColumns(
        {
            "keep_id": F.coalesce("whole.keep_id", "keep_id"),
            "group_size": F.coalesce("whole.size", "group_size"),
            "kept": F.col("kept") & F.coalesce("whole.holds_keeper", F.lit(True)),
        }
    )
