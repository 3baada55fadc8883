"""A streaming job that tracks IDs that were requested but never fetched successfully."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.operators.joins import lookup_join
from feedmart.operators.spans import in_spans, compute_key_spans
from feedmart.operators.tallies import bitmap_agg, bitmap_word_index
from feedmart.plans.ingest import records
from feedmart.schemas import RAW, Table
from feedmart.sources.scratch import checkpoint_eagerly
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.runner import Runner

KEY = "requested_num"

DELIVERED = Table("delivered_ids", {KEY: "bigint"})

# Bitmaps of failed fetch attempts for IDs that are neither delivered nor in the raw table.
FAILED_ATTEMPTS = Table(
    "failed_attempts",
    {
        KEY: "bigint",
        "word": "bigint",
        "attempts": "bigint",
        "first_tried_at": "timestamp_ntz",
        "last_try": "struct<fetched_at: timestamp_ntz, arrival_seq: bigint, http_status: int>",
    },
)

UNRESOLVED = Table(
    "unresolved_fetches",
    {
        KEY: "bigint",
        "attempts": "bigint",
        "first_tried_at": "timestamp_ntz",
        "last_tried_at": "timestamp_ntz",
        "last_status": "int",
    },
)


def watch_unresolved(
    responses: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Start a streaming query that updates ``unresolved_fetches`` as responses arrive."""
    outcomes_df = records.with_outcome(responses.dropna(subset=KEY)).drop("payload")
    return runner.for_each_batch(
        outcomes_df, lambda batch_df: update_unresolved(batch_df, warehouse)
    )


def update_unresolved(outcomes_df: DataFrame, warehouse: Warehouse) -> None:
    """Process a batch of responses with a ``succeeded`` column. Every step is safe to retry.

    Most IDs succeed on the first attempt and are only appended to ``delivered_ids``. The result is
    derived from the much smaller ``failed_attempts`` table, from which an ID is permanently removed
    once delivered or stored. Reads of both large tables are limited to the relevant key ranges.
    """
    word_index = F.when(~F.col("succeeded"), bitmap_word_index("arrival_seq")).alias(
        "word"
    )
    batch_df = checkpoint_eagerly(
        outcomes_df.groupBy(KEY, word_index).agg(
            bitmap_agg("arrival_seq").alias("attempts"),
            F.min("fetched_at").alias("first_tried_at"),
            F.max(F.struct("fetched_at", "arrival_seq", "http_status")).alias(
                "last_try"
            ),
        )
    )
    if not (key_spans := compute_key_spans(batch_df, KEY)):
        return
    warehouse.append(DELIVERED, batch_df.filter(F.isnull("word")))

    delivered_df = checkpoint_eagerly(
        warehouse.read(DELIVERED).filter(in_spans(KEY, key_spans)).distinct()
    )
    failures_df = warehouse.read(FAILED_ATTEMPTS).unionByName(
        batch_df.filter(F.isnotnull("word"))
    )
    first_last_aggs = F.min("first_tried_at").alias("first_tried_at"), F.max(
        "last_try"
    ).alias("last_try")
    undelivered_df = checkpoint_eagerly(
        lookup_join(failures_df, delivered_df, KEY, "left_anti")
        .groupBy(KEY, "word")
        .agg(F.bit_or("attempts").alias("attempts"), *first_last_aggs)
    )
    stored_df = read_stored_ids_in_range(undelivered_df, warehouse)
    warehouse.replace(
        FAILED_ATTEMPTS, lookup_join(undelivered_df, stored_df, KEY, "left_anti")
    )
    warehouse.replace(
        UNRESOLVED,
        warehouse.read(FAILED_ATTEMPTS)
        .groupBy(KEY)
        .agg(F.sum(F.bit_count("attempts")).alias("attempts"), *first_last_aggs)
        .withColumn("last_tried_at", F.col("last_try.fetched_at"))
        .withColumn("last_status", F.col("last_try.http_status")),
    )


def read_stored_ids_in_range(attempts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the raw table's IDs that fall within the key ranges of ``attempts_df``."""
    in_range_df = warehouse.read(RAW).filter(
        in_spans("num", compute_key_spans(attempts_df, KEY))
    )
    return in_range_df.select(F.col("num").alias(KEY))
