"""Alerts for time windows with a high feed failure rate.

Unlike the counting monitors, this stream aggregates in executor state, bounded by a watermark with
a delay of ``lateness``. Alerts do not wait for the watermark: they are raised by the first
micro-batch after the window ends, and late rows update or retract them. Rows behind the watermark
are dropped, and ``runner.await_stream`` reports how many.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.functions.dates import (
    from_instant,
    timestamp_literal,
    to_instant,
    utc_now,
)
from feedmart.operators.dedup import filter_new_rows
from feedmart.operators.ordered import running_max, with_running_aggregates
from feedmart.operators.tallies import bitmap_word_index
from feedmart.plans.ingest import records
from feedmart.schemas import Table
from feedmart.sources.scratch import checkpoint_eagerly
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.runner import Runner

# Responses land up to ten days after their request.
WATERMARK_DELAY = timedelta(days=11)

REQUEST_PERIODS = Table(
    "request_periods",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "responses": "bigint",
        "failures": "bigint",
    },
)
ALERTS = Table("failure_alerts", REQUEST_PERIODS.schema)


def watch_failures(
    responses: DataFrame,
    warehouse: Warehouse,
    runner: Runner,
    period: str = "1 hour",
    lateness: timedelta = WATERMARK_DELAY,
    min_share: float = 0.5,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Track past windows with a failure rate of at least ``min_share`` in ``failure_alerts``."""
    window_counts_df = (
        records.with_outcome(responses)
        .select(
            "arrival_seq", "succeeded", to_instant(F.col("fetched_at")).alias("instant")
        )
        .withWatermark("instant", f"{lateness // timedelta(seconds=1)} seconds")
        .dropDuplicates(["arrival_seq", "instant"])
        .groupBy(F.window("instant", period))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~F.col("succeeded")).alias("failures"),
        )
        .select(
            from_instant(F.col("window.start")).alias("window_start"),
            from_instant(F.col("window.end")).alias("window_end"),
            "responses",
            "failures",
        )
    )

    def update_alerts(batch_df: DataFrame) -> None:
        updates_df = checkpoint_eagerly(batch_df)
        if not updates_df.isEmpty():
            unchanged_df = filter_new_rows(
                warehouse.read(REQUEST_PERIODS), updates_df, "window_start"
            )
            warehouse.replace(REQUEST_PERIODS, unchanged_df.unionByName(updates_df))
        past_windows_df = warehouse.read(REQUEST_PERIODS).filter(
            F.col("window_end") <= timestamp_literal(clock())
        )
        warehouse.replace(
            ALERTS,
            past_windows_df.filter(F.col("failures") >= F.col("responses") * min_share),
        )

    return runner.for_each_batch(window_counts_df, update_alerts, output_mode="update")


def compute_watermark_delay(archive_df: DataFrame) -> timedelta:
    """Return a watermark delay that drops no rows when the archive is replayed in arrival order."""
    buckets_df = archive_df.groupBy(bitmap_word_index("arrival_seq").alias("word")).agg(
        F.min("fetched_at").alias("earliest"), F.max("fetched_at").alias("latest")
    )
    running_max_df = with_running_aggregates(
        buckets_df, ["word"], before=running_max(F.col("latest"))
    )
    max_lag_days = running_max_df.agg(
        F.max(F.datediff(F.greatest("before", "latest"), "earliest"))
    ).first()[0]
    return max(WATERMARK_DELAY, timedelta(days=(max_lag_days or 0) + 1))
