"""Queries that replay a snapshot's archive through a streaming job and return its stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from feedmart.plans.marts.publishing import cost_by_date
from feedmart.schemas import RAW, to_ddl
from feedmart.sources.landing import Landing
from feedmart.sources.scratch import create_scratch_folder
from feedmart.sources.snapshot import Snapshot
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming import alerts, loads, monitors, unresolved
from feedmart.streaming.runner import Runner, replay


def stream_clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records, parsed and cleaned on arrival."""
    output_path = create_scratch_folder(spark)
    _replay(
        Snapshot(spark, folder).responses, "arrival_seq", loads.clean_feed, output_path
    )
    return spark.read.schema(to_ddl(loads.CLEANED_SCHEMA)).parquet(output_path)


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's failure rate over six-hour windows that slide by one hour."""
    warehouse = Warehouse.temporary(spark)
    _replay(
        Snapshot(spark, folder).responses,
        "arrival_seq",
        monitors.watch_health,
        warehouse,
    )
    return monitors.compute_health_windows(warehouse)


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of valid records, and of invalid records by first failed rule."""
    warehouse = Warehouse.temporary(spark)
    _replay(
        Snapshot(spark, folder).responses,
        "arrival_seq",
        monitors.watch_quality,
        warehouse,
    )
    return warehouse.read(monitors.VERDICTS.table)


def stream_new_comic_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return when, and by which run, each day's comic was first seen."""
    warehouse = Warehouse.temporary(spark)
    _replay(Snapshot(spark, folder).polls, "poll_id", monitors.watch_polls, warehouse)
    return monitors.get_first_sightings(warehouse)


def stream_unresolved_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Return requested IDs that were never fetched successfully and are not in the raw table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.linked_warehouse()
    _replay(snapshot.responses, "arrival_seq", unresolved.watch_unresolved, warehouse)
    return warehouse.read(unresolved.UNRESOLVED)


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly windows with a failure rate of at least 50%, each emitted after it closes."""
    warehouse = Warehouse.temporary(spark)
    archive_df = Snapshot(spark, folder).responses
    alert_job = partial(
        alerts.watch_failures, lateness=alerts.compute_watermark_delay(archive_df)
    )
    _replay(archive_df, "arrival_seq", alert_job, warehouse)
    return warehouse.read(alerts.ALERTS)


def _replay[Target](
    archive_df: DataFrame,
    order_col: str,
    job: Callable[[DataFrame, Target, Runner], StreamingQuery],
    target: Target,
) -> None:
    scratch_dir = create_scratch_folder(archive_df.sparkSession)
    landing = Landing(
        archive_df.sparkSession,
        f"{scratch_dir}/landing",
        dict(archive_df.dtypes),
        "parquet",
    )
    runner = Runner(f"{scratch_dir}/progress")
    replay(
        archive_df, order_col, landing, lambda stream_df: job(stream_df, target, runner)
    )
