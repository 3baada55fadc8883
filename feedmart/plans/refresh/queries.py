"""End-to-end runs of the scheduled job against a snapshot folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans.refresh.job import read_published_facts, refresh
from feedmart.schemas import QUALITY_REPORT, RUN_LOG
from feedmart.sources.snapshot import Snapshot
from feedmart.sources.warehouse import Warehouse


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the existing warehouse and return the published facts (empty if the gate is closed)."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restored_warehouse()
    refresh(warehouse, snapshot.responses, snapshot.now)
    return read_published_facts(warehouse)


def first_run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from the feed in an empty warehouse and return its quality report."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, snapshot.responses, snapshot.now)
    return warehouse.read(QUALITY_REPORT)


def refresh_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run log after a run as of two days ago, today's run, and a retry of today's run."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restored_warehouse()
    for run_time in (snapshot.now - timedelta(days=2), snapshot.now, snapshot.now):
        refresh(warehouse, snapshot.responses, run_time)
    return warehouse.read(RUN_LOG)
