"""Queries that run the monitoring reports on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans.monitoring import changes, fetches, schedule
from feedmart.sources.snapshot import Snapshot


def fetch_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful fetches and each type of failure per day."""
    return fetches.compute_daily_health(Snapshot(spark, folder).responses)


def fetch_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more consecutive failed requests."""
    return fetches.find_outages(Snapshot(spark, folder).responses)


def refetch_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many attempts it takes to recover ids missing from the raw table."""
    snapshot = Snapshot(spark, folder)
    return fetches.summarize_refetch_attempts(snapshot.responses, snapshot.raw)


def await_new_comic(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and when each polling run detected the day's comic within 24 hours."""
    return fetches.summarize_polling_runs(Snapshot(spark, folder).polls)


def approx_hot_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids that account for at least 1% of all requests."""
    return fetches.find_hot_request_ids(Snapshot(spark, folder).responses)


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct comics fetched."""
    return fetches.estimate_distinct_ids(Snapshot(spark, folder).responses)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report which payload keys are present or missing, and when new ones appeared."""
    return changes.schema_drift(Snapshot(spark, folder).responses)


def record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each comic whose content changed."""
    return changes.record_versions(Snapshot(spark, folder).responses)


def ignored_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed updates that were not applied to the insert-only raw table."""
    snapshot = Snapshot(spark, folder)
    return changes.ignored_changes(snapshot.responses, snapshot.raw)


def schedule_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Report yearly adherence to the Monday, Wednesday and Friday publication schedule."""
    snapshot = Snapshot(spark, folder)
    return schedule.compute_schedule_adherence(snapshot.raw, snapshot.today)


def publication_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find publication gaps during which scheduled runs had nothing to load."""
    snapshot = Snapshot(spark, folder)
    return schedule.find_publication_gaps(snapshot.raw, snapshot.today)


def catch_up_scheduled_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fetched ids each scheduled run loads or skips based on the high-water mark."""
    return schedule.simulate_catch_up_loads(Snapshot(spark, folder).responses)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the raw table's load history from its insert timestamps."""
    return schedule.reconstruct_load_history(Snapshot(spark, folder).raw)


def load_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delay between publication and loading, by month."""
    return schedule.compute_load_delays(Snapshot(spark, folder).raw)


def recoverable_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing ids whose first record was rejected, and flag those with a later valid one."""
    snapshot = Snapshot(spark, folder)
    return changes.recoverable_rejects(snapshot.responses, snapshot.raw)


def misrouted_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find requested ids for which the feed returned the wrong comic."""
    return fetches.find_misrouted_requests(Snapshot(spark, folder).responses)
