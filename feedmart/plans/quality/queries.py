"""Queries that run the checks and audits on a snapshot's raw table and published marts."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators.checks import Models
from feedmart.plans.marts.models import build_staging
from feedmart.plans.quality import audits, suite
from feedmart.sources.scratch import checkpoint_eagerly
from feedmart.sources.snapshot import Snapshot


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each of the 36 checks and log the overall status."""
    snapshot = Snapshot(spark, folder)
    report = checkpoint_eagerly(
        suite.build_quality_report(_get_models(snapshot), snapshot.today)
    )
    suite.evaluate_report(report)
    return report


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate key values in each model."""
    return suite.find_duplicate_keys(_get_models(Snapshot(spark, folder)))


def check_not_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every null in a required column, with its row key."""
    return suite.find_missing_values(_get_models(Snapshot(spark, folder)))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find date dimension values that are not among their column's accepted values."""
    return suite.find_unaccepted_values({"dim_date": Snapshot(spark, folder).dates})


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned fact rows whose comic or date is missing from its dimension."""
    return suite.find_orphaned_facts(_get_models(Snapshot(spark, folder)))


def check_cost_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows whose cost is not five euros per title letter."""
    snapshot = Snapshot(spark, folder)
    return suite.find_cost_mismatches(
        {"fact": snapshot.facts, "dim_comics": snapshot.comics}
    )


def check_no_future_date(spark: SparkSession, folder: str) -> DataFrame:
    """Find comics with a publication date in the future."""
    snapshot = Snapshot(spark, folder)
    return suite.find_future_dated_comics(
        {"dim_comics": snapshot.comics}, snapshot.today
    )


def check_reviews_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct review scores outside the range 1.0 to 10.0."""
    return suite.REVIEWS_RANGE_CHECK.violations({"fact": Snapshot(spark, folder).facts})


def check_views_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct view counts outside the range 0 to 10000."""
    return suite.VIEWS_RANGE_CHECK.violations({"fact": Snapshot(spark, folder).facts})


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the time since the last insert into the raw table."""
    snapshot = Snapshot(spark, folder)
    return audits.compute_source_freshness(snapshot.raw, snapshot.now)


def check_unbuildable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored comics with missing or invalid date parts."""
    return audits.find_invalid_dates(Snapshot(spark, folder).raw)


def check_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find comics dated earlier than the previous dated comic by id."""
    return audits.find_out_of_order_dates(Snapshot(spark, folder).raw)


def check_derived_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find derived dimension attributes that are inconsistent with their source title or date."""
    snapshot = Snapshot(spark, folder)
    return audits.find_stale_attributes(snapshot.comics, snapshot.dates)


def check_fact_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Find dated comics with no fact row, multiple fact rows, or a mismatched date key."""
    snapshot = Snapshot(spark, folder)
    return audits.find_grain_violations(snapshot.comics, snapshot.facts)


def raw_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw table's text columns for nulls, placeholders, cardinality and lengths."""
    return audits.profile_text_columns(Snapshot(spark, folder).raw)


def _get_models(snapshot: Snapshot) -> Models:
    return {
        "staging": build_staging(snapshot.raw),
        "dim_comics": snapshot.comics,
        "dim_date": snapshot.dates,
        "fact": snapshot.facts,
    }
