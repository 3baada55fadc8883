"""The 36 data quality checks every refresh must pass, their report, and queries for failing rows."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedmart.functions.dates import date_literal
from feedmart.functions.measures import EUROS_PER_LETTER, REVIEWS_RANGE, VIEWS_RANGE
from feedmart.operators.checks import (
    AcceptedValues,
    Check,
    InRange,
    Models,
    NotFuture,
    NotNull,
    Reconciles,
    Relationship,
    Unique,
    run_checks,
)
from feedmart.operators.reshaping import (
    any_of,
    build_struct,
    explode_cases,
    union_by_name,
)
from feedmart.plans.marts.publishing import read_published_models
from feedmart.schemas import DIM_DATE, FACT, MODEL_KEYS, QUALITY_REPORT
from feedmart.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)

# Non-nullable columns for each model.
REQUIRED_COLUMNS = {
    "staging": ("comic_id", "title"),
    "dim_comics": (
        "comic_id",
        "title",
        "published_date",
        "title_letter_count",
        "inserted_at",
    ),
    "dim_date": tuple(DIM_DATE.schema),
    "fact": tuple(FACT.schema),
}

UNIQUE_CHECKS = (
    *(Unique(*key) for key in MODEL_KEYS.items()),
    Unique("dim_date", "published_date"),
)
NOT_NULL_CHECKS = tuple(
    NotNull(model, name) for model, names in REQUIRED_COLUMNS.items() for name in names
)
ACCEPTED_VALUES_CHECKS = (
    AcceptedValues("dim_date", "quarter", ("Q1", "Q2", "Q3", "Q4")),
    AcceptedValues("dim_date", "is_weekend", (True, False)),
)
RELATIONSHIP_CHECKS = (
    Relationship("fact", "comic_id", parent="dim_comics"),
    Relationship("fact", "date_key", parent="dim_date"),
)
COST_RECONCILIATION_CHECK = Reconciles(
    "fact",
    "cost_euros",
    parent="dim_comics",
    key="comic_id",
    basis="title_letter_count",
    rate=EUROS_PER_LETTER,
)
REVIEWS_RANGE_CHECK = InRange("fact", "reviews", *REVIEWS_RANGE)
VIEWS_RANGE_CHECK = InRange("fact", "views", *VIEWS_RANGE)


def build_future_date_check(today: date) -> NotFuture:
    """Build the check for future publication dates, the only one that depends on the run date."""
    return NotFuture("dim_comics", "published_date", today)


def get_all_checks(today: date) -> Sequence[Check]:
    """Return all checks in the suite."""
    generic_checks = (
        *UNIQUE_CHECKS,
        *NOT_NULL_CHECKS,
        *ACCEPTED_VALUES_CHECKS,
        *RELATIONSHIP_CHECKS,
    )
    return (
        *generic_checks,
        COST_RECONCILIATION_CHECK,
        REVIEWS_RANGE_CHECK,
        VIEWS_RANGE_CHECK,
        build_future_date_check(today),
    )


def build_quality_report(models: Models, today: date) -> DataFrame:
    """Return one row per check with its failure count. All checks run even if some fail."""
    return run_checks(get_all_checks(today), models)


def evaluate_report(report_df: DataFrame) -> int:
    """Log the overall result and return the number of failed checks. Any failure fails the suite."""
    return _log_check_result(report_df.filter(~F.col("passed")).count())


def check_warehouse(warehouse: Warehouse, today: date) -> int:
    """Validate the published models, write the report, and return the number of failed checks."""
    report_df = build_quality_report(read_published_models(warehouse), today)
    observation = Observation()
    failed_count = F.count_if(~F.col("passed")).alias("failed")
    warehouse.replace(QUALITY_REPORT, report_df.observe(observation, failed_count))
    return _log_check_result(observation.get["failed"])


def find_duplicate_keys(models: Models) -> DataFrame:
    """Return the key values that violate a uniqueness check, cast to string."""
    return union_by_name(
        check.violations(models).select(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).cast("string").alias("key_value"),
            "occurrences",
        )
        for check in UNIQUE_CHECKS
    )


def find_missing_values(models: Models) -> DataFrame:
    """Return one row per null in a required column, with its row key. Scans each model once."""

    def find_model_nulls(model: str) -> DataFrame:
        null_conditions = {
            check.column: check.offends()
            for check in NOT_NULL_CHECKS
            if check.model == model
        }
        cases = [
            (is_null, build_struct(column_name=F.lit(name)))
            for name, is_null in null_conditions.items()
        ]
        row_key = F.col(MODEL_KEYS[model]).cast("string").alias("row_key")
        violations_df = models[model].filter(any_of(null_conditions.values()))
        return violations_df.select(
            F.lit(model).alias("model"), explode_cases(cases), row_key
        )

    return union_by_name(find_model_nulls(model) for model in REQUIRED_COLUMNS)


def find_unaccepted_values(models: Models) -> DataFrame:
    """Return the values that violate an accepted-values check, cast to string."""
    return union_by_name(
        check.violations(models).select(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).cast("string").alias("bad_value"),
            "occurrences",
        )
        for check in ACCEPTED_VALUES_CHECKS
    )


def find_orphaned_facts(models: Models) -> DataFrame:
    """Return one row per fact and foreign key with no matching dimension row."""
    return union_by_name(
        check.violations(models).select(
            F.lit(check.column).alias("column_name"),
            "fact_id",
            F.col(check.column).cast("string").alias("missing_key"),
        )
        for check in RELATIONSHIP_CHECKS
    )


def find_cost_mismatches(models: Models) -> DataFrame:
    """Return one row per fact-comic pair whose cost does not reconcile with the letter count."""
    return COST_RECONCILIATION_CHECK.violations(models).toDF(
        "comic_id", "actual_cost", "expected_cost"
    )


def find_future_dated_comics(models: Models, today: date) -> DataFrame:
    """Return the comics with a publication date after ``today``."""
    violations_df = build_future_date_check(today).violations(models)
    return violations_df.select(
        "comic_id", "published_date", date_literal(today).alias("today")
    )


def _log_check_result(failed_count: int) -> int:
    if failed_count:
        LOG.warning("quality verdict: failed, on %d of the checks", failed_count)
    else:
        LOG.info("quality verdict: passed")
    return failed_count
