"""Audits of the raw table and the marts for issues that the check suite does not cover."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import (
    date_from_parts,
    date_key,
    seconds_between,
    timestamp_literal,
)
from feedmart.functions.text import char_count, sha256_digest
from feedmart.operators.ordered import running_max, with_running_aggregates
from feedmart.operators.reshaping import diff_columns, literal_rows, union_by_name
from feedmart.plans.marts.models import calendar_attributes, title_attributes
from feedmart.schemas import RAW_TEXT_COLUMNS

# Strings produced when a loader stringifies a missing value instead of storing a null.
PLACEHOLDERS = ("None", "nan")

# Longer values are compared by hash to avoid shuffling the full text.
_SHORT_TEXT_BYTES = 64


def compute_source_freshness(
    df: DataFrame, now: datetime, column: str = "inserted_at"
) -> DataFrame:
    """Return one row with the latest load timestamp and its age in seconds."""
    last_loaded_at = F.max(column)
    checked_at = timestamp_literal(now)
    return df.agg(
        last_loaded_at.alias("last_loaded_at"),
        checked_at.alias("checked_at"),
        seconds_between(last_loaded_at, checked_at).alias("age_seconds"),
    )


def find_invalid_dates(raw: DataFrame) -> DataFrame:
    """Find stored comics with missing or invalid date parts, which never get a fact row."""
    is_incomplete = F.isnull("year") | F.isnull("month") | F.isnull("day")
    reason = (
        F.when(is_incomplete, "missing_part")
        .otherwise("impossible_date")
        .alias("reason")
    )
    return raw.filter(date_from_parts().isNull()).select(
        "num", "year", "month", "day", reason
    )


def find_out_of_order_dates(raw: DataFrame) -> DataFrame:
    """Find comics dated earlier than the previous dated comic by id, which suggests a typo."""
    dates = raw.select("num", date_from_parts().alias("published_date")).dropna()
    return (
        with_running_aggregates(
            dates, ["num"], previous=running_max(F.struct("num", "published_date"))
        )
        .filter(F.col("published_date") < F.col("previous.published_date"))
        .select(
            "num",
            "published_date",
            F.col("previous.num").alias("previous_num"),
            F.col("previous.published_date").alias("previous_date"),
            F.datediff("previous.published_date", "published_date").alias("days_back"),
        )
    )


def find_stale_attributes(comics: DataFrame, dates: DataFrame) -> DataFrame:
    """Find stored dimension attributes that differ from what the current model logic derives."""
    dimensions = [
        ("dim_comics", comics, "comic_id", title_attributes()),
        ("dim_date", dates, "date_key", calendar_attributes()),
    ]
    return union_by_name(
        diff_columns(
            df, F.col(key).cast("string").alias("row_key"), expected, "expected_value"
        ).select(F.lit(model).alias("model"), "*")
        for model, df, key, expected in dimensions
    )


def find_grain_violations(comics: DataFrame, facts: DataFrame) -> DataFrame:
    """Find dated comics with no fact row, multiple fact rows, or a mismatched date key.

    The tables are unioned and aggregated instead of joined, so duplicate keys cause no fan-out.
    """
    expected_keys = comics.dropna(subset="published_date").select(
        "comic_id",
        date_key(F.col("published_date")).alias("date_key"),
        F.lit(True).alias("own"),
    )
    fact_keys = facts.select("comic_id", "date_key", F.lit(False).alias("own"))
    is_expected = F.col("own")
    fact_count = F.col("facts")
    per_comic = (
        union_by_name([expected_keys, fact_keys])
        .dropna(subset="comic_id")
        .groupBy("comic_id", "date_key")
        .agg(
            F.bool_or(is_expected).alias("own"), F.count_if(~is_expected).alias("facts")
        )
        .groupBy("comic_id")
        .agg(
            F.bool_or(is_expected).alias("dated"),
            F.sum(fact_count).alias("facts"),
            F.sum(F.when(is_expected, 0).otherwise(fact_count)).alias("misdated"),
        )
    )
    violation_type = (
        F.when(fact_count == 0, "no_fact")
        .when(fact_count > 1, "several_facts")
        .when(F.col("misdated") > 0, "wrong_date")
    )
    classified = (
        per_comic.filter("dated").drop("dated").withColumn("problem", violation_type)
    )
    return classified.dropna(subset="problem")


def profile_text_columns(raw: DataFrame) -> DataFrame:
    """Profile each raw text column: null, empty, placeholder and distinct counts, and lengths."""
    text = F.col("text")
    count = F.col("rows")
    length = F.col("length")
    is_short = F.octet_length(text) <= _SHORT_TEXT_BYTES
    value_counts = (
        raw.unpivot([], list(RAW_TEXT_COLUMNS), "column_name", "text")
        .groupBy(
            "column_name",
            F.when(is_short, text.cast("binary"))
            .otherwise(sha256_digest(text))
            .alias("value"),
            char_count(text).alias("length"),
            text.isin(*PLACEHOLDERS).alias("placeholder"),
        )
        .agg(F.count("*").alias("rows"))
    )
    # Add a row with a null count per column, so every column is reported even for an empty table.
    column_names = literal_rows(
        raw.sparkSession, ["column_name"], zip(RAW_TEXT_COLUMNS)
    )
    conditions = {
        "total_rows": F.lit(True),
        "null_rows": length.isNull(),
        "empty_rows": length == 0,
        "placeholder_rows": F.col("placeholder"),
    }
    return (
        union_by_name([value_counts, column_names])
        .groupBy("column_name")
        .agg(
            *(
                F.zeroifnull(F.sum(F.when(cond, count))).alias(name)
                for name, cond in conditions.items()
            ),
            F.count("value").alias("distinct_values"),
            F.max(length).alias("max_length"),
            (F.sum(length * count) / F.sum(F.when(length.isNotNull(), count))).alias(
                "avg_length"
            ),
        )
    )
