"""Staging, dimension and fact models, each built from its upstream models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import dates, measures
from feedmart.functions.text import char_count, letter_count
from feedmart.operators.joins import lookup_join
from feedmart.schemas import DIM_COMICS, DIM_DATE

# SQL expressions, so that the persisted view and the DataFrame share one definition.
STAGING_COLUMNS = (
    "num AS comic_id",
    "title",
    "safe_title",
    "img_url",
    "alt_text",
    "transcript",
    "`year` AS published_year",
    "`month` AS published_month",
    "`day` AS published_day",
    f"{dates.date_from_parts_sql()} AS published_date",
    "inserted_at",
)

_DATE_KEY_ROW_BYTES = 32


def build_staging(raw: DataFrame) -> DataFrame:
    """Rename raw columns for the models and derive ``published_date`` from valid date parts."""
    return raw.selectExpr(*STAGING_COLUMNS)


def title_attributes() -> dict[str, Column]:
    """Return the comic dimension columns derived from ``title``."""
    title = F.col("title")
    return {
        "title_letter_count": letter_count(title),
        "title_char_count": char_count(title),
    }


def calendar_attributes() -> dict[str, Column]:
    """Return the date dimension columns derived from ``published_date``."""
    published_date = F.col("published_date")
    year, month, day_of_month = dates.date_parts(published_date)
    return {
        "date_key": dates.date_key(published_date),
        "published_year": year,
        "published_month": month,
        "published_day": day_of_month,
        "day_of_week": dates.day_of_week(published_date),
        "quarter": dates.quarter_label(published_date),
        "day_name": dates.day_name(published_date),
        "day_of_year": dates.day_of_year(published_date),
        "is_weekend": dates.is_weekend(published_date),
    }


def dim_comics(staged: DataFrame) -> DataFrame:
    """Build one row per comic, including undated ones, with the title lengths used for costing."""
    return staged.withColumns(title_attributes()).select(*DIM_COMICS.schema)


def build_dim_date(df: DataFrame) -> DataFrame:
    """Build one row per distinct ``published_date``, including null, sorted by date."""
    distinct_dates = df.select("published_date").distinct()
    return sort_by_date(
        distinct_dates.withColumns(calendar_attributes()).select(*DIM_DATE.schema)
    )


def sort_by_date(df: DataFrame) -> DataFrame:
    """Sort by ``published_date`` ascending, nulls last."""
    return df.orderBy(F.asc_nulls_last("published_date"))


def build_fact_metrics(
    dim_comics: DataFrame,
    dim_date: DataFrame,
    rate: int = measures.EUROS_PER_LETTER,
    seed: int = measures.DEFAULT_SEED,
    day_count: int | None = None,
) -> DataFrame:
    """Build one row per dated comic, with both dimension keys and the three measures.

    Pass the row count of ``dim_date`` as ``day_count``, if known, to avoid measuring its size.
    """
    comic_id = F.col("comic_id")
    date_keys = dim_date.select("published_date", "date_key")
    lookup_bytes = None if day_count is None else day_count * _DATE_KEY_ROW_BYTES
    return lookup_join(
        dim_comics, date_keys, "published_date", table_bytes=lookup_bytes
    ).select(
        measures.surrogate_key(comic_id, F.col("date_key")).alias("fact_id"),
        comic_id,
        "date_key",
        measures.unit_cost(F.col("title_letter_count"), rate).alias("cost_euros"),
        measures.synthetic_views(comic_id, seed).alias("views"),
        measures.synthetic_review_score(comic_id, seed).alias("reviews"),
    )
