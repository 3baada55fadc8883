"""Helpers for joining facts to dimensions that may contain duplicate keys.

Published marts are not assumed to have unique keys, and every matching pair of rows counts. To
avoid join fan-out, both sides are pre-aggregated and the fact subtotals are multiplied by the
number of identical dimension rows. Where per-key subtotals are too coarse, each fact is weighted
by that number instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.measures import REVIEWS_RANGE, VIEWS_RANGE, to_tenths
from feedmart.operators.joins import lookup_join
from feedmart.sources.scratch import checkpoint_eagerly

MEASURES = ("cost_euros", "views", "reviews")

_ADDITIVE_COLUMNS = (
    "facts",
    *(f"{name}_{suffix}" for name in MEASURES for suffix in ("sum", "count")),
)


def to_integer_units(measure: str) -> Column:
    """Return a measure as an integer: review scores in tenths, other measures unchanged."""
    return to_tenths(F.col(measure)) if measure == "reviews" else F.col(measure)


def views_in_range() -> Column:
    """Return whether the view count is within the range accepted by the quality checks."""
    return F.col("views").between(*VIEWS_RANGE)


def reviews_in_range() -> Column:
    """Return whether the review score is within the range accepted by the quality checks."""
    return F.col("reviews").between(*REVIEWS_RANGE)


def compute_subtotals(facts: DataFrame, *keys: str) -> DataFrame:
    """Return the fact count and the sum and count of each measure, grouped by ``keys``."""
    return facts.groupBy(*keys).agg(
        F.count("*").alias("facts"),
        *(F.sum(to_integer_units(name)).alias(f"{name}_sum") for name in MEASURES),
        *(F.count(name).alias(f"{name}_count") for name in MEASURES),
    )


def deduplicate_dimension(
    dim_df: DataFrame, key: str, *attributes: str | Column
) -> DataFrame:
    """Drop null keys and deduplicate on key and attributes, keeping the row count as ``copies``."""
    return (
        dim_df.dropna(subset=key)
        .groupBy(key, *attributes)
        .agg(F.count("*").alias("copies"))
    )


def join_dimension(
    subtotals_df: DataFrame, dim_df: DataFrame, join_key: str, *attributes: str | Column
) -> DataFrame:
    """Join per-key subtotals to dimension attributes, scaling additive columns by ``copies``."""
    joined_df = subtotals_df.join(
        deduplicate_dimension(dim_df, join_key, *attributes), join_key
    )
    return joined_df.withColumns(
        {name: F.col(name) * F.col("copies") for name in _ADDITIVE_COLUMNS}
    )


def join_weighted_dimension(
    facts: DataFrame, dim_df: DataFrame, join_key: str, *attributes: str | Column
) -> DataFrame:
    """Join facts to the deduplicated dimension, spreading skewed keys across partitions."""
    return lookup_join(
        facts,
        checkpoint_eagerly(deduplicate_dimension(dim_df, join_key, *attributes)),
        join_key,
    )


def aggregate_by_date(
    facts: DataFrame, dates: DataFrame, *attributes: str | Column
) -> DataFrame:
    """Return subtotals per date key, joined to the given date dimension attributes."""
    return join_dimension(
        compute_subtotals(facts, "date_key"), dates, "date_key", *attributes
    )


def total(measure: str) -> Column:
    """Aggregate subtotals into the sum of cost or views, or null if there are no values."""
    return F.sum(f"{measure}_sum")


def average(measure: str) -> Column:
    """Aggregate subtotals into the mean of a measure, or null if there are no values."""
    scale = 10 if measure == "reviews" else 1
    return F.try_divide(total(measure), F.sum(f"{measure}_count") * scale)
