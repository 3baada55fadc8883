"""Top-N reports and overall comic rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.joins import lookup_join
from feedmart.plans.reports.star import reviews_in_range, views_in_range
from feedmart.sources.scratch import checkpoint_eagerly


def get_top_viewed(
    facts: DataFrame, dates: DataFrame, comics: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each year's ``top_n`` comics by views. Tasks shuffle only their local top N per year."""
    years_df = checkpoint_eagerly(
        dates.select("date_key", "published_year").dropna().distinct()
    )
    valid_facts = facts.filter(F.col("comic_id").isNotNull() & views_in_range())
    rank_window = Window.partitionBy("published_year").orderBy(
        F.desc("views"), "comic_id"
    )
    top_df = (
        lookup_join(valid_facts, years_df, "date_key")
        .groupBy("published_year", "comic_id")
        .agg(F.max("views").alias("views"))
        .select(
            "published_year",
            F.row_number().over(rank_window).alias("place"),
            "comic_id",
            "views",
        )
        .filter(F.col("place") <= top_n)
    )
    return _with_titles(top_df, comics)


def get_top_cost_per_view(
    facts: DataFrame, comics: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` comics by cost per view, excluding facts with no views."""
    sort_order = (F.desc("cost_per_view"), F.asc("comic_id"))
    top_df = (
        facts.dropna(subset=["comic_id", "cost_euros"])
        .filter(views_in_range() & (F.col("views") > 0))
        .groupBy("comic_id")
        .agg(
            F.sum("cost_euros").alias("total_cost"), F.sum("views").alias("total_views")
        )
        .withColumn("cost_per_view", F.col("total_cost") / F.col("total_views"))
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
    )
    return _with_titles(top_df, comics).select(
        "place", "comic_id", "title", "total_cost", "total_views", "cost_per_view"
    )


def rank_comics(facts: DataFrame) -> DataFrame:
    """Return each comic's rank by views and by review score, and its percentile by views.

    To avoid a global sort of the comics, ranks are computed per distinct value. The valid ranges
    allow only 10,001 values for views and 91 for scores, so both lookup tables are broadcast.
    """
    max_measures_df = checkpoint_eagerly(
        facts.filter(
            F.col("comic_id").isNotNull() & views_in_range() & reviews_in_range()
        )
        .groupBy("comic_id")
        .agg(F.max("views").alias("views"), F.max("reviews").alias("reviews"))
    )
    return (
        max_measures_df.join(
            F.broadcast(_compute_ranks(max_measures_df, "views")), "views"
        )
        .join(F.broadcast(_compute_ranks(max_measures_df, "reviews")), "reviews")
        .select(
            "comic_id",
            "views",
            "reviews",
            "views_rank",
            "reviews_rank",
            "views_percentile",
        )
    )


def _compute_ranks(comics: DataFrame, measure: str) -> DataFrame:
    total_count = F.sum("count").over(Window.partitionBy())
    cumulative_count = F.sum("count").over(Window.orderBy(measure))
    return (
        comics.groupBy(measure)
        .count()
        .select(
            measure,
            (total_count - cumulative_count + 1).alias(f"{measure}_rank"),
            (cumulative_count / total_count).alias(f"{measure}_percentile"),
        )
    )


def _with_titles(top_df: DataFrame, comics: DataFrame) -> DataFrame:
    """Add ``min(title)`` for each comic, filtering the dimension to ``top_df`` before aggregating."""
    top_df = checkpoint_eagerly(top_df)
    matched_comics = lookup_join(
        comics, top_df.select("comic_id"), "comic_id", "left_semi"
    )
    titles_df = matched_comics.groupBy("comic_id").agg(F.min("title").alias("title"))
    return top_df.join(titles_df, "comic_id", "left").select(*top_df.columns, "title")
