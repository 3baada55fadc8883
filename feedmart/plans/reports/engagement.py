"""Distributions of views and review scores, with breakdowns by date and title length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.measures import round_down
from feedmart.operators.quantiles import median, quantile, with_ranks
from feedmart.operators.reshaping import build_struct
from feedmart.plans.reports import star
from feedmart.sources.scratch import checkpoint_eagerly

BUCKET_WIDTHS = {"cost_euros": 25, "views": 1000, "reviews": 1}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def aggregate_by_weekday(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the average cost, views and review score, and the share of total views, by weekday."""
    weekday_df = checkpoint_eagerly(
        star.aggregate_by_date(facts, dates, "day_name", "is_weekend")
        .groupBy("day_name", "is_weekend")
        .agg(
            F.sum("facts").alias("facts"),
            star.average("cost_euros").alias("avg_cost"),
            star.average("views").alias("avg_views"),
            star.average("reviews").alias("avg_reviews"),
            star.total("views").alias("views"),
        )
    )
    views_share = F.try_divide("views", weekday_df.agg(F.sum("views")).scalar())
    return weekday_df.withColumn("views_share", views_share).drop("views")


def compute_trailing_metrics(
    facts: DataFrame, dates: DataFrame, window_days: int = 28
) -> DataFrame:
    """Return the rolling fact count, total views and average score for each publication date.

    The window covers ``window_days`` days, up to and including that date.
    """
    sum_cols = ("facts", "views_sum", "reviews_sum", "reviews_count")
    daily_df = (
        star.aggregate_by_date(
            facts, dates.dropna(subset="published_date"), "published_date"
        )
        .groupBy("published_date")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    # The unpartitioned window is safe because there is only one row per date.
    trailing_window = Window.orderBy(F.unix_date("published_date")).rangeBetween(
        1 - window_days, 0
    )
    fact_count, views, score_tenths, score_count = (
        F.sum(name).over(trailing_window) for name in sum_cols
    )
    return daily_df.select(
        "published_date",
        "facts",
        fact_count.alias(f"facts_{window_days}d"),
        views.alias(f"views_{window_days}d"),
        F.try_divide(score_tenths, score_count * 10).alias(
            f"avg_reviews_{window_days}d"
        ),
    )


def aggregate_by_title_length(
    facts: DataFrame, comics: DataFrame, bucket_width: int = 5
) -> DataFrame:
    """Return total cost, exact median views and average score, bucketed by title letter count."""
    bucket = round_down(F.col("title_letter_count"), bucket_width).alias("letters_from")
    totals_df = (
        star.join_dimension(
            star.compute_subtotals(facts, "comic_id"), comics, "comic_id", bucket
        )
        .groupBy("letters_from")
        .agg(
            F.sum("facts").alias("facts"),
            F.count("*").alias("comics"),
            star.total("cost_euros").alias("total_cost"),
            star.average("reviews").alias("avg_reviews"),
        )
    )
    histogram_df = (
        star.join_weighted_dimension(facts, comics, "comic_id", bucket)
        .groupBy("letters_from", "views")
        .agg(F.sum("copies").alias("facts"))
    )
    medians_df = (
        with_ranks(histogram_df, ["letters_from"], "views", "facts")
        .groupBy(F.col("letters_from").alias("band"))
        .agg(median("views").alias("median_views"))
    )
    return totals_df.join(
        medians_df, F.col("letters_from").eqNullSafe(F.col("band"))
    ).select(
        "letters_from", "facts", "comics", "total_cost", "median_views", "avg_reviews"
    )


def compute_histograms(facts: DataFrame) -> DataFrame:
    """Return the count and share of facts per measure and bucket, with a separate null bucket."""
    buckets = [
        round_down(F.col(name), width).alias(name)
        for name, width in BUCKET_WIDTHS.items()
    ]
    return (
        facts.select(*buckets)
        .unpivot([], list(BUCKET_WIDTHS), "measure", "bucket_from")
        .groupBy("measure", "bucket_from")
        .agg(F.count("*").alias("facts"))
        .withColumn("share", F.col("facts") / facts.agg(F.count("*")).scalar())
    )


def compute_yearly_quantiles(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the median and upper quantiles of each measure by year.

    The measures have low cardinality, so counting each value is as cheap as a quantile sketch.
    Unlike Spark's sketches it is exact, and it can weight a fact by its number of matching
    dimension rows.
    """
    measure_structs = [
        build_struct(measure=F.lit(name), value=star.to_integer_units(name))
        for name in star.MEASURES
    ]
    group_cols = ["published_year", "measure"]
    value_counts_df = (
        star.join_weighted_dimension(facts, dates, "date_key", "published_year")
        .select("published_year", "copies", F.inline(F.array(*measure_structs)))
        .dropna(subset="value")
        .groupBy(*group_cols, "value")
        .agg(F.sum("copies").alias("weight"))
    )
    scale = F.when(F.col("measure") == "reviews", 10).otherwise(1)
    return (
        with_ranks(value_counts_df, group_cols, "value", "weight")
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("value_count"),
            *(
                (quantile("value", probability) / scale).alias(name)
                for name, probability in QUANTILES.items()
            ),
        )
    )
