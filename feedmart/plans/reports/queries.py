"""Report queries that run against a snapshot's published marts."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans.reports import engagement, learning, rankings, spending
from feedmart.sources.snapshot import Snapshot


def cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return cost, views and review score by month, quarter and year, with subtotals."""
    snapshot = Snapshot(spark, folder)
    return spending.compute_cost_rollup(snapshot.facts, snapshot.dates)


def monthly_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly cost with its running total and year-over-year change."""
    snapshot = Snapshot(spark, folder)
    return spending.compute_monthly_trend(snapshot.facts, snapshot.dates)


def monthly_cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next twelve months of cost from the historical linear trend."""
    snapshot = Snapshot(spark, folder)
    return spending.forecast_monthly_cost(
        snapshot.facts, snapshot.dates, snapshot.today
    )


def weekday_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return cost, views and review score by day of the week."""
    snapshot = Snapshot(spark, folder)
    return engagement.aggregate_by_weekday(snapshot.facts, snapshot.dates)


def trailing_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing 28-day views and review scores for each publication date."""
    snapshot = Snapshot(spark, folder)
    return engagement.compute_trailing_metrics(snapshot.facts, snapshot.dates)


def title_length_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare views and review scores by title length, which determines cost."""
    snapshot = Snapshot(spark, folder)
    return engagement.aggregate_by_title_length(snapshot.facts, snapshot.comics)


def measure_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of cost, views and review scores."""
    return engagement.compute_histograms(Snapshot(spark, folder).facts)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median and upper quantiles of cost, views and review score by year."""
    snapshot = Snapshot(spark, folder)
    return engagement.compute_yearly_quantiles(snapshot.facts, snapshot.dates)


def top_viewed_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most viewed comics per year, with their titles."""
    snapshot = Snapshot(spark, folder)
    return rankings.get_top_viewed(snapshot.facts, snapshot.dates, snapshot.comics)


def costliest_per_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 comics with the highest cost per view."""
    snapshot = Snapshot(spark, folder)
    return rankings.get_top_cost_per_view(snapshot.facts, snapshot.comics)


def comic_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every comic by views and by review score."""
    return rankings.rank_comics(Snapshot(spark, folder).facts)


def views_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict views from a comic's cost, publication year and weekend flag."""
    snapshot = Snapshot(spark, folder)
    return learning.expected_views(snapshot.facts, snapshot.dates, snapshot.today)


def comic_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster comics into five segments by cost, views and review score."""
    return learning.cluster_comics(Snapshot(spark, folder).facts)
