"""Cost rollups, trends and forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import date_literal
from feedmart.plans.reports.star import average, aggregate_by_date, total


def compute_cost_rollup(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Roll up the measures by month, quarter and year, with a grand total.

    The ``level`` column distinguishes subtotals from groups with null keys.
    """
    period_cols = ("published_year", "quarter", "published_month")
    rollup_level = sum(F.grouping(name) for name in period_cols)
    agg_exprs = {
        "facts": F.sum("facts"),
        "total_cost": total("cost_euros"),
        "total_views": total("views"),
        "avg_reviews": average("reviews"),
    }
    return (
        aggregate_by_date(facts, dates, *period_cols)
        .rollup(*period_cols)
        .agg(
            F.get(F.lit(["month", "quarter", "year", "total"]), rollup_level).alias(
                "level"
            ),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select("level", *period_cols, *agg_exprs)
    )


def compute_monthly_trend(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return monthly cost with its running total and year-over-year change."""
    # With one row per month, these unpartitioned windows stay small regardless of fact table size.
    month_window = Window.orderBy(_month_index())
    prior_year_cost = F.sum("cost").over(month_window.rangeBetween(-12, -12))
    return _aggregate_monthly_cost(facts, dates).withColumns(
        {
            "running_cost": F.sum("cost").over(month_window),
            "prior_year_cost": prior_year_cost,
            "year_change": F.try_divide(
                F.col("cost") - prior_year_cost, prior_year_cost
            ),
        }
    )


def forecast_monthly_cost(
    facts: DataFrame, dates: DataFrame, today: date, horizon: int = 12
) -> DataFrame:
    """Forecast ``horizon`` months from a least-squares linear fit of monthly cost before ``today``.

    The fit is computed in closed form from sums. Months without comics have zero cost and do not
    change those sums, so they are accounted for without gap filling. Returns no rows if the
    history spans fewer than two months.
    """
    past_dates = dates.filter(F.col("published_date") < date_literal(today))
    month_index = _month_index()
    cost = F.col("cost").cast("decimal(25,0)")
    min_index = F.min(month_index)
    max_index = F.max(month_index)
    num_months = max_index - min_index + 1
    ss_xy = (
        2 * F.sum(month_index * cost) - (min_index + max_index) * F.sum(cost)
    ).cast("double") / 2
    ss_xx = (F.pow(num_months, 3) - num_months) / 12
    trend_df = _aggregate_monthly_cost(facts, past_dates).agg(
        num_months.alias("history_months"),
        F.max("month_start").alias("last_month"),
        (F.sum("cost") / num_months).alias("mean"),
        F.try_divide(ss_xy, ss_xx).alias("slope"),
    )
    midpoint_offset = (F.col("history_months") - 1) / 2 + F.col("months_ahead")
    return (
        trend_df.filter(F.col("history_months") >= 2)
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "months_ahead",
            F.add_months("last_month", "months_ahead").alias("month_start"),
            (F.col("mean") + F.col("slope") * midpoint_offset).alias("forecast_cost"),
            "history_months",
        )
    )


def _aggregate_monthly_cost(facts: DataFrame, dates: DataFrame) -> DataFrame:
    month_start = F.trunc("published_date", "month").alias("month_start")
    return (
        aggregate_by_date(facts, dates.dropna(subset="published_date"), month_start)
        .groupBy("month_start")
        .agg(
            F.sum("facts").alias("facts"),
            F.zeroifnull(total("cost_euros")).alias("cost"),
        )
    )


def _month_index() -> Column:
    return F.year("month_start") * 12 + F.month("month_start")
