"""Compare publication and load dates with the Monday, Wednesday and Friday schedule.

The unpartitioned windows here run over one row per date or year, so their size is bounded by the
date range regardless of the number of comics.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import date_from_parts, date_literal, seconds_between
from feedmart.functions.schedule import is_run_day, next_run_after, run_days_between
from feedmart.operators.joins import lookup_join
from feedmart.operators.ordered import running_max, with_running_aggregates
from feedmart.operators.quantiles import median, quantile, with_ranks
from feedmart.plans.ingest import records
from feedmart.sources.scratch import checkpoint_eagerly


def compute_schedule_adherence(raw: DataFrame, today: date) -> DataFrame:
    """Count missed scheduled days and off-schedule comics per year."""
    date_col = F.col("published_date")
    comic_count = F.col("comics")
    year = F.col("published_year")
    yearly_stats = (
        _aggregate_by_publication_date(raw, today)
        .groupBy(F.year(date_col).alias("active_year"))
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            F.struct(
                F.count_if(is_run_day(date_col)).cast("int").alias("kept_days"),
                F.count_if(~is_run_day(date_col)).cast("int").alias("extra_days"),
                F.sum(comic_count).alias("comics"),
                F.sum(F.when(~is_run_day(date_col), comic_count)).alias(
                    "off_schedule_comics"
                ),
            ).alias("counts"),
        )
    )
    # Fill gaps: each year with comics also generates rows for the empty years that follow it.
    gap_end_year = F.lead("active_year").over(Window.orderBy("active_year")) - 1
    all_years = yearly_stats.withColumns(
        {
            "until": F.coalesce(gap_end_year, "active_year"),
            "first_day": F.min("first_day").over(Window.partitionBy()),
            "last_day": F.max("last_day").over(Window.partitionBy()),
        }
    ).withColumn("published_year", F.explode(F.sequence("active_year", "until")))

    counts = F.when(year == F.col("active_year"), F.col("counts"))
    scheduled_days = run_days_between(
        F.greatest("first_day", F.make_date(year, F.lit(1), F.lit(1))),
        F.least("last_day", F.make_date(year, F.lit(12), F.lit(31))),
    )
    metric_names = ("extra_days", "comics", "off_schedule_comics")
    return all_years.select(
        year,
        scheduled_days.alias("scheduled_days"),
        (scheduled_days - F.zeroifnull(counts["kept_days"])).alias("missed_days"),
        *(F.zeroifnull(counts[name]).alias(name) for name in metric_names),
    )


def find_publication_gaps(raw: DataFrame, today: date) -> DataFrame:
    """Find gaps between publication dates in which a scheduled run had nothing to load."""
    date_window = Window.orderBy("published_date")
    last_date = F.col("published_date")
    next_date = F.lead("published_date").over(date_window)
    missed_runs = run_days_between(F.date_add(last_date, 1), F.date_sub(next_date, 1))
    gaps = _aggregate_by_publication_date(raw, today).select(
        last_date.alias("last_date"),
        next_date.alias("next_date"),
        F.datediff(next_date, last_date).alias("days_apart"),
        missed_runs.alias("missed_runs"),
        "last_num",
        F.lead("first_num").over(date_window).alias("next_num"),
    )
    return gaps.filter(F.col("missed_runs") > 0)


def simulate_catch_up_loads(responses: DataFrame) -> DataFrame:
    """Count the due ids each scheduled run loads or skips based on the high-water mark.

    An id is due at the first run after it was first fetched. The high-water mark before a run is
    the maximum id due earlier, so the runs do not need to be replayed sequentially.
    """
    first_fetched = F.min(F.to_date("fetched_at"))
    due_ids = checkpoint_eagerly(
        records.parse_records_with_id(responses)
        .groupBy("num")
        .agg(next_run_after(first_fetched).alias("due"))
    )
    date_window = Window.orderBy("due")
    high_water_marks = (
        due_ids.groupBy("due")
        .agg(F.max("num").alias("newest"))
        .select("due", F.max("newest").over(date_window).alias("mark_after"))
        .withColumns(
            {
                "mark_before": F.lag("mark_after", default=0).over(date_window),
                "idle_until": F.coalesce(
                    F.date_sub(F.lead("due").over(date_window), 1), "due"
                ),
            }
        )
    )
    is_loaded = F.col("num") > F.col("mark_before")
    is_due = F.col("run_date") == F.col("due")
    return (
        lookup_join(due_ids, checkpoint_eagerly(high_water_marks), "due")
        .groupBy(*high_water_marks.columns)
        .agg(
            F.count_if(is_loaded).alias("loaded"),
            F.count_if(~is_loaded).alias("skipped"),
        )
        .withColumn("run_date", F.explode(F.sequence("due", "idle_until")))
        .filter(is_run_day(F.col("run_date")))
        .select(
            "run_date",
            F.when(is_due, F.col("mark_before"))
            .otherwise(F.col("mark_after"))
            .alias("mark_before"),
            "mark_after",
            F.when(is_due, F.col("loaded")).otherwise(0).alias("loaded_ids"),
            F.when(is_due, F.col("skipped")).otherwise(0).alias("skipped_ids"),
        )
    )


def reconstruct_load_history(raw: DataFrame) -> DataFrame:
    """Reconstruct past loads from their insert timestamps.

    Reports each load's row count, id range, prior high-water mark and rows backfilled below it.
    """
    inserts = raw.select("inserted_at", "num").dropna()
    loads = with_running_aggregates(
        inserts.groupBy("inserted_at").agg(F.max("num").alias("last_num")),
        ["inserted_at"],
        mark=running_max(F.col("last_num")),
        previous=running_max(F.col("inserted_at")),
    )
    high_water_mark = F.zeroifnull("mark")
    seconds_since_previous = seconds_between(F.max("previous"), F.col("inserted_at"))
    return (
        lookup_join(inserts, checkpoint_eagerly(loads), "inserted_at")
        .groupBy("inserted_at")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.min("num").alias("first_num"),
            F.max("num").alias("last_num"),
            F.max(high_water_mark).alias("mark_before"),
            F.count_if(F.col("num") < high_water_mark).alias("repaired_rows"),
            seconds_since_previous.alias("seconds_since_previous"),
        )
    )


def compute_load_delays(raw: DataFrame) -> DataFrame:
    """Compute publication-to-load delays in days and the number of late comics per load month.

    A comic is on time if it is loaded by the first scheduled run after its publication date.
    """
    published_date = date_from_parts()
    load_date = F.to_date("inserted_at")
    delays = (
        raw.select(
            F.trunc(load_date, "month").alias("load_month"),
            F.datediff(load_date, published_date).alias("days"),
            (load_date > next_run_after(published_date)).alias("late"),
        )
        .groupBy("load_month", "days")
        .agg(F.count("*").alias("comics"), F.count_if("late").alias("late"))
        .dropna()
    )
    return (
        with_ranks(delays, ["load_month"], "days", "comics")
        .groupBy("load_month")
        .agg(
            F.sum("comics").alias("comics"),
            F.sum("late").alias("late_comics"),
            median("days").alias("median_days"),
            quantile("days", 0.9).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def _aggregate_by_publication_date(raw: DataFrame, today: date) -> DataFrame:
    return (
        raw.groupBy(date_from_parts().alias("published_date"))
        .agg(
            F.count("*").alias("comics"),
            F.min("num").alias("first_num"),
            F.max("num").alias("last_num"),
        )
        .filter(F.col("published_date") <= date_literal(today))
    )
