"""Streaming hourly and daily counts that stay exact under late or duplicate delivery.

A watermark would drop late rows, and deduplicating without one would keep every sequence number
in executor state indefinitely. Instead, each batch appends its bitmaps (see ``operators.tallies``)
to a table, and the counts for the affected dates are recomputed. Both steps are safe to retry.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.functions.dates import date_from_parts, start_of_hour
from feedmart.operators.cleaning import first_failed_rule
from feedmart.operators.tallies import bitmap_cardinality, bitmap_agg, bitmap_word_index
from feedmart.plans.ingest import records
from feedmart.schemas import Schema, Table
from feedmart.sources.scratch import checkpoint_eagerly
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.runner import Runner


@dataclass(frozen=True)
class CounterTable:
    """A table of event counts grouped by ``groups``, whose first column is a date or timestamp.

    The ``sequence`` column identifies each event. ``counts`` lists boolean columns, each aggregated
    to the number of distinct events where it is true. ``minima`` columns keep their minimum value.
    """

    name: str
    sequence: str
    groups: Schema
    counts: Sequence[str]
    minima: Schema = field(default_factory=dict)

    @property
    def table(self) -> Table:
        """The table of aggregated counts."""
        count_schema = dict.fromkeys(self.counts, "bigint")
        return Table(self.name, {**self.groups, **count_schema, **self.minima})

    @property
    def marks_table(self) -> Table:
        """The table of bitmaps that the counts are derived from."""
        schema = {**self.table.schema, "word": "bigint", "month": "date"}
        return Table(f"{self.name}_marks", schema, partition_by="month")

    def follow(
        self, events: DataFrame, warehouse: Warehouse, runner: Runner
    ) -> StreamingQuery:
        """Start a streaming query that updates the counts with each micro-batch of events."""
        return runner.for_each_batch(
            events, lambda batch_df: self.update(batch_df, warehouse)
        )

    def update(self, events: DataFrame, warehouse: Warehouse) -> None:
        """Update the counts from a batch without double-counting previously seen events."""
        event_date = F.to_date(next(iter(self.groups)))
        min_aggs = [F.min(name).alias(name) for name in self.minima]
        bitmaps_df = checkpoint_eagerly(
            events.groupBy(
                *self.groups, bitmap_word_index(self.sequence).alias("word")
            ).agg(
                *(
                    bitmap_agg(self.sequence, F.col(name)).alias(name)
                    for name in self.counts
                ),
                *min_aggs,
            )
        )
        batch_dates = bitmaps_df.agg(F.collect_set(event_date)).first()[0]
        if not batch_dates:
            return
        warehouse.append(
            self.marks_table,
            bitmaps_df.withColumn("month", F.trunc(event_date, "month")),
        )

        is_affected = event_date.isin(batch_dates)
        months = {date.replace(day=1) for date in batch_dates}
        recomputed_df = (
            warehouse.read_partitions(self.marks_table, months)
            .filter(is_affected)
            .groupBy(*self.groups, "word")
            .agg(
                *(bitmap_cardinality(name).alias(name) for name in self.counts),
                *min_aggs,
            )
            .groupBy(*self.groups)
            .agg(*(F.sum(name).alias(name) for name in self.counts), *min_aggs)
        )
        unchanged_df = warehouse.read(self.table).filter(~is_affected)
        warehouse.replace(self.table, unchanged_df.unionByName(recomputed_df))

    def compact(self, warehouse: Warehouse) -> None:
        """Merge the bitmaps appended across batches into one row per group and bitmap word."""
        if warehouse.exists(self.marks_table):
            merged_df = (
                warehouse.read(self.marks_table)
                .groupBy("month", *self.groups, "word")
                .agg(
                    *(F.bit_or(name).alias(name) for name in self.counts),
                    *(F.min(name).alias(name) for name in self.minima),
                )
            )
            warehouse.replace(
                self.marks_table, merged_df.orderBy("month", *self.groups, "word")
            )


HOURLY_HEALTH = CounterTable(
    "fetch_health_hourly",
    "arrival_seq",
    {"hour": "timestamp_ntz"},
    ("responses", "failures"),
)
VERDICTS = CounterTable(
    "record_verdicts",
    "arrival_seq",
    {"fetch_date": "date", "verdict": "string"},
    ("records",),
)
SIGHTINGS = CounterTable(
    "comic_sightings",
    "poll_id",
    {"poll_date": "date"},
    ("polls", "hits"),
    {"first_hit": "struct<polled_at: timestamp_ntz, poll_id: bigint, run_id: bigint>"},
)
COUNTERS = (HOURLY_HEALTH, VERDICTS, SIGHTINGS)


def watch_health(
    responses: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Count responses and failures per hour; ``compute_health_windows`` reads the result."""
    events = records.with_outcome(responses).select(
        "arrival_seq",
        start_of_hour(F.col("fetched_at")).alias("hour"),
        F.lit(True).alias("responses"),
        (~F.col("succeeded")).alias("failures"),
    )
    return HOURLY_HEALTH.follow(events, warehouse, runner)


def compute_health_windows(warehouse: Warehouse, hours: int = 6) -> DataFrame:
    """Compute the failure rate over windows of length ``hours`` that slide by one hour."""
    return (
        warehouse.read(HOURLY_HEALTH.table)
        .groupBy(F.window("hour", f"{hours} hours", "1 hour"))
        .agg(F.sum("responses").alias("responses"), F.sum("failures").alias("failures"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "responses",
            "failures",
            (F.col("failures") / F.col("responses")).alias("failure_rate"),
        )
    )


def watch_quality(
    responses: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Count records per day by the first load rule or mart check that they would fail."""
    fetch_date = F.to_date("fetched_at")
    rules = {
        **records.rejection_rules(),
        "null_title": F.col("title").isNull(),
        "future_date": date_from_parts() > fetch_date,
        "ok": F.lit(True),
    }
    events = records.clean_records(
        records.parse_records(responses, records.VALIDATED_FIELDS)
    ).select(
        "arrival_seq",
        fetch_date.alias("fetch_date"),
        first_failed_rule(rules).alias("verdict"),
        F.lit(True).alias("records"),
    )
    return VERDICTS.follow(events, warehouse, runner)


def watch_polls(
    polls: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Record when each day's comic was first seen; ``get_first_sightings`` reads the result."""
    events = records.with_poll_hit(polls).select(
        "poll_id",
        F.to_date("polled_at").alias("poll_date"),
        F.lit(True).alias("polls"),
        F.col("hit").alias("hits"),
        F.when(F.col("hit"), F.struct("polled_at", "poll_id", "run_id")).alias(
            "first_hit"
        ),
    )
    return SIGHTINGS.follow(events, warehouse, runner)


def get_first_sightings(warehouse: Warehouse) -> DataFrame:
    """Return daily poll and hit counts, with the timestamp and run ID of the earliest hit."""
    first_hit_at = F.col("first_hit.polled_at").alias("first_hit_at")
    daily_df = warehouse.read(SIGHTINGS.table)
    return daily_df.select(
        "poll_date", "polls", "hits", first_hit_at, "first_hit.run_id"
    )
