"""Load planning: high-water marks, gap detection and response outcome counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.ordered import running_max, with_running_aggregates
from feedmart.operators.ranges import count_in_ranges, expand_ranges
from feedmart.operators.reshaping import union_by_name
from feedmart.plans.ingest import records
from feedmart.sources.scratch import checkpoint_eagerly


def high_water_mark(df: DataFrame, key: str = "num") -> int:
    """Return the maximum key, or 0 if there is none."""
    return df.agg(F.max(key)).first()[0] or 0


def request_ranges(requests: DataFrame, default_end: int | None) -> DataFrame:
    """Convert requests to ``low``/``high`` ranges, using ``default_end`` for open-ended ones."""
    return requests.select(
        "request_id",
        "requested_at",
        F.col("start_num").alias("low"),
        F.coalesce("end_num", F.lit(default_end)).alias("high"),
    )


def build_load_plan(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row with the high-water mark, the feed's latest id and the gap between them."""
    stored = raw.agg(
        F.count("*").alias("stored_rows"), F.max("num").alias("high_water_mark")
    )
    landed = records.parse_records_with_id(responses).agg(
        F.max("num").alias("feed_head")
    )
    stats = union_by_name([stored, landed])
    max_stored_id = F.col("high_water_mark")
    latest_id = F.col("feed_head")
    has_gap = latest_id - 1 > max_stored_id
    return stats.agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in stats.columns)
    ).withColumns(
        {
            "needs_backfill": F.col("stored_rows") == 0,
            "gap_start": F.when(has_gap, max_stored_id + 1),
            "gap_end": F.when(has_gap, latest_id - 1),
            "gap_size": F.when(has_gap, latest_id - 1 - max_stored_id).otherwise(0),
        }
    )


def find_missing_id_ranges(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Find gaps in the stored ids below the feed's latest id, and count the landed ids in each.

    Known ids are grouped by the preceding stored id, so a gap takes one row regardless of size.
    """
    ids = _known_ids(responses, raw.filter(F.col("num") > 0))
    num = F.col("num")
    is_stored = F.col("stored")
    latest_id = F.lit(high_water_mark(ids.filter("landed")))
    labelled = with_running_aggregates(
        ids, ["num"], previous=running_max(F.when(is_stored, num))
    ).withColumn("gap_start", F.zeroifnull("previous") + 1)
    next_stored = F.min(F.when(is_stored, num))
    gaps = (
        labelled.filter(
            (F.col("gap_start") < latest_id)
            & ~(is_stored & (num == F.col("gap_start")))
        )
        .groupBy("gap_start")
        .agg(
            (F.least(next_stored, latest_id) - 1).alias("gap_end"),
            F.count_if(~is_stored & (num < latest_id)).alias("landed_ids"),
            next_stored.isNull().alias("is_tail"),
        )
    )
    missing_count = (F.col("gap_end") - F.col("gap_start") + 1).alias("missing_ids")
    return gaps.select("gap_start", "gap_end", missing_count, "landed_ids", "is_tail")


def find_missing_ids(raw: DataFrame, latest_id: int, holes: bool = False) -> DataFrame:
    """Return the ids to fetch, as ``num``, before ``latest_id`` is loaded.

    These are the ids above the high-water mark and, if ``holes`` is set, those missing below it.
    """
    if not holes:
        first_id = min(max(high_water_mark(raw), 0) + 1, latest_id)
        return raw.sparkSession.range(first_id, latest_id).toDF("num")
    sentinel = raw.sparkSession.range(1).select(
        F.lit(latest_id).cast("bigint").alias("num")
    )
    ids = (
        raw.select("num").filter(F.col("num").between(1, latest_id - 1)).union(sentinel)
    )
    gaps = with_running_aggregates(
        ids, ["num"], previous=running_max(F.col("num"))
    ).select(
        (F.zeroifnull("previous") + 1).alias("low"), (F.col("num") - 1).alias("high")
    )
    return expand_ranges(gaps, "num")


def request_coverage(
    requests: DataFrame, responses: DataFrame, raw: DataFrame
) -> DataFrame:
    """Count the ids in each requested range that are stored, only landed, or unavailable."""
    ids = _known_ids(responses, raw)
    counts = count_in_ranges(
        ids,
        "num",
        request_ranges(requests, high_water_mark(ids.filter("landed"))),
        "request_id",
        stored_ids=F.col("stored"),
        landed_ids=~F.col("stored"),
    )
    low, high = F.col("low"), F.col("high")
    requested_count = F.when(low <= high, high - low + 1).otherwise(0)
    return counts.select(
        "request_id",
        requested_count.alias("requested_ids"),
        "stored_ids",
        "landed_ids",
        (requested_count - F.col("stored_ids") - F.col("landed_ids")).alias(
            "unavailable_ids"
        ),
    )


def batch_audit(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row counting each response as new or by the first reason it would be skipped."""
    stored = raw.select("num", F.lit(True).alias("stored"))
    per_id = records.summarise_first_arrivals(responses).join(stored, "num", "left")
    has_id = F.col("num").isNotNull()
    is_valid = F.col("valid")
    record_count = F.col("copies")
    outcomes = {
        "without_id": F.zeroifnull(F.sum(F.when(~has_id, record_count))),
        "duplicates": F.zeroifnull(F.sum(F.when(has_id, record_count - 1))),
        "rejected": F.count_if(has_id & ~is_valid),
        "already_stored": F.count_if(is_valid & F.col("stored")),
        "new_rows": F.count_if(is_valid & F.col("stored").isNull()),
    }
    counts = per_id.agg(*(count.alias(name) for name, count in outcomes.items()))
    counts = counts.withColumn("received", responses.agg(F.count("*")).scalar())
    failed_count = F.col("received") - sum(F.col(name) for name in outcomes)
    return counts.select("received", failed_count.alias("failed"), *outcomes)


def _known_ids(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Return all ids with ``stored`` and ``landed`` flags, checkpointed to parse the feed once."""
    stored = raw.select("num", F.lit(True).alias("stored"))
    landed = records.parse_records_with_id(responses).select(
        "num", F.lit(False).alias("stored")
    )
    flags = F.bool_or("stored").alias("stored"), F.bool_or(~F.col("stored")).alias(
        "landed"
    )
    return checkpoint_eagerly(
        union_by_name([stored, landed]).groupBy("num").agg(*flags)
    )
