"""Monitor feed requests: failures, outages, retries and polling runs.

Responses are projected to a few small columns before deduplication, so payloads are never
shuffled.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import seconds_between
from feedmart.operators.dedup import filter_new_rows
from feedmart.operators.joins import find_hot_keys, lookup_join
from feedmart.operators.ordered import running_max, running_sum, with_running_aggregates
from feedmart.operators.ranges import expand_ranges
from feedmart.plans.ingest import records
from feedmart.sources.scratch import checkpoint_eagerly

# Timeout for a run polling for the day's comic.
MAX_WAIT = timedelta(hours=24)


def compute_daily_health(responses: DataFrame) -> DataFrame:
    """Count successful responses and each type of failure per day."""
    status = F.col("http_status")
    succeeded = F.col("succeeded")
    outcomes = {
        "timeouts": status.isNull(),
        "not_found": status == 404,
        "http_errors": (status >= 400) & (status != 404),
        "bad_bodies": (status < 400) & ~succeeded,
        "successes": succeeded,
    }
    return (
        _get_distinct_outcomes(responses, "http_status")
        .groupBy(F.to_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("responses"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ),
            F.count_distinct("requested_num").alias("requested_ids"),
            (F.count_if(~succeeded) / F.count("*")).alias("failure_rate"),
        )
    )


def find_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed responses, by fetch time.

    The failures in a streak and the success that ends it have the same number of preceding
    successes, so that count serves as the grouping key (gaps and islands).
    """
    order_by = ["fetched_at", "arrival_seq"]
    succeeded = F.col("succeeded")
    with_streak_id = with_running_aggregates(
        _get_distinct_outcomes(responses),
        order_by,
        stretch=running_sum(succeeded.cast("int")),
        previous=running_max(F.struct(*order_by, succeeded)),
    )
    first_failure = F.min(F.struct(*order_by))
    return (
        with_streak_id.filter(~succeeded | ~F.col("previous.succeeded"))
        .groupBy("stretch")
        .agg(
            first_failure["arrival_seq"].alias("first_seq"),
            first_failure["fetched_at"].alias("started_at"),
            F.max(F.when(~succeeded, F.col("fetched_at"))).alias("ended_at"),
            F.max(F.when(succeeded, F.col("fetched_at"))).alias("recovered_at"),
            F.count_if(~succeeded).alias("failures"),
            F.count_distinct(F.when(~succeeded, F.col("requested_num"))).alias(
                "ids_affected"
            ),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("stretch")
    )


def summarize_refetch_attempts(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the ids missing from ``raw`` that were attempted, recovered or abandoned per round.

    No iteration is needed: an id's final attempt is its first success, or its last response if
    none succeeded, so counting responses up to that point gives its final round.
    """
    key = "requested_num"
    attempt_order = F.struct("fetched_at", "arrival_seq")
    attempts = checkpoint_eagerly(_get_distinct_outcomes(responses.dropna(subset=key)))
    success_order = F.when(F.col("succeeded"), attempt_order)
    first_success = attempts.groupBy(key).agg(F.min(success_order).alias("success"))
    pending = checkpoint_eagerly(
        filter_new_rows(first_success, raw.withColumnRenamed("num", key), key)
    )
    final_round_counts = (
        lookup_join(attempts, pending, key)
        .filter(F.col("success").isNull() | (attempt_order <= F.col("success")))
        .groupBy(key)
        .agg(F.count("*").alias("high"), F.bool_or("succeeded").alias("succeeded"))
        .groupBy("high")
        .agg(F.count("*").alias("leaving"), F.count_if("succeeded").alias("recovered"))
    )
    # This window stays small: n responses yield fewer than sqrt(2n) distinct attempt counts.
    round_window = Window.orderBy("high")
    round_ranges = final_round_counts.withColumns(
        {
            "low": F.lag("high", default=0).over(round_window) + 1,
            "attempted": F.sum("leaving").over(Window.orderBy(F.desc("high"))),
            "last_round": F.col("high"),
        }
    )
    is_last_round = F.col("round_no") == F.col("last_round")
    finished = F.when(is_last_round, F.col("leaving")).otherwise(0)
    recovered = F.when(is_last_round, F.col("recovered")).otherwise(0)
    return expand_ranges(round_ranges, "round_no").select(
        F.col("round_no").cast("int"),
        "attempted",
        recovered.alias("recovered"),
        (finished - recovered).alias("given_up"),
        (F.col("attempted") - finished).alias("still_pending"),
    )


def summarize_polling_runs(
    polls: DataFrame, timeout: timedelta = MAX_WAIT
) -> DataFrame:
    """Report each run's poll count and whether it detected the day's comic within ``timeout``."""
    poll_results = checkpoint_eagerly(records.with_poll_hit(polls).distinct())
    started_at = F.col("started_at")
    detected_at = F.col("detected_at")
    first_hit = F.min(F.when(F.col("hit"), F.col("polled_at")))
    runs = poll_results.groupBy("run_id").agg(
        F.min("polled_at").alias("started_at"),
        F.when(first_hit <= F.min("polled_at") + F.lit(timeout), first_hit).alias(
            "detected_at"
        ),
    )
    return (
        lookup_join(poll_results, checkpoint_eagerly(runs), "run_id")
        .filter(
            F.col("polled_at") <= F.coalesce(detected_at, started_at + F.lit(timeout))
        )
        .groupBy("run_id", started_at, detected_at)
        .agg(F.count("*").alias("polls"))
        .select(
            "run_id",
            started_at,
            detected_at.isNotNull().alias("available"),
            detected_at,
            "polls",
            seconds_between(started_at, detected_at).alias("wait_seconds"),
        )
    )


def find_misrouted_requests(responses: DataFrame) -> DataFrame:
    """Find requested ids that returned the wrong comic, and flag if the correct one ever arrived.

    These responses count as successes everywhere else, which hides that the id is still missing.
    """
    is_mismatch = F.col("num") != F.col("requested_num")
    parsed = records.parse_records_with_id(responses.dropna(subset="requested_num"))
    return (
        parsed.groupBy("requested_num", "num")
        .agg(F.min("arrival_seq").alias("arrival_seq"))
        .groupBy("requested_num")
        .agg(
            F.count_if(is_mismatch).alias("other_ids"),
            F.min_by("num", F.when(is_mismatch, F.col("arrival_seq"))).alias(
                "first_other_num"
            ),
            F.bool_or(~is_mismatch).alias("delivered"),
        )
        .filter(F.col("other_ids") > 0)
    )


def find_hot_request_ids(responses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find ids that account for at least ``min_share`` of all requests, e.g. from a stuck client.

    A frequent-items sketch yields at most ``2 / min_share`` candidates and a second scan counts
    them, giving exact counts without shuffling all ids.
    """
    key = "requested_num"
    requests = responses.select(key).dropna()
    candidate = F.when(
        F.col(key).isin(find_hot_keys(requests, key, min_share / 2)), F.col(key)
    )
    return (
        requests.groupBy(candidate.alias(key))
        .agg(F.count("*").alias("requests"))
        .withColumn("total_requests", F.sum("requests").over(Window.partitionBy()))
        .filter(
            F.col(key).isNotNull()
            & (F.col("requests") / F.col("total_requests") >= min_share)
        )
    )


def estimate_distinct_ids(responses: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the daily and cumulative number of distinct comics fetched.

    Each day is aggregated into a HyperLogLog sketch of ``2 ** precision`` registers (about 0.8%
    relative error by default). The cumulative estimate comes from the union of those sketches.
    """
    daily_sketches = (
        records.parse_records_with_id(responses)
        .groupBy(F.to_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("num", precision).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("fetch_date"))
    return daily_sketches.select(
        "fetch_date",
        "records",
        F.hll_sketch_estimate("sketch").alias("ids_on_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("ids_to_date"),
    )


def _get_distinct_outcomes(responses: DataFrame, *extra_cols: str) -> DataFrame:
    columns = ["arrival_seq", "requested_num", "fetched_at", "succeeded", *extra_cols]
    return records.with_outcome(responses).select(*columns).distinct()
