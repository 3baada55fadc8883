"""Fetch id ranges from the live feed or from an archive of its responses."""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_now
from feedmart.operators.cleaning import first_failed_rule
from feedmart.operators.dedup import dedup_first, filter_new_rows
from feedmart.operators.joins import is_broadcastable
from feedmart.operators.ordered import running_sum, with_running_aggregates
from feedmart.operators.ranges import to_disjoint_ranges, expand_ranges
from feedmart.plans.ingest import records
from feedmart.plans.ingest.planning import find_missing_ids, request_ranges
from feedmart.sources.http import Feed
from feedmart.sources.landing import Landing
from feedmart.sources.scratch import checkpoint_eagerly, create_scratch_folder

FETCHED_COLUMNS = {"num": "bigint", "payload": "string", "error": "string"}

# Download markers encode the first sequence number and start time. The file store's clock may lag.
_MARKER_TIME_FORMAT = "%Y%m%dT%H%M%S"
_MAX_CLOCK_SKEW = timedelta(hours=1)


class FeedUnavailableError(RuntimeError):
    """The feed did not return its latest comic, so the ids to fetch cannot be determined."""


def requested_ids(requests: DataFrame, latest_id: int | None) -> DataFrame:
    """Return the distinct requested ids as ``num``. Open-ended ranges stop at ``latest_id``."""
    return expand_ranges(to_disjoint_ranges(request_ranges(requests, latest_id)), "num")


def fetch_from_archive(
    requests: DataFrame, archive: DataFrame, folder: str
) -> DataFrame:
    """Look up the earliest archived response for each requested id.

    Results are written to ``folder``, which should be empty, and read back from there. Failed
    ids have an ``error`` instead of a ``payload``.
    """
    responses = archive.select(
        F.col("requested_num").alias("num"), "arrival_seq", "http_status", "payload"
    ).dropna(subset="num")
    ids = checkpoint_eagerly(
        requested_ids(requests, responses.agg(F.max("num")).first()[0])
    )
    if is_broadcastable(ids):
        responses = responses.join(F.broadcast(ids), "num", "left_semi")
    fetched = ids.join(dedup_first(responses, ["num"], "arrival_seq"), "num", "left")
    error = first_failed_rule(
        {
            "no_response": F.col("http_status").isNull(),
            "http_error": F.col("http_status") >= 400,
            "bad_body": ~F.col("succeeded"),
        }
    )
    landing = Landing(requests.sparkSession, folder, FETCHED_COLUMNS, "parquet")
    landing.append(
        records.with_outcome(fetched).withColumns(
            {"payload": F.when(F.col("succeeded"), F.col("payload")), "error": error}
        )
    )
    return landing.read()


def poll(feed: Feed, landing: Landing, run_id: int) -> bool:
    """Poll once for the latest comic, land the response, and return whether it is dated today."""
    response = feed.fetch_newest(landing.spark, landing.reserve(1))
    renamed = response.withColumnsRenamed(
        {"arrival_seq": "poll_id", "fetched_at": "polled_at"}
    )
    poll_df = renamed.withColumn("run_id", F.lit(run_id).cast("bigint"))
    landing.append(poll_df)
    return records.with_poll_hit(poll_df).first().hit


def download_requests(feed: Feed, requests: DataFrame, landing: Landing) -> int:
    """Download and land the latest comic and all requested ids. Return the response count."""
    return _download(
        feed, landing, lambda latest_id: requested_ids(requests, latest_id)
    )


def download_range(feed: Feed, first: int, last: int | None, landing: Landing) -> int:
    """Download and land the latest comic and ids ``first`` through ``last`` (latest if None)."""

    def get_ids(latest_id: int) -> DataFrame:
        return landing.spark.range(
            first, (latest_id if last is None else last) + 1
        ).toDF("num")

    return _download(feed, landing, get_ids)


def download_missing(
    feed: Feed, raw: DataFrame, landing: Landing, holes: bool = False
) -> int:
    """Download and land the latest comic and ids not in ``raw``. Return the response count."""
    return _download(
        feed, landing, lambda latest_id: find_missing_ids(raw, latest_id, holes)
    )


def _download(feed: Feed, landing: Landing, get_ids: Callable[[int], DataFrame]) -> int:
    """Download ids in batches, skipping those already landed by interrupted downloads."""
    first_seq = landing.reserve(1)
    response = feed.fetch_newest(landing.spark, first_seq)
    landing.append(response)
    latest = records.parse_records_with_id(response).first()
    if latest is None:
        raise FeedUnavailableError(
            f"no comic in the answer (status {response.first().http_status})"
        )

    ids = get_ids(latest.num)
    response_count = 1
    unfinished = landing.downloads.unfinished()
    if unfinished:
        ids = filter_new_rows(
            ids, _ids_requested_since(landing, sign=unfinished[0]), "num"
        )
    with landing.downloads.working_on(
        f"{first_seq:020}-{utc_now():{_MARKER_TIME_FORMAT}}"
    ):
        for batch_ids, count in _iter_id_batches(ids, feed.slice_ids):
            landing.append(feed.fetch_ids(batch_ids, landing.reserve(count)))
            response_count += count
    landing.downloads.settle(unfinished)
    return response_count


def _ids_requested_since(landing: Landing, sign: str) -> DataFrame:
    first_seq, started_at = sign.split("-")
    recent = landing.read(
        since=datetime.strptime(started_at, _MARKER_TIME_FORMAT) - _MAX_CLOCK_SKEW
    )
    after_marker = recent.filter(F.col("arrival_seq") > int(first_seq))
    return after_marker.select(F.col("requested_num").alias("num"))


def _iter_id_batches(
    ids: DataFrame, batch_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``(batch, count)`` in ascending id order, staging ids in Parquet for file skipping."""
    folder = f"{create_scratch_folder(ids.sparkSession)}/ids"
    numbered = with_running_aggregates(ids, ["num"], place=running_sum(F.lit(1)))
    numbered.write.parquet(folder)
    staged = ids.sparkSession.read.schema(numbered.schema).parquet(folder)
    total = staged.count()
    for offset in range(0, total, batch_size):
        count = min(batch_size, total - offset)
        yield staged.filter(F.col("place").between(offset, offset + count - 1)), count
