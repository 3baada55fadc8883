"""HTTP source for the remote feed. Executors send the requests and return one row per response."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import Thread

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.ordered import running_sum, with_running_aggregates
from feedmart.schemas import RESPONSE_SCHEMA, to_ddl
from feedmart.sources.scratch import checkpoint_eagerly

# Takes a URL and a timeout in seconds; returns (status, body), or (None, None) without a response.
Transport = Callable[[str, float], tuple[int | None, str | None]]

_MAX_BODIES_IN_MEMORY = 256


def http_transport() -> Transport:
    """Return a GET function whose timeout covers the whole response; partial bodies are discarded.

    A socket timeout resets on every byte received, so the request runs in a thread and the caller
    waits only until the deadline. A closure is used so executors don't need this library installed.
    """

    def download(url: str, timeout: float) -> tuple[int, str]:
        deadline = time.monotonic() + timeout
        body = bytearray()
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            while chunk := response.read1(1 << 16):
                body += chunk
                if time.monotonic() > deadline:
                    raise TimeoutError(url)
            if getattr(response, "length", None):
                raise http.client.IncompleteRead(bytes(body))
            return response.status or 200, body.decode("utf-8", "replace")

    def get(url: str, timeout: float) -> tuple[int | None, str | None]:
        future = Future()

        def run_download() -> None:
            try:
                future.set_result(download(url, timeout))
            except Exception as exc:
                future.set_exception(exc)

        Thread(target=run_download, daemon=True).start()
        try:
            return future.result(timeout)
        except (OSError, http.client.HTTPException):
            return None, None

    return get


@dataclass(frozen=True)
class Feed:
    """Fetches comics from ``newest_url`` and ``comic_url``, a template with ``{num}`` for the id.

    At most ``parallelism`` requests run concurrently. Failed requests are recorded as rows and
    are not retried. Responses are checkpointed, so downstream actions never resend a request.
    Downloads land responses every ``slice_ids`` ids, so a failure loses at most one slice.
    """

    newest_url: str
    comic_url: str
    parallelism: int = 10
    slice_ids: int = 20_000
    newest_timeout: float = 30
    comic_timeout: float = 10
    transport: Transport = field(default_factory=http_transport)

    def fetch_newest(self, spark: SparkSession, arrival_seq: int = 1) -> DataFrame:
        """Fetch the latest comic and return the response as a single-row DataFrame."""
        request_df = spark.range(arrival_seq, arrival_seq + 1, numPartitions=1).select(
            F.col("id").alias("arrival_seq"), F.lit(None).cast("bigint").alias("num")
        )
        return self._send(request_df, self.newest_url, self.newest_timeout)

    def fetch_ids(self, ids_df: DataFrame, first_seq: int = 1) -> DataFrame:
        """Fetch one response per distinct ``num``, numbered in id order from ``first_seq``."""
        numbered_df = with_running_aggregates(
            ids_df.select("num"), ["num"], earlier=running_sum(F.lit(1))
        )
        requests_df = numbered_df.select(
            (F.col("earlier") + first_seq).alias("arrival_seq"), "num"
        )
        partitioned_df = requests_df.repartition(
            self.parallelism, "num"
        ).sortWithinPartitions("num")
        return self._send(partitioned_df, self.comic_url, self.comic_timeout)

    def _send(self, requests_df: DataFrame, url: str, timeout: float) -> DataFrame:
        transport = self.transport

        def fetch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            timestamps, statuses, bodies = [], [], []
            for num in batch["num"].to_pylist():
                timestamps.append(datetime.now(UTC).replace(tzinfo=None))
                status, body = transport(url.replace("{num}", str(num)), timeout)
                statuses.append(status)
                bodies.append(body)
            return pa.record_batch(
                {
                    "arrival_seq": batch["arrival_seq"],
                    "requested_num": batch["num"],
                    "fetched_at": pa.array(timestamps, pa.timestamp("us")),
                    "http_status": pa.array(statuses, pa.int32()),
                    "payload": pa.array(bodies, pa.string()),
                }
            )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BODIES_IN_MEMORY):
                    yield fetch_batch(batch.slice(start, _MAX_BODIES_IN_MEMORY))

        return checkpoint_eagerly(
            requests_df.mapInArrow(fetch_partition, to_ddl(RESPONSE_SCHEMA))
        )
