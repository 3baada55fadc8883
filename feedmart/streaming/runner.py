"""Helpers for running streaming queries and replaying archived data through them."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmart.sources.landing import Landing

LOG = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 10


@dataclass(frozen=True)
class Runner:
    """The checkpoint location and trigger interval of a streaming query.

    With an interval such as ``"1 hour"``, the query keeps running. Without one, it processes all
    available data and stops. Restarting with the same checkpoint resumes where it left off.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from a writer whose sink is already configured."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        write: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write`` on each micro-batch at least once; a batch is replayed after a failure."""
        writer = stream_df.writeStream.outputMode(output_mode)
        return self.start(writer.foreachBatch(lambda batch_df, _: write(batch_df)))


def await_stream(query: StreamingQuery) -> int:
    """Wait for termination, warn about rows dropped by the watermark, and return their count."""
    total_dropped = 0
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            batch_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if batch_dropped and progress.batchId > last_batch_id:
                LOG.warning(
                    "batch %d dropped %d rows as too late",
                    progress.batchId,
                    batch_dropped,
                )
                total_dropped = total_dropped + batch_dropped
                last_batch_id = progress.batchId
    return total_dropped


def replay(
    archive_df: DataFrame,
    order_col: str,
    landing: Landing,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 2,
) -> None:
    """Replay an archive through a streaming query in ``deliveries`` batches of roughly equal size.

    Files are not sorted by arrival, so ordering by ``order_col`` is enforced between batches: each
    is landed and processed before the next. ``start_query`` receives the landing stream and must
    return a query that terminates on its own.
    """
    percentiles = [i / deliveries for i in range(1, deliveries)]
    # Cast boundaries to strings so that values of any type survive the round trip through Python.
    quantiles = F.percentile_approx(order_col, percentiles, 100).cast("array<string>")
    boundary_strings = (
        archive_df.agg(F.array_distinct(quantiles)).first()[0] if percentiles else None
    )
    boundaries = [
        F.lit(value).cast(archive_df.schema[order_col].dataType)
        for value in boundary_strings or []
    ]
    for lower, upper in pairwise([None, *boundaries, None]):
        batch_df = (
            archive_df if lower is None else archive_df.filter(F.col(order_col) > lower)
        )
        landing.append(
            batch_df if upper is None else batch_df.filter(F.col(order_col) <= upper)
        )
        await_stream(start_query(landing.stream()))
