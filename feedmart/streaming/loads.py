"""Streaming jobs that clean and load responses as they land.

Duplicate ids can arrive arbitrarily late, so no watermark could safely expire deduplication state.
These streams are stateless, and loads deduplicate against the raw table instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmart.plans.ingest import records
from feedmart.plans.ingest.batch import Batch
from feedmart.plans.ingest.loader import Loader
from feedmart.plans.marts import publishing
from feedmart.schemas import COMIC_SCHEMA
from feedmart.streaming.runner import Runner

CLEANED_SCHEMA = {"arrival_seq": "bigint", **COMIC_SCHEMA}


def clean_feed(responses: DataFrame, folder: str, runner: Runner) -> StreamingQuery:
    """Write every record, cleaned but not validated, to a Parquet folder exactly once."""
    cleaned_df = records.clean_records(records.parse_records(responses)).select(
        *CLEANED_SCHEMA
    )
    return runner.start(cleaned_df.writeStream.format("parquet").option("path", folder))


def append_new(responses: DataFrame, loader: Loader, runner: Runner) -> StreamingQuery:
    """Load the first valid record for each new id and quarantine invalid records."""
    return runner.for_each_batch(
        responses, lambda batch_df: loader.store(_build_batch(batch_df))
    )


def refresh_marts(
    responses: DataFrame, loader: Loader, runner: Runner
) -> StreamingQuery:
    """Load like ``append_new`` and incrementally update the marts with each batch's new rows.

    The marts are first synced with the raw table if they are stale because of pre-existing data,
    another job's writes, or an interruption between a load and its mart update.
    """

    def process_batch(batch_df: DataFrame) -> None:
        publishing.load_and_update_marts(
            loader.warehouse, lambda: loader.store(_build_batch(batch_df))
        )

    publishing.sync_marts(loader.warehouse)
    return runner.for_each_batch(responses, process_batch)


def _build_batch(batch_df: DataFrame) -> Batch:
    parsed_df = records.parse_records(batch_df, records.STORED_FIELDS)
    return Batch.of(records.validate_with_fallback(parsed_df))
