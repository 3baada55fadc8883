"""Ingest jobs that run on a snapshot folder. Load jobs return the resulting raw table."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators.joins import lookup_join
from feedmart.plans.ingest import fetching, mending, planning, records
from feedmart.schemas import COMIC_SCHEMA, QUARANTINE, RAW
from feedmart.sources.landing import Landing
from feedmart.sources.scratch import create_scratch_folder
from feedmart.sources.snapshot import Snapshot
from feedmart.sources.warehouse import Warehouse


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the responses as JSON files and read their records back without cleaning."""
    landing = Landing(spark, create_scratch_folder(spark))
    landing.append(Snapshot(spark, folder).responses)
    return records.parse_records(landing.read()).select("arrival_seq", *COMIC_SCHEMA)


def clean_feed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per comic, deduplicated by earliest arrival."""
    return records.clean_batch(Snapshot(spark, folder).responses)


def latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's latest comic and whether it was published today."""
    snapshot = Snapshot(spark, folder)
    return records.latest_record(snapshot.responses, snapshot.today)


def fetch_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch each requested id once from the archived responses, keeping failures as error rows."""
    snapshot = Snapshot(spark, folder)
    return fetching.fetch_from_archive(
        snapshot.requests, snapshot.responses, create_scratch_folder(spark)
    )


def load_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the next load from the high-water mark and the feed's latest id."""
    snapshot = Snapshot(spark, folder)
    return planning.build_load_plan(snapshot.responses, snapshot.raw)


def missing_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the stored ids and count the landed ids available to backfill each."""
    snapshot = Snapshot(spark, folder)
    return planning.find_missing_id_ranges(snapshot.responses, snapshot.raw)


def backfill_request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored, landed and unavailable ids in each requested range."""
    snapshot = Snapshot(spark, folder)
    return planning.request_coverage(
        snapshot.requests, snapshot.responses, snapshot.raw
    )


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count responses by outcome: failed, missing id, duplicate, invalid, already stored or new."""
    snapshot = Snapshot(spark, folder)
    return planning.batch_audit(snapshot.responses, snapshot.raw)


def repair_stored_comics(spark: SparkSession, folder: str) -> DataFrame:
    """Repair placeholder text and invalid dates from the feed, and flag the changed rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.restored_warehouse()
    repairs = mending.repair_stored(warehouse, snapshot.responses)
    return lookup_join(warehouse.read(RAW), repairs, "num", "left").fillna(False)
