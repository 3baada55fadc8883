"""Reprocess quarantined ids and repair stored rows using landed duplicates that loads skip."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import date_from_parts
from feedmart.operators.dedup import dedup_first
from feedmart.operators.joins import lookup_join
from feedmart.operators.reshaping import any_of
from feedmart.operators.spans import in_spans
from feedmart.plans.ingest import records
from feedmart.plans.ingest.batch import Batch
from feedmart.plans.ingest.loader import Loader
from feedmart.plans.quality.audits import PLACEHOLDERS
from feedmart.schemas import QUARANTINE, RAW
from feedmart.sources.scratch import checkpoint_eagerly
from feedmart.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)

# Columns in which a legacy loader stored placeholders for missing text.
PLACEHOLDER_COLUMNS = ("title", "safe_title", "alt_text", "transcript")


def reprocess_quarantine(loader: Loader, responses: DataFrame) -> DataFrame:
    """Load the first valid record of each quarantined id not yet stored, and return the new rows.

    Each row includes the ``rejected_seq`` and ``reason`` of the id's first rejected record, and
    the ``released_seq`` of the loaded record. Quarantined records are retained for auditing.
    """
    warehouse = loader.warehouse
    rejects = warehouse.read(QUARANTINE).filter(records.has_valid_id()).drop("payload")
    pending = checkpoint_eagerly(
        warehouse.unseen(RAW, dedup_first(rejects, ["num"], "arrival_seq"), "num")
    )
    batch = Batch.of(_first_valid_copies(responses, pending))
    LOG.info("%d ids released from the quarantine", loader.store(batch).inserted)

    stored = warehouse.read(RAW).filter(in_spans("num", batch.id_spans()))
    rejected = pending.select(
        "num", F.col("arrival_seq").alias("rejected_seq"), "reason"
    )
    released = batch.rows.select("num", F.col("arrival_seq").alias("released_seq"))
    return lookup_join(
        stored, checkpoint_eagerly(rejected.join(released, "num")), "num"
    )


def repair_stored(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Repair placeholder text and invalid dates using each affected comic's first valid record.

    Return the ``num`` of every changed row, with ``text_repaired`` and ``date_repaired`` flags.
    The raw table is replaced only once the repaired version is complete, and is not written if
    nothing changes. Marts reflect the repairs after their next rebuild.
    """
    raw = warehouse.read(RAW)
    has_invalid_date = date_from_parts().isNull()
    needs_repair = {
        name: F.col(name).isin(*PLACEHOLDERS) for name in PLACEHOLDER_COLUMNS
    }
    candidates = checkpoint_eagerly(
        raw.filter(any_of([*needs_repair.values(), has_invalid_date]))
    )
    needs_repair |= dict.fromkeys(records.DATE_FIELDS, has_invalid_date)

    sources = records.rename_to_raw(_first_valid_copies(responses, candidates))
    repaired_values = {
        name: F.when(condition, F.col("source")[name]).otherwise(F.col(name))
        for name, condition in needs_repair.items()
    }

    def any_changed(columns: tuple[str, ...]) -> Column:
        return any_of(
            ~F.col(name).eqNullSafe(repaired_values[name]) for name in columns
        )

    flags = {
        "text_repaired": any_changed(PLACEHOLDER_COLUMNS),
        "date_repaired": any_changed(records.DATE_FIELDS),
    }
    repaired = checkpoint_eagerly(
        candidates.join(
            sources.select("num", F.struct(*needs_repair).alias("source")), "num"
        )
        .withColumns(flags)
        .filter(any_of(map(F.col, flags)))
        .withColumns(repaired_values)
        .drop("source")
    )
    if repaired_count := repaired.count():
        unchanged = lookup_join(raw, repaired.select("num"), "num", "left_anti")
        warehouse.replace(RAW, unchanged.unionByName(repaired.drop(*flags)))
    LOG.info("%d stored comics repaired", repaired_count)
    return repaired.select("num", *flags)


def _first_valid_copies(responses: DataFrame, ids: DataFrame) -> DataFrame:
    parsed = records.parse_records(responses, records.STORED_FIELDS)
    validated = records.validate_records(
        lookup_join(parsed, ids.select("num"), "num", "left_semi")
    )
    return dedup_first(records.filter_valid(validated), ["num"], "arrival_seq")
