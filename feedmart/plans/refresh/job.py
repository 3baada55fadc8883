"""Orchestration of a single scheduled refresh run."""

import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_now
from feedmart.operators.joins import lookup_join
from feedmart.operators.reshaping import union_by_name
from feedmart.plans.ingest.batch import Tail
from feedmart.plans.ingest.loader import Loader, LoadResult
from feedmart.plans.marts import publishing
from feedmart.plans.quality.suite import check_warehouse
from feedmart.schemas import DIM_COMICS, DIM_DATE, FACT, RAW, RUN_LOG
from feedmart.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh; ``failed_checks`` is None if the checks were skipped."""

    as_of: date
    gate_open: bool
    inserted: int
    failed_checks: int | None = None

    @property
    def status(self) -> str:
        """The run status: ``gate_closed``, ``checks_failed`` or ``success``."""
        if not self.gate_open:
            return "gate_closed"
        return "checks_failed" if self.failed_checks else "success"


def refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
    incremental: bool = False,
) -> RefreshResult:
    """Bootstrap if empty, check source freshness, load, then rebuild and validate the marts.

    The freshness gate is open only if the feed's latest comic is dated today; otherwise the run
    ends after the bootstrap. Quality checks run after publishing and do not trigger a rollback.
    Every step is idempotent, so an interrupted run can be retried. Completed runs are appended
    to the run log.

    With ``incremental``, only missing rows are added to the marts instead of a full rebuild.
    """
    now = now or utc_now()
    today = now.date()
    loader = Loader(warehouse, now, strict)

    # Scan the feed once and reuse the result for the bootstrap, the freshness gate and the load.
    pending_batch = loader.pending(responses)
    gate_open = pending_batch.newest_date == today
    inserted, failed_checks = 0, None
    if gate_open:
        inserted = _load_and_publish(loader, pending_batch, incremental).inserted
        failed_checks = check_warehouse(warehouse, today)
    elif loader.needs_backfill():
        inserted = loader.store_tail(pending_batch).inserted

    result = RefreshResult(today, gate_open, inserted, failed_checks)
    _log_run(warehouse, result)
    LOG.info("refresh as of %s: %s, %d inserted", today, result.status, inserted)
    return result


def read_published_facts(warehouse: Warehouse) -> DataFrame:
    """Return the published facts joined to their comic's title, load time and date attributes."""
    comics = warehouse.read(DIM_COMICS).select("comic_id", "title", "inserted_at")
    dates = warehouse.read(DIM_DATE).select("date_key", "published_date", "day_name")
    joined_df = lookup_join(warehouse.read(FACT), dates, "date_key").join(
        comics, "comic_id"
    )
    return joined_df.select(
        *FACT.schema, "title", "inserted_at", "published_date", "day_name"
    )


def _load_and_publish(
    loader: Loader, pending_batch: Tail, incremental: bool
) -> LoadResult:
    if incremental:
        publishing.publish_staging(loader.warehouse)
        return publishing.load_and_update_marts(
            loader.warehouse, lambda: loader.store_tail(pending_batch)
        )
    result = loader.store_tail(pending_batch)
    publishing.rebuild_all_marts(loader.warehouse)
    return result


def _log_run(warehouse: Warehouse, result: RefreshResult) -> None:
    result_cols = {name: F.lit(value) for name, value in asdict(result).items()}
    source_dfs = [
        warehouse.read(RUN_LOG).select("run_no"),
        warehouse.read(RAW).select(F.lit(1).alias("raw")),
        warehouse.read(FACT).select(F.lit(1).alias("fact")),
    ]
    entry_df = union_by_name(source_dfs).agg(
        (F.zeroifnull(F.max("run_no")) + 1).alias("run_no"),
        F.count("raw").alias("raw_rows"),
        F.count("fact").alias("fact_rows"),
    )
    warehouse.append(
        RUN_LOG, entry_df.withColumns({**result_cols, "status": F.lit(result.status)})
    )
