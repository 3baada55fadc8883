"""Snapshots of the feed and warehouse, exported to a folder as one ``<table>.parquet`` each."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.operators.decoding import rebalance_scan
from feedmart.sources.warehouse import Warehouse

SNAPSHOT_DATE_CONF_KEY = "spark.feedmart.snapshotDate"
DEFAULT_SNAPSHOT_DATE = "2025-01-01"


@dataclass(frozen=True)
class Snapshot:
    """Read-only input for the named queries. Jobs write to a temporary warehouse instead."""

    spark: SparkSession
    folder: str

    @property
    def today(self) -> date:
        """The snapshot date, configured by ``spark.feedmart.snapshotDate``."""
        return date.fromisoformat(
            self.spark.conf.get(SNAPSHOT_DATE_CONF_KEY, DEFAULT_SNAPSHOT_DATE)
        )

    @property
    def now(self) -> datetime:
        """The scheduled run time: midnight at the start of the snapshot date."""
        return datetime.combine(self.today, time.min)

    @property
    def responses(self) -> DataFrame:
        """All feed responses, as landed."""
        return rebalance_scan(self._read("feed_landing", schemas.RESPONSE_SCHEMA))

    @property
    def polls(self) -> DataFrame:
        """The hourly polls for the latest comic."""
        return rebalance_scan(self._read("head_polls", schemas.POLL_SCHEMA))

    @property
    def requests(self) -> DataFrame:
        """The id ranges that operators requested for backfill."""
        return self._read("backfill_requests", schemas.BACKFILL_REQUEST_SCHEMA)

    @property
    def raw(self) -> DataFrame:
        """The raw table."""
        return self._read("raw_comics", schemas.RAW.schema)

    @property
    def comics(self) -> DataFrame:
        """The published comic dimension."""
        return self._read("mart_comics", schemas.DIM_COMICS.schema)

    @property
    def dates(self) -> DataFrame:
        """The published date dimension."""
        return self._read("mart_dates", schemas.DIM_DATE.schema)

    @property
    def facts(self) -> DataFrame:
        """The published fact table."""
        return self._read("mart_facts", schemas.FACT.schema)

    def restored_warehouse(self) -> Warehouse:
        """Create a temporary warehouse seeded with a copy of the raw table, for load jobs."""
        warehouse = Warehouse.temporary(self.spark)
        warehouse.append(schemas.RAW, self.raw)
        return warehouse

    def linked_warehouse(self) -> Warehouse:
        """Create a temporary warehouse that reads the raw table in place, for modeling jobs."""
        warehouse = Warehouse.temporary(self.spark)
        warehouse.declare_source(schemas.RAW, self._path("raw_comics"))
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self._path(name))
