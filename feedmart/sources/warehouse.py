"""A warehouse of Parquet tables under one folder, registered as a single catalog database."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmart.descriptions import DESCRIPTIONS
from feedmart.operators.dedup import filter_new_rows
from feedmart.operators.joins import is_broadcastable
from feedmart.operators.spans import Span, in_spans
from feedmart.schemas import Table, to_ddl
from feedmart.sources.folders import Folder, NewFolder, create_append_writer
from feedmart.sources.journal import Journal
from feedmart.sources.scratch import create_scratch_folder

_VERSION_DIGITS = 9
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_COMPLETE_MARKER = "_COMPLETE"


class Warehouse:
    """Creates, reads and writes declared tables; they can also be queried as ``database.table``.

    Data is stored in ``<location>/<table>/v<number>`` and read from the latest complete version.
    Tables are registered in the session catalog on first use, so no metastore is needed.
    Assumes a single writer per table at a time.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = Folder(spark, location).uri
        self.database = (
            database or f"feedmart_{sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self._registered_at: dict[str, str] = {}
        self._sources: set[str] = set()
        self._own_versions: dict[str, list[NewFolder]] = defaultdict(list)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"LOCATION {_quote_literal(self.location)}"
        )
        catalog_location = unquote(spark.catalog.getDatabase(self.database).locationUri)
        if Folder(spark, catalog_location).uri != self.location:
            raise ValueError(
                f"the database {self.database} already lives at {catalog_location}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse whose files are deleted on application exit."""
        return cls(spark, create_scratch_folder(spark))

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or declared as a source."""
        return table.name in self._registered_at or self._versions(table).exists()

    def appends(self, table: Table) -> Journal:
        """Return the table's append journal. An unfinished append may be partially written."""
        return Journal(self.spark, f"{self.location}/_appends/{table.name}")

    def was_interrupted(self, table: Table) -> bool:
        """Return whether the table has an interrupted append that is still unresolved."""
        return bool(self.appends(table).unfinished())

    def record_agreement(self, tables: Sequence[Table]) -> None:
        """Mark the tables as in sync in their current state."""
        self._agreement(tables).create()

    def still_agree(self, tables: Sequence[Table]) -> bool:
        """Return whether the tables are unchanged since they were marked as in sync."""
        return self._agreement(tables).exists()

    def files_of(self, table: Table) -> str:
        """Return the folder containing the table's current data files."""
        if table.name in self._sources:
            return self._registered_at[table.name]
        marker = self._versions(table).last_match(f"{_VERSION_GLOB}/{_COMPLETE_MARKER}")
        return (
            marker.removesuffix(f"/{_COMPLETE_MARKER}")
            if marker
            else self._version(table, 0)
        )

    def ensure_table(self, table: Table) -> None:
        """Create the table with its declared schema if it does not exist."""
        folder = self.files_of(table)
        if self._registered_at.get(table.name) != folder:
            Folder(self.spark, folder).create()
            self._register(table, folder)

    def declare_source(self, table: Table, location: str) -> None:
        """Register externally managed Parquet files as a read-only table."""
        self._register(table, Folder(self.spark, location).uri)
        self._sources.add(table.name)

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes; empty if it does not exist."""
        if not self.exists(table):
            nulls = (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in table.schema.items()
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
        self.ensure_table(table)
        return self.spark.read.schema(to_ddl(table.schema)).parquet(
            self._registered_at[table.name]
        )

    def read_partitions(self, table: Table, values: Iterable) -> DataFrame:
        """Read the given partitions, which must all exist, without listing the others."""
        folder = self.files_of(table)
        reader = self.spark.read.schema(to_ddl(table.schema)).option("basePath", folder)
        return reader.parquet(
            *(f"{folder}/{table.partition_by}={value}" for value in values)
        )

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        self._require_own(table)
        self.ensure_table(table)
        with self.appends(table).working_on(uuid4().hex):
            row_count, partitions = _write(table, df, self._registered_at[table.name])
        name = self.full_name(table.name)
        if partitions:
            column = _quote_identifier(table.partition_by)
            partition_specs = " ".join(
                f"PARTITION ({column} = {_quote_literal(value)})"
                for value in partitions
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        self.spark.catalog.refreshTable(name)
        return row_count

    def unseen(
        self, table: Table, df: DataFrame, key: str, spans: Sequence[Span] = ()
    ) -> DataFrame:
        """Return rows whose key is not currently in the table. ``df`` must be unique on ``key``.

        If ``spans`` covering the input keys are given, files outside them are skipped using Parquet
        statistics. If few existing keys remain, they are broadcast to avoid shuffling ``df``.
        """
        if not self.exists(table):
            return df
        keys_df = self.read(table).select(key)
        if spans:
            keys_df = keys_df.filter(in_spans(key, spans))
        return filter_new_rows(
            df, F.broadcast(keys_df) if is_broadcastable(keys_df) else keys_df, key
        )

    def append_new(
        self, table: Table, df: DataFrame, key: str, spans: Sequence[Span] = ()
    ) -> int:
        """Append rows with new keys. Idempotent: a rerun or retry adds only the missing rows."""
        return self.append(table, self.unseen(table, df, key, spans))

    def replace(self, table: Table, df: DataFrame) -> int:
        """Write ``df`` as a new version, switch to it once complete, and return the row count.

        The switch is atomic for readers, and ``df`` may be derived from the previous version. Of
        the versions written by this instance, only the last two are retained. Cleanup of versions
        from earlier runs is left to the owner of the folder.
        """
        self._require_own(table)
        latest_path = self._versions(table).last_match(_VERSION_GLOB)
        version_number = int(latest_path[-_VERSION_DIGITS:]) + 1 if latest_path else 1
        version_folder = NewFolder(self.spark, self._version(table, version_number))
        row_count, _ = _write(table, df, version_folder.uri)
        version_folder.touch(_COMPLETE_MARKER)
        self.ensure_table(table)

        retained_versions = self._own_versions[table.name]
        retained_versions.append(version_folder)
        if len(retained_versions) > 2:
            retained_versions.pop(0).remove()
        return row_count

    def compact(self, table: Table, key: str) -> None:
        """Rewrite the table sorted by ``key`` to merge small files and improve data skipping."""
        if self.exists(table):
            self.replace(table, self.read(table).orderBy(key))

    def publish_view(self, name: str, columns: Sequence[str], source: Table) -> None:
        """Define a view that selects the SQL expressions ``columns`` from ``source``."""
        self.ensure_table(source)
        self.spark.catalog.refreshTable(self.full_name(source.name))
        column_comments = DESCRIPTIONS[name].columns if name in DESCRIPTIONS else ()
        column_ddl = ", ".join(
            f"{_quote_identifier(column)} {_build_comment_clause(name, column)}"
            for column in column_comments
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(name)} {f'({column_ddl})' if column_ddl else ''} "
            f"{_build_comment_clause(name)} AS SELECT {', '.join(columns)} FROM {self.full_name(source.name)}"
        )

    def read_view(self, name: str) -> DataFrame:
        """Read a published view."""
        return self.spark.table(self.full_name(name))

    def _versions(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self.location}/{table.name}")

    def _version(self, table: Table, version_number: int) -> str:
        return f"{self.location}/{table.name}/v{version_number:0{_VERSION_DIGITS}}"

    def _agreement(self, tables: Sequence[Table]) -> Folder:
        """Return the sync marker. Version folders are append-only, so their size tracks changes."""
        state = [
            (path, Folder(self.spark, path).size())
            for path in map(self.files_of, tables)
        ]
        fingerprint = sha256(repr(state).encode()).hexdigest()
        return Folder(self.spark, f"{self.location}/_agreements/{fingerprint}")

    def _require_own(self, table: Table) -> None:
        if table.name in self._sources:
            raise PermissionError(
                f"{table.name} is a declared source and cannot be written"
            )

    def _register(self, table: Table, folder: str) -> None:
        name = self.full_name(table.name)
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(table.partition_by)})"
            if table.partition_by
            else ""
        )
        if table.partition_by:
            # Drop to clear stale partition locations. The table is external, so no data is deleted.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        column_ddl = ", ".join(
            f"{_quote_identifier(column)} {dtype} {_build_comment_clause(table.name, column)}"
            for column, dtype in table.schema.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({column_ddl}) "
            f"USING parquet {partition_clause} LOCATION {_quote_literal(folder)} {_build_comment_clause(table.name)}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(folder)}")
        self._registered_at[table.name] = folder
        if table.partition_by:
            self.spark.catalog.recoverPartitions(name)


def _write(table: Table, df: DataFrame, folder: str) -> tuple[int, list[str]]:
    """Append ``df`` to the folder and return the row count and the partition values written."""
    columns = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in table.schema.items()
    )
    metric_exprs = [F.count("*").alias("rows")]
    observation = Observation()
    if table.partition_by:
        metric_exprs.append(
            F.collect_set(F.col(table.partition_by).cast("string")).alias("partitions")
        )
    output_df = df.selectExpr(*columns).observe(observation, *metric_exprs)
    create_append_writer(output_df).parquet(folder, partitionBy=table.partition_by)
    metrics = observation.get
    return metrics["rows"], metrics.get("partitions", [])


def _build_comment_clause(model: str, column: str | None = None) -> str:
    if model not in DESCRIPTIONS:
        return ""
    summary, columns = DESCRIPTIONS[model]
    return f"COMMENT {_quote_literal(columns[column] if column else summary)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
