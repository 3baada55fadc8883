"""JDBC sink with atomic writes.

Spark tasks cannot share a transaction, so they write to a staging table in parallel. A single
transaction then copies the staged rows into the target table.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.dedup import filter_new_rows
from feedmart.operators.spans import Span
from feedmart.schemas import Table, to_ddl

JDBC_CONF_PREFIX = "spark.feedmart.jdbc."

# Maps Spark types to their standard SQL names.
_SQL_TYPES = {"int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
_FULL_KEY_RANGE = (-(2**63), 2**63 - 1)


@dataclass(frozen=True)
class _Dialect:
    """SQL syntax for unbounded text, text up to ``{limit}`` code points, and the current time."""

    text: str = "CLOB"
    bounded_text: str = "VARCHAR({limit})"
    now: str = "CURRENT_TIMESTAMP"


_DIALECTS = {
    "postgresql": _Dialect(text="TEXT", now="(CURRENT_TIMESTAMP AT TIME ZONE 'UTC')"),
    # Derby measures length in UTF-16 code units, and a code point may take two.
    "derby": _Dialect(bounded_text="VARCHAR({twice})"),
}


@dataclass(frozen=True)
class KeyedTable:
    """A table definition with database-enforced constraints and defaults.

    ``key`` is the integer primary key, ``max_lengths`` limits text columns in code points, and
    ``stamps`` names a column that defaults to the database's current timestamp.
    """

    table: Table
    key: str
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    stamps: str | None = None


@dataclass(frozen=True)
class Database:
    """A database accessed by JDBC ``url``, with connection ``properties`` such as the user.

    Tasks open at most ``connections`` at once. The JDBC driver jar must be on Spark's classpath.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def logged_in(cls, spark: SparkSession, url: str) -> "Database":
        """Create an instance with ``spark.feedmart.jdbc.*`` properties, such as ``password``."""
        properties = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        return cls(spark, url, properties)

    def ensure_table(self, target: KeyedTable) -> None:
        """Create the table with its constraints and defaults if it does not exist."""
        columns = self._column_types(target.table)
        for name, limit in target.max_lengths.items():
            columns[name] = self._dialect.bounded_text.format(
                limit=limit, twice=2 * limit
            )
        if target.stamps:
            columns[target.stamps] += f" DEFAULT {self._dialect.now}"
        self._create_if_absent(
            target.table.name, columns, f"PRIMARY KEY ({_quote_identifier(target.key)})"
        )

    def greatest_key(self, target: KeyedTable) -> int:
        """Return the table's high-water mark (maximum key), or 0 if it is empty."""
        self.ensure_table(target)
        query = f"SELECT MAX({_quote_identifier(target.key)}) FROM {_quote_identifier(target.table.name)}"
        return self._select(query) or 0

    def unseen(
        self, target: KeyedTable, df: DataFrame, spans: Sequence[Span]
    ) -> DataFrame:
        """Return rows whose key is not in the table, reading only stored keys within ``spans``."""
        self.ensure_table(target)
        return filter_new_rows(
            df, self.read(target.table, target.key, spans), target.key
        )

    def insert_new(self, *insertions: tuple[KeyedTable, DataFrame]) -> list[int]:
        """Insert rows with new keys in one transaction and return the inserted count per table."""
        statements = []
        with ExitStack() as stack:
            for target, df in insertions:
                self.ensure_table(target)
                insert_sql = stack.enter_context(
                    self._staged(target.table, df, target.key)
                )
                key = _quote_identifier(target.key)
                exists_sql = f"SELECT 1 FROM {_quote_identifier(target.table.name)} t WHERE t.{key} = s.{key}"
                statements.append(f"{insert_sql} WHERE NOT EXISTS ({exists_sql})")
            return self._transact(*statements)

    def replace(self, replacements: Sequence[tuple[Table, DataFrame, str]]) -> None:
        """Overwrite tables in one transaction, given (table, DataFrame, unique key) tuples."""
        statements = []
        with ExitStack() as stack:
            for table, df, key in replacements:
                self._create_if_absent(table.name, self._column_types(table))
                insert_sql = stack.enter_context(self._staged(table, df, key))
                statements += [
                    f"DELETE FROM {_quote_identifier(table.name)}",
                    insert_sql,
                ]
            self._transact(*statements)

    def read(
        self,
        table: Table,
        key: str | None = None,
        spans: Sequence[Span] = (_FULL_KEY_RANGE,),
    ) -> DataFrame:
        """Read the whole table or, given a unique integer ``key``, its ``spans`` in parallel."""
        options = {
            **self.properties,
            "customSchema": to_ddl(table.schema),
            "fetchsize": "10000",
        }
        predicates = None if key is None else self._equal_shares(table, key, spans)
        name = _quote_identifier(table.name)
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=options
        )

    def _equal_shares(self, table: Table, key: str, spans: Sequence[Span]) -> list[str]:
        """Build partition predicates balanced by row count, so key gaps do not cause skew.

        Each partition boundary is found by scanning the key's index from the previous boundary.
        """
        name, key = _quote_identifier(table.name), _quote_identifier(key)
        span_clauses = [
            f"FROM {name} WHERE {key} BETWEEN {low} AND {high}" for low, high in spans
        ]
        counts = [self._select(f"SELECT COUNT(*) {clause}") for clause in span_clauses]
        partition_size = sum(counts) // self.connections + 1
        partitions = [[]]
        remaining_capacity = partition_size
        for (low, high), count in zip(spans, counts):
            while count > remaining_capacity:
                boundary = self._select(
                    f"SELECT {key} FROM {name} WHERE {key} >= {low} "
                    f"ORDER BY {key} OFFSET {remaining_capacity} ROWS FETCH FIRST 1 ROW ONLY"
                )
                partitions[-1].append(f"{key} >= {low} AND {key} < {boundary}")
                partitions.append([])
                low, count, remaining_capacity = (
                    boundary,
                    count - remaining_capacity,
                    partition_size,
                )
            partitions[-1].append(f"{key} BETWEEN {low} AND {high}")
            remaining_capacity -= count
        return [" OR ".join(ranges) or "1 = 0" for ranges in partitions]

    @contextmanager
    def _staged(self, table: Table, df: DataFrame, key: str) -> Iterator[str]:
        """Write ``df`` to a staging table and yield an INSERT that selects from it as ``s``.

        A retried task can stage its rows twice, so the INSERT deduplicates by key. Each row gets
        a UUID that, unlike Spark's own random values, differs between task attempts; a database
        sequence would cause lock contention between tasks. Columns missing from ``df`` get their
        default values.
        """
        name = f"{table.name}_{uuid4().hex[:12]}"
        input_columns = [column for column in table.schema if column in df.columns]
        staging_table = _quote_identifier(name)
        columns = ", ".join(map(_quote_identifier, input_columns))
        row_id = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")).alias("staged")
        # Some databases do not support GROUP BY on unbounded text.
        is_text = table.schema[key] == "string"
        group_key = (
            f"CAST({_quote_identifier(key)} AS VARCHAR(4000))"
            if is_text
            else _quote_identifier(key)
        )
        self._transact(
            _build_create_table_sql(
                name, self._column_types(table), "staged CHAR(36) PRIMARY KEY"
            )
        )
        try:
            writer = df.select(*input_columns, row_id).write
            writer.option("numPartitions", self.connections).jdbc(
                self.url, staging_table, "append", dict(self.properties)
            )
            yield (
                f"INSERT INTO {_quote_identifier(table.name)} ({columns}) SELECT {columns} "
                f"FROM (SELECT MIN(staged) AS staged FROM {staging_table} GROUP BY {group_key}) firsts "
                f"JOIN {staging_table} s ON s.staged = firsts.staged"
            )
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS.get(self.url.split(":")[1], _Dialect())

    def _column_types(self, table: Table) -> dict[str, str]:
        types = {**_SQL_TYPES, "string": self._dialect.text}
        return {name: types.get(dtype, dtype) for name, dtype in table.schema.items()}

    def _create_if_absent(
        self, name: str, columns: Mapping[str, str], *extra_ddl: str
    ) -> None:
        with self._connect() as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), None, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == name:
                    return
        self._transact(_build_create_table_sql(name, columns, *extra_ddl))

    def _select(self, query: str) -> int | None:
        """Run a query and return its scalar result."""
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getObject(1)

    def _transact(self, *statements: str) -> list[int]:
        """Run the statements in one transaction and return the affected row count for each."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = list(
                    map(connection.createStatement().executeLargeUpdate, statements)
                )
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
            return row_counts

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def _build_create_table_sql(
    name: str, columns: Mapping[str, str], *extra_ddl: str
) -> str:
    definitions = (
        f"{_quote_identifier(column)} {dtype}" for column, dtype in columns.items()
    )
    return f"CREATE TABLE {_quote_identifier(name)} ({', '.join([*definitions, *extra_ddl])})"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
