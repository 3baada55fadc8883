"""Builders for small test corpora. All texts, labels and conversations are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "content",
    "range",
    "run",
    "kept",
    "keep_id",
    "group_size",
    "score",
    "label",
    "toxic",
    "length",
    "salt",
    "number",
    "offset",
    "rate",
    "copy",
    "copies",
    "identity",
    "leader",
    "root",
    "licenses",
    "identifiers",
    "segment",
    "header",
    "start",
    "shard",
    "vector",
    "n_shingles",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_words(
    count: int, seed: int, letters: str = "abcdefghkmnoprstu"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def prose(count: int, seed: int, letters: str = "abcdefghkmnoprstu") -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    words = random_words(count, seed, letters)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def read_table_rows(folder: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def query_table(folder: Path | str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(sql).fetchall()


def max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())
