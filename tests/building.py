"""Builders for small test inputs. All comics, URLs and malformed payloads are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedmart.schemas import RAW, RESPONSE_SCHEMA, Schema, to_ddl

NOW = datetime(2025, 1, 1)
EARLIER = datetime(2024, 6, 3)
MAX_BIGINT = 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,1)": pa.decimal128(3, 1),
}


def make_arrow_table(schema: Schema, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or from dicts; missing columns are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows
    ]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def comic(num, **changes) -> str:
    """Build the JSON payload of a valid comic dated 2024-06-03, with optional field overrides."""
    fields = {
        "num": num,
        "title": f"Comic {num}",
        "safe_title": f"Comic {num}",
        "alt": "Hover text",
        "img": f"https://img.example/{num}.png",
        "transcript": "",
        "link": "",
        "news": "",
        "year": "2024",
        "month": "6",
        "day": "3",
    }
    return json.dumps(fields | changes)


def make_todays_comic(num, **changes) -> str:
    return comic(num, year="2025", month="1", day="1", **changes)


def responses(
    spark: SparkSession, *payloads: str | None, first_seq: int = 1
) -> DataFrame:
    """Build HTTP 200 responses that arrive in the given order, one minute apart."""
    rows = [
        (seq, None, EARLIER + timedelta(minutes=seq), 200, payload)
        for seq, payload in enumerate(payloads, first_seq)
    ]
    return make_df(spark, RESPONSE_SCHEMA, rows)


def make_raw_df(spark: SparkSession, nums: Iterable[int]) -> DataFrame:
    """Build raw table rows that represent an earlier load, all titled ``Stored``."""
    defaults = {
        "title": "Stored",
        "year": 2024,
        "month": 1,
        "day": 1,
        "inserted_at": EARLIER,
    }
    return make_df(spark, RAW.schema, [{"num": num, **defaults} for num in nums])
