"""Explicit schemas for the feed and the warehouse. The library never uses schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a mapping of column names to SQL types into a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered columns and an optional partition column."""

    name: str
    schema: Schema
    partition_by: str | None = None


# One feed response. Rows that share an arrival_seq are redeliveries of the same response.
RESPONSE_SCHEMA = {
    "arrival_seq": "bigint",
    "requested_num": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "payload": "string",
}

# One poll for the latest comic, made by a run waiting for that day's comic to be published.
POLL_SCHEMA = {
    "poll_id": "bigint",
    "run_id": "bigint",
    "polled_at": "timestamp_ntz",
    "http_status": "int",
    "payload": "string",
}

# An operator's request to backfill an inclusive id range; a null end means up to the latest comic.
BACKFILL_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "start_num": "bigint",
    "end_num": "bigint",
}

# The keys expected in a payload, with their types after cleaning.
COMIC_SCHEMA = {
    "num": "bigint",
    "title": "string",
    "safe_title": "string",
    "alt": "string",
    "img": "string",
    "transcript": "string",
    "link": "string",
    "news": "string",
    "year": "int",
    "month": "int",
    "day": "int",
}

RAW = Table(
    "raw_comics",
    {
        "num": "bigint",
        "title": "string",
        "safe_title": "string",
        "img_url": "string",
        "alt_text": "string",
        "transcript": "string",
        "year": "int",
        "month": "int",
        "day": "int",
        "inserted_at": "timestamp_ntz",
    },
)

RAW_TEXT_COLUMNS = tuple(
    name for name, sql_type in RAW.schema.items() if sql_type == "string"
)

QUARANTINE = Table(
    "quarantine",
    {"arrival_seq": "bigint", "num": "bigint", "reason": "string", "payload": "string"},
)

STAGING_VIEW = "staging"

DIM_COMICS = Table(
    "dim_comics",
    {
        "comic_id": "bigint",
        "title": "string",
        "safe_title": "string",
        "img_url": "string",
        "alt_text": "string",
        "transcript": "string",
        "published_date": "date",
        "title_letter_count": "int",
        "title_char_count": "int",
        "inserted_at": "timestamp_ntz",
    },
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "string",
        "published_date": "date",
        "published_year": "int",
        "published_month": "int",
        "published_day": "int",
        "day_of_week": "int",
        "quarter": "string",
        "day_name": "string",
        "day_of_year": "int",
        "is_weekend": "boolean",
    },
)

FACT = Table(
    "fact",
    {
        "fact_id": "string",
        "comic_id": "bigint",
        "date_key": "string",
        "cost_euros": "int",
        "views": "int",
        "reviews": "decimal(3,1)",
    },
)

MODEL_KEYS = {
    STAGING_VIEW: "comic_id",
    DIM_COMICS.name: "comic_id",
    DIM_DATE.name: "date_key",
    FACT.name: "fact_id",
}

QUALITY_REPORT = Table(
    "quality_report",
    {
        "model": "string",
        "check_name": "string",
        "column_name": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
)

RUN_LOG = Table(
    "run_log",
    {
        "run_no": "int",
        "as_of": "date",
        "gate_open": "boolean",
        "inserted": "bigint",
        "raw_rows": "bigint",
        "fact_rows": "bigint",
        "failed_checks": "int",
        "status": "string",
    },
)
