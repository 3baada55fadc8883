"""Parse landed responses into cleaned, validated records.

A response *succeeds* if its status is below 400 and its payload is a non-empty JSON object; it is
then a *record*. A record's *id* is its ``num``, if that is a positive 64-bit integer. Row-level
transformations in this module support both streaming and batch DataFrames.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import (
    date_from_parts,
    date_literal,
    date_parts,
    timestamp_literal,
)
from feedmart.functions.text import char_count
from feedmart.operators import cleaning
from feedmart.operators.decoding import with_json_object
from feedmart.operators.dedup import dedup_first
from feedmart.schemas import COMIC_SCHEMA

DATE_FIELDS = ("year", "month", "day")

# Fields needed for validation, and fields stored in the raw table.
VALIDATED_FIELDS = ("num", "title", "safe_title", *DATE_FIELDS)
STORED_FIELDS = (*VALIDATED_FIELDS, "alt", "img", "transcript")

# Text fields to trim. The image URL is kept as received.
TEXT_FIELDS = ("title", "safe_title", "alt", "transcript", "link", "news")

# Mapping of feed fields to raw table columns, and the raw table's title length limit.
RAW_COLUMN_NAMES = {"alt": "alt_text", "img": "img_url"}
MAX_TITLE_LENGTH = 255


def parse_feed(responses: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Add ``body``: the payload's ``fields``, or a map of all its keys; null on failure."""
    payload = F.when(F.col("http_status") < 400, F.col("payload"))
    return with_json_object(responses, "body", payload, fields)


def drop_failed(parsed: DataFrame) -> DataFrame:
    """Drop failed responses from the output of ``parse_feed``."""
    return parsed.filter(F.col("body").isNotNull())


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add a non-null ``succeeded`` flag."""
    parsed = parse_feed(responses, ["num"])
    return parsed.select(
        *responses.columns, F.col("body").isNotNull().alias("succeeded")
    )


def parse_records(
    responses: DataFrame, fields: Sequence[str] = tuple(COMIC_SCHEMA)
) -> DataFrame:
    """Return records with their payload ``fields``: ``num`` as bigint, the rest as strings."""
    parsed = drop_failed(parse_feed(responses, fields))
    return cleaning.cast_integers(
        parsed.select(*responses.columns, "body.*"), {"num": "bigint"}
    )


def has_valid_id() -> Column:
    """Check whether ``num`` is a valid id. The result is never null."""
    return F.col("num").isNotNull() & (F.col("num") > 0)


def parse_records_with_id(responses: DataFrame, *fields: str) -> DataFrame:
    """Return the records with a valid id, parsing only ``num`` and the given fields."""
    return parse_records(responses, ["num", *fields]).filter(has_valid_id())


def cast_date_parts(records: DataFrame) -> DataFrame:
    """Cast year, month and day to integers. Non-integer values become null."""
    return cleaning.cast_integers(records, dict.fromkeys(DATE_FIELDS, "int"))


def clean_records(records: DataFrame) -> DataFrame:
    """Add missing columns, trim text, convert blanks to null and cast the date parts."""
    return (
        records.transform(cleaning.add_missing_columns, COMIC_SCHEMA)
        .transform(cleaning.strip_text, TEXT_FIELDS)
        .transform(cleaning.blank_to_null, TEXT_FIELDS)
        .transform(cast_date_parts)
    )


def rejection_rules() -> dict[str, Column]:
    """Map rejection reasons to their conditions on a cleaned record, in order of precedence."""
    longest_title = F.greatest(
        char_count(F.col("title")), char_count(F.col("safe_title"))
    )
    return {
        "bad_key": ~has_valid_id(),
        "bad_date_part": F.isnull("year") | F.isnull("month") | F.isnull("day"),
        "impossible_date": date_from_parts().isNull(),
        "title_too_long": longest_title > MAX_TITLE_LENGTH,
    }


def validate_records(records: DataFrame) -> DataFrame:
    """Clean the records and add a rejection ``reason``, which is null for valid records.

    Invalid ids in ``num`` become null. To reduce the size of later shuffles, the payload is kept
    only for rejected records, which need it in quarantine.
    """
    validated = clean_records(records).withColumn(
        "reason", cleaning.first_failed_rule(rejection_rules())
    )
    return validated.withColumns(
        {
            "num": F.when(has_valid_id(), F.col("num")),
            "payload": F.when(F.col("reason").isNotNull(), F.col("payload")),
        }
    ).select("arrival_seq", *COMIC_SCHEMA, "reason", "payload")


def validate_first_records(records: DataFrame) -> DataFrame:
    """Validate a load batch, keeping the first record per id and all records without an id."""
    return _dedup_first_unless(validate_records(records), F.col("num").isNull())


def validate_with_fallback(records: DataFrame) -> DataFrame:
    """Validate a batch, keeping all rejected records and the first valid record per id."""
    return _dedup_first_unless(validate_records(records), F.col("reason").isNotNull())


def summarise_first_arrivals(responses: DataFrame) -> DataFrame:
    """Count ``copies`` per id, with the first record's ``arrival_seq`` and ``valid`` flag.

    No text columns are shuffled. Records without an id are grouped under a null ``num``.
    """
    return (
        validate_records(parse_records(responses, VALIDATED_FIELDS))
        .groupBy("num")
        .agg(
            F.count("*").alias("copies"),
            F.min("arrival_seq").alias("arrival_seq"),
            F.min_by(F.isnull("reason"), "arrival_seq").alias("valid"),
        )
    )


def rejected(batch: DataFrame) -> DataFrame:
    """Return the records in a validated batch that should be quarantined."""
    return batch.filter(F.col("reason").isNotNull())


def filter_valid(batch: DataFrame) -> DataFrame:
    """Return the records in a validated batch that can be loaded."""
    return batch.filter(F.col("reason").isNull())


def clean_batch(responses: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the earliest arrival, then clean and drop extra columns."""
    records = (
        parse_records(responses)
        .filter(has_valid_id())
        .select("arrival_seq", *COMIC_SCHEMA)
    )
    return cleaning.drop_extra_columns(
        clean_records(dedup_first(records, ["num"], "arrival_seq")), COMIC_SCHEMA
    )


def rename_to_raw(cleaned: DataFrame) -> DataFrame:
    """Rename cleaned fields to match the raw table's schema."""
    return cleaned.withColumnsRenamed(RAW_COLUMN_NAMES)


def with_load_time(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Set ``inserted_at`` to the same load timestamp on every row."""
    return df.withColumn("inserted_at", timestamp_literal(loaded_at))


def published_on(target_date: Column) -> Column:
    """Check whether the integer year, month and day columns match ``target_date``; never null."""
    year, month, day_of_month = date_parts(target_date)
    matches = (
        (F.col("year") == year)
        & (F.col("month") == month)
        & (F.col("day") == day_of_month)
    )
    return F.coalesce(matches, F.lit(False))


def latest_record_value(value: Column) -> Column:
    """Aggregate to ``value`` of the first record with the highest id; null if none has an id."""
    # Bitwise NOT reverses the arrival order and, unlike negation, cannot overflow.
    return F.max_by(
        value, F.when(has_valid_id(), F.struct("num", F.bitwise_not("arrival_seq")))
    )


def select_max_id_record(records: DataFrame) -> DataFrame:
    """Return the first record received with the highest id, or no rows if none has an id."""
    latest = records.agg(
        latest_record_value(F.struct(*records.columns)).alias("record")
    )
    return latest.filter(F.isnotnull("record")).select("record.*")


def latest_record(responses: DataFrame, today: date) -> DataFrame:
    """Return the feed's latest record, valid or not, and whether it was published ``today``."""
    records = parse_records_with_id(responses, "title", *DATE_FIELDS)
    latest = cast_date_parts(
        select_max_id_record(
            records.select("num", "arrival_seq", "title", *DATE_FIELDS)
        )
    )
    return latest.withColumn("published_today", published_on(date_literal(today)))


def with_poll_hit(polls: DataFrame) -> DataFrame:
    """Return each poll with a ``hit`` flag, true if its comic was published on the poll date."""
    parsed = parse_feed(polls, DATE_FIELDS).select(*polls.columns, "body.*")
    is_hit = published_on(F.to_date("polled_at"))
    return cast_date_parts(parsed).select(
        "poll_id", "run_id", "polled_at", is_hit.alias("hit")
    )


def _dedup_first_unless(validated: DataFrame, skip_dedup: Column) -> DataFrame:
    keyed = validated.withColumn("_alone", F.when(skip_dedup, F.col("arrival_seq")))
    return dedup_first(keyed, ["num", "_alone"], "arrival_seq").drop("_alone")
