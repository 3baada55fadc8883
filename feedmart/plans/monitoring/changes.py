"""Detect schema and record changes in the feed that an insert-only load misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.text import sha256_digest
from feedmart.operators.dedup import dedup_last, filter_new_rows
from feedmart.operators.joins import lookup_join
from feedmart.operators.ordered import running_max, running_sum, with_running_aggregates
from feedmart.operators.reshaping import diff_columns, literal_rows, union_by_name
from feedmart.plans.ingest import records
from feedmart.schemas import COMIC_SCHEMA, RAW
from feedmart.sources.scratch import checkpoint_eagerly

# A change in any of these fields counts as a new version of a comic.
CONTENT_FIELDS = ("title", "safe_title", "alt", "transcript", "img")


def schema_drift(responses: DataFrame) -> DataFrame:
    """Report present, null and absent counts and first and last seen times per payload key.

    Covers both expected and observed keys. Records are pre-aggregated by key set; there are few
    distinct sets, so exploding them is cheap.
    """
    parsed = records.drop_failed(records.parse_feed(responses))
    entries = F.map_entries("body")
    # If a JSON object has duplicate keys, use the last entry.
    null_entries = F.filter(
        entries,
        lambda entry, index: entry["value"].isNull()
        & ~F.array_contains(
            F.slice(F.map_keys("body"), index + 2, F.size("body")), entry["key"]
        ),
    )
    key_sets = checkpoint_eagerly(
        parsed.select(
            "arrival_seq",
            "fetched_at",
            F.sort_array(F.map_keys("body")).alias("keys"),
            F.sort_array(null_entries["key"]).alias("null_keys"),
        )
        .distinct()
        .groupBy("keys", "null_keys")
        .agg(
            F.count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    observed = key_sets.withColumn("key_name", F.explode(F.array_distinct("keys")))
    expected = literal_rows(responses.sparkSession, ["key_name"], zip(COMIC_SCHEMA))
    key, count = F.col("key_name"), F.col("records")
    key_stats = (
        union_by_name([observed, expected])
        .groupBy(key)
        .agg(
            F.zeroifnull(F.sum(count)).alias("present"),
            F.zeroifnull(
                F.sum(F.when(F.array_contains("null_keys", key), count))
            ).alias("null_values"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    total_records = key_sets.agg(F.zeroifnull(F.sum(count))).scalar()
    return key_stats.select(
        key,
        key.isin(*COMIC_SCHEMA).alias("is_expected"),
        "present",
        "null_values",
        (total_records - F.col("present")).alias("absent"),
        "first_seen",
        "last_seen",
    )


def record_versions(responses: DataFrame) -> DataFrame:
    """Return the version history of each comic whose content changed, numbered by arrival order.

    Content is compared by hash, and only ids with more than one distinct hash are sorted.
    """
    content_hash = sha256_digest(F.to_json(F.struct(*CONTENT_FIELDS))).alias("content")
    cleaned = records.clean_records(
        records.parse_records_with_id(responses, *CONTENT_FIELDS)
    )
    hashed = checkpoint_eagerly(
        cleaned.select("num", "arrival_seq", "title", content_hash)
    )
    has_changes = (F.min("content") != F.max("content")).alias("varies")
    changed_ids = checkpoint_eagerly(
        hashed.groupBy("num").agg(has_changes).filter("varies").select("num")
    )

    order_by, partition_by = ["arrival_seq"], ["num"]
    with_previous = with_running_aggregates(
        lookup_join(hashed, changed_ids, "num", "left_semi").distinct(),
        order_by,
        partition_by,
        previous=running_max(F.struct("arrival_seq", "content")),
    )
    is_new_version = (
        (~F.col("content").eqNullSafe(F.col("previous.content")))
        .cast("int")
        .alias("opens")
    )
    versioned = with_running_aggregates(
        with_previous.select("num", "arrival_seq", "title", is_new_version),
        order_by,
        partition_by,
        earlier=running_sum(F.col("opens")),
    )
    version = (F.col("earlier") + F.col("opens")).cast("int").alias("version_no")
    return versioned.groupBy("num", version).agg(
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
        F.count("*").alias("copies"),
        F.min("title").alias("title"),
    )


def ignored_changes(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each stored value that differs from the feed's latest record for that comic."""
    compare_cols = [name for name in RAW.schema if name not in ("num", "inserted_at")]
    fields = [*CONTENT_FIELDS, *records.DATE_FIELDS]
    parsed = records.parse_records_with_id(responses, *fields).select(
        "num", "arrival_seq", *fields
    )
    latest = records.rename_to_raw(
        records.clean_records(dedup_last(parsed, ["num"], "arrival_seq"))
    )
    joined = raw.join(
        latest.select("num", F.struct(*compare_cols).alias("feed")), "num"
    )
    feed_values = {name: F.col("feed")[name] for name in compare_cols}
    return diff_columns(joined, F.col("num"), feed_values, "feed_value")


def recoverable_rejects(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Find missing ids whose first record was rejected, with their first valid record, if any.

    A batch load only considers the first record per id, so these ids need manual recovery.
    """
    validated = records.validate_records(
        records.parse_records(responses, records.VALIDATED_FIELDS)
    )
    per_id = (
        validated.filter(records.has_valid_id())
        .groupBy("num")
        .agg(
            F.min_by("reason", "arrival_seq").alias("reason"),
            F.min("arrival_seq").alias("rejected_seq"),
            F.min(F.when(F.isnull("reason"), F.col("arrival_seq"))).alias("valid_seq"),
        )
    )
    rejected = filter_new_rows(per_id.filter(F.isnotnull("reason")), raw, "num")
    return rejected.withColumn("recoverable", F.isnotnull("valid_seq"))
