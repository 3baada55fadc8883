"""Publish the models to a warehouse, as a full rebuild or incrementally."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.dedup import filter_new_rows
from feedmart.operators.reshaping import union_by_name
from feedmart.operators.spans import in_spans, compute_key_spans
from feedmart.plans.ingest.loader import LoadResult
from feedmart.plans.marts import models
from feedmart.schemas import DIM_COMICS, DIM_DATE, FACT, MODEL_KEYS, RAW, STAGING_VIEW
from feedmart.sources.jdbc import Database
from feedmart.sources.scratch import checkpoint_eagerly
from feedmart.sources.warehouse import Warehouse

MARTS = (DIM_COMICS, DIM_DATE, FACT)
_RAW_AND_MARTS = (RAW, *MARTS)


def publish_staging(warehouse: Warehouse) -> DataFrame:
    """Define the staging view over the raw table and return it."""
    warehouse.publish_view(STAGING_VIEW, models.STAGING_COLUMNS, RAW)
    return warehouse.read_view(STAGING_VIEW)


def register_models(warehouse: Warehouse) -> None:
    """Register previously published models in a session-scoped catalog."""
    publish_staging(warehouse)
    for mart in filter(warehouse.exists, MARTS):
        warehouse.ensure_table(mart)


def rebuild_all_marts(warehouse: Warehouse) -> None:
    """Rebuild both dimensions from the raw table, then the fact table from the dimensions.

    The marts depend only on the raw table, so rerunning recovers from an interrupted rebuild.
    """
    staging = publish_staging(warehouse)
    replace = inheritable_thread_target(warehouse.spark)(warehouse.replace)
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(replace, DIM_DATE, models.build_dim_date(staging))
        warehouse.replace(DIM_COMICS, models.dim_comics(staging))
    comics = warehouse.read(DIM_COMICS)
    dates = warehouse.read(DIM_DATE)
    warehouse.replace(
        FACT, models.build_fact_metrics(comics, dates, day_count=future.result())
    )
    warehouse.record_agreement(_RAW_AND_MARTS)


def load_and_update_marts(
    warehouse: Warehouse, load: Callable[[], LoadResult]
) -> LoadResult:
    """Run a raw table load and incrementally update the marts with the inserted rows."""
    if not warehouse.still_agree(_RAW_AND_MARTS):
        sync_marts(warehouse)
    result = load()
    if result.inserted:
        extend(warehouse, result.added)
    warehouse.record_agreement(_RAW_AND_MARTS)
    return result


def extend(warehouse: Warehouse, new_rows: DataFrame) -> None:
    """Incrementally update the marts with ``new_rows`` just inserted into the raw table.

    The marts must have been in sync before the insert. Raw rows are immutable and measures are
    derived from the id, so the result matches a full rebuild while processing only the new rows.
    """
    comics = checkpoint_eagerly(models.dim_comics(models.build_staging(new_rows)))
    facts = _add_dates_and_build_facts(warehouse, comics)
    warehouse.append(DIM_COMICS, comics)
    warehouse.append(FACT, facts)


def sync_marts(warehouse: Warehouse) -> None:
    """Publish the staging view and backfill each mart's missing rows from the raw table.

    No table is scanned if none was written since the last sync. Otherwise, after an interrupted
    run or another writer's load, ids are compared and text columns are read only for the key
    ranges that contain missing ids.
    """
    comics = models.dim_comics(publish_staging(warehouse))
    if warehouse.still_agree(_RAW_AND_MARTS):
        return
    for mart, df in (
        (DIM_COMICS, comics),
        (FACT, _add_dates_and_build_facts(warehouse, comics)),
    ):
        missing_ids = filter_new_rows(
            df.select("comic_id"), warehouse.read(mart), "comic_id"
        )
        if spans := compute_key_spans(checkpoint_eagerly(missing_ids), "comic_id"):
            warehouse.append_new(
                mart, df.filter(in_spans("comic_id", spans)), "comic_id", spans
            )
    warehouse.record_agreement(_RAW_AND_MARTS)


def export_marts(warehouse: Warehouse, database: Database) -> None:
    """Export the three marts to a relational database, replacing its copies in one transaction."""
    database.replace(
        [(mart, warehouse.read(mart), MODEL_KEYS[mart.name]) for mart in MARTS]
    )


def read_published_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the four models from the warehouse, keyed by name."""
    marts = {table.name: warehouse.read(table) for table in MARTS}
    return {STAGING_VIEW: models.build_staging(warehouse.read(RAW)), **marts}


def rebuild_and_report(warehouse: Warehouse) -> DataFrame:
    """Rebuild the marts and report each model's date range and row counts before and after."""
    count = F.count("*").alias("rows_before")
    counts = (
        warehouse.read(mart).agg(F.lit(mart.name).alias("model"), count)
        for mart in MARTS
    )
    before = checkpoint_eagerly(union_by_name(counts))
    rebuild_all_marts(warehouse)
    date_col = F.col("published_date")
    after = union_by_name(
        [
            _summarise_model(
                STAGING_VIEW, "view", warehouse.read_view(STAGING_VIEW), date_col
            ),
            _summarise_model(
                DIM_COMICS.name, "table", warehouse.read(DIM_COMICS), date_col
            ),
            _summarise_model(
                DIM_DATE.name, "table", warehouse.read(DIM_DATE), date_col
            ),
            _summarise_model(
                FACT.name,
                "table",
                warehouse.read(FACT),
                F.to_date("date_key", "yyyyMMdd"),
            ),
        ]
    )
    return after.join(before, "model", "left").select(
        "model", "materialized", "rows_before", "rows_after", "first_date", "last_date"
    )


def cost_by_date(warehouse: Warehouse) -> DataFrame:
    """Return the comic count, fact count and total cost for each row of the date dimension."""
    comics = (
        warehouse.read(DIM_COMICS)
        .groupBy(F.col("published_date").alias("comic_date"))
        .agg(F.count("*").alias("comics"))
    )
    facts = (
        warehouse.read(FACT)
        .groupBy("date_key")
        .agg(F.count("*").alias("facts"), F.sum("cost_euros").alias("total_cost"))
    )
    metrics = (
        F.zeroifnull(name).alias(name) for name in ("comics", "facts", "total_cost")
    )
    return (
        warehouse.read(DIM_DATE)
        .join(comics, F.col("published_date").eqNullSafe(F.col("comic_date")), "left")
        .join(facts, "date_key", "left")
        .select("date_key", "published_date", "day_name", *metrics)
    )


def _add_dates_and_build_facts(warehouse: Warehouse, comics: DataFrame) -> DataFrame:
    """Add the comics' publication dates to the date dimension and return their fact rows."""
    dates = (
        warehouse.read(DIM_DATE)
        .select("published_date")
        .union(comics.select("published_date"))
    )
    day_count = warehouse.replace(DIM_DATE, models.build_dim_date(dates))
    return models.build_fact_metrics(
        comics, warehouse.read(DIM_DATE), day_count=day_count
    )


def _summarise_model(
    model: str, materialized: str, df: DataFrame, date_col: Column
) -> DataFrame:
    return df.agg(
        F.lit(model).alias("model"),
        F.lit(materialized).alias("materialized"),
        F.count("*").alias("rows_after"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
