"""Queries that publish the models from a snapshot's raw table and read them back."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans.marts import models, publishing
from feedmart.plans.marts.dictionary import data_dictionary
from feedmart.schemas import DIM_COMICS, DIM_DATE, FACT
from feedmart.sources.snapshot import Snapshot


def staging_comics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging view: raw rows with renamed columns and a parsed publication date."""
    return publishing.publish_staging(Snapshot(spark, folder).linked_warehouse())


def dim_comics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the comic dimension, including the title lengths used to compute cost."""
    warehouse = Snapshot(spark, folder).linked_warehouse()
    warehouse.replace(
        DIM_COMICS, models.dim_comics(publishing.publish_staging(warehouse))
    )
    return warehouse.read(DIM_COMICS)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the date dimension: calendar attributes for each publication date."""
    warehouse = Snapshot(spark, folder).linked_warehouse()
    warehouse.replace(
        DIM_DATE, models.build_dim_date(publishing.publish_staging(warehouse))
    )
    return models.sort_by_date(warehouse.read(DIM_DATE))


def fact_comic_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact table: cost, views and review score for each comic with a valid date."""
    warehouse = Snapshot(spark, folder).linked_warehouse()
    staging = publishing.publish_staging(warehouse)
    day_count = warehouse.replace(DIM_DATE, models.build_dim_date(staging))
    comics = models.dim_comics(staging)
    dates = warehouse.read(DIM_DATE)
    warehouse.replace(
        FACT, models.build_fact_metrics(comics, dates, day_count=day_count)
    )
    return warehouse.read(FACT)


def rebuild_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the snapshot's marts from its raw table and compare row counts before and after."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.linked_warehouse()
    warehouse.append(DIM_COMICS, snapshot.comics)
    warehouse.append(DIM_DATE, snapshot.dates)
    warehouse.append(FACT, snapshot.facts)
    return publishing.rebuild_and_report(warehouse)


def document_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all models with their descriptions, and read the data dictionary from the catalog."""
    warehouse = Snapshot(spark, folder).linked_warehouse()
    publishing.rebuild_all_marts(warehouse)
    return data_dictionary(warehouse)
