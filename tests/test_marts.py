"""Test the star schema: hand-calculated rows, synthetic measures and publishing."""

from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from feedmart.functions.measures import synthetic_review_score, synthetic_views
from feedmart.plans.marts import models, publishing
from feedmart.plans.marts.dictionary import data_dictionary
from feedmart.plans.marts.queries import dim_date, document_warehouse
from feedmart.schemas import DIM_COMICS, DIM_DATE, FACT, RAW
from feedmart.sources.jdbc import Database
from feedmart.sources.warehouse import Warehouse
from feedmart.statements import load_statement
from tests.building import make_df, make_raw_df
from tests.comparing import assert_matches_sql, collect_sorted

COMICS = [
    (1, "Night Shift 2", 2006, 1, 1),
    (2, "Caf\xe9", 2024, 2, 29),
    (3, "2048", 2024, 12, 31),
    (5, "A-B", 2006, 1, 1),
    (6, None, 2023, 7, 1),
    (7, "Undated", 2023, 2, 30),
]


def make_sample_raw_df(spark):
    columns = ("num", "title", "year", "month", "day")
    return make_df(spark, RAW.schema, [dict(zip(columns, row)) for row in COMICS])


def collect_marts(warehouse) -> list:
    return [collect_sorted(warehouse.read(table)) for table in publishing.MARTS]


def test_rebuild_writes_expected_rows_and_drops_stale_rows(spark, warehouse):
    warehouse.append(RAW, make_sample_raw_df(spark))
    warehouse.append(FACT, make_df(spark, FACT.schema, [{"fact_id": "left over"}]))
    publishing.rebuild_all_marts(warehouse)

    comics_df = warehouse.read(DIM_COMICS)
    lengths = collect_sorted(
        comics_df, "comic_id", "title_letter_count", "title_char_count"
    )
    assert lengths == [
        (1, 10, 13),
        (2, 3, 4),
        (3, 0, 4),
        (5, 2, 3),
        (6, None, None),
        (7, 7, 7),
    ]
    assert collect_sorted(warehouse.read(DIM_DATE)) == [
        (None, None, None, None, None, None, None, None, None, False),
        ("20060101", date(2006, 1, 1), 2006, 1, 1, 0, "Q1", "Sunday", 1, True),
        ("20230701", date(2023, 7, 1), 2023, 7, 1, 6, "Q3", "Saturday", 182, True),
        ("20240229", date(2024, 2, 29), 2024, 2, 29, 4, "Q1", "Thursday", 60, False),
        ("20241231", date(2024, 12, 31), 2024, 12, 31, 2, "Q4", "Tuesday", 366, False),
    ]
    assert collect_sorted(warehouse.read(FACT), "fact_id", "cost_euros") == [
        ("1-20060101", 50),
        ("2-20240229", 15),
        ("3-20241231", 0),
        ("5-20060101", 10),
        ("6-20230701", None),
    ]


def test_staging_view_reflects_raw_table_changes(spark, warehouse):
    publishing.publish_staging(warehouse)
    warehouse.append(RAW, make_sample_raw_df(spark))
    name = warehouse.full_name("staging")
    assert spark.catalog.getTable(name).tableType == "VIEW"
    assert collect_sorted(spark.table(name)) == collect_sorted(
        models.build_staging(make_sample_raw_df(spark))
    )


def test_published_models_can_be_queried_from_a_fresh_catalog(spark, warehouse):
    warehouse.append(RAW, make_sample_raw_df(spark))
    publishing.rebuild_all_marts(warehouse)
    publishing.register_models(Warehouse(spark, warehouse.location, database="fresh"))
    query = "SELECT sum(cost_euros) FROM fresh.fact JOIN fresh.staging USING (comic_id)"
    assert collect_sorted(spark.sql(query)) == [(75,)]


def test_incremental_update_matches_full_rebuild(spark, warehouse):
    warehouse.append(RAW, make_sample_raw_df(spark))
    publishing.sync_marts(warehouse)
    warehouse.append(RAW, make_raw_df(spark, [4, 8]))
    publishing.extend(warehouse, make_raw_df(spark, [4, 8]))
    publishing.sync_marts(warehouse)
    incremental_marts = collect_marts(warehouse)
    publishing.rebuild_all_marts(warehouse)
    assert incremental_marts == collect_marts(warehouse)

    warehouse.replace(DIM_DATE, make_df(spark, DIM_DATE.schema, []))
    publishing.sync_marts(warehouse)
    assert incremental_marts == collect_marts(warehouse)


def test_data_dictionary_lists_each_column_with_its_checks(spark, snapshot_folder):
    result = document_warehouse(spark, snapshot_folder)
    description_cols = ("model_description", "column_description")
    assert_matches_sql(
        result.drop(*description_cols), snapshot_folder, load_statement("model_columns")
    )


def test_descriptions_persist_across_rebuilds_and_catalogs(spark, warehouse):
    publishing.rebuild_all_marts(warehouse)
    entries = sorted(data_dictionary(warehouse).collect())
    assert len(entries) == 47
    assert all(
        " " in row.model_description and " " in row.column_description
        for row in entries
    )
    publishing.rebuild_all_marts(warehouse)
    reopened = Warehouse(spark, warehouse.location, database="described_again")
    publishing.register_models(reopened)
    assert (
        collect_sorted(data_dictionary(warehouse))
        == collect_sorted(data_dictionary(reopened))
        == entries
    )


def test_export_marts_overwrites_database_tables(spark, warehouse, jdbc_url):
    database = Database(spark, jdbc_url)
    database.replace(
        [(FACT, make_df(spark, FACT.schema, [{"fact_id": "left over"}]), "fact_id")]
    )
    warehouse.append(RAW, make_sample_raw_df(spark))
    publishing.rebuild_all_marts(warehouse)
    publishing.export_marts(warehouse, database)
    assert [
        collect_sorted(database.read(mart)) for mart in publishing.MARTS
    ] == collect_marts(warehouse)


def test_dim_date_is_sorted_with_nulls_last(spark, data_dir):
    rows = dim_date(spark, str(data_dir / "sf0.01")).collect()
    *days, last = (row.published_date for row in rows)
    assert last is None and days == sorted(days)


def test_synthetic_measures_are_uniform_independent_and_seeded(spark):
    key = F.col("id") + 5_000_000_000
    measures_df = spark.range(200_000).select(
        key,
        synthetic_views(key),
        synthetic_review_score(key),
        synthetic_views(key, seed=7),
    )
    keys, views, reviews, reseeded_views = zip(*measures_df.collect())
    assert set(views) == set(range(10001))
    assert set(reviews) == {Decimal(tenths) / 10 for tenths in range(10, 101)}
    for counts in (
        np.histogram(views, 10)[0],
        np.unique(reviews, return_counts=True)[1],
    ):
        assert counts.max() < 1.2 * counts.min()
    correlations = np.corrcoef(np.array([keys, views, reviews, reseeded_views], float))
    assert np.abs(correlations - np.eye(4)).max() < 0.01
