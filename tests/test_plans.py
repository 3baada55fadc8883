"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from feedmart.catalog import QUERIES
from feedmart.plans.ingest import records
from feedmart.plans.marts import models
from feedmart.plans.quality.suite import build_quality_report
from feedmart.schemas import MODEL_KEYS, RAW
from feedmart.sources.snapshot import Snapshot
from feedmart.streaming import unresolved
from tests.building import make_raw_df


@pytest.fixture
def snapshot(spark, data_dir):
    return Snapshot(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan_of(snapshot, capsys):
    """Return a function that captures the physical plan of a DataFrame or named query as text."""

    def explain(query, mode="simple"):
        if isinstance(query, str):
            query = QUERIES[query](snapshot.spark, snapshot.folder)
        query.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_load_parses_once_and_deduplicates_before_single_shuffle(plan_of, snapshot):
    landing_df = snapshot.spark.read.parquet(f"{snapshot.folder}/feed_landing.parquet")
    plan = plan_of(records.validate_first_records(records.parse_records(landing_df)))
    assert plan.count("from_json(") == 1 and count_shuffles(plan) == 1
    assert "partial_min_by" in plan and "Python" not in plan


def test_batch_id_ranges_are_pushed_down_to_raw_scan(plan_of, snapshot):
    batch_df = make_raw_df(snapshot.spark, [3, 900, 901])
    new_df = snapshot.linked_warehouse().unseen(
        RAW, batch_df, "num", [(3, 3), (900, 901)]
    )
    plan = plan_of(new_df, "formatted")
    assert "Or(And(GreaterThanOrEqual(num,3),LessThanOrEqual(num,3)),And(" in plan
    assert (
        "ReadSchema: struct<num:bigint>" in plan
        and count_shuffles(plan_of(new_df)) == 0
    )


def test_unresolved_fetch_id_range_is_pushed_down_to_raw_scan(plan_of, snapshot):
    attempts_df = snapshot.spark.range(40, 43).toDF(unresolved.KEY)
    plan = plan_of(
        unresolved.read_stored_ids_in_range(attempts_df, snapshot.linked_warehouse()),
        "formatted",
    )
    assert "GreaterThanOrEqual(num,40), LessThanOrEqual(num,42)" in plan


def test_latest_record_query_avoids_sort(plan_of):
    plan = plan_of("latest_record")
    assert plan.count("from_json(") == 1 and "Sort [" not in plan


def test_fact_build_avoids_shuffle_and_prunes_transcript(plan_of, snapshot):
    staging_df = models.build_staging(snapshot.raw)
    facts_df = models.build_fact_metrics(models.dim_comics(staging_df), snapshot.dates)
    assert count_shuffles(plan_of(facts_df)) == 0
    assert "transcript" not in plan_of(facts_df, "formatted")


def test_quality_report_shares_scans_and_avoids_cross_and_inner_joins(
    plan_of, snapshot
):
    tables = (
        models.build_staging(snapshot.raw),
        snapshot.comics,
        snapshot.dates,
        snapshot.facts,
    )
    plan = plan_of(
        build_quality_report(dict(zip(MODEL_KEYS, tables)), snapshot.today), "formatted"
    )
    assert 4 <= plan.count("ReadSchema") < 20 and "transcript" not in plan
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "Join type: Inner" not in plan
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("check_no_future_date", "GreaterThan(published_date,2025-01-01)"),
        ("check_views_range", "Or(LessThan(views,0),GreaterThan(views,10000))"),
    ],
)
def test_check_predicates_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name, "formatted")
