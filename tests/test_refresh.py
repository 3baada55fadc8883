"""Test the scheduled refresh: freshness gate, run status, run log and failure recovery."""

from datetime import date, timedelta

import pytest

from feedmart.plans.refresh.job import refresh
from feedmart.plans.refresh.queries import refresh_run_history
from feedmart.schemas import DIM_DATE, FACT, QUALITY_REPORT, QUARANTINE, RAW, RUN_LOG
from tests.building import NOW, comic, make_raw_df, responses, make_todays_comic
from tests.comparing import collect_sorted


def test_closed_freshness_gate_allows_only_bootstrap_load(spark, warehouse):
    run = refresh(warehouse, responses(spark, comic(1), comic(2)), NOW)
    assert (run.status, run.inserted, run.failed_checks) == ("gate_closed", 2, None)
    assert not warehouse.exists(FACT) and not warehouse.exists(QUALITY_REPORT)

    assert (
        refresh(warehouse, responses(spark, make_todays_comic(3)), NOW).status
        == "success"
    )
    facts = collect_sorted(warehouse.read(FACT))
    refresh(warehouse, responses(spark, make_todays_comic(4)), NOW + timedelta(days=2))
    assert collect_sorted(warehouse.read(FACT)) == facts
    assert collect_sorted(warehouse.read(RUN_LOG)) == [
        (1, date(2025, 1, 1), False, 2, 2, 0, None, "gate_closed"),
        (2, date(2025, 1, 1), True, 1, 3, 3, 0, "success"),
        (3, date(2025, 1, 3), False, 0, 3, 3, None, "gate_closed"),
    ]


def test_failed_checks_set_run_status_without_rollback(spark, warehouse):
    run = refresh(
        warehouse, responses(spark, comic(1, title="  "), make_todays_comic(2)), NOW
    )
    assert (run.status, run.failed_checks) == ("checks_failed", 4)
    assert collect_sorted(warehouse.read(FACT), "comic_id") == [(1,), (2,)]
    report_df = warehouse.read(QUALITY_REPORT)
    assert report_df.count() == 36
    assert collect_sorted(
        report_df.filter("NOT passed"), "model", "column_name", "failures"
    ) == [
        ("dim_comics", "title", 1),
        ("dim_comics", "title_letter_count", 1),
        ("fact", "cost_euros", 1),
        ("staging", "title", 1),
    ]


@pytest.mark.parametrize(
    "table", [QUARANTINE, RAW, DIM_DATE, FACT], ids=lambda table: table.name
)
def test_rerun_after_interruption_creates_no_duplicates(
    spark, warehouse, stop_after_writing, table
):
    warehouse.append(RAW, make_raw_df(spark, [1]))
    feed_df = responses(spark, comic(2), comic(3, day="0"), make_todays_comic(4))
    stop_after_writing(table)
    with pytest.raises(InterruptedError):
        refresh(warehouse, feed_df, NOW)

    assert refresh(warehouse, feed_df, NOW).status == "success"
    assert collect_sorted(warehouse.read(RAW), "num") == [(1,), (2,), (4,)]
    assert collect_sorted(warehouse.read(FACT), "comic_id") == [(1,), (2,), (4,)]
    assert collect_sorted(warehouse.read(QUARANTINE), "num") == [(3,)]


def test_feed_is_read_once_per_skipped_successful_or_retried_run(spark, warehouse):
    warehouse.append(RAW, make_raw_df(spark, [1]))
    landing_df = responses(spark, comic(1), comic(2), make_todays_comic(3))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feed_df = landing_df.mapInArrow(count_rows, landing_df.schema)
    before_publication = NOW - timedelta(days=2)
    for now, status in (
        (before_publication, "gate_closed"),
        (NOW, "success"),
        (NOW, "success"),
    ):
        rows_read.value = 0
        assert (refresh(warehouse, feed_df, now).status, rows_read.value) == (status, 3)
