"""Test ingestion monitoring reports against hand-calculated results."""

from datetime import date, datetime

from feedmart.plans.monitoring.changes import recoverable_rejects
from feedmart.plans.monitoring.fetches import find_misrouted_requests
from feedmart.plans.monitoring.schedule import compute_load_delays
from feedmart.schemas import RAW, RESPONSE_SCHEMA
from tests.building import NOW, comic, make_df, make_raw_df, responses
from tests.comparing import collect_sorted


def test_comic_is_late_when_loaded_after_next_scheduled_run(spark):
    # All comics are published on Monday, 3 June 2024, so they are due on Wednesday, 5 June.
    load_times = [datetime(2024, 6, day, 23) for day in (3, 5, 6, 13)] + [
        datetime(2024, 7, 1),
        None,
    ]
    rows = [
        {"num": num, "year": 2024, "month": 6, "day": 3, "inserted_at": inserted_at}
        for num, inserted_at in enumerate(load_times)
    ]
    undated = {"num": 99, "inserted_at": NOW}
    assert collect_sorted(
        compute_load_delays(make_df(spark, RAW.schema, [*rows, undated]))
    ) == [
        (date(2024, 6, 1), 4, 2, 2.5, 10, 10),
        (date(2024, 7, 1), 1, 1, 28, 28, 28),
    ]


def test_find_misrouted_requests_lists_mismatched_ids(spark):
    id_pairs = [(1, 8), (1, 7), (1, 8), (2, 9), (2, 2), (3, 3), (None, 4), (5, None)]
    rows = [
        (seq, requested, NOW, 200, comic(returned))
        for seq, (requested, returned) in enumerate(id_pairs)
    ]
    error_row = (50, 6, NOW, 503, comic(7))
    assert collect_sorted(
        find_misrouted_requests(make_df(spark, RESPONSE_SCHEMA, [*rows, error_row]))
    ) == [
        (1, 2, 8, False),
        (2, 1, 9, True),
    ]


def test_reject_is_recoverable_if_valid_record_follows_and_id_is_not_stored(spark):
    feed_df = responses(
        spark,
        *(comic(1, day="x"), comic(1, day="31"), comic(1), comic(1)),
        *(comic(2, day="31"), comic(3), comic(3, day="x"), comic(4, day="x"), comic(4)),
    )
    assert collect_sorted(recoverable_rejects(feed_df, make_raw_df(spark, [4]))) == [
        (1, "bad_date_part", 1, 3, True),
        (2, "impossible_date", 5, None, False),
    ]
