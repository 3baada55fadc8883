"""Test raw table loads: id selection, idempotency and resumption."""

from datetime import timedelta

import pytest

from feedmart.plans.ingest import planning
from feedmart.schemas import BACKFILL_REQUEST_SCHEMA, RAW
from tests.building import EARLIER, MAX_BIGINT, NOW, make_df, make_raw_df, responses
from tests.comparing import collect_sorted


def loaded_ids(warehouse) -> list[int]:
    return [
        num
        for num, ts in collect_sorted(warehouse.read(RAW), "num", "inserted_at")
        if ts == NOW
    ]


def requests(spark, *ranges):
    rows = [
        (n, EARLIER + timedelta(hours=n), *bounds) for n, bounds in enumerate(ranges)
    ]
    return make_df(spark, BACKFILL_REQUEST_SCHEMA, rows)


@pytest.mark.parametrize(
    ("stored", "head", "tail", "everything"),
    [
        ([], 3, [1, 2], [1, 2]),
        ([2, 3, 5], 9, [6, 7, 8], [1, 4, 6, 7, 8]),
        ([1, 2], 3, [], []),
        ([-4, 1, MAX_BIGINT], 4, [], [2, 3]),
    ],
)
def test_find_missing_ids(spark, stored, head, tail, everything):
    raw_df = make_raw_df(spark, stored)
    assert collect_sorted(planning.find_missing_ids(raw_df, head)) == list(zip(tail))
    assert collect_sorted(planning.find_missing_ids(raw_df, head, holes=True)) == list(
        zip(everything)
    )
