"""Test quarantine reprocessing and stored row repair against hand-calculated results."""

import pytest
from feedmart.plans.ingest.mending import reprocess_quarantine, repair_stored
from feedmart.schemas import RAW
from feedmart.sources.folders import Folder
from tests.building import comic, make_df, responses
from tests.comparing import collect_sorted


def test_repair_updates_only_invalid_fields_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    columns = ("num", "title", "transcript", "year", "month", "day")
    stored = [
        (1, "nan", "None", 2020, 1, 1),
        (2, " None", None, 2023, 2, 29),
        (3, "None", "Own", 2020, 1, 1),
        (4, "nan", None, None, 1, 1),
    ]
    warehouse.append(
        RAW, make_df(spark, RAW.schema, [dict(zip(columns, row)) for row in stored])
    )
    feed_df = responses(
        spark,
        comic(1, day="x"),
        comic(1),
        comic(2),
        comic(3, title="None"),
        comic(4, day="x"),
    )
    with monkeypatch.context() as patched, pytest.raises(AttributeError):
        patched.delattr(Folder, "touch")
        repair_stored(warehouse, feed_df)
    assert collect_sorted(warehouse.read(RAW), *columns) == stored

    assert collect_sorted(repair_stored(warehouse, feed_df)) == [
        (1, True, False),
        (2, False, True),
    ]
    expected = [
        (1, "Comic 1", None, 2020, 1, 1),
        (2, " None", None, 2024, 6, 3),
        *stored[2:],
    ]
    assert collect_sorted(warehouse.read(RAW), *columns) == expected
    version = warehouse.files_of(RAW)
    assert (
        repair_stored(warehouse, feed_df).isEmpty()
        and warehouse.files_of(RAW) == version
    )
