"""Tests for the warehouse, landing zones, scratch storage, and HTTP client. No test opens a port."""

import io
import time
import urllib.error
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_now
from feedmart.plans.ingest import fetching
from feedmart.plans.monitoring.fetches import summarize_polling_runs
from feedmart.schemas import (
    BACKFILL_REQUEST_SCHEMA,
    POLL_SCHEMA,
    RAW,
    RESPONSE_SCHEMA,
    Table,
)
from feedmart.sources import scratch
from feedmart.sources.http import Feed, http_transport
from feedmart.sources.landing import Landing
from feedmart.sources.warehouse import Warehouse
from tests.building import MAX_BIGINT, NOW, comic, make_df, make_raw_df, responses
from tests.comparing import collect_sorted


def test_warehouse_recovers_tables_from_existing_files(spark, tmp_path):
    table = Table("events", {"name": "string", "month": "date"}, partition_by="month")
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    location = str(tmp_path / "team's folder")
    Warehouse(spark, location).append(
        table, make_df(spark, table.schema, [("a", may), ("b", june)])
    )

    reopened = Warehouse(spark, location, database="reopened")
    reopened.append(table, make_df(spark, table.schema, [("c", june)]))
    june_df = spark.sql("SELECT name FROM reopened.events WHERE month > '2024-05-01'")
    assert collect_sorted(june_df) == [("b",), ("c",)]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace(RAW, make_raw_df(spark, [1]))
    with pytest.raises(Exception, match="broken on purpose"):
        failing_df = make_raw_df(spark, [2]).withColumn(
            "title", F.raise_error("broken on purpose")
        )
        warehouse.replace(RAW, failing_df)
    reader = Warehouse(spark, warehouse.location, database="other_reader")
    assert collect_sorted(reader.read(RAW), "num") == [(1,)]

    warehouse.replace(RAW, warehouse.read(RAW).withColumn("num", F.col("num") + 2))
    assert collect_sorted(reader.read(RAW), "num") == [(3,)]


def test_replace_only_deletes_versions_from_current_run(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace(RAW, make_raw_df(spark, [1]))
    second_warehouse = Warehouse(spark, str(tmp_path))
    for num in (2, 3, 4):
        second_warehouse.replace(RAW, make_raw_df(spark, [num]))
    assert sorted(int(path.name[1:]) for path in (tmp_path / RAW.name).iterdir()) == [
        1,
        3,
        4,
    ]


def test_rejects_existing_database_with_different_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already lives at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_reading_missing_table_does_not_create_it(warehouse):
    empty_df = warehouse.read(RAW)
    assert empty_df.dtypes == list(RAW.schema.items()) and empty_df.isEmpty()
    assert not warehouse.exists(RAW)


def test_declared_source_is_read_only(spark, warehouse, tmp_path):
    make_raw_df(spark, [1]).write.parquet(str(tmp_path / "theirs"))
    warehouse.declare_source(RAW, str(tmp_path / "theirs"))
    with pytest.raises(PermissionError):
        warehouse.replace(RAW, make_raw_df(spark, [2]))
    assert collect_sorted(warehouse.read(RAW), "num") == [(1,)]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_landing_zone_round_trip_preserves_rows(spark, tmp_path, file_format):
    # Synthetic payloads covering edge cases that could break a line-delimited format.
    payloads = [None, "", '{\n "a": "\\"\r\n', "\x00\u2028\U0001f600", "x" * 100_000]
    fetched_at = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (seq, MAX_BIGINT, fetched_at, None, payload)
        for seq, payload in enumerate(payloads)
    ]
    landing = Landing(spark, str(tmp_path / "landing"), file_format=file_format)
    assert landing.read().isEmpty()
    landing.append(make_df(spark, RESPONSE_SCHEMA, rows))
    assert collect_sorted(landing.read()) == rows
    assert collect_sorted(landing.read(since=utc_now() - timedelta(hours=1))) == rows
    assert landing.read(since=utc_now() + timedelta(hours=1)).isEmpty()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (
            urllib.error.HTTPError("", 503, "", {}, io.BytesIO(b"busy \xff")),
            (503, "busy \ufffd"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_transport_converts_request_errors_to_responses(monkeypatch, failure, answer):
    def failing_urlopen(url, timeout):
        assert timeout == 10
        raise failure

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert http_transport()("https://feed.example/1.json", 10) == answer


class SlowResponse(io.BytesIO):
    """Fake HTTP response that returns one byte per read and reports ``length`` bytes missing at EOF."""

    status = 200

    def __init__(self, body: bytes, pause: float, length: int = 0):
        super().__init__(body)
        self.pause, self.length = pause, length

    def read1(self, size):
        time.sleep(self.pause)
        return super().read1(1)


@pytest.mark.parametrize(
    ("body", "pause", "owed", "answer"),
    [
        (b"whole", 0.001, 0, (200, "whole")),
        (b"x" * 500, 0.05, 0, (None, None)),
        (b"x", 5, 0, (None, None)),
        (b"cut o", 0, 2, (None, None)),
    ],
    ids=["in time", "trickling", "stalled", "cut off"],
)
def test_transport_requires_complete_body_within_timeout(
    monkeypatch, body, pause, owed, answer
):
    response = SlowResponse(body, pause, owed)
    monkeypatch.setattr("urllib.request.urlopen", lambda url, timeout: response)
    start_time = time.monotonic()
    assert http_transport()("https://feed.example/1.json", 1) == answer
    assert time.monotonic() - start_time < 3


def test_interrupted_download_resumes_after_last_written_batch(spark, tmp_path):
    def make_feed(broken_url):
        def transport(url, timeout):
            assert url != broken_url, "stopped on purpose"
            return 200, '{"num": 12}'

        return Feed("newest", "{num}", parallelism=2, slice_ids=4, transport=transport)

    landing = Landing(spark, str(tmp_path / "landing"))
    with pytest.raises(Exception, match="stopped on purpose"):
        fetching.download_range(make_feed(broken_url="7"), 1, 10, landing)
    assert landing.read().count() == 1 + 4
    assert fetching.download_range(make_feed(broken_url=None), 1, 10, landing) == 1 + 6

    landed_rows = collect_sorted(landing.read(), "arrival_seq", "requested_num")
    assert [num for _, num in landed_rows] == [
        None,
        1,
        2,
        3,
        4,
        None,
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    assert (
        len(dict(landed_rows)) == len(landed_rows)
        and landing.downloads.unfinished() == []
    )


def test_reserves_sequence_numbers_without_rescanning_rows(
    spark, tmp_path, monkeypatch
):
    landing = Landing(spark, str(tmp_path / "landing"))
    landing.append(responses(spark, comic(1), first_seq=98))
    assert landing.reserve(5) == 99 and landing.read().count() == 1
    monkeypatch.delattr(Landing, "read")
    assert (landing.reserve(1), landing.reserve(1)) == (104, 105)


def test_downloads_deduplicate_ids_and_record_failures(spark, feed_folder, tmp_path):
    feed = Feed(f"{feed_folder}/newest.json", f"{feed_folder}/{{num}}.json")
    landing = Landing(spark, str(tmp_path / "landing"))
    requests_df = make_df(
        spark,
        BACKFILL_REQUEST_SCHEMA,
        [(1, NOW, 2, 3), (2, NOW, 3, None), (3, NOW, 9, 1)],
    )
    fetching.download_requests(feed, requests_df, landing)
    fetching.download_missing(feed, make_raw_df(spark, [2, 3, 4]), landing, holes=True)
    assert collect_sorted(
        landing.read(), "arrival_seq", "requested_num", "http_status"
    ) == [
        (1, None, 200),
        (2, 2, 200),
        (3, 3, 200),
        (4, 4, None),
        (5, 5, 200),
        (6, None, 200),
        (7, 1, 200),
    ]


def test_poll_records_attempts_and_detects_todays_comic(spark, tmp_path):
    latest_path = tmp_path / "newest.json"
    polls = Landing(spark, str(tmp_path / "polls"), POLL_SCHEMA)
    feed = Feed(latest_path.as_uri(), "unused")
    latest_path.write_text(comic(1))
    assert not fetching.poll(feed, polls, run_id=7)
    today = utc_now()
    latest_path.write_text(comic(2, year=today.year, month=today.month, day=today.day))
    assert fetching.poll(feed, polls, run_id=7)
    assert collect_sorted(
        summarize_polling_runs(polls.read()), "run_id", "available", "polls"
    ) == [(7, True, 2)]


def test_unreachable_feed_raises_and_records_failure(spark, tmp_path):
    feed = Feed((tmp_path / "absent.json").as_uri(), "unused")
    landing = Landing(spark, str(tmp_path / "landing"))
    with pytest.raises(fetching.FeedUnavailableError):
        fetching.download_missing(feed, make_raw_df(spark, []), landing)
    assert collect_sorted(landing.read(), "arrival_seq", "http_status") == [(1, None)]


def test_requests_are_sent_once_with_bounded_concurrency(spark, tmp_path):
    def transport(url, timeout):
        start_time = time.time()
        time.sleep(0.02)
        Path(tmp_path, uuid4().hex).write_text(f"{start_time} {time.time()}")
        return 200, f"{url} within {timeout}"

    feed = Feed("", "comic {num}", parallelism=3, transport=transport)
    fetched_df = feed.fetch_ids(spark.range(11, 41).toDF("num"))
    assert fetched_df.count() == 30
    assert collect_sorted(fetched_df, "arrival_seq", "payload") == [
        (num - 10, f"comic {num} within 10") for num in range(11, 41)
    ]
    intervals = [
        tuple(map(float, path.read_text().split())) for path in tmp_path.iterdir()
    ]
    assert len(intervals) == 30
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 3
    )
