"""Tests for streaming jobs: restarts, failures between writes, replays, and late or duplicate rows."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from feedmart.schemas import DIM_COMICS, FACT, POLL_SCHEMA, RAW, RESPONSE_SCHEMA
from feedmart.sources.landing import Landing
from feedmart.streaming import alerts, loads, monitors, unresolved
from feedmart.streaming.runner import Runner, await_stream, replay
from tests.building import (
    EARLIER,
    NOW,
    comic,
    make_df,
    make_raw_df,
    responses,
    make_todays_comic,
)
from tests.comparing import collect_sorted


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands rows and runs a streaming job from its checkpoint until caught up."""

    def append_and_run(
        job, target, rows=None, schema=RESPONSE_SCHEMA, checkpoint="progress"
    ):
        landing = Landing(spark, str(tmp_path / "landing"), schema)
        if rows is not None:
            landing.append(
                make_df(spark, schema, rows) if isinstance(rows, list) else rows
            )
        return await_stream(
            job(landing.stream(), target, Runner(str(tmp_path / checkpoint)))
        )

    return append_and_run


def test_clean_feed_resumes_without_data_loss_or_duplicates(spark, deliver, tmp_path):
    output_path = str(tmp_path / "cleaned")
    deliver(
        loads.clean_feed, output_path, responses(spark, comic(1, title=" a "), "{}")
    )
    deliver(loads.clean_feed, output_path)
    deliver(
        loads.clean_feed,
        output_path,
        responses(spark, comic(1, title=""), comic(-2), first_seq=3),
    )
    assert collect_sorted(
        spark.read.parquet(output_path), "arrival_seq", "num", "title"
    ) == [
        (1, 1, "a"),
        (3, 1, None),
        (4, -2, "Comic -2"),
    ]


def test_health_counts_late_rows_and_ignores_duplicates(
    deliver, warehouse, stop_after_writing
):
    timeout_row = (1, 7, EARLIER, None, None)
    deliver(monitors.watch_health, warehouse, [timeout_row, (2, 7, NOW, 200, comic(7))])
    stop_after_writing(monitors.HOURLY_HEALTH.marks_table)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        late_row = (3, 8, EARLIER + timedelta(minutes=119), 200, comic(8))
        deliver(monitors.watch_health, warehouse, [timeout_row, late_row])
    deliver(monitors.watch_health, warehouse)

    hour = timedelta(hours=1)
    assert collect_sorted(monitors.compute_health_windows(warehouse, hours=2)) == [
        (EARLIER - hour, EARLIER + hour, 1, 1, 1.0),
        (EARLIER, EARLIER + 2 * hour, 2, 1, 0.5),
        (EARLIER + hour, EARLIER + 3 * hour, 1, 0, 0.0),
        (NOW - hour, NOW + hour, 1, 0, 0.0),
        (NOW, NOW + 2 * hour, 1, 0, 0.0),
    ]


def test_verdict_counts_recover_from_failure_between_writes(
    spark, deliver, warehouse, stop_after_writing
):
    stop_after_writing(monitors.VERDICTS.marks_table)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        deliver(
            monitors.watch_quality,
            warehouse,
            responses(spark, *map(comic, [1, 2, None])),
        )
    assert warehouse.read(monitors.VERDICTS.table).isEmpty()
    deliver(monitors.watch_quality, warehouse)
    counts = collect_sorted(warehouse.read(monitors.VERDICTS.table))
    assert counts == [(EARLIER.date(), "bad_key", 1), (EARLIER.date(), "ok", 2)]


def test_deduplicates_rows_after_state_compaction(spark, deliver, warehouse):
    counter = monitors.HOURLY_HEALTH
    rows = [(1, 7, EARLIER, None, None), (2, 7, NOW, None, None)]
    deliver(monitors.watch_health, warehouse, rows)
    deliver(monitors.watch_health, warehouse, [*rows, (3, 7, NOW, 200, comic(7))])
    counter.compact(warehouse)
    assert spark.table(warehouse.full_name(counter.marks_table.name)).count() == 2
    deliver(monitors.watch_health, warehouse, rows)
    assert collect_sorted(warehouse.read(counter.table)) == [
        (EARLIER, 1, 1),
        (NOW, 2, 1),
    ]


def test_late_poll_updates_first_seen_record(deliver, warehouse):
    noon = datetime(2025, 1, 1, 12)
    dawn = datetime(2025, 1, 1, 5, 0, 0, 123456)
    first_batch = [
        (1, 10, noon, 200, make_todays_comic(9)),
        (2, 10, NOW, 200, comic(8)),
    ]
    deliver(monitors.watch_polls, warehouse, first_batch, POLL_SCHEMA)
    assert collect_sorted(monitors.get_first_sightings(warehouse)) == [
        (date(2025, 1, 1), 2, 1, noon, 10)
    ]
    late_rows = [
        (900, 11, dawn, 200, make_todays_comic(9)),
        (800, 12, dawn, 200, make_todays_comic(9)),
    ]
    deliver(monitors.watch_polls, warehouse, first_batch + late_rows, POLL_SCHEMA)
    assert collect_sorted(monitors.get_first_sightings(warehouse)) == [
        (date(2025, 1, 1), 4, 3, dawn, 12)
    ]


def test_successful_fetch_permanently_resolves_id(
    spark, deliver, warehouse, stop_after_writing
):
    def collect_unresolved():
        return collect_sorted(warehouse.read(unresolved.UNRESOLVED))

    warehouse.append(RAW, make_raw_df(spark, [4]))
    first_batch = [(seq, seq, NOW, 503, None) for seq in (1, 2, 4)] + [
        (3, 3, NOW, 200, comic(3))
    ]
    deliver(unresolved.watch_unresolved, warehouse, first_batch)
    assert collect_unresolved() == [(1, 1, NOW, NOW, 503), (2, 1, NOW, NOW, 503)]

    second_batch = [first_batch[1], (5, 1, NOW, 200, comic(1)), (6, 3, NOW, 500, None)]
    second_batch += [(700, 2, EARLIER, 404, "")]
    stop_after_writing(unresolved.FAILED_ATTEMPTS)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        deliver(unresolved.watch_unresolved, warehouse, second_batch)
    deliver(unresolved.watch_unresolved, warehouse)
    assert collect_unresolved() == [(2, 2, EARLIER, NOW, 503)]

    deliver(unresolved.watch_unresolved, warehouse, [(701, 2, EARLIER, 200, comic(2))])
    assert collect_unresolved() == []


def test_alert_keeps_state_across_restarts_and_fires_after_window_ends(
    deliver, warehouse
):
    minute = timedelta(minutes=1)
    open_window_job = partial(
        alerts.watch_failures, clock=lambda: EARLIER + 59 * minute
    )
    failed_rows = [
        (1, 1, EARLIER, None, None),
        (2, 2, EARLIER + 59 * minute, 503, None),
    ]
    deliver(open_window_job, warehouse, [*failed_rows, (3, 3, EARLIER, 200, comic(3))])
    deliver(
        open_window_job, warehouse, [*failed_rows, (900, 4, EARLIER + minute, 200, "")]
    )
    assert warehouse.read(alerts.ALERTS).isEmpty()

    deliver(alerts.watch_failures, warehouse, [(901, 4, NOW, 200, comic(4))])
    assert collect_sorted(warehouse.read(alerts.ALERTS)) == [
        (EARLIER, EARLIER + 60 * minute, 4, 3)
    ]


def test_late_rows_update_alerts_and_watermark_drops_are_counted(deliver, warehouse):
    def collect_alerts():
        return collect_sorted(
            warehouse.read(alerts.ALERTS), "window_start", "responses", "failures"
        )

    late_ts = NOW - timedelta(days=9)
    expired_ts = NOW - timedelta(days=12)
    deliver(
        alerts.watch_failures,
        warehouse,
        [(1, 1, late_ts, 200, comic(1)), (2, 2, NOW, 503, None)],
    )
    assert collect_alerts() == [(NOW, 1, 1)]
    late_rows = [(3, 3, late_ts, 500, None), (4, 4, expired_ts, 500, None)]
    late_rows += [(seq, 5, NOW, 200, comic(5)) for seq in (5, 6)]
    assert deliver(alerts.watch_failures, warehouse, late_rows) == 1
    assert collect_alerts() == [(late_ts, 2, 1)]


def test_replay_delivers_all_rows_in_order(spark, tmp_path):
    batches = []

    def record_batch(batch_df):
        batches.append(sorted(row.arrival_seq for row in batch_df.collect()))

    landing = Landing(spark, str(tmp_path / "landing"))
    start_query = partial(
        Runner(str(tmp_path / "progress")).for_each_batch, write=record_batch
    )
    archive_df = responses(spark, *["{}"] * 30).repartition(4)
    replay(archive_df, "arrival_seq", landing, start_query, deliveries=3)
    assert len(batches) == 3 and sum(batches, []) == list(range(1, 31))
