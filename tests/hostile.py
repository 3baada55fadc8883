"""A synthetic edge-case snapshot: hot keys, duplicates, ties, extreme values and malformed payloads."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from feedmart import schemas
from tests.building import MAX_BIGINT, make_arrow_table, comic, make_todays_comic

SCHEMAS = {
    "feed_landing": schemas.RESPONSE_SCHEMA,
    "head_polls": schemas.POLL_SCHEMA,
    "backfill_requests": schemas.BACKFILL_REQUEST_SCHEMA,
    "raw_comics": schemas.RAW.schema,
    "mart_comics": schemas.DIM_COMICS.schema,
    "mart_dates": schemas.DIM_DATE.schema,
    "mart_facts": schemas.FACT.schema,
}

IDS = [*range(1, 60), *range(2**40, 2**40 + 30), *range(MAX_BIGINT - 30, MAX_BIGINT)]
HOT_ID = 2**40 + 7
TITLES = [
    "Plain",
    " padded\t",
    "\u3000wide\x1f",
    "\u200bzero",
    "",
    "None",
    "nan",
    "Caf\xe9",
    None,
]
LONG_TITLES = ["\U0001f600" * 255, "x" * 256, " " + "x" * 255 + " ", 2048]
BAD_BODIES = [None, "", "{}", " { } ", "[]", "null", '"busy"', "<html>"]
BAD_BODIES += ['{"num": 3', '{"num": 3} x']
DATES = [
    (2024, 2, 29),
    (2023, 2, 29),
    (1, 1, 1),
    (1582, 10, 10),
    (0, 1, 1),
    (9999, 12, 31),
]
DATES += [(10000, 1, 1), (None, 1, 1), (2025, 1, 1), (2025, 1, 2), (2019, 13, 1)]
DATES += [(2020 + day % 3, 3, day) for day in range(1, 29)]

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 10)


def write_snapshot(folder: Path, **tables: list) -> Path:
    """Write all snapshot tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "feed_landing": _with_duplicates(rng, _generate_responses(rng)),
        "head_polls": _with_duplicates(rng, _generate_polls(rng)),
        "backfill_requests": _generate_backfill_requests(rng),
        "raw_comics": _generate_raw_rows(rng),
        **{
            name: _with_duplicates(rng, rows)
            for name, rows in _generate_marts(rng).items()
        },
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 40
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    day_offset = timedelta(days=rng.choice([0, 0, 1, 2, 3, 21, 22, 238]))
    time_offset = timedelta(
        minutes=30 * rng.randrange(8), microseconds=rng.randrange(2)
    )
    return START + day_offset + time_offset


def _generate_responses(rng: random.Random) -> list:
    rows = [(-5, MAX_BIGINT, START, 200, make_todays_comic(MAX_BIGINT))]
    for seq in [*range(-4, 500), *(2**50 + 1000 * step for step in range(100))]:
        num = HOT_ID if rng.random() < 0.33 else rng.choice(IDS)
        year, month, day = rng.choice(DATES)
        payload = comic(
            rng.choice([num] * 20 + [f" 0{num} ", None, "n/a", 0, -1, 2**63, 1.5]),
            title=rng.choice(TITLES + LONG_TITLES + ["Plain"] * 20),
            img=" image ",
            year=year,
            month=f"{month:02}",
            day=f" {day} ",
            **rng.choice(
                [{}, {}, {"Title": None}, {"panels": {"num": 1}}, {"alt": [1, "a"]}]
            ),
        )
        rows.append(
            (
                seq,
                rng.choice([num] * 9 + [None]),
                _random_timestamp(rng),
                rng.choice([200] * 10 + [304, 400, 404, 503, None]),
                payload if rng.random() < 0.85 else rng.choice(BAD_BODIES),
            )
        )
    return rows


def _generate_polls(rng: random.Random) -> list:
    rows = []
    for poll_id in range(400):
        polled_at = _random_timestamp(rng)
        published_at = polled_at - timedelta(days=rng.choice([0, 1, 1, 1, 2]))
        payload = comic(
            1,
            year=published_at.year,
            month=f"{published_at.month:02}",
            day=f" {published_at.day}",
        )
        run_id = 1 if rng.random() < 0.33 else rng.randrange(50)
        status = rng.choice([200] * 8 + [500, None])
        rows.append(
            (
                poll_id,
                run_id,
                polled_at,
                status,
                rng.choice([payload] * 40 + BAD_BODIES),
            )
        )
    return rows


def _generate_backfill_requests(rng: random.Random) -> list:
    starts = rng.choices([-3, 0, *IDS], k=80)
    ranges = [
        (start, min(start + rng.randrange(-2, 6), MAX_BIGINT)) for start in starts
    ]
    ranges += [(MAX_BIGINT - offset, None) for offset in (0, 1, 1, 2, 40)]
    return [
        (request_id, _random_timestamp(rng), *bounds)
        for request_id, bounds in enumerate(ranges)
    ]


def _generate_raw_rows(rng: random.Random) -> list:
    return [
        (num, *rng.choices(TITLES, k=5), *rng.choice(DATES))
        + (_maybe_null(rng, _random_timestamp(rng)),)
        for num in [-2, 0, *rng.sample(IDS[:-20], 60)]
    ]


def _generate_marts(rng: random.Random) -> dict[str, list]:
    days = [
        date(2001, 1, 1) + timedelta(days=9 * rng.randrange(130)) for _ in range(40)
    ]
    days += [date(2025, 1, 1), date(2099, 12, 31)]
    date_keys = [f"{day:%Y%m%d}" for day in days]
    comics = [
        (num, *rng.choices(TITLES, k=5), rng.choice(days))
        + (rng.choice([-1, 0, 4, 5, 5, 11, 2**31 - 1]), 5, START)
        for num in rng.choices(IDS + [HOT_ID] * 20, k=150)
    ]
    dates = [
        (date_key, day, day.year, day.month, day.day, day.isoweekday() % 7)
        + (rng.choice(["Q1", "Q2", "q1", "Q3 "]), f"{day:%A}", 1, day.weekday() > 4)
        for date_key, day in [*zip(date_keys, days), (date_keys[0], days[1])]
    ]
    facts = [
        (
            f"{num}-{date_key}",
            num,
            date_key,
            rng.choice([-5, 0, 20, 25, 55, 70, 2**31 - 1]),
        )
        + (rng.choice([-(2**31), -1, 0, 10000, 10001, 70000, *range(1, 10000, 417)]),)
        + (Decimal(rng.choice([-5, 9, 10, 100, 101, 999, *range(11, 100, 7)])) / 10,)
        for num, date_key in zip(
            rng.choices(IDS + [HOT_ID] * 60, k=500),
            rng.choices(date_keys + [date_keys[0]] * 20 + ["", "junk"], k=500),
        )
    ]
    tables = {"mart_comics": comics, "mart_dates": dates, "mart_facts": facts}
    return {
        name: [tuple(_maybe_null(rng, value) for value in row) for row in rows]
        for name, rows in tables.items()
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value
