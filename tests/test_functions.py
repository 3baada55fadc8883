"""Test column functions against Python's built-in string and date handling."""

import sys
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from feedmart.functions import dates, measures, schedule, text
from tests.building import make_df
from tests.comparing import collect_sorted

DAYS = [date(2023, 12, 20) + timedelta(days=offset) for offset in range(400)]
DAYS += [date(1, 1, 8), date(1582, 10, 10), date(9999, 12, 20)]


def test_whitespace_matches_python_isspace():
    whitespace = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    )
    assert text.WHITE_SPACE == whitespace


def test_text_functions_strip_and_count_by_code_point(spark):
    samples = [f"{space}a{space}b{space}{space}" for space in text.WHITE_SPACE]
    samples += [
        "",
        text.WHITE_SPACE,
        "\u200bx\ufeff",
        "Caf\xe9 2",
        "\U0001f600\u212a",
        "\xe0",
    ]
    value = F.col("value")
    result = make_df(spark, {"value": "string"}, zip(samples)).select(
        value,
        text.strip_whitespace(value),
        text.letter_count(value),
        text.char_count(value),
    )
    assert collect_sorted(result) == sorted(
        (
            sample,
            sample.strip(),
            sum(c.isascii() and c.isalpha() for c in sample),
            len(sample),
        )
        for sample in samples
    )


def test_date_from_parts_returns_null_for_invalid_dates(spark):
    valid = [(2024, 2, 29), (1, 1, 1), (9999, 12, 31), (1582, 10, 10)]
    invalid = [
        (2023, 2, 29),
        (1900, 2, 29),
        (0, 1, 1),
        (10000, 1, 1),
        (2024, 13, 1),
        (2024, 1, 0),
    ]
    invalid += [(None, 1, 1), (2024, None, 1), (2024, 1, 2**31 - 1)]
    parts_df = make_df(
        spark, dict.fromkeys(["year", "month", "day"], "int"), valid + invalid
    )
    actual = [row[0] for row in parts_df.select(dates.date_from_parts()).collect()]
    assert actual == [date(*parts) for parts in valid] + [None] * len(invalid)


def test_calendar_attributes(spark):
    attributes = (
        dates.date_key,
        dates.day_of_week,
        dates.quarter_label,
        dates.day_name,
        dates.day_of_year,
        dates.is_weekend,
    )
    days_df = make_df(spark, {"day": "date"}, zip([None, *DAYS]))
    expected = [
        (
            day.isoformat().replace("-", ""),
            day.isoweekday() % 7,
            f"Q{(day.month + 2) // 3}",
            f"{day:%A}",
            day.timetuple().tm_yday,
            day.weekday() > 4,
        )
        for day in sorted(DAYS)
    ]
    result = days_df.select(*(attribute(F.col("day")) for attribute in attributes))
    assert collect_sorted(result) == [(None, None, None, None, None, False), *expected]


def test_schedule_arithmetic_matches_brute_force(spark):
    def run_days(start, length):
        days = (start + timedelta(days=offset) for offset in range(length + 1))
        return [day for day in days if day.weekday() in (0, 2, 4)]

    spans = [
        (start, length) for start in DAYS[:14] for length in (*range(-9, 16), 1000)
    ]
    start = F.col("first")
    result = make_df(spark, {"first": "date", "length": "int"}, spans).select(
        start,
        "length",
        schedule.run_days_between(start, F.date_add(start, "length")),
        schedule.is_run_day(start),
        schedule.next_run_after(start),
    )
    assert collect_sorted(result) == [
        (
            day,
            n,
            len(run_days(day, n)),
            bool(run_days(day, 0)),
            run_days(day + timedelta(1), 7)[0],
        )
        for day, n in spans
    ]


def test_seconds_between_ignores_daylight_saving(spark):
    start = dates.timestamp_literal(datetime(2024, 3, 10, 1, 0, 0, 1))
    end = dates.timestamp_literal(
        datetime(2024, 3, 10, 5, tzinfo=timezone(timedelta(hours=1)))
    )
    forward = dates.seconds_between(start, end)
    backward = dates.seconds_between(end, start)
    result = spark.range(1).select(forward, backward)
    assert collect_sorted(result) == [(10799, -10799)]


def test_surrogate_key_unit_cost_and_round_down(spark):
    null = F.lit(None).cast("int")
    result = spark.range(1).select(
        measures.surrogate_key(F.lit(7), F.lit("20060101")),
        measures.surrogate_key(F.lit(7), null),
        measures.unit_cost(F.lit(3)),
        measures.unit_cost(null),
        measures.round_down(F.lit(-1), 25),
        measures.round_down(F.lit(-(2**31)), 1000),
    )
    assert collect_sorted(result) == [("7-20060101", "7-", 15, None, -25, -2147484000)]
