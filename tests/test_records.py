"""Test response parsing, cleaning and validation. The malformed payloads are synthetic."""

import json
import random

import pytest

from feedmart.plans.ingest import records
from feedmart.plans.monitoring.changes import schema_drift
from feedmart.schemas import COMIC_SCHEMA, RESPONSE_SCHEMA
from tests.building import MAX_BIGINT, NOW, comic, make_df, responses, make_todays_comic
from tests.comparing import collect_sorted

NON_RECORD_PAYLOADS = [
    None,
    "",
    "{}",
    " {\n} ",
    "[]",
    '[{"num": 1}]',
    "null",
    '"busy"',
    "<html></html>",
    '{"num": 1, "title": "cut of',
    '{"num": 1} trailing',
    '{"num": 1}{"num": 2}',
    '{"num": 1}, {"num": 2}',
    '{"num": 1}, null',
    '{"num": 1}]}',
    '{"num":6},null]} junk',
    '{"num":7},null],"x":[1',
    '{"num":8},{"num":"seal"}]}',
    '{"num": 1, 1.5: 2}',
    '{"num": 01.5}',
    '{"num": 1.5.5}',
    '{"num": 1.5, "title": 1.}',
    '{"num": 1,}',
    '{"num": 01}',
    '{"num": NaN}',
    "{\"num\": 1, 'title': 'single'}",
    '{"title": "bad \\q, "num": 1}',
    '{"ignored": "raw\nline break"}',
]


def test_parse_records_accepts_only_well_formed_non_empty_objects(spark):
    landing_df = responses(spark, *NON_RECORD_PAYLOADS, ' \n{"unexpected": null}\r\n')
    assert collect_sorted(records.parse_records(landing_df), "arrival_seq") == [
        (len(NON_RECORD_PAYLOADS) + 1,)
    ]


def test_outcome_matches_json_parser_on_mutated_payloads(spark):
    def is_record(payload):
        try:
            value = json.loads(payload)
        except ValueError:
            return False
        return isinstance(value, dict) and bool(value)

    rng = random.Random(5)
    valid_json = '{"num": 12, "a": [1, -0.5e3, {"b": "\\n"}], "c": 1.25, "title": "x"}'
    payloads = []
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        patch = "".join(rng.choices('{}[]",:\\ 0n.e-', k=rng.randrange(3)))
        payloads.append(
            valid_json[:start] + patch + valid_json[start + rng.choice([0, 1, 2, 99]) :]
        )
    outcomes = records.with_outcome(responses(spark, *payloads)).collect()
    assert [
        row.payload for row in outcomes if row.succeeded != is_record(row.payload)
    ] == []


def test_error_status_drops_response_with_valid_payload(spark):
    statuses = [200, 399, 400, 503, None]
    rows = [(seq, 1, NOW, status, comic(1)) for seq, status in enumerate(statuses)]
    parsed_df = records.parse_records(make_df(spark, RESPONSE_SCHEMA, rows))
    assert collect_sorted(parsed_df, "http_status") == [(200,), (399,)]


def test_fields_are_top_level_case_sensitive_and_use_last_duplicate_key(spark):
    payload = """{
        "panels": {"num": 9, "img": "nested"}, "Title": "other case", "num": 1, "num": "2",
        "title": 2048, "alt": {"a" : [1, true]}, "news": "old", "news": null, "link": "a\\/b\\n"
    }"""
    parsed_df = records.parse_records(responses(spark, payload))
    assert collect_sorted(parsed_df, "num", "title", "alt", "img", "news", "link") == [
        (2, "2048", '{"a":[1,true]}', None, None, "a/b\n")
    ]


def test_numeric_literals_preserve_original_formatting(spark):
    numbers = [
        "12345678.9",
        "1.10",
        "1e400",
        "-0.0",
        "2E-3",
        "9" * 30,
        '[1.10,{"a":1e2},"3.50"]',
    ]
    string_fields = '"alt": "a \\" 1.50, \\\\", "link": "' + "\\n" * 30_000 + '"'
    payloads = (
        f'{{"num": 7, "x": 0.5, {string_fields}, "title": {number}\n}}'
        for number in numbers
    )
    parsed_df = records.parse_records(responses(spark, *payloads))
    assert collect_sorted(parsed_df, "arrival_seq", "num", "alt", "title") == [
        (seq, 7, 'a " 1.50, \\', number) for seq, number in enumerate(numbers, 1)
    ]


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark):
    landing_df = responses(
        spark, '{"a": null, "a": 1, "b": 1, "b": null}', '{"a": null}'
    )
    unexpected_df = schema_drift(landing_df).filter("NOT is_expected")
    counts = collect_sorted(
        unexpected_df, "key_name", "present", "null_values", "absent"
    )
    assert counts == [("a", 2, 1, 0), ("b", 1, 1, 1)]


def test_clean_batch_keeps_and_cleans_first_record_per_id(spark):
    first = comic(
        1, title="\u3000 Night  Shift\t", safe_title="None", alt=" ", img=" x ", day="x"
    )
    batch_df = records.clean_batch(
        responses(spark, first, comic(1), comic(None), comic(0))
    )
    assert batch_df.dtypes == list(COMIC_SCHEMA.items())
    assert collect_sorted(batch_df) == [
        (1, "Night  Shift", "None", None, " x ", None, None, None, 2024, 6, None)
    ]


def test_validation_assigns_first_matching_reject_reason(spark):
    cases = [
        (comic(MAX_BIGINT), None),
        (comic(" 007 ", year=2024, month="02", day=" 29 "), None),
        (comic(1, title=None), None),
        (comic(1, year="9999"), None),
        (comic(1, title=" " + "\U0001f600" * 255 + " "), None),
        (comic(MAX_BIGINT + 1), "bad_key"),
        (comic(0, month="x"), "bad_key"),
        (comic(1.5), "bad_key"),
        (comic(True), "bad_key"),
        (comic(1, day="3.0"), "bad_date_part"),
        (comic(1, year=2**31), "bad_date_part"),
        (comic(1, month=None, title="x" * 256), "bad_date_part"),
        (comic(1, year="0"), "impossible_date"),
        (comic(1, month="2", day="30", title="x" * 256), "impossible_date"),
        (comic(1, title=None, safe_title="x" * 256), "title_too_long"),
    ]
    payloads, reasons = zip(*cases)
    validated_df = records.validate_records(
        records.parse_records(responses(spark, *payloads))
    )
    assert collect_sorted(validated_df, "arrival_seq", "reason") == list(
        enumerate(reasons, 1)
    )


@pytest.mark.parametrize(
    ("newest", "published"),
    [
        (make_todays_comic("10"), True),
        (comic(10), False),
        (comic(10, year=None), False),
    ],
)
def test_get_latest_record_returns_first_arrival_of_max_id(spark, newest, published):
    landing_df = responses(spark, make_todays_comic(9), newest, make_todays_comic(10))
    latest_df = records.latest_record(landing_df, NOW.date())
    assert collect_sorted(latest_df, "num", "arrival_seq", "published_today") == [
        (10, 2, published)
    ]
