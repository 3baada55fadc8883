"""Tests that each data quality check finds and counts violations, and passes valid edge cases."""

from datetime import date

import pytest

from feedmart.operators import checks
from tests.building import make_df
from tests.comparing import collect_sorted

TODAY = date(2025, 1, 1)

SALES_SCHEMA = {
    "sale": "int",
    "item": "int",
    "price": "int",
    "size": "string",
    "sold_on": "date",
}
SALES = [
    (1, 1, 10, "S", TODAY),
    (1, 1, 11, "XL", date(2025, 1, 2)),
    (1, 1, 11, "XL", None),
    (None, 9, 0, "", TODAY),
    (None, 9, -1, None, TODAY),
    (2, None, 10, None, TODAY),
    (3, 2, None, "M", TODAY),
]
ITEMS = [(1, 2), (1, 2), (1, None), (2, 4), (None, 1)]

FAILURE_CASES = [
    (checks.Unique("sales", "sale"), [(1, 3)]),
    (checks.NotNull("sales", "size"), [SALES[4], SALES[5]]),
    (checks.NotFuture("sales", "sold_on", TODAY), [SALES[1]]),
    (checks.AcceptedValues("sales", "size", ("S", "M")), [("", 1), ("XL", 2)]),
    (checks.InRange("sales", "price", 0, 10), [(-1,), (11,)]),
    (
        checks.Relationship("sales", "item", "items"),
        [(9, None, -1, None, TODAY), (9, None, 0, "", TODAY)],
    ),
    (
        checks.Reconciles("sales", "price", "items", "item", "weight", 5),
        [(1, 11, 10)] * 4,
    ),
    (checks.InRange("items", "weight", 1, 4), []),
]


@pytest.fixture
def models(spark):
    items_df = make_df(spark, {"item": "int", "weight": "int"}, ITEMS)
    return {"sales": make_df(spark, SALES_SCHEMA, SALES), "items": items_df}


@pytest.mark.parametrize(("check", "violations"), FAILURE_CASES)
def test_check_returns_expected_violations(models, check, violations):
    assert collect_sorted(check.violations(models)) == violations


def test_report_counts_violations_per_check(models):
    report_df = checks.run_checks([check for check, _ in FAILURE_CASES], models)
    assert collect_sorted(report_df) == sorted(
        (check.model, check.name, check.column, len(violations), not violations)
        for check, violations in FAILURE_CASES
    )


def test_counts_many_to_many_failures_without_join_explosion(spark):
    num_rows = 200_000
    models = {
        "sales": spark.range(num_rows).selectExpr("1 AS item", "int(id * 5) AS price"),
        "items": spark.range(num_rows).selectExpr("1 AS item", "int(id) AS weight"),
    }
    check = checks.Reconciles("sales", "price", "items", "item", "weight", 5)
    assert (
        checks.run_checks([check], models).first().failures
        == num_rows * num_rows - num_rows
    )
