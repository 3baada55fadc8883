"""Test every named query against reference SQL on sample, edge-case and empty datasets."""

import pytest

from feedmart.catalog import QUERIES
from feedmart.statements import load_statement
from tests.comparing import assert_matches_sql, collect_sorted, run_sql

# Views and reviews are randomly generated, so the reference SQL omits them; test_marts covers them.
RANDOM_MEASURE_QUERIES = {
    "fact_comic_metrics": "fact_keys_and_cost",
    "scheduled_refresh": "refreshed_facts",
}
SEPARATELY_TESTED_QUERIES = {
    "approx_distinct_ids",
    "comic_segments",
    "document_warehouse",
    "refresh_run_history",
    "views_regression",
}


def assert_query_matches_its_sql(spark, folder, name):
    result = QUERIES[name](spark, folder)
    if name in RANDOM_MEASURE_QUERIES:
        result = result.drop("views", "reviews")
    assert_matches_sql(
        result, folder, load_statement(RANDOM_MEASURE_QUERIES.get(name, name))
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SEPARATELY_TESTED_QUERIES))
def test_query_matches_reference_sql(spark, snapshot_folder, name):
    assert_query_matches_its_sql(spark, snapshot_folder, name)


def test_approx_distinct_ids_are_within_tolerance(spark, snapshot_folder):
    estimates_df = QUERIES["approx_distinct_ids"](spark, snapshot_folder)
    columns, exact_rows = run_sql(snapshot_folder, load_statement("exact_distinct_ids"))
    assert estimates_df.dtypes == columns
    for estimate, exact in zip(
        collect_sorted(estimates_df), sorted(exact_rows), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03, abs=1)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
