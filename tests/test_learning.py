"""Test the regression and clustering models against row-level NumPy calculations."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from feedmart.plans.reports import learning, queries
from feedmart.schemas import DIM_DATE, FACT
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted, run_sql

TRAINING_PAIRS_SQL = """
    SELECT cost_euros, published_year, is_weekend, views
    FROM mart_facts JOIN mart_dates USING (date_key)
    WHERE views BETWEEN 0 AND 10000 AND published_year < 2025
        AND cost_euros IS NOT NULL AND is_weekend IS NOT NULL
"""
COMIC_MEANS_SQL = """
    SELECT comic_id, avg(cost_euros), avg(views), avg(reviews) FROM mart_facts
    WHERE comic_id IS NOT NULL AND cost_euros IS NOT NULL
        AND views BETWEEN 0 AND 10000 AND reviews BETWEEN 1 AND 10
    GROUP BY comic_id
"""


def assert_least_squares(result, pairs):
    expected = {}
    if pairs:
        data = np.array(pairs, float)
        features = (data[:, :3] - data[:, :3].mean(0)) / np.maximum(
            data[:, :3].std(0), 1e-9
        )
        design = np.column_stack([np.ones(len(data)), features])
        fitted = design @ np.linalg.lstsq(design, data[:, 3], rcond=1e-10)[0]
        for pair, prediction in zip(pairs, fitted):
            expected.setdefault(pair[:3], []).append((pair[3], prediction))
    actual = {row[:3]: row[3:] for row in collect_sorted(result)}
    assert actual.keys() == expected.keys()
    for features, samples in expected.items():
        assert actual[features] == pytest.approx(
            (len(samples), *np.mean(samples, 0)), rel=1e-8
        )


def assert_good_segments(rows):
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    varying_features = points[:, np.ptp(points, axis=0) > 0]
    scaled = varying_features / varying_features.std(0)
    distinct_count = len(np.unique(points, axis=0))
    assert (
        len({(*point, label) for point, label in zip(points, labels)}) == distinct_count
    )
    assert set(labels) == set(range(min(distinct_count, 5)))

    centroids = np.array(
        [scaled[labels == label].mean(0) for label in range(labels.max() + 1)]
    )
    sq_distances = ((scaled[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(1) + 1e-12) >= 0.95
    assert assigned_sq_distances.sum() <= 0.6 * ((scaled - scaled.mean(0)) ** 2).sum()


def test_views_regression_matches_least_squares(spark, snapshot_folder):
    pairs = run_sql(snapshot_folder, TRAINING_PAIRS_SQL)[1]
    assert_least_squares(queries.views_regression(spark, snapshot_folder), pairs)


@pytest.mark.parametrize(
    "pairs",
    [
        [(5, 2001, False, 70)],
        [(cost, 2001, False, cost * cost) for cost in range(9)],
        [(5 * n, 2000 + n, n > 2, 7 * n * n % 50) for n in (0, 1, 1, 2, 3, 5, 8)],
    ],
    ids=["one row", "constant inputs", "cost follows year"],
)
def test_views_regression_handles_constant_or_collinear_features(spark, pairs):
    columns = ("date_key", "cost_euros", "published_year", "is_weekend", "views")
    rows = [dict(zip(columns, (str(key), *pair))) for key, pair in enumerate(pairs)]
    facts_df = make_df(spark, FACT.schema, rows)
    dates_df = make_df(spark, DIM_DATE.schema, rows)
    assert_least_squares(
        learning.expected_views(facts_df, dates_df, date(2025, 1, 1)), pairs
    )


def test_comic_segments(spark, snapshot_folder):
    rows = collect_sorted(queries.comic_segments(spark, snapshot_folder))
    assert_same_rows(
        [row[:4] for row in rows], run_sql(snapshot_folder, COMIC_MEANS_SQL)[1]
    )
    if rows:
        assert_good_segments(rows)


@pytest.mark.parametrize(
    "points",
    [
        [(5, 100)] * 3,
        [(5, 100), (5, 100), (10, 100), (10, 900)],
        [(5, 100)] * 500 + [(5, 101), (5, 102), (5, 103), (2_000_000_000, 10000)],
    ],
    ids=["one point", "three points", "five points, one of them hot"],
)
def test_clustering_handles_few_distinct_points(spark, points):
    rows = [
        {
            "comic_id": comic_id,
            "cost_euros": cost,
            "views": views,
            "reviews": Decimal("3.3"),
        }
        for comic_id, (cost, views) in enumerate(points)
    ]
    assert_good_segments(
        collect_sorted(learning.cluster_comics(make_df(spark, FACT.schema, rows)))
    )


def test_clustering_logs_poor_fit_and_raises_on_non_convergence(
    spark, monkeypatch, caplog
):
    rows = [
        {"comic_id": n, "cost_euros": n, "views": n * n % 97, "reviews": Decimal("3.3")}
        for n in range(40)
    ]
    overrides = {
        "POOR_FIT": 0,
        "FIT_ATTEMPTS": 1,
        "UNSETTLED_SHARE": -1,
        "MAX_STEPS": 1,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(learning, name, value)
    with pytest.raises(RuntimeError, match="did not settle"):
        learning.cluster_comics(make_df(spark, FACT.schema, rows))
    assert "poor segments" in caplog.text
