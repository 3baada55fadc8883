"""Models trained on the fact table: linear regression of views and k-means clustering of comics."""

import logging
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.measures import DEFAULT_SEED
from feedmart.operators.reshaping import build_struct
from feedmart.plans.reports import star
from feedmart.sources.scratch import checkpoint_eagerly

LOG = logging.getLogger(__name__)

Point = Sequence[float]

# Clustering has converged once at most this fraction of comics would be reassigned.
UNSETTLED_SHARE = 0.02
MAX_STEPS = 100

# Refit with a new seed if the within-cluster share of the variance exceeds this threshold.
POOR_FIT = 0.6
FIT_ATTEMPTS = 5


def expected_views(facts: DataFrame, dates: DataFrame, today: date) -> DataFrame:
    """Return the least-squares fit of views on cost, year and weekend flag, for prior years only.

    Facts with identical features are aggregated into one weighted row, which gives the same fit.
    """
    feature_cols = ["cost_euros", "published_year", "is_weekend"]
    valid_facts = facts.filter(star.views_in_range()).dropna(subset="cost_euros")
    past_dates = dates.filter(F.col("published_year") < today.year).dropna(
        subset="is_weekend"
    )
    training_df = checkpoint_eagerly(
        star.join_weighted_dimension(
            valid_facts, past_dates, "date_key", "published_year", "is_weekend"
        )
        .groupBy(*feature_cols)
        .agg(
            F.sum("copies").alias("facts"),
            F.sum(F.col("views") * F.col("copies")).alias("views"),
        )
    )
    return training_df.select(
        *feature_cols,
        "facts",
        (F.col("views") / F.col("facts")).alias("avg_views"),
        _fit_least_squares(
            training_df, feature_cols, weight="facts", outcome_sum="views"
        ).alias("expected_views"),
    )


def _fit_least_squares(
    training_df: DataFrame, feature_cols: Sequence[str], weight: str, outcome_sum: str
) -> Column:
    """Solve the normal equations for integer features and an intercept; return the prediction.

    Spark sums the moments exactly and they are centred in integer arithmetic, so constant or
    collinear features are detected reliably and do not affect the prediction.
    """
    terms = [F.lit(1), *(F.col(name).cast("bigint") for name in feature_cols)]
    weight_col, outcome_col = (
        F.col(name).cast("decimal(19,0)") for name in (weight, outcome_sum)
    )
    equations = [
        F.array(
            *(F.sum(weight_col * (left * right)) for right in terms),
            F.sum(outcome_col * left),
        )
        for left in terms
    ]
    moments = np.array(
        [[int(v or 0) for v in row] for row in training_df.agg(*equations).first()],
        object,
    )
    total_weight = max(moments[0, 0], 1)
    totals = moments[0, 1:]
    centred = (total_weight * moments[1:, 1:] - np.outer(totals[:-1], totals)).astype(
        float
    )
    scale = np.sqrt(np.maximum(np.diag(centred), 1))
    correlations = centred[:, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlations, centred[:, -1] / scale, rcond=1e-13)[0] / scale
    )
    *means, mean_outcome = (value / total_weight for value in totals)
    effects = (
        (term - mean) * float(slope)
        for term, mean, slope in zip(terms[1:], means, slopes)
    )
    return sum(effects, F.lit(mean_outcome))


def cluster_comics(facts: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each comic a k-means ``segment`` based on its average cost, views and review score.

    Features are scaled to unit standard deviation first so that they carry equal weight.
    """
    feature_measures = {
        "avg_cost": "cost_euros",
        "avg_views": "views",
        "avg_reviews": "reviews",
    }
    non_null_facts = facts.dropna(subset=["comic_id", "cost_euros"])
    comics = checkpoint_eagerly(
        star.compute_subtotals(
            non_null_facts.filter(star.views_in_range() & star.reviews_in_range()),
            "comic_id",
        )
        .groupBy("comic_id")
        .agg(
            *(
                star.average(measure).alias(name)
                for name, measure in feature_measures.items()
            )
        )
    )
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in feature_measures
    )
    comic_count, *stddevs = comics.agg(F.count("*"), *stddev_exprs).first()
    features = [
        F.col(name) / stddev
        for name, stddev in zip(feature_measures, stddevs)
        if stddev
    ]
    if not features:
        return comics.withColumn("segment", F.lit(0))
    centroids = _refine_centroids(
        comics, features, _fit_centroids(comics, features, comic_count, k, seed), k
    )
    return comics.withColumn(
        "segment", _nearest_centroid(features, centroids)["segment"]
    )


def _fit_centroids(
    comics: DataFrame, features: Sequence[Column], size: int, k: int, seed: int
) -> list[Point]:
    features_df = comics.select(array_to_vector(F.array(*features)).alias("features"))
    models = []
    for attempt in range(FIT_ATTEMPTS):
        models.append(KMeans(k=k, seed=seed + attempt, tol=0.02).fit(features_df))
        if models[-1].summary.trainingCost <= POOR_FIT * size * len(features):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if (
        unexplained_ratio := best_model.summary.trainingCost / (size * len(features))
    ) > POOR_FIT:
        LOG.warning(
            "poor segments: %.0f%% of the variance lies within them",
            100 * unexplained_ratio,
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _refine_centroids(
    comics: DataFrame, features: Sequence[Column], centroids: list[Point], k: int
) -> list[Point]:
    """Run further k-means iterations until no cluster is empty and the assignments converge.

    MLlib tests convergence on centroid movement and may leave empty clusters. Their centroids are
    reinitialised at the comic farthest from its nearest centroid. Each iteration collects one row
    per cluster to the driver.
    """
    feature_array = F.array(*features)
    for _ in range(MAX_STEPS):
        nearest = _nearest_centroid(features, centroids)
        clusters = (
            comics.groupBy(nearest["segment"].alias("segment"))
            .agg(
                F.array(*(F.avg(feature) for feature in features)).alias("mean"),
                F.array(
                    *(F.min(feature) < F.max(feature) for feature in features)
                ).alias("varies"),
            )
            .orderBy("segment")
            .collect()
        )
        new_centroids = [cluster.mean for cluster in clusters]
        splittable_ids = [
            cluster.segment for cluster in clusters if any(cluster.varies)
        ]
        if len(clusters) < k and splittable_ids:
            candidates_df = comics.filter(nearest["segment"].isin(splittable_ids))
            farthest_point = F.max_by(
                feature_array, _nearest_centroid(features, new_centroids)["distance"]
            )
            new_centroids.append(candidates_df.agg(farthest_point).first()[0])
        elif len(clusters) == len(centroids):
            is_reassigned = (
                _nearest_centroid(features, new_centroids)["segment"]
                != nearest["segment"]
            )
            if (
                comics.agg(F.avg(is_reassigned.cast("int"))).first()[0]
                <= UNSETTLED_SHARE
            ):
                return centroids
        centroids = new_centroids
    raise RuntimeError(f"the segments did not settle in {MAX_STEPS} steps")


def _nearest_centroid(features: Sequence[Column], centroids: Sequence[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    candidates = (
        build_struct(
            distance=sum(
                (feature - coord) * (feature - coord)
                for feature, coord in zip(features, centroid)
            ),
            segment=F.lit(cluster_id),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))
