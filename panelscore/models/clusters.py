"""K-means clustering of countries by pillar score."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import PILLARS
from panelscore.operators.composite import PILLAR_SCORE_COLUMNS
from panelscore.operators.keys import all_not_null
from panelscore.session import run_concurrently
from panelscore.sources.scratch import checkpointed

CENTRE_COLUMNS = [f"centre_{pillar.lower()}" for pillar in PILLARS]
Centres = list[tuple[float, ...]]

# Convergence tolerance: maximum distance, in score points, from a centre to its cluster's mean.
_TOLERANCE = 0.1


def _assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Add each point's nearest centre, 1-based ``cluster_id`` and squared distance (``cost``)."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(PILLAR_SCORE_COLUMNS, centre)
            ).alias("cost"),
            F.lit(cluster_id).alias("cluster_id"),
            *[F.lit(coord).alias(name) for name, coord in zip(CENTRE_COLUMNS, centre)],
        )
        for cluster_id, centre in enumerate(centres, start=1)
    ]
    return points.select("*", F.inline(F.array(F.array_min(F.array(*candidates)))))


def _fit_best_kmeans(points: DataFrame, k: int, starts: int) -> Centres:
    """Fit k-means with ``starts`` seeds and return the centres with the lowest training cost."""
    features = F.array(*PILLAR_SCORE_COLUMNS).cast("array<double>")
    vectors = points.select(array_to_vector(features).alias("features"))
    estimators = [
        KMeans(k=k, seed=seed, maxIter=50, tol=_TOLERANCE) for seed in range(starts)
    ]
    models = run_concurrently(
        points.sparkSession, *[partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(map(float, centre)) for centre in best_model.clusterCenters()]


def _refine_centres(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Iterate until centres converge to their cluster means, reseeding empty clusters if possible.

    A k-means fit guarantees neither convergence nor non-empty clusters. Each iteration lowers the
    cost, so the loop terminates.
    """
    mean = F.array(
        *[F.avg(F.col(name).cast("double")) for name in PILLAR_SCORE_COLUMNS]
    )
    while True:
        cluster_stats = (
            _assign_clusters(points, centres)
            .groupBy("cluster_id")
            .agg(
                mean.alias("mean"),
                F.max(F.array("cost", *PILLAR_SCORE_COLUMNS)).alias("farthest"),
            )
            .take(k)
        )
        cost, *farthest = max(row.farthest for row in cluster_stats)
        reseeded_centres = (
            [tuple(farthest)] if len(cluster_stats) < k and cost > 1e-9 else []
        )
        active_centres = [centres[row.cluster_id - 1] for row in cluster_stats]
        means = [tuple(row.mean) for row in cluster_stats]
        if (
            not reseeded_centres
            and max(map(math.dist, active_centres, means)) <= _TOLERANCE
        ):
            return active_centres
        centres = means + reseeded_centres


def cluster_countries(scores: DataFrame, k: int = 5, starts: int = 3) -> DataFrame:
    """Cluster one year's countries that have all pillar scores.

    Cluster 1 has the highest-scoring centre.
    """
    points = checkpointed(
        scores.filter(all_not_null(PILLAR_SCORE_COLUMNS)).select(
            "country_code", *PILLAR_SCORE_COLUMNS
        )
    )
    centres = [(0.0,) * len(PILLARS)]
    if not points.isEmpty():
        centres = _refine_centres(points, _fit_best_kmeans(points, k, starts), k)
    return _assign_clusters(points, sorted(centres, key=sum, reverse=True)).drop("cost")
