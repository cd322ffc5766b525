"""Indicator correlations, redundancy groups and PCA-based weights."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import PILLARS
from panelscore.models.profiles import (
    Axes,
    build_profiles,
    pair_moments,
    to_square_matrix,
)
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import COUNTRY_YEAR_KEY

MIN_PAIRS = 30


def pairwise_correlations(scored: ScoredPanel, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Compute the correlation of each indicator pair over the country-years that have both."""
    axes = Axes.of(scored)
    return (
        pair_moments(build_profiles(scored, axes), axes)
        .filter((F.col("a") < F.col("b")) & (F.col("pair_count") >= min_pairs))
        .select(
            axes.code_at("a").alias("indicator_a"),
            axes.code_at("b").alias("indicator_b"),
            F.col("pair_count").cast("bigint"),
            "correlation",
        )
    )


def transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    """Return the reachability matrix for an adjacency matrix. Every node can reach itself."""
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    return reachable


def redundant_groups(
    scored: ScoredPanel, min_correlation: float = 0.85, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Group scored indicators into connected components linked by high absolute correlation."""
    axes = Axes.of(scored)

    def find_connected_components(moments: pa.Table) -> pa.Table:
        pair_counts = to_square_matrix(moments, len(axes), "pair_count")
        abs_correlation = np.abs(to_square_matrix(moments, len(axes), "correlation"))
        adjacency = (pair_counts >= min_pairs) & (abs_correlation >= min_correlation)
        np.fill_diagonal(adjacency, False)
        reachable = transitive_closure(adjacency)
        codes = pa.array(axes.codes)
        groups = {
            "indicator_code": codes,
            "group_code": codes.take(reachable.argmax(axis=1)),
            "group_size": reachable.sum(axis=1),
            "link_count": adjacency.sum(axis=1),
        }
        return pa.table(groups).filter(pair_counts.diagonal() > 0)

    schema = (
        "indicator_code string, group_code string, group_size bigint, link_count bigint"
    )
    return (
        pair_moments(build_profiles(scored, axes), axes)
        .groupBy("group")
        .applyInArrow(find_connected_components, schema)
        .join(scored.scale, "indicator_code")
        .select(
            "indicator_code", "esg_category", "group_code", "group_size", "link_count"
        )
    )


def _first_principal_component(
    moments: pa.Table, size: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the observed axes and the first component's loadings and explained variance ratio.

    The loadings and ratio are NaN if there is no variance. Missing scores are mean-imputed and add
    nothing to the centred sums, so the scatter matrix can be derived from the observed pairs alone.
    """
    counts = to_square_matrix(moments, size, "pair_count")
    observed_axes = np.flatnonzero(counts.diagonal())
    submatrix_idx = np.ix_(observed_axes, observed_axes)
    counts = counts[submatrix_idx]
    sums = to_square_matrix(moments, size, "sum_a", "sum_b")[submatrix_idx]
    has_variance = (
        to_square_matrix(moments, size, "variance_a").diagonal()[observed_axes] > 0
    )
    if not has_variance.any():
        return observed_axes, np.full(len(observed_axes), np.nan), np.nan
    means = sums.diagonal() / counts.diagonal()
    products = to_square_matrix(moments, size, "product")[submatrix_idx]
    scatter = (
        products - sums * means - (sums * means).T + counts * np.outer(means, means)
    )
    scatter *= np.outer(has_variance, has_variance)
    eigvals, eigvecs = np.linalg.eigh(scatter)
    loadings = eigvecs[:, -1] if eigvecs[:, -1].sum() >= 0 else -eigvecs[:, -1]
    return observed_axes, loadings, eigvals[-1] / scatter.trace()


def component_weights(scored: ScoredPanel) -> DataFrame:
    """Derive weights within each pillar from the first principal component of its baseline scores."""
    axes = Axes.of(scored)

    def compute_weights(moments: pa.Table) -> pa.Table:
        observed_axes, loadings, explained_ratio = _first_principal_component(
            moments, len(axes)
        )
        null_mask = np.isnan(loadings)
        return pa.table(
            {
                "esg_category": [PILLARS[moments["group"][0].as_py() - 1]]
                * len(observed_axes),
                "indicator_code": [axes.codes[index] for index in observed_axes],
                "loading": pa.array(loadings, mask=null_mask),
                "weight": pa.array(loadings**2, mask=null_mask),
                "explained_share": pa.array(
                    np.full(len(observed_axes), explained_ratio), mask=null_mask
                ),
            }
        )

    baseline = scored.in_years(*scored.config.baseline_years)
    pillar = F.array_position(F.lit(list(PILLARS)), F.col("esg_category"))
    schema = (
        "esg_category string, indicator_code string, loading double, weight double,"
        " explained_share double"
    )
    moments = pair_moments(
        build_profiles(baseline, axes, [*COUNTRY_YEAR_KEY, "esg_category"]),
        axes,
        pillar,
    )
    return moments.groupBy("group").applyInArrow(compute_weights, schema)
