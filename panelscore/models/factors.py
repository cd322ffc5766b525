"""A factor model of indicator scores for imputation and anomaly detection.

An area's standardized scores are modelled as a linear combination of a few latent factors plus
indicator-specific noise. The model is fitted to pairwise correlations, so missing values don't
need to be imputed first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions.rounding import as_points
from panelscore.models.profiles import (
    Axes,
    build_profiles,
    pack_score,
    pair_moments,
    to_square_matrix,
)
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import SERIES_KEY
from panelscore.sources.scratch import checkpointed

_FIT_ITERATIONS = 30
_MIN_NOISE = 0.1
_MAX_INLIER_DEVIATIONS = 4
_HALF_LIFE_YEARS = 2.5
# Profiles with a higher anomaly score are excluded when the model is refitted.
_MAX_INLIER_ANOMALY_SCORE = 2.0


@dataclass(frozen=True)
class FactorModel:
    """Per-indicator mean, standard deviation, factor loadings and noise variance (uniqueness)."""

    mean: np.ndarray
    spread: np.ndarray
    loadings: np.ndarray
    noise: np.ndarray

    @classmethod
    def fit(cls, moments: pa.Table, size: int, num_factors: int) -> FactorModel:
        """Fit by principal axis factoring, shrinking small-sample correlations toward zero."""
        counts = to_square_matrix(moments, size, "pair_count")
        correlation = (
            to_square_matrix(moments, size, "correlation")
            * np.maximum(counts - 2, 0)
            / (counts + 2)
        )
        noise = np.full(size, 0.5)
        for _ in range(_FIT_ITERATIONS):
            np.fill_diagonal(correlation, 1 - noise)
            eigvals, eigvecs = np.linalg.eigh(correlation)
            loadings = eigvecs[:, -num_factors:] * np.sqrt(
                np.maximum(eigvals[-num_factors:], 0)
            )
            noise = np.clip(1 - np.square(loadings).sum(axis=1), _MIN_NOISE, 1)
        mean = to_square_matrix(moments, size, "sum_a").diagonal() / np.maximum(
            counts.diagonal(), 1
        )
        return cls(
            mean,
            np.sqrt(to_square_matrix(moments, size, "variance_a").diagonal()),
            loadings,
            noise,
        )

    def standardize(
        self, scores: np.ndarray, present: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return z-scores and a mask of the observed values of non-constant indicators."""
        valid_mask = present * (self.spread > 0)
        z_scores = (scores - self.mean) / np.where(self.spread > 0, self.spread, 1)
        return valid_mask * z_scores, valid_mask

    def expect(self, z_scores: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
        """Predict every indicator's z-score from each profile's most likely factor scores."""
        size, num_factors = self.loadings.shape
        outer = np.einsum("ia,ib->iab", self.loadings, self.loadings).reshape(size, -1)
        precision = ((valid_mask / self.noise) @ outer).reshape(
            -1, num_factors, num_factors
        )
        projection = (z_scores / self.noise) @ self.loadings
        factor_scores = np.linalg.solve(
            precision + np.eye(num_factors), projection[..., None]
        )[..., 0]
        return factor_scores @ self.loadings.T


def fit_model(profiles: DataFrame, axes: Axes, num_factors: int) -> FactorModel | None:
    """Fit a factor model to the profiles, or return None if there are no profiles."""

    def fit(moments: pa.Table) -> pa.Table:
        model = FactorModel.fit(moments, len(axes), num_factors)
        return pa.table(
            {name: [values.tolist()] for name, values in vars(model).items()}
        )

    schema = (
        "mean array<double>, spread array<double>, loadings array<array<double>>,"
        " noise array<double>"
    )
    params = (
        pair_moments(profiles, axes).groupBy("group").applyInArrow(fit, schema).first()
    )
    return FactorModel(*map(np.array, params)) if params else None


def _recency_weighted_means(scored: ScoredPanel) -> DataFrame:
    """Return each series' recency-weighted mean ``score`` and report-year ``current`` score, if any."""
    report_year = scored.config.report_year
    weight = F.pow(0.5, (report_year - F.col("year")) / _HALF_LIFE_YEARS)
    return (
        scored.in_years(scored.config.first_year, report_year)
        .cells()
        .groupBy(*SERIES_KEY)
        .agg(
            F.round(F.sum(weight * F.col("score")) / F.sum(weight))
            .cast("int")
            .alias("score"),
            F.max(F.when(F.col("year") == report_year, F.col("score"))).alias(
                "current"
            ),
        )
    )


def _collect_packed_scores(condition: Column, score_col: str) -> Column:
    return F.collect_list(
        F.when(condition, pack_score(F.col("axis"), F.col(score_col)))
    )


def _impute_batch(
    batch: pa.RecordBatch, axes: Axes, model: FactorModel, baseline: np.ndarray
) -> pa.RecordBatch:
    """Return one imputed row per country in the batch and unreported indicator."""
    z_scores, valid_mask = model.standardize(*axes.unpack(batch))
    clipped = np.clip(z_scores, -_MAX_INLIER_DEVIATIONS, _MAX_INLIER_DEVIATIONS)
    predicted = baseline + model.spread * np.where(
        valid_mask, z_scores, model.expect(clipped, valid_mask)
    )
    _, reported = axes.unpack(batch, "reported")
    actual, held_out = axes.unpack(batch, "withheld")
    country_idx, indicator_idx = missing = np.nonzero(
        (reported == 0) & ~np.isnan(baseline)
    )
    return pa.record_batch(
        {
            "country_code": batch["country_code"].take(country_idx),
            "indicator_code": pa.array(axes.codes).take(indicator_idx),
            "predicted_score": predicted[missing] / 100,
            "actual_score": pa.array(
                actual[missing].astype(np.int32), mask=held_out[missing] == 0
            ),
            "baseline_score": baseline[indicator_idx] / 100,
        }
    )


def impute_report_year(
    scored: ScoredPanel, is_held_out: Column, num_factors: int = 4
) -> DataFrame:
    """Impute missing report-year indicator scores for each reporting country.

    A country's factors are inferred from the recency-weighted means of its series over all years.
    If it reported the indicator in any earlier year, that series' mean is used instead. Series
    matching ``is_held_out`` are excluded from fitting and inference, and their report-year score is
    returned as ``actual_score``. ``baseline_score`` is the indicator's mean.
    """
    axes = Axes.of(scored)
    series = checkpointed(
        _recency_weighted_means(scored).withColumn(
            "axis", axes.axis_of("indicator_code")
        )
    )
    profiles = checkpointed(
        series.groupBy("country_code").agg(
            _collect_packed_scores(~is_held_out, "score").alias("cells"),
            _collect_packed_scores(~is_held_out, "current").alias("reported"),
            _collect_packed_scores(is_held_out, "current").alias("withheld"),
        )
    )
    model = fit_model(profiles, axes, num_factors)
    training_means = (
        series.filter(~is_held_out).groupBy("indicator_code").agg(F.avg("current"))
    )
    means = dict(training_means.take(len(axes)))
    baseline = np.array([means.get(code) for code in axes.codes], dtype=float)
    estimates = profiles.filter(F.size("reported") > 0).mapInArrow(
        lambda batches: (
            _impute_batch(b, axes, model, baseline) for b in axes.in_blocks(batches)
        ),
        "country_code string, indicator_code string, predicted_score double, actual_score int,"
        " baseline_score double",
    )
    return estimates.withColumn("actual_score", as_points(F.col("actual_score")))


def _compute_anomaly_scores(
    model: FactorModel, scores: np.ndarray, present: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each profile's anomaly score and identify its most anomalous indicator."""
    z_scores, valid_mask = model.standardize(scores, present)
    expected = model.expect(z_scores, valid_mask)
    residuals = valid_mask * (z_scores - expected)
    squared_distance = np.maximum((z_scores * residuals / model.noise).sum(axis=1), 0)
    # The Wilson-Hilferty transform makes profiles of different sizes comparable.
    dof = np.maximum(valid_mask.sum(axis=1), 1)
    variance = 2 / (9 * dof)
    outlier_axis = np.argmax(np.square(residuals) / model.noise + present, axis=1)
    outlier_idx = np.arange(len(scores)), outlier_axis
    return {
        "cell_count": present.sum(axis=1).astype(np.int64),
        "surprise": (np.cbrt(squared_distance / dof) - 1 + variance)
        / np.sqrt(variance),
        "oddest_indicator": outlier_axis.astype(np.int32),
        "reported_score": scores[outlier_idx] / 100,
        "expected_score": (model.mean + model.spread * expected)[outlier_idx] / 100,
    }


def _with_anomaly_scores(
    profiles: DataFrame, axes: Axes, model: FactorModel
) -> DataFrame:
    """Add the model's anomaly score and diagnostic columns to each profile."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in axes.in_blocks(batches):
            anomaly_columns = _compute_anomaly_scores(model, *axes.unpack(batch))
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | anomaly_columns
            )

    schema = (
        "country_code string, year int, cells array<bigint>, cell_count bigint, surprise double,"
        " oddest_indicator int, reported_score double, expected_score double"
    )
    return profiles.mapInArrow(score_batches, schema)


def score_profile_anomalies(
    scored: ScoredPanel, num_factors: int = 4, threshold: float = 3, num_refits: int = 2
) -> DataFrame:
    """Compute an anomaly score for each country-year's combination of indicator scores.

    ``surprise`` is the Mahalanobis distance over the reported indicators, transformed to a standard
    normal scale. ``is_unusual`` flags values above the threshold. Uniformly high or low scores are
    not anomalous; scores that break the usual correlations are.

    Outliers would bias the fit and mask themselves, so the model is fitted on all years together
    and then refitted ``num_refits`` times, excluding the outliers found by the previous fit.
    """
    axes = Axes.of(scored)
    inliers = profiles = checkpointed(build_profiles(scored, axes))
    model = None
    for _ in range(1 + num_refits):
        model = fit_model(inliers, axes, num_factors) or model
        anomaly_scores = _with_anomaly_scores(profiles, axes, model)
        inliers = anomaly_scores.filter(F.col("surprise") <= _MAX_INLIER_ANOMALY_SCORE)
    return anomaly_scores.drop("cells").withColumns(
        {
            "oddest_indicator": axes.code_at("oddest_indicator"),
            "is_unusual": F.col("surprise") > threshold,
        }
    )
