"""Jobs that fit statistical models to the scores.

Given a ``location``, they read the scores published there instead of scoring the observations.
Prediction jobs also store their holdout accuracy alongside that of a naive baseline.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.models import analogues, clusters, correlation, evaluation, factors
from panelscore.models.forecast import forecast_report_year
from panelscore.models.income import predict_income
from panelscore.models.levels import adjusted_levels
from panelscore.operators.scoring import ScoredPanel
from panelscore.plans.common import load_scores
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import SERIES_KEY
from panelscore.sources.scratch import checkpointed
from panelscore.sources.tables import NORMALIZED, accuracy_report_table
from panelscore.sources.warehouse import Warehouse

__all__ = [
    "indicator_correlations",
    "redundant_indicator_groups",
    "principal_weights",
    "coverage_adjusted_scores",
    "country_clusters",
    "approx_profile_analogues",
    "unusual_profiles",
    "score_imputation",
    "score_forecast",
    "income_group_prediction",
]

log = logging.getLogger(__name__)


def _load_training_scores(
    spark: SparkSession, data_dir: str, location: str | None, config: ScoringConfig
) -> ScoredPanel:
    """Load the published scores if there are any, otherwise score the observations.

    A ``location`` without scores is used only as the destination for the accuracy report.
    """
    has_published_scores = location and Warehouse(spark, location).has(NORMALIZED)
    return load_scores(
        spark, data_dir, location if has_published_scores else None, config
    )


def _write_accuracy_report(
    model: str, accuracy: DataFrame, location: str | None
) -> None:
    report = Warehouse(accuracy.sparkSession, location).replace(
        accuracy_report_table(model), accuracy
    )
    log.info("%s: %s", model, report.first().asDict())


def indicator_correlations(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Compute pairwise correlations between scored indicators to identify redundant ones."""
    return correlation.pairwise_correlations(
        load_scores(spark, data_dir, location, config)
    )


def redundant_indicator_groups(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Group highly correlated indicators, whose shared signal is overcounted by equal weights."""
    return correlation.redundant_groups(load_scores(spark, data_dir, location, config))


def principal_weights(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Derive indicator weights within each pillar from its first principal component."""
    return correlation.component_weights(load_scores(spark, data_dir, location, config))


def coverage_adjusted_scores(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Adjust scores for indicator difficulty to compare countries with different coverage."""
    return adjusted_levels(load_scores(spark, data_dir, location, config))


def country_clusters(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
    count: int = 5,
) -> DataFrame:
    """Cluster countries by their pillar scores in the report year."""
    scores = (
        load_scores(spark, data_dir, location, config).in_report_year().composites()
    )
    return clusters.cluster_countries(scores, count)


def approx_profile_analogues(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
    count: int = 5,
    recall: float = 0.95,
) -> DataFrame:
    """Find approximate nearest neighbours in other countries for each well-covered country-year.

    ``recall`` is the target fraction of true nearest neighbours found; 1 makes the search exact.
    """
    scored = load_scores(spark, data_dir, location, config)
    return analogues.similar_profiles(
        scored, count, min_cells=config.good_count, recall=recall
    )


def unusual_profiles(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Flag country-years with anomalous score profiles and report their most anomalous score."""
    return factors.score_profile_anomalies(
        load_scores(spark, data_dir, location, config)
    )


def score_imputation(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Impute the report year's missing scores, holding out one series in 16 for evaluation."""
    is_holdout = F.md5(F.concat(*SERIES_KEY)).startswith("0")
    scored = _load_training_scores(spark, data_dir, location, config)
    estimates = checkpointed(factors.impute_report_year(scored, is_holdout))
    _write_accuracy_report(
        "imputation", evaluation.score_rmse(estimates, "baseline_score"), location
    )
    return estimates.drop("baseline_score")


def score_forecast(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Forecast every indicator score one year ahead and evaluate on the report year."""
    forecasts = forecast_report_year(
        _load_training_scores(spark, data_dir, location, config)
    )
    _write_accuracy_report(
        "forecast", evaluation.score_rmse(forecasts, "last_score"), location
    )
    return forecasts


def income_group_prediction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Predict income groups from scores, holding out one area in four for evaluation."""
    is_holdout = F.md5("country_code").rlike("^[0-3]")
    scored = _load_training_scores(spark, data_dir, location, config)
    predictions = predict_income(
        scored, Inputs(spark, data_dir).read("countries"), is_holdout
    )
    _write_accuracy_report(
        "income_groups",
        evaluation.label_accuracy(predictions, "baseline_group"),
        location,
    )
    return predictions.drop("baseline_group")
