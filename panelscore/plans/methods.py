"""Jobs that vary the scoring method to measure how sensitive the results are to it.

Given a ``location``, they read the panel or the scores stored there instead of the observations.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.functions.scores import in_used_years
from panelscore.models.bootstrap import bootstrap_intervals
from panelscore.operators import comparisons
from panelscore.operators.scale import cell_coverage
from panelscore.operators.scoring import ScoredPanel, latest_value_tiers
from panelscore.operators.sensitivity import leave_one_out
from panelscore.plans.common import load_directions, load_inputs, load_scores

__all__ = [
    "grid_coverage",
    "scores_as_documented",
    "sovereign_scores",
    "latest_value_scores",
    "winsorized_scores",
    "weight_scenarios",
    "yearly_standardization",
    "indicator_sensitivity",
    "approx_tiers",
    "tier_confidence",
]

# E, S and G pillar weights. The first scenario is the baseline for comparison.
SCENARIOS = {
    "equal": (1, 1, 1),
    "e_heavy": (2, 1, 1),
    "s_heavy": (1, 2, 1),
    "g_heavy": (1, 1, 2),
    "by_size": DEFAULT.expected_indicators,
}


def grid_coverage(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Measure coverage against all countries and scored years, so absent rows count as missing."""
    return cell_coverage(
        load_inputs(spark, data_dir, location).read("observations"), config
    )


def scores_as_documented(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Score with grid coverage, clamping to 0-100 and no penalty for missing pillars."""
    documented_config = replace(
        config,
        last_year=config.grid_years[1],
        coverage_basis="grid",
        clamp=True,
        missing_pillar="skip",
    )
    return ScoredPanel.from_inputs(
        load_inputs(spark, data_dir, location), documented_config
    ).final()


def sovereign_scores(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Score and tier countries only, so that other areas affect neither bounds nor tiers."""
    inputs = load_inputs(spark, data_dir, location)
    panel = (
        inputs.read("observations").filter(in_used_years(config)).drop("indicator_name")
    )
    panel = comparisons.sovereign_rows(panel, inputs.read("countries"))
    return ScoredPanel.from_inputs(inputs, config, panel).final()


def latest_value_scores(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Score the report year from each series' latest value, so reporting lag is not penalized."""
    return latest_value_tiers(load_scores(spark, data_dir, location, config))


def winsorized_scores(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Score with values winsorized at baseline percentiles (5th and 95th by default).

    This prevents outliers from compressing the range of the other scores.
    """
    winsorized_config = replace(
        config, bound_percentiles=config.bound_percentiles or (5, 95), clamp=True
    )
    return ScoredPanel.from_inputs(
        load_inputs(spark, data_dir, location), winsorized_config
    ).final()


def weight_scenarios(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
    scenarios: Mapping[str, Sequence[int]] = SCENARIOS,
) -> DataFrame:
    """Compare scores and ranks under different pillar weights."""
    scores = load_scores(spark, data_dir, location, config).composites()
    return comparisons.score_weight_scenarios(scores, scenarios)


def yearly_standardization(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Compute each value's z-score and percentile rank within its indicator and year."""
    inputs = load_inputs(spark, data_dir, location)
    directions = load_directions(inputs, config)
    return comparisons.standardize_values(
        inputs.read("observations"), directions, config
    )


def indicator_sensitivity(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Measure each indicator's leave-one-out effect on the report year's scores and tiers."""
    return leave_one_out(load_scores(spark, data_dir, location, config))


def approx_tiers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Assign tiers using approximate yearly cut-offs, so that tied scores always share a tier."""
    scores = load_scores(spark, data_dir, location, config).composites()
    return comparisons.tiers_by_cutoff(scores, config)


def tier_confidence(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
    trials: int = 400,
) -> DataFrame:
    """Estimate the uncertainty of each score, rank and tier by bootstrapping over indicators."""
    return bootstrap_intervals(load_scores(spark, data_dir, location, config), trials)
