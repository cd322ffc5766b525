"""Data quality jobs that catch errors in the data and scoring rules before scores are published.

Given a ``location``, they examine the panel or the scores stored there instead of the observations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.functions.rounding import as_points
from panelscore.operators import audits, breakdown, catalog, profiling
from panelscore.operators.sampling import stratified_sample
from panelscore.operators.scale import baseline_values
from panelscore.operators.scoring import ScoredPanel, to_display_decimal
from panelscore.plans.common import (
    load_directions,
    load_release,
    load_inputs,
    load_scores,
)
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import CELL_KEY

__all__ = [
    "key_violations",
    "orphan_codes",
    "cell_quality_audit",
    "value_outliers",
    "bound_setters",
    "override_audit",
    "direction_evidence",
    "score_range_audit",
    "audit_sample",
]


def key_violations(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Find null and duplicate keys that would violate a primary key or cause double counting."""
    inputs = load_inputs(spark, data_dir, location)
    return audits.find_key_violations(
        inputs.read("observations"), inputs.read("series_meta"), config
    )


def orphan_codes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find codes missing from the table they reference, and suggest near matches."""
    inputs = load_inputs(spark, data_dir, location)
    panel = inputs.read("observations")
    countries = inputs.read("countries")
    indicator_codes = panel.select("indicator_code")
    country_codes = countries.select("country_code")
    metadata_codes = inputs.read("series_meta").select("series_code")
    return audits.find_unmatched_codes(
        {
            "indicator_without_metadata": (indicator_codes, metadata_codes),
            "metadata_without_data": (metadata_codes, indicator_codes),
            "country_not_listed": (panel.select("country_code"), country_codes),
            "parent_not_listed": (countries.select("parent_code"), country_codes),
            "note_without_metadata": (
                inputs.read("series_notes").select("series_code"),
                metadata_codes,
            ),
        }
    )


def cell_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, blank and unparseable cells in the wide release."""
    return profiling.profile_cell_quality(load_release(Inputs(spark, data_dir)))


def value_outliers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Flag outliers within each series, such as values with a misplaced decimal point."""
    return audits.series_outliers(
        load_inputs(spark, data_dir, location).read("observations")
    )


def bound_setters(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Find the area that sets each scale bound and the share of the range it accounts for."""
    values = baseline_values(
        load_inputs(spark, data_dir, location).read("observations"), config
    )
    return audits.find_bound_setters(values)


def override_audit(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Report whether each override changes a direction, confirms it or is unmatched."""
    inputs = Inputs(spark, data_dir)
    inferred_directions = catalog.infer_directions(inputs.read("series_meta"), config)
    return catalog.override_effects(
        inferred_directions, inputs.read("direction_overrides")
    )


def direction_evidence(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Check each indicator's direction against its correlation with income."""
    inputs = load_inputs(spark, data_dir, location)
    panel = inputs.read("observations")
    countries = inputs.read("countries")
    directions = load_directions(inputs, config)
    return breakdown.check_directions_against_income(
        panel, directions, countries, config
    )


def score_range_audit(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Report, per indicator, why scores are null or outside the range 0 to 100."""
    inputs = load_inputs(spark, data_dir, location)
    return audits.score_outcomes(ScoredPanel.from_inputs(inputs, config).rows())


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
    size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of scored rows, stratified by indicator and year."""
    scored_rows = (
        load_scores(spark, data_dir, location, config)
        .rows()
        .select(*CELL_KEY, "value", "score")
    )
    return (
        stratified_sample(scored_rows, ["indicator_code", "year"], size, seed)
        .withColumns(
            {
                "value": to_display_decimal("value"),
                "normalized_score": as_points(F.col("score")),
            }
        )
        .drop("score")
    )
