"""Jobs that analyse the scores: over time, between areas and by indicator.

Given a ``location``, they read the scores published there instead of scoring the observations.
"""

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.operators import breakdown, comparisons, timeseries
from panelscore.operators.hierarchy import roll_up_descendant_scores, build_ancestry
from panelscore.operators.neighbours import nearest_by_pillars
from panelscore.plans.common import load_scores
from panelscore.session import run_concurrently
from panelscore.sources.inputs import Inputs

__all__ = [
    "score_movement",
    "score_trends",
    "tier_transitions",
    "tier_streaks",
    "regional_rollup",
    "hierarchy_rollup",
    "peer_benchmark",
    "nearest_peers",
    "indicator_ranks",
    "indicator_contributions",
    "score_change_breakdown",
    "strengths_weaknesses",
]


def score_movement(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Compute each country's rank, year-on-year change and five-year rolling mean score."""
    return timeseries.yearly_movement(
        load_scores(spark, data_dir, location, config).composites()
    )


def score_trends(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Fit a linear trend to each country's pillar and composite scores."""
    scored = load_scores(spark, data_dir, location, config).in_years(*config.grid_years)
    return timeseries.linear_trends(scored.composites())


def tier_transitions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Count upgrades, downgrades and unchanged tiers between consecutive years."""
    return timeseries.count_tier_transitions(
        load_scores(spark, data_dir, location, config).tiers()
    )


def tier_streaks(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Find each country's runs of consecutive years in the same tier."""
    return timeseries.find_tier_streaks(
        load_scores(spark, data_dir, location, config).tiers()
    )


def regional_rollup(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Aggregate country scores by region and income group, unweighted and population-weighted."""
    scores = load_scores(spark, data_dir, location, config).tiers()
    return comparisons.summarize_by_region_and_income(
        scores, Inputs(spark, data_dir).read("countries")
    )


def hierarchy_rollup(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Aggregate the scores of each area's descendants at any depth."""
    scores, ancestry = run_concurrently(
        spark,
        lambda: load_scores(spark, data_dir, location, config).tiers(),
        lambda: build_ancestry(Inputs(spark, data_dir).read("countries")),
    )
    return roll_up_descendant_scores(scores, ancestry)


def peer_benchmark(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Compare each area with peers of the same kind, region and income group."""
    scores = load_scores(spark, data_dir, location, config).composites()
    return comparisons.compare_to_peers(
        scores, Inputs(spark, data_dir).read("countries")
    )


def nearest_peers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
    count: int = 5,
) -> DataFrame:
    """Find each country's nearest neighbours by pillar scores in the report year."""
    scores = (
        load_scores(spark, data_dir, location, config).in_report_year().composites()
    )
    return nearest_by_pillars(scores, count)


def indicator_ranks(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Rank countries by score within each indicator and year."""
    return breakdown.rank_by_indicator(
        load_scores(spark, data_dir, location, config).cells()
    )


def indicator_contributions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Compute each indicator's contribution to the composite score and its remaining headroom."""
    cells = load_scores(spark, data_dir, location, config).cell_totals()
    return breakdown.contributions(cells, config)


def score_change_breakdown(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Decompose each yearly score change into a like-for-like change and a coverage effect."""
    cells = load_scores(spark, data_dir, location, config).cell_totals()
    return breakdown.decompose_score_changes(cells, config)


def strengths_weaknesses(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Return each country's top three and bottom three indicators per year."""
    return breakdown.strengths_and_weaknesses(
        load_scores(spark, data_dir, location, config).cells()
    )
