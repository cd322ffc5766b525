"""The main and drill-down dashboard views, which present stored scores without rescoring.

Their columns are Spark SQL expressions, so they work for both DataFrames and catalog views.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, PILLARS, ScoringConfig
from panelscore.functions.rounding import as_hundredths
from panelscore.operators.composite import (
    COUNT_COLUMNS,
    PILLAR_SCORE_COLUMNS,
    pillar_totals,
    with_composite_and_tier,
)
from panelscore.operators.joins import join_lookup
from panelscore.sources.schemas import COUNTRY_YEAR_KEY

EXPLANATION_COLUMNS = ["indicator_code", "unit", "rationale"]


def dashboard_columns(config: ScoringConfig) -> list[str]:
    """Return the main view's select expressions over the final table."""
    coverage_exprs = [
        f"round({count_col} / {expected} * 100, 1) as {pillar.lower()}_coverage_pct"
        for pillar, count_col, expected in zip(
            PILLARS, COUNT_COLUMNS, config.expected_indicators
        )
    ]
    count_expr = " + ".join(COUNT_COLUMNS)
    quality_expr = (
        f"case when {count_expr} >= {config.complete_count} then 'Complete'"
        f" when {count_expr} >= {config.good_count} then 'Good' else 'Partial' end as data_quality"
    )
    summary_cols = ["country_name", "country_code", "year", "esg_score", "esg_tier"]
    return [
        *summary_cols,
        *PILLAR_SCORE_COLUMNS,
        *COUNT_COLUMNS,
        *coverage_exprs,
        quality_expr,
    ]


def drilldown_columns(config: ScoringConfig) -> list[str]:
    """Return drill-down select expressions over the normalized table and ``EXPLANATION_COLUMNS``."""
    first_year, last_year = config.baseline_years
    id_cols = ["country_name", "country_code", "year", "indicator_code", "esg_category"]
    bound_exprs = [
        f"{bound}_value as indicator_{bound}_{first_year}_{last_year}"
        for bound in ("min", "max")
    ]
    score_cols = ["directionality", "normalized_score", "unit"]
    return [
        *id_cols,
        "value as raw_value",
        *bound_exprs,
        *score_cols,
        "rationale as directionality_rationale",
    ]


def dashboard(scores: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Return the final scores with each pillar's indicator coverage and a data quality label."""
    return scores.selectExpr(*dashboard_columns(config))


def drilldown(
    normalized_df: DataFrame, directions: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return each indicator score with its raw value, bounds, unit and direction rationale."""
    enriched_df = join_lookup(
        normalized_df,
        directions.select(*EXPLANATION_COLUMNS),
        ["indicator_code"],
        "left",
    )
    return enriched_df.selectExpr(*drilldown_columns(config))


def reconcile_views(
    main_df: DataFrame, detail_df: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Join the main view's scores, tiers and counts with those recomputed from the drill-down.

    This is a full outer join, so a country-year missing from one side has nulls for that side.
    """
    count_expr = " + ".join(COUNT_COLUMNS)
    published_df = main_df.selectExpr(
        *COUNTRY_YEAR_KEY, "esg_score", "esg_tier", f"{count_expr} as score_count"
    )
    totals = pillar_totals(
        detail_df.withColumn("score", as_hundredths("normalized_score"))
    )
    recomputed_df = with_composite_and_tier(totals, config).selectExpr(
        *COUNTRY_YEAR_KEY,
        "esg_score as detail_score",
        "esg_tier as detail_tier",
        f"{count_expr} as detail_count",
    )
    return published_df.join(recomputed_df, COUNTRY_YEAR_KEY, "full")


def find_mismatches(comparison_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`reconcile_views` where the two views disagree."""
    return comparison_df.filter(
        "not (esg_score <=> detail_score and esg_tier <=> detail_tier"
        " and score_count <=> detail_count)"
    )


def with_detail_totals(main_df: DataFrame, detail_df: DataFrame) -> DataFrame:
    """Add each country-year's drill-down row count and score sum."""
    totals = detail_df.groupBy(*COUNTRY_YEAR_KEY).agg(
        F.count("*").alias("detail_rows"),
        F.sum("normalized_score").alias("detail_score_sum"),
    )
    return main_df.join(totals, COUNTRY_YEAR_KEY, "left").fillna({"detail_rows": 0})
