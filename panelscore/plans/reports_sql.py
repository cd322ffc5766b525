"""DuckDB reference queries for the standard reports."""

from panelscore.plans.preparation_sql import CATEGORIES_SQL, DIRECTIONS_SQL
from panelscore.plans.scoring_sql import (
    FINAL_SCORES_SQL,
    OBSERVATIONS,
    coverage_sql,
    top_scores_sql,
    rounded_score_sql,
)


def category_summary_sql(panel: str) -> str:
    """Build a query that counts a panel's indicators and rows by category."""
    return f"""
    SELECT esg_category, count(DISTINCT indicator_code) AS indicator_count, count(*) AS total_rows
    FROM ({panel}) JOIN ({CATEGORIES_SQL}) USING (indicator_code) GROUP BY ALL ORDER BY ALL"""


def coverage_summary_sql(panel: str) -> str:
    """Build a query that counts the indicators meeting the coverage threshold, by category."""
    return f"""
    SELECT coalesce(esg_category, 'N/A') AS esg_category, count(*) AS total_indicators,
           count(*) FILTER (meets_threshold) AS above_30pct_coverage,
           {rounded_score_sql("10000 * above_30pct_coverage", "total_indicators")} AS coverage_rate_pct
    FROM ({coverage_sql(panel)}) LEFT JOIN ({CATEGORIES_SQL}) USING (indicator_code)
    GROUP BY 1 ORDER BY 1"""


def tier_distribution_sql(scores: str) -> str:
    """Build a query for each tier's country count and final score range in 2025."""
    return f"""
    SELECT esg_tier, list_position(['High', 'Medium', 'Low'], esg_tier)::INT AS tier_order,
           count(DISTINCT country_code) AS country_count,
           {rounded_score_sql("sum((esg_score * 100)::INT)", "count(*)")} AS avg_esg_score,
           min(esg_score) AS min_esg_score, max(esg_score) AS max_esg_score
    FROM ({scores}) WHERE year = 2025 GROUP BY 1 ORDER BY 2"""


CATEGORY_SUMMARY_SQL = category_summary_sql(OBSERVATIONS)
COVERAGE_SUMMARY_SQL = coverage_summary_sql(OBSERVATIONS)
TOP_COUNTRIES_SQL = top_scores_sql(FINAL_SCORES_SQL, 20)
TIER_DISTRIBUTION_SQL = tier_distribution_sql(FINAL_SCORES_SQL)

DIRECTION_SUMMARY_SQL = f"""
    SELECT directionality, count(*) AS indicator_count,
           string_agg(indicator_code, ', ' ORDER BY indicator_code) AS examples
    FROM ({DIRECTIONS_SQL}) GROUP BY ALL"""
