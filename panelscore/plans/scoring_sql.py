"""DuckDB reference queries for the scoring jobs.

Each step is parameterized by its input query so that the scoring variants can reuse it.
"""

from __future__ import annotations

from panelscore.plans.preparation_sql import CATEGORIES_SQL, DIRECTIONS_SQL

OBSERVATIONS = "SELECT * FROM observations"


def rounded_score_sql(hundredths: str, divisor: str = "1") -> str:
    """Build SQL for ``hundredths / divisor`` as a two-decimal score, rounded half away from zero."""
    magnitude = f"(2 * abs({hundredths}) + ({divisor})) // nullif(2 * ({divisor}), 0)"
    return f"try_cast(try_cast(sign({hundredths}) * ({magnitude}) AS INT) * 0.01 AS DECIMAL(5, 2))"


def coverage_sql(panel: str) -> str:
    """Build a query for the coverage of each indicator in a panel."""
    return f"""
    SELECT indicator_code, count(*) AS total_records, count(value) AS non_null_records,
           {rounded_score_sql("10000 * count(value)", "count(*)")} AS coverage_pct,
           coverage_pct > 30 AS meets_threshold
    FROM ({panel}) WHERE year >= 2000 AND indicator_code IS NOT NULL GROUP BY indicator_code"""


def baseline_sql(panel: str) -> str:
    """Build a query for the baseline rows used to compute normalization bounds."""
    return f"""
    SELECT * FROM ({panel})
    WHERE year BETWEEN 2020 AND 2025 AND value IS NOT NULL AND indicator_code IS NOT NULL"""


def bounds_sql(panel: str) -> str:
    """Build a query for each indicator's min and max over the baseline period."""
    return f"""
    SELECT indicator_code, min(value) AS min_value, max(value) AS max_value
    FROM ({baseline_sql(panel)}) GROUP BY ALL"""


def normalized_sql(
    panel: str,
    coverage: str | None = None,
    bounds: str | None = None,
    clamp: bool = False,
    directions: str = DIRECTIONS_SQL,
) -> str:
    """Build a query that min-max normalizes a panel, leaving values and bounds unrounded."""
    score_expr = (
        "CASE WHEN raw < 0 THEN 0 WHEN raw > 100 THEN 100 ELSE raw END"
        if clamp
        else "raw"
    )
    return f"""
    SELECT p.*, esg_category, min_value, max_value, directionality,
           if(value IS NOT NULL AND min_value = max_value, 50,
              CASE directionality WHEN 'Higher_Better' THEN value - min_value
                                  WHEN 'Lower_Better' THEN max_value - value END
              / (max_value - min_value) * 100) AS raw,
           {score_expr} AS x,
           try_cast(sign(x) * floor(abs(x) * 100 + 0.5) AS INT)::BIGINT AS hundredths,
           {rounded_score_sql("hundredths")} AS normalized_score
    FROM ({panel}) p
    SEMI JOIN (FROM ({coverage or coverage_sql(panel)}) WHERE meets_threshold)
        USING (indicator_code)
    LEFT JOIN ({bounds or bounds_sql(panel)}) USING (indicator_code)
    LEFT JOIN ({CATEGORIES_SQL}) USING (indicator_code)
    LEFT JOIN ({directions}) USING (indicator_code)
    WHERE year >= 2000"""


def final_scores_sql(normalized: str, divisor: str = "3", within: str = "year") -> str:
    """Build a query that aggregates final scores, with tiers assigned per ``within`` partition."""
    pillar_aggs = ", ".join(
        f"sum((normalized_score * 100)::INT) FILTER (esg_category = '{p.upper()}') AS {p}_sum,"
        f" count(normalized_score) FILTER (esg_category = '{p.upper()}') AS {p}_n"
        for p in "esg"
    )
    millionths = " + ".join(
        f"coalesce({p}_sum * 10000 // nullif({p}_n, 0), 0)" for p in "esg"
    )
    pillar_means = ", ".join(
        f"{rounded_score_sql(f'{p}_sum', f'{p}_n')} AS {p}_score" for p in "esg"
    )
    return f"""
    SELECT country_name, country_code, {within}, {pillar_means},
           {rounded_score_sql("millionths", "10000 * divisor")} AS esg_score,
           ['High', 'Medium', 'Medium', 'Medium', 'Low'][ntile(5) OVER (
               PARTITION BY {within} ORDER BY millionths / divisor DESC, country_code)] AS esg_tier,
           e_n AS e_indicator_count, s_n AS s_indicator_count, g_n AS g_indicator_count
    FROM (
        SELECT country_code, {within}, min(country_name) AS country_name, {pillar_aggs},
               {millionths} AS millionths, {divisor} AS divisor
        FROM ({normalized}) WHERE country_code IS NOT NULL GROUP BY country_code, {within}
    ) WHERE divisor > 0"""


def dashboard_sql(final_scores: str) -> str:
    """Build the dashboard view query over the final scores."""
    coverage_cols = ", ".join(
        f"round(100 * {p}_indicator_count / {n}, 1) AS {p}_coverage_pct"
        for p, n in zip("esg", (35, 28, 17))
    )
    return f"""
    SELECT country_name, country_code, year, esg_score, esg_tier, e_score, s_score, g_score,
           COLUMNS('_indicator_count$'), {coverage_cols},
           if(n >= 68, 'Complete', if(n >= 60, 'Good', 'Partial')) AS data_quality
    FROM (SELECT *, e_indicator_count + s_indicator_count + g_indicator_count AS n
          FROM ({final_scores}))"""


def top_scores_sql(scores: str, count: int) -> str:
    """Build a query that ranks the 2025 rows by ESG score and keeps the top ``count``."""
    return f"""
    SELECT row_number() OVER (ORDER BY esg_score DESC, country_code)::INT AS position, *
    FROM ({scores}) WHERE year = 2025 QUALIFY position <= {count}"""


COVERAGE_SQL = coverage_sql(OBSERVATIONS)
BOUNDS_SQL = bounds_sql(OBSERVATIONS)
SCORED_ROWS_SQL = normalized_sql(OBSERVATIONS)
FINAL_SCORES_SQL = final_scores_sql(SCORED_ROWS_SQL)
DASHBOARD_SQL = dashboard_sql(FINAL_SCORES_SQL)
DASHBOARD_TOP_SCORES_SQL = top_scores_sql(DASHBOARD_SQL, 3)

NORMALIZED_SQL = f"""
    SELECT indicator_code, country_name, country_code, year,
           try_cast(value::VARCHAR AS DECIMAL(18, 6)) AS value, esg_category,
           try_cast(min_value::VARCHAR AS DECIMAL(18, 6)) AS min_value,
           try_cast(max_value::VARCHAR AS DECIMAL(18, 6)) AS max_value,
           directionality, normalized_score
    FROM ({SCORED_ROWS_SQL})"""

DRILLDOWN_SQL = f"""
    SELECT country_name, country_code, year, indicator_code, esg_category, value AS raw_value,
           min_value AS indicator_min_2020_2025, max_value AS indicator_max_2020_2025,
           directionality, normalized_score, unit, rationale AS directionality_rationale
    FROM ({NORMALIZED_SQL})
    LEFT JOIN (SELECT indicator_code, unit, rationale FROM ({DIRECTIONS_SQL}))
        USING (indicator_code)"""

ELIGIBLE_ROWS_SQL = f"""
    SELECT * FROM ({SCORED_ROWS_SQL})
    WHERE country_code IS NOT NULL AND normalized_score IS NOT NULL
      AND esg_category IN ('E', 'S', 'G')"""

CELL_SCORES_SQL = f"""
    SELECT country_code, indicator_code, year, esg_category,
           {rounded_score_sql("sum(hundredths)", "count(*)")} AS cell_score
    FROM ({ELIGIBLE_ROWS_SQL}) GROUP BY country_code, indicator_code, year, esg_category"""
