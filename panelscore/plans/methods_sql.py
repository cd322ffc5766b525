"""DuckDB reference queries for the scoring method variants."""

from panelscore.plans.preparation_sql import DIRECTIONS_SQL
from panelscore.plans.scoring_sql import (
    ELIGIBLE_ROWS_SQL,
    FINAL_SCORES_SQL,
    OBSERVATIONS,
    SCORED_ROWS_SQL,
    baseline_sql,
    final_scores_sql,
    normalized_sql,
    rounded_score_sql,
)

GRID_COVERAGE_SQL = f"""
    WITH grid AS (
        SELECT country_code, indicator_code, year, count(value) > 0 AS filled FROM observations
        WHERE year BETWEEN 2000 AND 2025 AND country_code IS NOT NULL AND indicator_code IS NOT NULL
        GROUP BY ALL
    ), counts AS (
        SELECT indicator_code,
               (SELECT 26 * count(DISTINCT country_code) FROM grid) AS expected_cells,
               count(*) FILTER (filled) AS filled_cells
        FROM grid GROUP BY indicator_code
    )
    SELECT *, {rounded_score_sql("10000 * filled_cells", "expected_cells")} AS coverage_pct,
           coverage_pct > 30 AS meets_threshold
    FROM counts"""

DOCUMENTED_SCORES_SQL = final_scores_sql(
    normalized_sql(
        f"{OBSERVATIONS} WHERE year <= 2025", coverage=GRID_COVERAGE_SQL, clamp=True
    ),
    divisor="sign(e_n) + sign(s_n) + sign(g_n)",
)

_SOVEREIGN_ROWS_SQL = f"""
    {OBSERVATIONS} SEMI JOIN (FROM countries WHERE area_kind = 'country') USING (country_code)"""

SOVEREIGN_SCORES_SQL = final_scores_sql(normalized_sql(_SOVEREIGN_ROWS_SQL))

LATEST_VALUE_SCORES_SQL = f"""
    WITH kept AS (
        FROM ({ELIGIBLE_ROWS_SQL}) WHERE year BETWEEN 2020 AND 2025
        QUALIFY year = max(year) OVER (PARTITION BY country_code, indicator_code)
    )
    SELECT * FROM ({final_scores_sql("SELECT * REPLACE (2025 AS year) FROM kept")})
    JOIN (SELECT country_code, count(*) FILTER (year < 2025) AS carried_count,
                 min(year) AS oldest_year
          FROM kept GROUP BY ALL) USING (country_code)"""

_PERCENTILE_BOUNDS_SQL = f"""
    SELECT indicator_code,
           list(value ORDER BY value)[(5 * count(*) + 99) // 100] AS min_value,
           list(value ORDER BY value)[(95 * count(*) + 99) // 100] AS max_value
    FROM ({baseline_sql(OBSERVATIONS)}) GROUP BY indicator_code"""

WINSORIZED_SCORES_SQL = final_scores_sql(
    normalized_sql(OBSERVATIONS, bounds=_PERCENTILE_BOUNDS_SQL, clamp=True)
)

WEIGHT_SCENARIOS_SQL = f"""
    WITH weights(scenario, e, s, g) AS (
        VALUES ('equal', 1, 1, 1), ('e_heavy', 2, 1, 1), ('s_heavy', 1, 2, 1), ('g_heavy', 1, 1, 2),
               ('by_size', 35, 28, 17)
    ), weighted AS (
        SELECT *, (100 * (e * coalesce(e_score, 0) + s * coalesce(s_score, 0)
                          + g * coalesce(g_score, 0)))::BIGINT AS total
        FROM ({FINAL_SCORES_SQL}), weights
    ), ranked AS (
        SELECT scenario, country_code, year, {rounded_score_sql("total", "e + s + g")} AS scenario_score,
               rank() OVER (PARTITION BY scenario, year ORDER BY scenario_score DESC)
                   AS scenario_rank
        FROM weighted
    )
    SELECT r.*, base.scenario_rank - r.scenario_rank AS rank_gain
    FROM ranked r JOIN ranked base USING (country_code, year) WHERE base.scenario = 'equal'"""

STANDARDIZED_SQL = f"""
    SELECT country_code, indicator_code, year, value,
           if(min(value) OVER peers = max(value) OVER peers, 0,
              way * (value - avg(value) OVER peers) / stddev_samp(value) OVER peers) AS z_score,
           if(min(value) OVER peers = max(value) OVER peers, 50,
              100 * percent_rank() OVER (peers ORDER BY way * value)) AS percentile_score
    FROM observations
    JOIN (SELECT indicator_code, if(directionality = 'Lower_Better', -1, 1) AS way
          FROM ({DIRECTIONS_SQL})) USING (indicator_code)
    WHERE year >= 2000 AND value IS NOT NULL
    WINDOW peers AS (PARTITION BY indicator_code, year)"""

_LEAVE_ONE_OUT_SQL = """
    SELECT * REPLACE (if(indicator_code = omitted, NULL, normalized_score) AS normalized_score)
    FROM scored, (SELECT DISTINCT omitted FROM reporters)"""

SENSITIVITY_SQL = f"""
    WITH scored AS (FROM ({SCORED_ROWS_SQL}) WHERE year = 2025), reporters AS (
        SELECT DISTINCT indicator_code AS omitted, esg_category, country_code
        FROM ({ELIGIBLE_ROWS_SQL}) WHERE year = 2025
    )
    SELECT omitted AS indicator_code, min(esg_category) AS esg_category,
           count(esg_category) AS reporting_countries,
           avg(abs(a.esg_score - b.esg_score)) FILTER (esg_category IS NOT NULL) AS mean_abs_change,
           max(abs(a.esg_score - b.esg_score)) AS max_abs_change,
           count(*) FILTER (a.esg_tier <> b.esg_tier) AS tier_changes
    FROM ({final_scores_sql(_LEAVE_ONE_OUT_SQL, within="omitted")}) a
    JOIN ({final_scores_sql("FROM scored")}) b USING (country_code)
    LEFT JOIN reporters USING (omitted, country_code)
    GROUP BY omitted"""
