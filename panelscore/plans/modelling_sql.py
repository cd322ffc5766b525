"""DuckDB reference queries for the modelling jobs that have closed-form results."""

from panelscore.plans.scoring_sql import CELL_SCORES_SQL

CORRELATIONS_SQL = f"""
    WITH cells AS ({CELL_SCORES_SQL})
    SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b, count(*) AS pair_count,
           if(min(a.cell_score) < max(a.cell_score) AND min(b.cell_score) < max(b.cell_score),
              corr(a.cell_score, b.cell_score), NULL) AS correlation
    FROM cells a JOIN cells b USING (country_code, year)
    WHERE a.indicator_code < b.indicator_code GROUP BY 1, 2 HAVING pair_count >= 30"""

REDUNDANT_GROUPS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([indicator_a, indicator_b]) AS a, unnest([indicator_b, indicator_a]) AS b
        FROM ({CORRELATIONS_SQL}) WHERE abs(correlation) >= 0.85
    ), reach(indicator_code, esg_category, a) AS (
        SELECT indicator_code, esg_category, indicator_code FROM ({CELL_SCORES_SQL})
        UNION
        SELECT indicator_code, esg_category, b FROM reach JOIN links USING (a)
    )
    SELECT indicator_code, esg_category, min(a) AS group_code,
           count(*) OVER (PARTITION BY min(a)) AS group_size,
           (SELECT count(*) FROM links WHERE links.a = indicator_code) AS link_count
    FROM reach GROUP BY indicator_code, esg_category"""
