"""DuckDB reference queries for the analysis jobs."""

from panelscore.plans.scoring_sql import (
    CELL_SCORES_SQL,
    ELIGIBLE_ROWS_SQL,
    FINAL_SCORES_SQL,
)

MOVEMENT_SQL = f"""
    WITH ranked AS (
        SELECT country_code, year, esg_score,
               rank() OVER (PARTITION BY year ORDER BY esg_score DESC) AS year_rank
        FROM ({FINAL_SCORES_SQL})
    )
    SELECT r.*, r.esg_score - p.esg_score AS score_change, p.year_rank - r.year_rank AS rank_gain,
           avg(r.esg_score) OVER recent AS mean_5y, count(*) OVER recent AS years_in_mean
    FROM ranked r LEFT JOIN ranked p ON p.country_code = r.country_code AND p.year = r.year - 1
    WINDOW recent AS (PARTITION BY r.country_code ORDER BY r.year RANGE 4 PRECEDING)"""

TRENDS_SQL = f"""
    SELECT country_code, measure, count(*) AS years_used,
           min(year) AS first_year, max(year) AS last_year,
           if(min(score) = max(score), 0, regr_slope(score, year)) AS slope,
           if(min(score) = max(score), NULL, corr(score, year) ** 2) AS r_squared
    FROM (SELECT country_code, year, unnest(['E', 'S', 'G', 'ESG']) AS measure,
                 unnest([e_score, s_score, g_score, esg_score]) AS score
          FROM ({FINAL_SCORES_SQL}) WHERE year <= 2025)
    WHERE score IS NOT NULL GROUP BY country_code, measure HAVING years_used >= 5"""

TIER_TRANSITIONS_SQL = f"""
    WITH scores AS ({FINAL_SCORES_SQL})
    SELECT b.year, a.esg_tier AS from_tier, b.esg_tier AS to_tier, count(*) AS country_count,
           count(*) / sum(count(*)) OVER (PARTITION BY b.year, a.esg_tier) AS share
    FROM scores a JOIN scores b ON a.country_code = b.country_code AND a.year + 1 = b.year
    GROUP BY 1, 2, 3"""

TIER_STREAKS_SQL = f"""
    WITH marked AS (
        SELECT *, (lag(year) OVER w, lag(esg_tier) OVER w) IS DISTINCT FROM (year - 1, esg_tier)
                      AS opens
        FROM ({FINAL_SCORES_SQL}) WINDOW w AS (PARTITION BY country_code ORDER BY year)
    )
    SELECT country_code, min(year) AS first_year, max(year) AS last_year, esg_tier,
           count(*) AS year_count, max(esg_score) AS best_score
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY country_code ORDER BY year) AS run
          FROM marked)
    GROUP BY country_code, run, esg_tier"""

REGIONAL_SQL = f"""
    SELECT year,
           ['region_income', 'region', 'income', 'all'][1 + grouping(region_name, income_group)]
               AS group_level,
           region_name, income_group, count(*) AS country_count,
           count(*) FILTER (esg_tier = 'High') AS high_count, avg(esg_score) AS mean_score,
           sum(esg_score * population) FILTER (population > 0)::DOUBLE
               / sum(population) FILTER (population > 0) AS weighted_score
    FROM ({FINAL_SCORES_SQL}) JOIN countries USING (country_code) WHERE area_kind = 'country'
    GROUP BY year, CUBE (region_name, income_group)"""

DESCENDANTS_SQL = f"""
    WITH RECURSIVE paths(country_code, ancestor_code, seen) AS (
        SELECT country_code, country_code, [country_code] FROM countries
        UNION ALL
        SELECT paths.country_code, parent.country_code, seen || [parent.country_code]
        FROM paths
        JOIN countries child ON child.country_code = ancestor_code
        JOIN countries parent ON parent.country_code = child.parent_code
        WHERE NOT list_contains(seen, parent.country_code)
    )
    SELECT ancestor_code, year, count(*) AS scored_descendants,
           max(len(seen) - 1)::INT AS max_depth,
           count(*) FILTER (esg_tier = 'High') AS high_count, avg(esg_score) AS mean_score
    FROM paths JOIN ({FINAL_SCORES_SQL}) USING (country_code) WHERE len(seen) > 1 GROUP BY ALL"""

PEER_BENCHMARK_SQL = f"""
    SELECT country_code, year, esg_score, count(*) OVER peers AS peer_count,
           rank() OVER (peers ORDER BY esg_score DESC) AS peer_rank,
           median(esg_score::DOUBLE) OVER peers::DECIMAL(6, 3) AS peer_median,
           esg_score - peer_median AS gap_to_median
    FROM ({FINAL_SCORES_SQL}) JOIN countries USING (country_code)
    WHERE area_kind || region_name || income_group IS NOT NULL
    WINDOW peers AS (PARTITION BY year, area_kind, region_name, income_group)"""

NEAREST_PEERS_SQL = f"""
    WITH points AS (
        FROM ({FINAL_SCORES_SQL}) WHERE year = 2025 AND e_score + s_score + g_score IS NOT NULL
    ), pairs AS (
        SELECT a.country_code, b.country_code AS peer_code, a.e_score - b.e_score AS e,
               a.s_score - b.s_score AS s, a.g_score - b.g_score AS g,
               e * e + s * s + g * g AS squared
        FROM points a JOIN points b ON a.country_code <> b.country_code
    )
    SELECT country_code,
           row_number() OVER (PARTITION BY country_code ORDER BY squared, peer_code)::INT
               AS position,
           peer_code, sqrt(squared) AS distance
    FROM pairs QUALIFY position <= 5"""

INDICATOR_RANKS_SQL = f"""
    SELECT *, rank() OVER (league ORDER BY cell_score DESC) AS indicator_rank,
           count(*) OVER league AS ranked_countries
    FROM ({CELL_SCORES_SQL}) WINDOW league AS (PARTITION BY indicator_code, year)"""

CONTRIBUTIONS_SQL = f"""
    SELECT country_code, indicator_code, year, esg_category,
           sum(normalized_score)::DOUBLE / (3 * min(n)) AS points,
           sum(100 - normalized_score)::DOUBLE / (3 * min(n)) AS headroom
    FROM (SELECT *, count(*) OVER (PARTITION BY country_code, year, esg_category) AS n
          FROM ({ELIGIBLE_ROWS_SQL}))
    GROUP BY ALL"""

CHANGE_BREAKDOWN_SQL = f"""
    WITH cells AS (
        SELECT *, (points + headroom) / 100 AS share, points / share AS mean
        FROM ({CONTRIBUTIONS_SQL})
    )
    SELECT country_code, year, sum(b.points) - sum(a.points) AS score_change,
           coalesce(sum(a.share * (b.mean - a.mean)), 0) AS like_for_like,
           score_change - like_for_like AS coverage_effect,
           count(*) - count(a.mean) AS indicators_added,
           count(*) - count(b.mean) AS indicators_dropped
    FROM (SELECT * REPLACE (year + 1 AS year) FROM cells) a
    FULL JOIN cells b USING (country_code, indicator_code, year)
    GROUP BY country_code, year HAVING score_change IS NOT NULL"""

STRENGTHS_WEAKNESSES_SQL = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (w ORDER BY cell_score DESC, indicator_code) AS strength,
               row_number() OVER (w ORDER BY cell_score, indicator_code DESC) AS weakness
        FROM ({CELL_SCORES_SQL}) WINDOW w AS (PARTITION BY country_code, year)
        QUALIFY count(*) OVER w >= 6
    )
    SELECT country_code, year, side, place::INT AS position,
           indicator_code, esg_category, cell_score
    FROM placed UNPIVOT (place FOR side IN (strength, weakness)) WHERE place <= 3"""
