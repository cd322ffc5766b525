"""DuckDB reference queries for the audit jobs that have exact results."""

from string import ascii_lowercase, ascii_uppercase

from panelscore.plans.preparation_sql import (
    CLEAN_RELEASE_SQL,
    DIRECTIONS_SQL,
    INFERRED_DIRECTIONS_SQL,
    TOPIC_CATEGORY,
    cells_sql,
)
from panelscore.plans.scoring_sql import OBSERVATIONS, SCORED_ROWS_SQL, baseline_sql

KEY_VIOLATIONS_SQL = f"""
    WITH items(check_name, country_code, indicator_code, year, has_null) AS (
        SELECT 'observations', country_code, indicator_code, year,
               country_code || indicator_code || year IS NULL
        FROM observations
        UNION ALL
        SELECT 'country_year_scores', country_code, NULL, year, country_code IS NULL
        FROM (SELECT DISTINCT country_name, country_code, year FROM observations WHERE year >= 2000)
        UNION ALL
        SELECT 'category_lookup', NULL, series_code, NULL, series_code IS NULL
        FROM (SELECT DISTINCT series_code, {TOPIC_CATEGORY} FROM series_meta)
        UNION ALL
        SELECT 'direction_table', NULL, series_code, NULL, false
        FROM series_meta WHERE series_code IS NOT NULL
    )
    SELECT * EXCLUDE (has_null), if(has_null, 'null_key', 'duplicate') AS problem,
           count(*) AS row_count
    FROM items GROUP BY ALL HAVING problem = 'null_key' OR row_count > 1"""


def _orphan_codes_sql(
    check_name: str, source_column: str, reference_column: str
) -> str:
    def select_codes(column: str) -> str:
        return f"(SELECT {column} AS code FROM {column.split('.')[0]})"

    def normalize_code(column: str) -> str:
        return (
            f"translate(trim({column}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
        )

    return f"""
    SELECT '{check_name}' AS check_name, u.code, count(*) AS row_count,
           (SELECT min(l.code) FROM {select_codes(reference_column)} l
            WHERE {normalize_code("l.code")} = {normalize_code("u.code")}) AS near_match
    FROM {select_codes(source_column)} u ANTI JOIN {select_codes(reference_column)} USING (code)
    WHERE u.code IS NOT NULL GROUP BY u.code"""


ORPHAN_CODES_SQL = " UNION ALL ".join(
    _orphan_codes_sql(*check)
    for check in [
        (
            "indicator_without_metadata",
            "observations.indicator_code",
            "series_meta.series_code",
        ),
        (
            "metadata_without_data",
            "series_meta.series_code",
            "observations.indicator_code",
        ),
        ("country_not_listed", "observations.country_code", "countries.country_code"),
        ("parent_not_listed", "countries.parent_code", "countries.country_code"),
        (
            "note_without_metadata",
            "series_notes.series_code",
            "series_meta.series_code",
        ),
    ]
)

CELL_QUALITY_SQL = f"""
    SELECT indicator_code, year, count(*) FILTER (kind = 'numeric') AS numeric_cells,
           count(*) FILTER (kind = 'blank') AS blank_cells,
           count(*) FILTER (kind = 'unreadable') AS unreadable_cells,
           min(text) FILTER (kind = 'unreadable') AS example
    FROM ({cells_sql(CLEAN_RELEASE_SQL)}) GROUP BY ALL"""

VALUE_OUTLIERS_SQL = """
    WITH centred AS (
        SELECT country_code, indicator_code, year, value,
               quantile_disc(value, 0.5) OVER series AS series_median
        FROM observations
        WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND value IS NOT NULL
        WINDOW series AS (PARTITION BY country_code, indicator_code)
        QUALIFY count(*) OVER series >= 8
    )
    SELECT *, quantile_disc(abs(value - series_median), 0.5)
                  OVER (PARTITION BY country_code, indicator_code) AS series_mad
    FROM centred QUALIFY series_mad > 0 AND abs(value - series_median) > 10 * series_mad"""

BOUND_SETTERS_SQL = f"""
    WITH sided AS (
        FROM ({baseline_sql(OBSERVATIONS)}), (VALUES ('min', 1), ('max', -1)) sides(bound, way)
    ), setters AS (
        FROM sided QUALIFY row_number() OVER (
            PARTITION BY indicator_code, bound ORDER BY way * value, country_code NULLS FIRST) = 1
    )
    SELECT indicator_code, bound, s.country_code, s.value,
           arg_min(o.value, o.way * o.value)
               FILTER (o.country_code IS DISTINCT FROM s.country_code) AS next_value,
           abs(s.value - next_value) / nullif(max(o.value) - min(o.value), 0) AS range_share
    FROM setters s JOIN sided o USING (indicator_code, bound) GROUP BY 1, 2, 3, 4"""

OVERRIDE_EFFECTS_SQL = f"""
    SELECT indicator_code, directionality AS rule_directionality, new_directionality,
           CASE WHEN directionality IS NULL THEN 'unmatched'
                WHEN directionality = new_directionality THEN 'confirmed'
                ELSE 'changed' END AS status,
           count(directionality) OVER () AS updated_rows
    FROM direction_overrides LEFT JOIN ({INFERRED_DIRECTIONS_SQL}) USING (indicator_code)"""

DIRECTION_EVIDENCE_SQL = f"""
    WITH levels AS (
        SELECT country_code,
               list_position(['low', 'lower_middle', 'upper_middle', 'high'], income_group) AS level
        FROM countries
    )
    SELECT indicator_code, directionality, count(*) AS pair_count,
           if(min(value) < max(value) AND min(level) < max(level), corr(value, level), NULL)
               AS correlation,
           CASE WHEN coalesce(abs(correlation), 0) < 0.2 THEN 'unclear'
                WHEN (correlation > 0) = (directionality = 'Higher_Better') THEN 'agrees'
                ELSE 'conflicts' END AS verdict
    FROM ({baseline_sql(OBSERVATIONS)})
    JOIN levels USING (country_code) JOIN ({DIRECTIONS_SQL}) USING (indicator_code)
    WHERE level > 0 GROUP BY indicator_code, directionality HAVING pair_count >= 30"""

SCORE_OUTCOMES_SQL = f"""
    SELECT indicator_code,
           CASE WHEN value IS NULL THEN 'no_value' WHEN min_value IS NULL THEN 'no_baseline'
                WHEN min_value = max_value THEN 'flat'
                WHEN directionality IS NULL THEN 'no_direction'
                WHEN normalized_score IS NULL THEN 'overflow'
                WHEN normalized_score < 0 THEN 'below_0'
                WHEN normalized_score > 100 THEN 'above_100'
                ELSE 'in_range' END AS outcome,
           count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
    FROM ({SCORED_ROWS_SQL}) GROUP BY ALL"""
