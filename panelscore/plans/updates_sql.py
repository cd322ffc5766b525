"""DuckDB SQL for the expected results of the update jobs."""

from panelscore.plans.preparation_sql import LONG_PANEL_SQL
from panelscore.plans.scoring_sql import OBSERVATIONS, final_scores_sql, normalized_sql

CELL_KEY = "country_code, indicator_code, year"
IS_VALID = """(country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
               AND coalesce(change_type, '') IN ('upsert', 'delete'))"""


def max_values_sql(panel: str) -> str:
    """Build a query for the maximum value per panel cell, skipping null codes and values."""
    return f"""
    SELECT {CELL_KEY}, max(value) AS value FROM ({panel})
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL"""


def latest_revisions_sql(predicate: str = "true") -> str:
    """Build a query for the latest valid revision per cell among those matching ``predicate``."""
    return f"""
    SELECT * FROM revisions WHERE {IS_VALID} AND {predicate}
    QUALIFY row_number() OVER (
        PARTITION BY {CELL_KEY} ORDER BY published_at DESC, revision_id DESC) = 1"""


def apply_revisions_sql(predicate: str = "true", panel: str = OBSERVATIONS) -> str:
    """Build a query that applies the latest revisions matching ``predicate`` to a panel."""
    return f"""
    SELECT {CELL_KEY}, value, NULL::BIGINT AS revision_id
    FROM ({panel}) ANTI JOIN ({latest_revisions_sql(predicate)}) USING ({CELL_KEY})
    UNION ALL
    SELECT {CELL_KEY}, value, revision_id FROM ({latest_revisions_sql(predicate)}) WHERE change_type = 'upsert'"""


def scores_without_names_sql(normalized: str) -> str:
    """Build the final scores query for normalized rows that have no ``country_name`` column."""
    scores = final_scores_sql(f"SELECT *, '' AS country_name FROM ({normalized})")
    return f"SELECT * EXCLUDE (country_name) FROM ({scores})"


RELEASE_DIFF_SQL = f"""
    WITH later AS ({max_values_sql(LONG_PANEL_SQL)}), earlier AS (
        FROM ({max_values_sql(OBSERVATIONS)}) SEMI JOIN later USING (country_code)
        WHERE year BETWEEN 1960 AND 2025
    )
    SELECT {CELL_KEY}, earlier.value AS old_value, later.value AS new_value,
           CASE WHEN earlier.value IS NULL THEN 'added' WHEN later.value IS NULL THEN 'removed'
                ELSE 'changed' END AS status
    FROM earlier FULL JOIN later USING ({CELL_KEY}) WHERE earlier.value IS DISTINCT FROM later.value"""

MERGED_PANEL_SQL = f"""
    WITH source AS ({max_values_sql(LONG_PANEL_SQL)})
    SELECT {CELL_KEY}, value, 'stored' AS origin FROM observations ANTI JOIN source USING ({CELL_KEY})
    UNION ALL SELECT *, 'release' FROM source"""

RELOADED_PANEL_SQL = f"""
    WITH source AS (FROM ({LONG_PANEL_SQL}) WHERE year = 2025 AND country_code IS NOT NULL)
    SELECT * FROM observations ANTI JOIN source USING (country_code, year)
    UNION ALL BY NAME SELECT * FROM source"""

REVISED_PANEL_SQL = apply_revisions_sql()

HISTORY_SQL = f"""
    WITH kept AS (
        FROM revisions WHERE {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY {CELL_KEY}, published_at ORDER BY revision_id DESC) = 1
    )
    SELECT revision_id, {CELL_KEY}, value, published_at AS valid_from,
           lead(published_at) OVER (PARTITION BY {CELL_KEY} ORDER BY published_at) AS valid_to,
           valid_to IS NULL AS is_current
    FROM kept QUALIFY change_type = 'upsert'"""

REVISED_SCORES_SQL = scores_without_names_sql(normalized_sql(REVISED_PANEL_SQL))

_MID_YEAR_SNAPSHOT_SQL = apply_revisions_sql(
    "received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'"
)

RESTATEMENTS_SQL = f"""
    SELECT country_code, year, a.esg_score AS old_score, b.esg_score AS new_score,
           b.esg_score - a.esg_score AS score_change, a.esg_tier AS old_tier, b.esg_tier AS new_tier
    FROM ({scores_without_names_sql(normalized_sql(_MID_YEAR_SNAPSHOT_SQL))}) a
    FULL JOIN ({REVISED_SCORES_SQL}) b USING (country_code, year)
    WHERE a.esg_score IS DISTINCT FROM b.esg_score OR a.esg_tier IS DISTINCT FROM b.esg_tier"""
