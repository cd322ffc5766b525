"""DuckDB reference queries for the rollout jobs."""

from panelscore.plans.preparation_sql import (
    DIRECTIONS_SQL,
    INFERRED_DIRECTIONS_SQL,
    LONG_PANEL_SQL,
    PARSED_LINES_SQL,
    numeric_cells_sql,
)
from panelscore.plans.scoring_sql import (
    OBSERVATIONS,
    dashboard_sql,
    final_scores_sql,
    normalized_sql,
)
from panelscore.plans.updates_sql import (
    CELL_KEY,
    RELOADED_PANEL_SQL,
    max_values_sql,
    apply_revisions_sql,
)

_ALL_RELEASE_ROWS_SQL = (
    f"{LONG_PANEL_SQL} UNION ALL BY NAME {numeric_cells_sql(PARSED_LINES_SQL)}"
)

DELIVERED_DASHBOARD_SQL = f"""
    WITH source AS ({max_values_sql(_ALL_RELEASE_ROWS_SQL)}), merged AS (
        SELECT {CELL_KEY}, value FROM observations ANTI JOIN source USING ({CELL_KEY})
        UNION ALL FROM source
    ), long AS (SELECT *, '' AS country_name FROM ({apply_revisions_sql(panel="FROM merged")}))
    SELECT * EXCLUDE (country_name)
    FROM ({dashboard_sql(final_scores_sql(normalized_sql("FROM long")))})"""


def _state_sql(prefix: str, directions: str) -> str:
    return f"""
    WITH scored AS ({normalized_sql(OBSERVATIONS, directions=directions)})
    SELECT country_code, year, esg_score AS {prefix}_score, esg_tier AS {prefix}_tier,
           n AS {prefix}_lower_rows
    FROM ({final_scores_sql("FROM scored")})
    JOIN (SELECT country_code, year, count(*) FILTER (directionality = 'Lower_Better') AS n
          FROM scored GROUP BY ALL) USING (country_code, year)"""


OVERRIDE_ROLLOUT_SQL = f"""
    SELECT country_code, year, old_score, old_tier, new_score, new_tier, old_lower_rows,
           new_lower_rows
    FROM ({_state_sql("old", INFERRED_DIRECTIONS_SQL)})
    JOIN ({_state_sql("new", DIRECTIONS_SQL)}) USING (country_code, year)"""

OVERRIDE_RESTATEMENTS_SQL = f"""
    SELECT country_code, year, old_score, new_score, new_score - old_score AS score_change,
           old_tier, new_tier
    FROM ({OVERRIDE_ROLLOUT_SQL})
    WHERE old_score IS DISTINCT FROM new_score OR old_tier IS DISTINCT FROM new_tier"""


def _corrected_state_sql(batch_no: int, cutoff_predicate: str) -> str:
    return f"""(
    WITH long AS (SELECT *, '' AS country_name FROM ({apply_revisions_sql(cutoff_predicate)})),
         scored AS ({normalized_sql("FROM long")})
    SELECT {batch_no} AS batch_no, country_code, year, esg_score, esg_tier, e_score, s_score,
           g_score, COLUMNS('_indicator_count$'), data_quality, detail_rows, detail_score_sum
    FROM ({dashboard_sql(final_scores_sql("FROM scored"))})
    JOIN (SELECT country_code, year, count(*) AS detail_rows,
                 sum(normalized_score)::DECIMAL(18, 2) AS detail_score_sum
          FROM scored GROUP BY ALL) USING (country_code, year))"""


_BATCH_CUTOFF_PREDICATES = (
    "false",
    "received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'",
    "received_at < TIMESTAMPTZ '2026-11-01 00:00:00+00'",
    "true",
)

CORRECTED_STATES_SQL = " UNION ALL ".join(
    _corrected_state_sql(*batch) for batch in enumerate(_BATCH_CUTOFF_PREDICATES)
)

RELOADED_DASHBOARD_SQL = f"""
    WITH long AS ({RELOADED_PANEL_SQL})
    {dashboard_sql(final_scores_sql(normalized_sql("FROM long")))}"""
