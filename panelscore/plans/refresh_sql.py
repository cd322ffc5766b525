"""DuckDB reference queries for the full refresh."""

from panelscore.plans import reports_sql
from panelscore.plans.preparation_sql import (
    CLEAN_RELEASE_SQL,
    LONG_PANEL_SQL,
    cells_sql,
)
from panelscore.plans.scoring_sql import (
    dashboard_sql,
    final_scores_sql,
    top_scores_sql,
    normalized_sql,
)

REFRESHED_ROWS_SQL = f"WITH long AS ({LONG_PANEL_SQL}) {normalized_sql('FROM long')}"
REFRESHED_DASHBOARD_SQL = dashboard_sql(final_scores_sql(REFRESHED_ROWS_SQL))

_COUNT_QUERIES = {
    "import_rows": "count(*) FROM wide_import",
    "header_rows": "count(*) FROM wide_import WHERE column1 = 'Country Name'",
    "wide_rows": "count(*) FROM wide_import WHERE column1 IS DISTINCT FROM 'Country Name'",
    "blank_cells": "count(*) FROM cells WHERE kind = 'blank'",
    "unreadable_cells": "count(*) FROM cells WHERE kind = 'unreadable'",
    "long_rows": "count(*) FROM cells WHERE kind = 'numeric'",
    "before_2000": "count(*) FROM cells WHERE kind = 'numeric' AND year < 2000",
    "not_covered": """count(*) FROM cells ANTI JOIN scored USING (indicator_code)
                      WHERE kind = 'numeric' AND year >= 2000""",
    "normalized_rows": "count(*) FROM scored",
    "no_country": "count(*) FROM scored WHERE country_code IS NULL",
    "no_pillar_score": """count(*) FROM scored WHERE country_code IS NOT NULL
                          AND (normalized_score IS NULL OR coalesce(esg_category, 'U') = 'U')""",
    "counted_scores": "sum(e_indicator_count + s_indicator_count + g_indicator_count) FROM scores",
    "final_rows": "count(*) FROM scores",
}
_MEASURES = ", ".join(
    f"('{name}', (SELECT {query}))" for name, query in _COUNT_QUERIES.items()
)

RECONCILIATION_SQL = f"""
    WITH cells AS ({cells_sql(CLEAN_RELEASE_SQL)}),
         scored AS ({REFRESHED_ROWS_SQL}),
         scores AS ({final_scores_sql("FROM scored")})
    SELECT measure, coalesce(n, 0)::BIGINT AS row_count
    FROM (VALUES {_MEASURES}) counts(measure, n)"""

_REPORTS = {
    "category_summary": reports_sql.category_summary_sql("FROM long"),
    "coverage_summary": reports_sql.coverage_summary_sql("FROM long"),
    "direction_summary": reports_sql.DIRECTION_SUMMARY_SQL,
    "top_countries": top_scores_sql("FROM scores", 20),
    "tier_distribution": reports_sql.tier_distribution_sql("FROM scores"),
}
_REPORTS_UNION_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report, * FROM ({sql})" for name, sql in _REPORTS.items()
)

PUBLISHED_REPORTS_SQL = f"""
    WITH long AS ({LONG_PANEL_SQL}), scores AS ({final_scores_sql(normalized_sql("FROM long"))})
    SELECT report, esg_category, directionality, position, esg_tier, indicator_count, total_rows,
           total_indicators, above_30pct_coverage, coverage_rate_pct, examples, country_name,
           country_code, year, e_score, s_score, g_score, esg_score, COLUMNS('_indicator_count$'),
           tier_order, country_count, avg_esg_score, min_esg_score, max_esg_score
    FROM ({_REPORTS_UNION_SQL})"""
