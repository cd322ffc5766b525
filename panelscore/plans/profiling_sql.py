"""DuckDB reference queries for the exact profiling jobs."""

from panelscore.plans.preparation_sql import (
    CLEAN_RELEASE_SQL,
    LONG_PANEL_SQL,
    TOPIC_CATEGORY,
    cells_sql,
)

CARDINALITY_SQL = """
    SELECT count(*) AS total_records, count(DISTINCT column1) AS total_countries,
           count(DISTINCT column3) AS total_indicators
    FROM wide_import WHERE column1 IS DISTINCT FROM 'Country Name'"""

BLANKS_BY_YEAR_SQL = f"""
    SELECT year::VARCHAR AS year, count(*) FILTER (kind = 'blank') AS null_count,
           count(kind) AS total
    FROM unnest(range(1960, 2025, 10) || [2025]) years(year)
    LEFT JOIN ({cells_sql(CLEAN_RELEASE_SQL)}) USING (year)
    GROUP BY ALL ORDER BY ALL"""

VALUE_RANGE_SQL = f"""
    SELECT unnest(['Min value', 'Max value', 'Avg value']) AS metric,
           unnest([min(value), max(value), avg(value)]) AS value
    FROM ({LONG_PANEL_SQL}) WHERE year = 2020"""

_RECENT_COLUMNS = (
    "country_name, indicator_name, y2019, y2020, y2021, y2022, y2023, y2024, y2025"
)
_LONG_ORDER = "country_name, indicator_code, year, country_code, indicator_name, value"


def _row_number_sql(order_by: str) -> str:
    sort_keys = ", ".join(f"{name} NULLS FIRST" for name in order_by.split(", "))
    return f"row_number() OVER (ORDER BY {sort_keys})::INT AS position"


RECENTLY_REPORTED_SQL = f"""
    SELECT {_row_number_sql(_RECENT_COLUMNS)}, {_RECENT_COLUMNS}
    FROM ({CLEAN_RELEASE_SQL}) WHERE y2024 || y2025 IS NOT NULL QUALIFY position <= 20"""

PANEL_STATISTICS_SQL = f"""
    SELECT count(*) AS row_count, min(year) AS min_year, max(year) AS max_year,
           count(DISTINCT country_name) AS country_count,
           count(DISTINCT indicator_name) AS indicator_count,
           min(value) AS min_val, max(value) AS max_val, avg(value) AS avg_val,
           stddev_samp(value) AS standard_deviation
    FROM ({LONG_PANEL_SQL})"""

FIRST_LONG_ROWS_SQL = f"""
    SELECT {_row_number_sql(_LONG_ORDER)}, * FROM ({LONG_PANEL_SQL}) QUALIFY position <= 10"""

TOPICS_SQL = f"""
    SELECT topic, {TOPIC_CATEGORY} AS esg_category, count(*) AS series_rows
    FROM series_meta GROUP BY topic"""
