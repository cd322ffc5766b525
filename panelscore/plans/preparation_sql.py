"""DuckDB reference queries for the preparation jobs."""

from panelscore.config import RATIONALE_RULES

IDENTIFIERS = "country_name, country_code, indicator_name, indicator_code"
_FIELDS = [*IDENTIFIERS.split(", "), *[f"y{year}" for year in range(1960, 2026)]]
_NUMBER_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

TOPIC_CATEGORY = """
    CASE WHEN starts_with(lower(topic), 'environment') THEN 'E'
         WHEN starts_with(lower(topic), 'governance') THEN 'G'
         WHEN starts_with(lower(topic), 'social') OR lower(topic) = 'education' THEN 'S'
         ELSE 'U' END"""


def cells_sql(wide: str) -> str:
    """Build a query that unpivots a release with named columns into year, text and kind per cell."""
    return f"""
    SELECT * EXCLUDE (label), label[2:]::INT AS year,
           CASE WHEN regexp_full_match(coalesce(text, ''), ' *') THEN 'blank'
                WHEN regexp_full_match(text, '{_NUMBER_PATTERN}')
                     AND isfinite(try_cast(text AS DOUBLE)) THEN 'numeric'
                ELSE 'unreadable' END AS kind
    FROM ({wide}) UNPIVOT INCLUDE NULLS (text FOR label IN (COLUMNS('^y[0-9]+$')))"""


def numeric_cells_sql(wide: str) -> str:
    """Build a query for the numeric cells of a release with named columns, in long format."""
    return f"""
    SELECT * EXCLUDE (text, kind), try_cast(text AS DOUBLE) AS value
    FROM ({cells_sql(wide)}) WHERE kind = 'numeric'"""


_NAMED_FIELDS = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(_FIELDS, start=1)
)
_NAMED_COLUMNS = ", ".join(
    f"column{i} AS {name}" for i, name in enumerate(_FIELDS, start=1)
)

PARSED_LINES_SQL = f"""
    WITH records AS (
        SELECT *, regexp_replace(line_text, '^' || chr(65279) || '|' || chr(13) || '$', '', 'g')
                      AS record
        FROM release_lines
    ), split AS (
        SELECT file_name, line_no,
               [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(record || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
        FROM records WHERE regexp_full_match(record || ',', '({_CSV_FIELD_PATTERN},)*')
    )
    SELECT file_name, line_no, {_NAMED_FIELDS}
    FROM split WHERE len(fields) = 70 AND fields[1] IS DISTINCT FROM 'Country Name'"""

CLEAN_RELEASE_SQL = f"""
    SELECT {IDENTIFIERS}, nullif(regexp_replace(COLUMNS('^y[0-9]+$'), '^ +$', ''), '')
    FROM (SELECT {_NAMED_COLUMNS} FROM wide_import)
    WHERE country_name IS DISTINCT FROM 'Country Name'"""

LONG_PANEL_SQL = numeric_cells_sql(CLEAN_RELEASE_SQL)

WIDE_EXPORT_SQL = f"""
    PIVOT (SELECT *, 'y' || year AS label FROM observations)
    ON label IN (SELECT 'y' || year
                 FROM (SELECT year FROM observations UNION FROM range(1960, 2026)) ORDER BY year)
    USING max(value) GROUP BY {IDENTIFIERS}"""

CATEGORIES_SQL = f"""
    SELECT indicator_code, min(category) AS esg_category
    FROM (SELECT DISTINCT series_code AS indicator_code, {TOPIC_CATEGORY} AS category
          FROM series_meta)
    WHERE indicator_code IS NOT NULL GROUP BY ALL HAVING count(*) = 1"""

CATEGORIZED_SQL = f"""
    SELECT observations.*, esg_category
    FROM observations LEFT JOIN ({CATEGORIES_SQL}) USING (indicator_code)"""

YEAR_CATEGORY_STATS_SQL = f"""
    SELECT year, esg_category, count(*) AS row_count, count(value) AS value_count,
           count(DISTINCT country_code) AS country_count,
           min(value) AS min_value, max(value) AS max_value
    FROM ({CATEGORIZED_SQL}) GROUP BY ALL"""

INFERRED_DIRECTIONS_SQL = """
    SELECT indicator_code, unit,
           CASE WHEN regexp_matches(unit, 'Mt CO2eq|kg of oil equivalent|Degrees.*Celsius'
                         || '|microgram per cubic meter|t CO2e/capita', 'is') THEN 'Lower_Better'
                WHEN regexp_matches(unit, 'index [(]2014-2016=100[)]|Score on 1-100 scale'
                         || '|Standardized scores|Standardized value', 'i') THEN 'Higher_Better'
                WHEN regexp_matches(unit, 'Per 1000 live births|Per 1000 people'
                         || '|MJ per 2021 USD PPP GDP', 'i') THEN 'Lower_Better'
                ELSE 'Higher_Better' END AS directionality
    FROM (SELECT DISTINCT series_code AS indicator_code, unit_of_measure AS unit FROM series_meta)
    WHERE indicator_code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY indicator_code) = 1"""

_RATIONALES = " ".join(
    f"WHEN unit ILIKE '{pattern}' THEN '{text}'"
    for text, (pattern,) in RATIONALE_RULES.cases
)

DIRECTIONS_SQL = f"""
    SELECT indicator_code, unit, coalesce(new_directionality, directionality) AS directionality,
           coalesce(new_rationale, CASE {_RATIONALES} END, '{RATIONALE_RULES.default}') AS rationale
    FROM ({INFERRED_DIRECTIONS_SQL}) LEFT JOIN direction_overrides USING (indicator_code)"""

FOOTNOTED_SQL = """
    WITH usable AS (
        SELECT DISTINCT series_code AS indicator_code, try_cast(year_label[3:] AS INT) AS year,
               description
        FROM series_notes
        WHERE description IS NOT NULL AND regexp_full_match(year_label, 'YR[0-9]{4}')
    ), joined AS (
        SELECT indicator_code, year, count(*) AS n,
               string_agg(description, ' | ' ORDER BY description) AS notes
        FROM usable GROUP BY ALL
    )
    SELECT country_code, indicator_code, year, value, coalesce(n, 0) AS note_count, notes
    FROM observations LEFT JOIN joined USING (indicator_code, year)"""

FILLED_SERIES_SQL = """
    WITH known AS (
        SELECT country_code, indicator_code, year, avg(value) AS value
        FROM observations
        WHERE year BETWEEN 2000 AND 2025
          AND country_code IS NOT NULL AND indicator_code IS NOT NULL AND value IS NOT NULL
        GROUP BY ALL
    ), wanted AS (
        SELECT country_code, indicator_code,
               unnest(generate_series(min(year), least(max(year) + 5, 2025)))::INT AS year
        FROM known GROUP BY country_code, indicator_code
    )
    SELECT w.*,
           coalesce(a.value + (b.value - a.value) * (w.year - a.year) / nullif(b.year - a.year, 0),
                    a.value) AS value,
           CASE WHEN a.year = w.year THEN 'observed' WHEN b.year IS NULL THEN 'carried'
                ELSE 'interpolated' END AS fill_kind
    FROM wanted w
    ASOF JOIN known a
        ON a.country_code = w.country_code AND a.indicator_code = w.indicator_code
        AND w.year >= a.year
    ASOF LEFT JOIN known b
        ON b.country_code = w.country_code AND b.indicator_code = w.indicator_code
        AND w.year <= b.year"""
