"""The columns, keys and declared schemas of the input tables."""

IDENTIFIERS = ("country_name", "country_code", "indicator_name", "indicator_code")

# A series is an (area, indicator) pair, and a cell is one year of a series. "Country" in a column
# name means any area, from a district to an aggregate of countries.
SERIES_KEY = ["country_code", "indicator_code"]
CELL_KEY = ["country_code", "indicator_code", "year"]
COUNTRY_YEAR_KEY = ["country_code", "year"]
LINE_KEY = ["file_name", "line_no"]

# A wide release has the four identifier columns followed by one column per year in this range.
RELEASE_YEARS = range(1960, 2026)
RELEASE_FIELDS = [
    f"column{i + 1}" for i in range(len(IDENTIFIERS) + len(RELEASE_YEARS))
]
HEADER_MARKER = "Country Name"

IDENTIFIER_SCHEMA = ", ".join(f"{name} string" for name in IDENTIFIERS)
SCHEMAS = {
    "observations": f"{IDENTIFIER_SCHEMA}, year int, value double",
    "wide_import": ", ".join(f"{name} string" for name in RELEASE_FIELDS),
    "release_lines": "file_name string, line_no bigint, line_text string",
    "revisions": (
        "revision_id bigint, country_code string, indicator_code string, year int, value double,"
        " change_type string, published_at timestamp_ltz, received_at timestamp_ltz, remark string"
    ),
    "countries": (
        "country_code string, country_name string, area_kind string, parent_code string,"
        " region_name string, income_group string, population bigint, special_notes string"
    ),
    "series_meta": (
        "series_code string, topic string, indicator_name string, unit_of_measure string,"
        " long_definition string"
    ),
    "direction_overrides": "indicator_code string, new_directionality string, new_rationale string",
    "series_notes": "series_code string, year_label string, description string",
}
