"""Definitions of all tables written by the jobs."""

from dataclasses import replace

from panelscore.sources.schemas import IDENTIFIER_SCHEMA, RELEASE_YEARS, SCHEMAS
from panelscore.sources.warehouse import Table

_CELL_KEY_SCHEMA = "country_code string, indicator_code string, year int"
_LINE_KEY_SCHEMA = "file_name string, line_no bigint"
_BOUNDS_SCHEMA = "min_value double, max_value double"
_RECORD_COUNTS_SCHEMA = (
    "indicator_code string, total_records bigint, non_null_records bigint"
)
_COVERAGE_SCHEMA = (
    f"{_RECORD_COUNTS_SCHEMA}, coverage_pct decimal(5,2), meets_threshold boolean"
)
_SCORES_SCHEMA = (
    "country_code string, year int, e_score decimal(5,2), s_score decimal(5,2),"
    " g_score decimal(5,2), esg_score decimal(5,2), esg_tier string, e_indicator_count bigint,"
    " s_indicator_count bigint, g_indicator_count bigint"
)
_TOTALS_SCHEMA = "e_total bigint, s_total bigint, g_total bigint"
_INDICATOR_KEY = ("indicator_code",)
_COUNTRY_YEAR_KEY = ("country_code", "year")

WIDE_RELEASE = Table(
    "wide_release",
    ", ".join(
        [
            _LINE_KEY_SCHEMA,
            IDENTIFIER_SCHEMA,
            *[f"y{year} string" for year in RELEASE_YEARS],
        ]
    ),
)

# Schema variants of the same long panel table. Columns missing from a file are read as null.
LONG_PANEL = Table("long_panel", SCHEMAS["observations"], partition_by="year")
CATEGORIZED_PANEL = replace(
    LONG_PANEL, schema=f"{LONG_PANEL.schema}, esg_category string"
)
CLUSTERED_PANEL = replace(
    CATEGORIZED_PANEL, cluster_by=("esg_category", "country_code")
)
# Updates write all columns. origin and revision_id identify rows from a release or a correction.
UPDATED_PANEL = replace(
    CLUSTERED_PANEL,
    schema=f"{CLUSTERED_PANEL.schema}, origin string, revision_id bigint",
)
# Merging a release also records the minimum for each cell with conflicting values in the release.
MERGED_PANEL = replace(
    UPDATED_PANEL, schema=f"{UPDATED_PANEL.schema}, least_value double"
)
REVISED_PANEL = replace(
    LONG_PANEL, schema=f"{_CELL_KEY_SCHEMA}, value double, revision_id bigint"
)
INGESTED_PANEL = Table("ingested_panel", f"{_LINE_KEY_SCHEMA}, {LONG_PANEL.schema}")

# One row per indicator.
METADATA = Table("series_meta", SCHEMAS["series_meta"])
CATEGORIES = Table(
    "category_lookup", "indicator_code string, esg_category string", _INDICATOR_KEY
)
INFERRED_DIRECTIONS = Table(
    "inferred_directions",
    "indicator_code string, unit string, directionality string",
    _INDICATOR_KEY,
)
DIRECTIONS = Table(
    "directions", f"{INFERRED_DIRECTIONS.schema}, rationale string", _INDICATOR_KEY
)
COVERAGE = Table("coverage", _COVERAGE_SCHEMA, _INDICATOR_KEY)
BASELINE = Table("baseline_bounds", f"indicator_code string, {_BOUNDS_SCHEMA}")
SCALE = Table("scale", f"{BASELINE.schema}, esg_category string, directionality string")

# Statistics per indicator and year, used to plan scoring.
YEARLY_AGGREGATES = Table(
    "year_tallies", f"year int, {_RECORD_COUNTS_SCHEMA}, {_BOUNDS_SCHEMA}"
)

# Scores. Tier assignment leaves the final table sorted by year, which enables data skipping.
NORMALIZED = Table(
    "normalized",
    "indicator_code string, country_name string, country_code string, year int,"
    " value decimal(18,6), esg_category string, min_value decimal(18,6), max_value decimal(18,6),"
    " directionality string, normalized_score decimal(5,2)",
    partition_by="year",
    cluster_by=("esg_category", "country_code"),
)
FINAL_SCORES = Table(
    "final_scores", f"country_name string, {_SCORES_SCHEMA}", _COUNTRY_YEAR_KEY
)
# The same files also store exact sums, so tiers can be recomputed without the detail rows.
FINAL_TOTALS = replace(
    FINAL_SCORES, schema=f"{FINAL_SCORES.schema}, name_count bigint, {_TOTALS_SCHEMA}"
)

# Tables maintained incrementally as corrections arrive.
_INDICATOR_BUCKET_COLUMNS = ("indicator_code", "bucket")
INITIAL_CELLS = Table(
    "opening_cells",
    f"{_CELL_KEY_SCHEMA}, value double, bucket int",
    cluster_by=_INDICATOR_BUCKET_COLUMNS,
)
# A ledger records the revisions that one consumer has applied, so each consumer has its own.
LATEST_VALUES_LEDGER = Table(
    "latest_values_ledger",
    f"{_CELL_KEY_SCHEMA}, value double, revision_id bigint, published_at timestamp_ltz, change_type string,"
    " bucket int",
    cluster_by=_INDICATOR_BUCKET_COLUMNS,
)
PANEL_LEDGER = replace(LATEST_VALUES_LEDGER, name="long_panel_ledger")
INCREMENTAL_LEDGER = replace(LATEST_VALUES_LEDGER, name="upkeep_ledger")
APPLIED_BATCHES = Table(
    "applied_batches",
    "batch_no int, digest string, revision_count bigint, changed_cells bigint,"
    " rescaled_indicators bigint",
    ("digest",),
)
HISTORY = Table(
    "revision_history",
    f"revision_id bigint, {_CELL_KEY_SCHEMA}, value double, valid_from timestamp_ltz, valid_to timestamp_ltz,"
    " is_current boolean",
)
SCORED_REVISIONS = Table(
    "scored_revisions",
    f"revision_id bigint, {_CELL_KEY_SCHEMA}, value double, esg_category string,"
    " normalized_score decimal(5,2), outside_baseline boolean",
)
INDICATOR_AGGREGATES = Table(
    "indicator_tallies", f"{_RECORD_COUNTS_SCHEMA}, {_BOUNDS_SCHEMA}"
)
PUBLISHED_AGGREGATES = replace(INDICATOR_AGGREGATES, name="published_tallies")
INDICATOR_STATS = Table(
    "indicator_stats", f"{_COVERAGE_SCHEMA}, {_BOUNDS_SCHEMA}, rescore_due boolean"
)
LIVE_SCORES = Table(
    "live_scores",
    f"{_SCORES_SCHEMA}, row_count bigint, {_TOTALS_SCHEMA}",
    partition_by="year",
)
DAILY_ACTIVITY = Table(
    "daily_activity",
    "published_on date, esg_category string, revision_count bigint, upsert_count bigint,"
    " delete_count bigint, invalid_count bigint, late_count bigint",
)

# Quarantine tables: rejected input, retained for inspection.
BAD_LINES = Table(
    "quarantine_lines", f"{SCHEMAS['release_lines']}, reason string", sparse=True
)
BAD_IMPORT_LINES = replace(BAD_LINES, name="quarantine_import_lines")
BAD_CELLS = Table(
    "quarantine_cells", f"{IDENTIFIER_SCHEMA}, year int, cell_text string", sparse=True
)
BAD_LINE_CELLS = Table(
    "quarantine_line_cells", f"{_LINE_KEY_SCHEMA}, {BAD_CELLS.schema}", sparse=True
)
BAD_TOPICS = Table("quarantine_topics", f"{METADATA.schema}, reason string")
BAD_UNITS = replace(BAD_TOPICS, name="quarantine_units")
MISSING_INDICATOR_ROWS = Table(
    "quarantine_no_indicator", LONG_PANEL.schema, sparse=True
)
MISSING_COUNTRY_ROWS = Table("quarantine_no_country", NORMALIZED.schema, sparse=True)
BAD_RELEASE_ROWS = Table("quarantine_release_rows", LONG_PANEL.schema, sparse=True)
BAD_REVISIONS = Table("quarantine_revisions", f"{SCHEMAS['revisions']}, reason string")

# Reports.
OVERRIDE_REPORT = Table("report_overrides", "updated_rows bigint")
ROLLOUT_REPORT = Table(
    "report_override_rollout",
    "country_code string, year int, old_score decimal(5,2), old_tier string,"
    " new_score decimal(5,2), new_tier string, old_lower_rows bigint, new_lower_rows bigint",
)
CORRECTION_REPORT = Table(
    "report_corrections",
    "batch_no int, country_code string, year int, esg_score decimal(5,2), esg_tier string,"
    " e_score decimal(5,2), s_score decimal(5,2), g_score decimal(5,2), e_indicator_count bigint,"
    " s_indicator_count bigint, g_indicator_count bigint, data_quality string, detail_rows bigint,"
    " detail_score_sum decimal(18,2)",
)
OVERFLOW_REPORT = Table(
    "report_overflows",
    "indicator_code string, column_name string, row_count bigint, first_year int, last_year int",
)
NAME_CONFLICT_REPORT = Table(
    "report_name_conflicts",
    "country_code string, year int, country_name string, name_count bigint",
    sparse=True,
)
CONFLICT_REPORT = Table(
    "report_release_conflicts",
    f"{_CELL_KEY_SCHEMA}, least_value double, value double",
    sparse=True,
)
EXPORT_CONFLICT_REPORT = Table(
    "report_export_conflicts",
    f"{IDENTIFIER_SCHEMA}, year int, least_value double, value double",
    sparse=True,
)
UNUSABLE_NOTES_REPORT = Table(
    "report_unusable_notes", f"{SCHEMAS['series_notes']}, reason string"
)
COVERAGE_REPORT = Table(
    "report_coverage",
    "esg_category string, total_indicators bigint, above_30pct_coverage bigint,"
    " coverage_rate_pct decimal(5,2)",
)
DIRECTION_REPORT = Table(
    "report_directions",
    "directionality string, indicator_count bigint, examples string",
)
TOP_COUNTRIES_REPORT = Table(
    "report_top_countries", f"position int, {FINAL_SCORES.schema}"
)
TIER_REPORT = Table(
    "report_tiers",
    "esg_tier string, tier_order int, country_count bigint, avg_esg_score decimal(5,2),"
    " min_esg_score decimal(5,2), max_esg_score decimal(5,2)",
)


def accuracy_report_table(model_name: str) -> Table:
    """Return the report table that compares a model with its naive baseline on held-out data."""
    schema = "metric string, row_count bigint, model double, baseline double"
    return Table(f"report_{model_name}", schema)
