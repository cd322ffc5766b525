"""Jobs that load, reshape, classify and store the data before it is scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.operators import catalog, profiling, releases, reshape, timeseries
from panelscore.operators.layout import spread
from panelscore.plans.common import load_release, load_inputs
from panelscore.session import run_concurrently
from panelscore.sources import csv_files, tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import CELL_KEY, IDENTIFIERS
from panelscore.sources.scratch import materialize_to_parquet
from panelscore.sources.warehouse import Warehouse
from panelscore.stages import building

__all__ = [
    "wide_csv_load",
    "wide_clean",
    "long_panel_build",
    "wide_export",
    "category_lookup",
    "observations_categorized",
    "clustered_layout",
    "direction_rules",
    "direction_table",
    "footnoted_observations",
    "gap_fill",
]


def load_metadata(
    spark: SparkSession, csv_path: str, location: str | None = None
) -> DataFrame:
    """Load indicator metadata from the publisher's CSV files into the warehouse."""
    metadata = csv_files.read_metadata_csv(spark, csv_path)
    return Warehouse(spark, location).replace(tables.METADATA, metadata)


def wide_csv_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse raw wide-format CSV lines into a table and quarantine malformed lines."""
    lines = Inputs(spark, data_dir).read("release_lines")
    with Warehouse(spark, location).draft() as txn:
        txn.replace_all(
            {
                tables.WIDE_RELEASE: reshape.parse_release(
                    csv_files.parse_lines(lines)
                ),
                tables.BAD_LINES: csv_files.select_malformed_lines(lines),
            }
        )
    return txn.read(tables.WIDE_RELEASE)


def wide_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide import with columns named, header rows dropped and blanks set to null."""
    return reshape.nullify_blank_cells(load_release(Inputs(spark, data_dir)))


def long_panel_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Unpivot the wide import into a long table partitioned by year, one row per numeric cell."""
    inputs = Inputs(spark, data_dir)
    with Warehouse(spark, location).draft() as txn:
        building.quarantine_import_lines(txn, inputs)
        raw = inputs.read("wide_import")
        size_bytes = inputs.file_bytes("wide_import")
        building.store_long_panel(txn, raw, file_bytes=size_bytes)
    return txn.read(tables.LONG_PANEL)


def wide_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Pivot the observations to the wide release format for spreadsheet users.

    Every series and year is exported. Conflicting values resolve to the maximum and are reported.
    """
    panel = Inputs(spark, data_dir).read("observations")
    by_series = spread(panel, IDENTIFIERS, panel.count())
    cells = materialize_to_parquet(
        by_series.groupBy(*IDENTIFIERS, "year").agg(*releases.value_range())
    )
    conflicts = cells.filter("least_value < value")
    Warehouse(spark, location).replace(tables.EXPORT_CONFLICT_REPORT, conflicts)
    return reshape.to_wide(cells)


def category_lookup(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Classify each indicator by its topic as E, S, G or unknown (U), and store the lookup."""
    with Warehouse(spark, location).draft() as txn:
        building.store_categories(
            txn, Inputs(spark, data_dir).read("series_meta"), config
        )
    return txn.read(tables.CATEGORIES)


def observations_categorized(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Add indicator categories to the stored long table, seeding it from observations if needed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, location)
    with warehouse.draft() as txn:
        run_concurrently(
            spark,
            lambda: warehouse.seed(tables.LONG_PANEL, inputs.read("observations")),
            lambda: building.store_categories(txn, inputs.read("series_meta"), config),
        )
        categories = txn.read(tables.CATEGORIES)
        categorized = catalog.with_category(txn.read(tables.UPDATED_PANEL), categories)
        txn.replace(txn.as_stored(tables.UPDATED_PANEL), categorized, arranged=True)
    return txn.read(tables.CATEGORIZED_PANEL)


def clustered_layout(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Write the categorized panel clustered for year, category or country filters; return stats."""
    inputs = Inputs(spark, data_dir)
    with Warehouse(spark, location).draft() as txn:
        building.store_categories(txn, inputs.read("series_meta"), config)
        building.store_clustered_panel(txn, inputs.read("observations"))
    return profiling.summarize_by_year_and_category(txn.read(tables.CLUSTERED_PANEL))


def direction_rules(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Infer from each indicator's unit whether higher or lower values are better."""
    metadata = Inputs(spark, data_dir).read("series_meta")
    with Warehouse(spark, location).draft() as txn:
        building.store_inferred_directions(
            txn, tables.INFERRED_DIRECTIONS, metadata, config
        )
    return txn.read(tables.INFERRED_DIRECTIONS)


def direction_table(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
    overrides: catalog.Overrides | None = None,
) -> DataFrame:
    """Store each indicator's direction and rationale, and merge in the analyst overrides.

    ``overrides`` may be a DataFrame or a list, and defaults to the ``direction_overrides`` input.
    """
    inputs = Inputs(spark, data_dir)
    overrides = inputs.read("direction_overrides") if overrides is None else overrides
    metadata = inputs.read("series_meta")
    with Warehouse(spark, location).draft() as txn:
        building.store_inferred_directions(txn, tables.DIRECTIONS, metadata, config)
        building.merge_overrides(txn, overrides)
    return txn.read(tables.DIRECTIONS)


def footnoted_observations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join footnotes to their observations and report invalid footnotes."""
    inputs = Inputs(spark, data_dir)
    notes = inputs.read("series_notes")
    invalid_notes = catalog.validate_footnotes(notes).filter("reason is not null")
    Warehouse(spark, location).replace(tables.UNUSABLE_NOTES_REPORT, invalid_notes)
    return catalog.with_footnotes(
        inputs.read("observations").select(*CELL_KEY, "value"), notes
    )


def gap_fill(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Fill series gaps by interpolating missing years and forward-filling the last value."""
    inputs = load_inputs(spark, data_dir, location)
    return timeseries.fill_gaps(inputs.read("observations"), *config.grid_years)
