"""Refresh stages. Each reads upstream tables and writes its outputs within a transaction.

Stages also record lineage, so later jobs cannot leave outputs out of sync with their sources.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from panelscore.config import ScoringConfig
from panelscore.functions.scores import in_scored_years
from panelscore.operators import catalog, reshape, summaries
from panelscore.operators.audits import count_overflows
from panelscore.operators.composite import with_composite_and_tier
from panelscore.operators.incremental import scale_changes
from panelscore.operators.joins import fits_broadcast
from panelscore.operators.layout import (
    is_large,
    partition_sizes,
    range_sort,
    partition_filter,
    shuffle_dictionary_encoded,
)
from panelscore.operators.scale import (
    build_scale,
    measure_indicators,
    compute_yearly_stats,
)
from panelscore.operators.scoring import ScoredPanel, as_normalized, stored_totals
from panelscore.session import run_concurrently
from panelscore.sources import tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import CELL_KEY, SERIES_KEY
from panelscore.sources.scratch import checkpointed
from panelscore.sources.warehouse import Draft, Table, Warehouse
from panelscore.stages.ledger import clear_correction_state

# Scoring input: the stored long panel, or a DataFrame that is not stored in the warehouse.
Panel = Table | DataFrame

# Sentinel partition value that cannot collide with a year column in a release.
_INVALID_YEAR = -1


class RowCountMismatchError(RuntimeError):
    """Rows were dropped or duplicated between two stages."""


def _read_panel(draft: Draft, panel: Panel) -> DataFrame:
    return draft.read(panel) if isinstance(panel, Table) else panel


def _get_source_tables(panel: Panel) -> list[Table]:
    return [panel] if isinstance(panel, Table) else []


def _materialize_indicator_rows(df: DataFrame) -> DataFrame:
    """Checkpoint small per-indicator data and coalesce it so checks and counts need no shuffle."""
    return checkpointed(df).coalesce(1)


def quarantine_import_lines(draft: Draft, inputs: Inputs) -> None:
    """Quarantine malformed lines from the wide import, replacing those from any earlier import."""
    if inputs.malformed_import_lines is not None:
        draft.replace(tables.BAD_IMPORT_LINES, inputs.malformed_import_lines)
    elif draft.warehouse.has(tables.BAD_IMPORT_LINES):
        draft.tables[tables.BAD_IMPORT_LINES.name] = []


def store_long_panel(
    draft: Draft,
    raw_df: DataFrame,
    categories: DataFrame | None = None,
    file_bytes: int | None = None,
) -> None:
    """Unpivot and store a release, quarantine unparseable cells and reconcile the row count.

    If ``categories`` is given, rows are categorized in the same write. A large release is sorted
    before the unpivot, while it has one row per series. Each year's cells are then clustered, so
    neither they nor their scores need a shuffle. A small ``file_bytes`` skips the counting pass.
    """
    clear_correction_state(draft)
    wide_df = reshape.parse_release(raw_df)
    observation = Observation()
    may_be_large = file_bytes is None or is_large(file_bytes)
    series_count, cell_count = reshape.release_size(wide_df) if may_be_large else (0, 0)
    table, is_large_release = tables.LONG_PANEL, is_large(cell_count)
    if categories is not None:
        table = tables.CLUSTERED_PANEL if is_large_release else tables.CATEGORIZED_PANEL

    def prepare_series(df: DataFrame) -> DataFrame:
        if categories is not None:
            df = catalog.with_category(df, categories)
        sort_keys = table.cluster_by or SERIES_KEY
        return (
            range_sort(df, sort_keys, series_count, cell_count)
            if is_large_release
            else df
        )

    cells = reshape.non_blank_cells(wide_df, prepare_series).observe(
        observation, F.count("value").alias("numbers")
    )

    # Write valid and invalid cells in one pass. Invalid cells go to an unpublished partition.
    is_invalid = F.col("value").isNull()
    routed_df = cells.withColumns(
        {
            "cell_year": F.when(is_invalid, F.col("year")),
            "year": F.when(is_invalid, _INVALID_YEAR).otherwise(F.col("year")),
        }
    )
    # Keep each year's rows together: switching output files on every row is several times slower.
    output_df = (
        routed_df.sortWithinPartitions("year")
        if is_large_release
        else routed_df.hint("rebalance", "year")
    )
    written = draft.warehouse.write_folders(table, output_df)
    invalid_folders = [
        folder for folder in written if folder.endswith(f"={_INVALID_YEAR}")
    ]
    draft.tables[table.name] = [
        folder for folder in written if folder not in invalid_folders
    ]

    def quarantine_invalid_cells() -> None:
        extended_table = replace(
            table, schema=f"{table.schema}, cell_year int, cell_text string"
        )
        df = draft.warehouse.read_folders(extended_table, invalid_folders)
        draft.replace(
            tables.BAD_CELLS, df.withColumn("year", F.col("cell_year")), arranged=True
        )

    def validate_row_count() -> None:
        stored_count = draft.read(table).count()
        # Retried tasks can inflate observed metrics, so confirm any mismatch with a recount.
        if not stored_count or stored_count != observation.get["numbers"]:
            if stored_count != (expected_count := reshape.to_long(wide_df).count()):
                raise RowCountMismatchError(
                    f"stored {stored_count} rows for {expected_count} numeric cells"
                )

    run_concurrently(draft.spark, quarantine_invalid_cells, validate_row_count)


def store_clustered_panel(draft: Draft, df: DataFrame) -> None:
    """Replace the long panel with ``df``, adding categories from the stored lookup table."""
    clear_correction_state(draft)
    categorized_df = catalog.with_category(df, draft.read(tables.CATEGORIES))
    sizes = partition_sizes(df, "year")
    cluster = partial(tables.CLUSTERED_PANEL.arrange, sizes=sizes)
    if is_large(sum(sizes.values())):
        clustered_df = shuffle_dictionary_encoded(
            categorized_df, ["indicator_name", "indicator_code"], cluster
        )
    else:
        clustered_df = tables.CLUSTERED_PANEL.arrange(categorized_df)
    draft.replace(tables.CLUSTERED_PANEL, clustered_df, arranged=True)


def store_categories(draft: Draft, metadata: DataFrame, config: ScoringConfig) -> None:
    """Store the category lookup and quarantine metadata rows that violate its primary key."""
    categories = _materialize_indicator_rows(
        catalog.indicator_categories(metadata, config)
    )
    rejected_df = catalog.rejected_metadata(metadata, categories)
    draft.replace_all({tables.CATEGORIES: categories, tables.BAD_TOPICS: rejected_df})


def store_inferred_directions(
    draft: Draft, table: Table, metadata: DataFrame, config: ScoringConfig
) -> None:
    """Store directions inferred from units and quarantine metadata rows that violate the key."""
    directions = checkpointed(catalog.infer_directions(metadata, config))
    rejected_df = catalog.rejected_metadata(metadata, directions)
    draft.replace_all({table: directions, tables.BAD_UNITS: rejected_df})


def _build_override_outputs(
    directions: DataFrame, overrides: catalog.Overrides
) -> dict[Table, DataFrame]:
    overrides = catalog.overrides_to_df(directions.sparkSession, overrides)
    return {
        tables.DIRECTIONS: catalog.apply_overrides(directions, overrides),
        tables.OVERRIDE_REPORT: catalog.count_matched_overrides(directions, overrides),
    }


def merge_overrides(draft: Draft, overrides: catalog.Overrides) -> None:
    """Update the stored directions from a table or list of overrides, and report the matches."""
    draft.replace_all(_build_override_outputs(draft.read(tables.DIRECTIONS), overrides))


def store_directions(
    draft: Draft,
    metadata: DataFrame,
    overrides: catalog.Overrides,
    config: ScoringConfig,
) -> None:
    """Store each indicator's direction and rationale, with overrides applied, in one write."""
    inferred_df = _materialize_indicator_rows(
        catalog.infer_directions(metadata, config)
    )
    rejected_df = catalog.rejected_metadata(metadata, inferred_df)
    draft.replace_all(
        {
            **_build_override_outputs(inferred_df, overrides),
            tables.BAD_UNITS: rejected_df,
        }
    )


def store_measures(
    draft: Draft, panel: Panel, by_year: DataFrame, config: ScoringConfig
) -> None:
    """Store precomputed yearly aggregates and the coverage and bounds derived from them."""

    def store_indicator_stats() -> None:
        stats_df = checkpointed(
            measure_indicators(_read_panel(draft, panel), config, by_year)
        )
        draft.replace_all({tables.COVERAGE: stats_df, tables.BASELINE: stats_df})

    store_yearly_aggregates = partial(draft.replace, tables.YEARLY_AGGREGATES, by_year)
    run_concurrently(draft.spark, store_indicator_stats, store_yearly_aggregates)
    draft.trace(tables.YEARLY_AGGREGATES, based_on=_get_source_tables(panel))
    for table in (tables.COVERAGE, tables.BASELINE):
        draft.trace(table, bound_to=[tables.YEARLY_AGGREGATES])


def store_coverage(draft: Draft, panel: Panel, config: ScoringConfig) -> None:
    """Store each indicator's coverage and bounds, and quarantine rows with no indicator code."""
    df = _read_panel(draft, panel)
    # There is only one row per indicator and year, so coalesce to avoid further shuffles.
    by_year = checkpointed(compute_yearly_stats(df, config)).coalesce(1)

    def quarantine_null_codes() -> None:
        has_null_code = in_scored_years(config) & F.col("indicator_code").isNull()
        years = [
            year for (year,) in by_year.filter(has_null_code).select("year").collect()
        ]
        draft.replace(
            tables.MISSING_INDICATOR_ROWS,
            df.filter(has_null_code & F.col("year").isin(years)),
        )

    run_concurrently(
        draft.spark,
        partial(store_measures, draft, panel, by_year, config),
        quarantine_null_codes,
    )


def stored_scale(source: Draft | Warehouse) -> DataFrame:
    """Build the scoring scale from the stored indicator tables."""
    stats_df = source.read(tables.COVERAGE).join(
        source.read(tables.BASELINE), "indicator_code"
    )
    categories = source.read(tables.CATEGORIES)
    directions = source.read(tables.DIRECTIONS)
    return checkpointed(build_scale(stats_df, categories, directions))


def record_normalized_lineage(draft: Draft, panel: Panel) -> None:
    """Record the panel and the stored indicator tables as sources of the normalized table."""
    rule_tables = [tables.CATEGORIES, tables.DIRECTIONS]
    draft.trace(
        tables.NORMALIZED,
        [tables.COVERAGE, tables.BASELINE],
        _get_source_tables(panel) + rule_tables,
    )


def store_overflows(draft: Draft, overflows: DataFrame, config: ScoringConfig) -> None:
    """Store the numeric overflow report, and raise on overflow if configured to do so."""
    draft.replace(tables.OVERFLOW_REPORT, overflows)
    if config.on_overflow == "error" and (
        examples := draft.read(tables.OVERFLOW_REPORT).take(3)
    ):
        raise OverflowError(
            f"numbers too large to store: {[row.asDict() for row in examples]}"
        )


def scoring_preserves_layout(draft: Draft, panel: Panel, scale: DataFrame) -> bool:
    """Return whether a large panel has the normalized table's order and scoring preserves it."""
    is_clustered = isinstance(panel, Table) and draft.is_clustered(panel)
    return (
        is_clustered and is_large(draft.read(panel).count()) and fits_broadcast(scale)
    )


def _score_and_sort(
    draft: Draft,
    panel: Panel,
    scale: DataFrame,
    sizes: dict[int, int],
    config: ScoringConfig,
) -> DataFrame:
    """Score a panel and return its rows in the normalized table's layout.

    Large panels are scored after sorting, to keep the bounds and scores out of the shuffle.
    """
    scored_df = ScoredPanel(_read_panel(draft, panel), scale, config).rows()
    if scoring_preserves_layout(draft, panel, scale):
        return scored_df
    if is_large(sum(sizes.values())) and fits_broadcast(scale):
        projected_df = scored_df.select(
            "country_name", *CELL_KEY, "value", "esg_category"
        )
        return ScoredPanel(
            tables.NORMALIZED.arrange(projected_df, sizes), scale, config
        ).rows()
    return tables.NORMALIZED.arrange(scored_df, sizes)


def get_published_scale(warehouse: Warehouse, panel: Panel) -> DataFrame | None:
    """Return the normalized table's scale, or None if the rules or panel have since changed."""
    edges = [
        edge for edge in warehouse.links() if edge.table_name == tables.NORMALIZED.name
    ]
    uses_stored_panel = any(
        edge.source_name == tables.LONG_PANEL.name for edge in edges
    )
    if (
        edges
        and uses_stored_panel == isinstance(panel, Table)
        and all(edge.is_current for edge in edges)
    ):
        return stored_scale(warehouse)
    return None


def _count_rows_by_year(by_year: DataFrame) -> dict[int, int]:
    return dict(by_year.groupBy("year").sum("total_records").collect())


def _rescale_normalized(
    draft: Draft,
    panel: Panel,
    old_scale: DataFrame,
    scale: DataFrame,
    config: ScoringConfig,
) -> DataFrame:
    """Apply a new scale to the normalized table, rescoring and sorting only changed indicators."""
    is_changed = partition_filter(scale_changes(old_scale, scale), ["indicator_code"])
    sizes = _count_rows_by_year(
        draft.read(tables.YEARLY_AGGREGATES).coalesce(1).filter(is_changed)
    )
    rescored_df = as_normalized(
        _score_and_sort(draft, panel, scale.filter(is_changed), sizes, config)
    )
    unchanged_df = draft.read(tables.NORMALIZED).filter(~is_changed)
    return unchanged_df.unionByName(tables.NORMALIZED.conform(rescored_df))


def store_normalized(
    draft: Draft,
    panel: Panel,
    config: ScoringConfig,
    *downstream_steps: Callable[[], None],
    old_scale: DataFrame | None = None,
) -> None:
    """Score the panel using the stored indicator tables, store it and report numeric overflows.

    The stored yearly aggregates are used to size files and detect missing values. The
    ``downstream_steps`` run concurrently with the report. If the table already holds this panel
    scored with the same config, pass its ``old_scale`` to avoid reshuffling a large table.
    """
    by_year = draft.read(tables.YEARLY_AGGREGATES).coalesce(1)
    count_by_year = partial(_count_rows_by_year, by_year)
    scale, sizes = run_concurrently(
        draft.spark, partial(stored_scale, draft), count_by_year
    )
    if old_scale is not None and is_large(sum(sizes.values())):
        normalized_df = _rescale_normalized(draft, panel, old_scale, scale, config)
    else:
        normalized_df = as_normalized(
            _score_and_sort(draft, panel, scale, sizes, config)
        )
    draft.replace(tables.NORMALIZED, normalized_df, arranged=True)
    record_normalized_lineage(draft, panel)

    def report_overflows() -> None:
        overflows = count_overflows(draft.read(tables.NORMALIZED), by_year, scale)
        store_overflows(draft, overflows, config)

    run_concurrently(draft.spark, report_overflows, *downstream_steps)


def store_indicators(
    draft: Draft,
    panel: Panel,
    metadata: DataFrame,
    overrides: catalog.Overrides,
    config: ScoringConfig,
) -> None:
    """Store the coverage, bounds, category and direction of a panel's indicators."""
    run_concurrently(
        draft.spark,
        lambda: store_coverage(draft, panel, config),
        lambda: store_categories(draft, metadata, config),
        lambda: store_directions(draft, metadata, overrides, config),
    )


def store_final_scores(draft: Draft, config: ScoringConfig) -> None:
    """Compute and store scores and tiers per country and year from the normalized table.

    Rows with no country code are quarantined. Country-years with conflicting names are reported.
    """
    normalized_df = draft.read(tables.NORMALIZED)

    def store_scores_and_tiers() -> None:
        scores = with_composite_and_tier(stored_totals(normalized_df), config)
        name_conflicts = scores.filter(F.col("name_count") > 1)
        draft.replace_all(
            {tables.FINAL_TOTALS: scores, tables.NAME_CONFLICT_REPORT: name_conflicts}
        )

    missing_country_df = normalized_df.filter(F.col("country_code").isNull())
    run_concurrently(
        draft.spark,
        store_scores_and_tiers,
        lambda: draft.replace(tables.MISSING_COUNTRY_ROWS, missing_country_df),
    )
    draft.trace(tables.FINAL_SCORES, bound_to=[tables.NORMALIZED])


def store_reports(draft: Draft, config: ScoringConfig) -> None:
    """Store the coverage, direction, leaderboard and tier reports."""
    coverage = draft.read(tables.COVERAGE)
    categories = draft.read(tables.CATEGORIES)
    scores = draft.read(tables.FINAL_SCORES)
    draft.replace_all(
        {
            tables.COVERAGE_REPORT: summaries.coverage_by_category(
                coverage, categories
            ),
            tables.DIRECTION_REPORT: summaries.codes_by_direction(
                draft.read(tables.DIRECTIONS)
            ),
            tables.TOP_COUNTRIES_REPORT: summaries.leaderboard(
                scores, config.report_year
            ),
            tables.TIER_REPORT: summaries.scores_by_tier(scores, config.report_year),
        }
    )
    draft.trace(
        tables.COVERAGE_REPORT, bound_to=[tables.COVERAGE], based_on=[tables.CATEGORIES]
    )
    draft.trace(tables.DIRECTION_REPORT, based_on=[tables.DIRECTIONS])
    for report in (tables.TOP_COUNTRIES_REPORT, tables.TIER_REPORT):
        draft.trace(report, bound_to=[tables.FINAL_SCORES])


def refresh_reports(draft: Draft, config: ScoringConfig) -> None:
    """Rebuild the reports if they already exist in the warehouse."""
    if draft.warehouse.has(tables.TOP_COUNTRIES_REPORT):
        store_reports(draft, config)


def store_scores(
    draft: Draft,
    panel: Panel,
    config: ScoringConfig,
    old_scale: DataFrame | None = None,
) -> None:
    """Build the normalized table using the stored indicator tables, then the final scores."""
    store_final = partial(store_final_scores, draft, config)
    store_normalized(draft, panel, config, store_final, old_scale=old_scale)


def rescore_stored_panel(draft: Draft, config: ScoringConfig) -> None:
    """Rebuild all tables derived from the stored long panel, category lookup and directions."""
    store_coverage(draft, tables.LONG_PANEL, config)
    store_scores(draft, tables.LONG_PANEL, config)
    refresh_reports(draft, config)
