"""Full refresh pipeline that rebuilds every table, report and view from the raw wide import."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, PILLARS, ScoringConfig
from panelscore.functions.cells import is_blank
from panelscore.functions.scores import in_scored_years
from panelscore.operators import reshape
from panelscore.operators.composite import COUNT_COLUMNS
from panelscore.operators.joins import join_lookup
from panelscore.plans.reports import build_all_reports
from panelscore.session import run_concurrently
from panelscore.sources import tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import HEADER_MARKER, IDENTIFIERS
from panelscore.sources.scratch import checkpointed
from panelscore.sources.warehouse import Draft, Warehouse
from panelscore.stages import building, publishing
from panelscore.stages.ledger import clear_correction_state

__all__ = ["full_refresh", "refresh_reconciliation", "published_reports"]

PROGRESS_MARKER = "unfinished_refresh"
_SOURCES = ("wide_import", "series_meta", "direction_overrides")

log = logging.getLogger(__name__)


def _build_stages(
    txn: Draft, inputs: Inputs, config: ScoringConfig
) -> dict[str, Callable[[], object]]:
    """Return the stages in execution order. Each reads only the inputs and upstream tables."""
    metadata = inputs.read("series_meta")
    overrides = inputs.read("direction_overrides")

    def load_release() -> None:
        building.quarantine_import_lines(txn, inputs)
        raw = inputs.read("wide_import")
        size_bytes = inputs.file_bytes("wide_import")
        building.store_long_panel(txn, raw, txn.read(tables.CATEGORIES), size_bytes)

    return {
        "indicators": lambda: run_concurrently(
            txn.spark,
            lambda: building.store_categories(txn, metadata, config),
            lambda: building.store_directions(txn, metadata, overrides, config),
        ),
        "long_panel": load_release,
        "coverage": lambda: building.store_coverage(txn, tables.LONG_PANEL, config),
        "normalized": lambda: building.store_normalized(txn, tables.LONG_PANEL, config),
        "final_scores": lambda: building.store_final_scores(txn, config),
        "reports": lambda: building.store_reports(txn, config),
    }


def run_refresh(
    inputs: Inputs,
    warehouse: Warehouse,
    config: ScoringConfig = DEFAULT,
    database: str | None = None,
) -> list[str]:
    """Rebuild the warehouse, publish both views and return the names of the executed stages.

    Progress is checkpointed after each stage, but all tables are published atomically at the end,
    so readers see the previous refresh until the new one is complete. An interrupted refresh
    resumes after its completed stages if the inputs and config are unchanged, or restarts if not.
    """
    fingerprint = inputs.fingerprint(_SOURCES, config)
    progress = warehouse.mark(PROGRESS_MARKER)
    if not progress or progress["fingerprint"] != fingerprint:
        progress = {
            "fingerprint": fingerprint,
            "finished": [],
            "tables": {},
            "marks": {},
        }

    reused, executed = progress["finished"], []
    with publishing.begin_publication(warehouse, config, database) as txn:
        txn.tables, txn.marks = dict(progress["tables"]), progress["marks"] | txn.marks
        # Corrections may have been applied to the previous panel since the run was interrupted.
        clear_correction_state(txn)
        for name, stage in _build_stages(txn, inputs, config).items():
            if name in reused:
                log.info("reusing stage %s", name)
                continue
            log.info("running stage %s", name)
            stage()
            executed.append(name)
            checkpoint = {
                "finished": reused + executed,
                "tables": txn.tables,
                "marks": txn.marks,
            }
            warehouse.commit(tables={}, marks={PROGRESS_MARKER: progress | checkpoint})
        txn.marks[PROGRESS_MARKER] = None
    publishing.publish_dashboard(warehouse, config)
    return executed


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
    database: str | None = None,
) -> DataFrame:
    """Rebuild every table, report and view from the wide import, and return the dashboard.

    The views are session-scoped. If ``database`` is given, they are also persisted there.
    """
    run_refresh(Inputs(spark, data_dir), Warehouse(spark, location), config, database)
    return spark.table(publishing.DASHBOARD_VIEW)


def _aggregate_counts(df: DataFrame, **counts: Column) -> DataFrame:
    totals = df.agg(
        *[F.coalesce(expr, F.lit(0)).alias(name) for name, expr in counts.items()]
    )
    return totals.unpivot([], list(counts), "measure", "row_count")


def _compute_stage_counts(
    wide: DataFrame, warehouse: Warehouse, config: ScoringConfig
) -> DataFrame:
    """Compute each count directly from the import or a stored table, never from other counts."""
    row_count, read = F.count("*"), warehouse.read
    data_rows = reshape.drop_header_rows(wide)
    coverage = read(tables.COVERAGE).select("indicator_code", "meets_threshold")
    is_header = F.col("country_name") == HEADER_MARKER
    is_blank_cell = is_blank(F.col("cell_text"))
    is_scored_year = in_scored_years(config)
    has_country = F.col("country_code").isNotNull()
    has_pillar_score = F.col("normalized_score").isNotNull() & F.col(
        "esg_category"
    ).isin(*PILLARS)
    indicator_count = sum(map(F.col, COUNT_COLUMNS))
    stage_counts = [
        _aggregate_counts(
            wide, import_rows=row_count, header_rows=F.count_if(is_header)
        ),
        _aggregate_counts(data_rows, wide_rows=row_count),
        _aggregate_counts(
            reshape.unpivot_cells(data_rows), blank_cells=F.count_if(is_blank_cell)
        ),
        _aggregate_counts(read(tables.BAD_CELLS), unreadable_cells=row_count),
        _aggregate_counts(
            join_lookup(read(tables.LONG_PANEL), coverage, ["indicator_code"], "left"),
            long_rows=row_count,
            before_2000=F.count_if(~is_scored_year),
            not_covered=F.count_if(
                is_scored_year & ~F.col("meets_threshold").eqNullSafe(True)
            ),
        ),
        _aggregate_counts(
            read(tables.NORMALIZED),
            normalized_rows=row_count,
            no_country=F.count_if(~has_country),
            no_pillar_score=F.count_if(
                has_country & ~has_pillar_score.eqNullSafe(True)
            ),
        ),
        _aggregate_counts(
            read(tables.FINAL_SCORES),
            counted_scores=F.sum(indicator_count),
            final_rows=row_count,
        ),
    ]
    return reduce(DataFrame.union, stage_counts)


def reconcile(
    inputs: Inputs, warehouse: Warehouse, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Reconcile the row and cell counts of a completed refresh, raising on any mismatch."""
    wide = reshape.normalize_column_names(inputs.read("wide_import"))
    measures = checkpointed(_compute_stage_counts(wide, warehouse, config))
    counts = dict(measures.collect())
    counts["cells"] = counts["wide_rows"] * (len(wide.columns) - len(IDENTIFIERS))
    components_by_total = {
        "import_rows": ["header_rows", "wide_rows"],
        "cells": ["blank_cells", "unreadable_cells", "long_rows"],
        "long_rows": ["before_2000", "not_covered", "normalized_rows"],
        "normalized_rows": ["no_country", "no_pillar_score", "counted_scores"],
    }
    for total, components in components_by_total.items():
        subtotals = {name: counts[name] for name in components}
        if counts[total] != sum(subtotals.values()):
            raise building.RowCountMismatchError(
                f"{counts[total]} {total} don't balance {subtotals}"
            )
    return measures


def refresh_reconciliation(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Run a full refresh, then reconcile row and cell counts from import to final scores."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, location)
    run_refresh(inputs, warehouse, config)
    return reconcile(inputs, warehouse, config)


def published_reports(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Build all five reports using only the published tables.

    Runs a refresh first if the warehouse has no final scores table.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.has(tables.FINAL_SCORES):
        run_refresh(Inputs(spark, data_dir), warehouse, config)
    return build_all_reports(spark, warehouse.location, config)
