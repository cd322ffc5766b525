"""Streaming ingestion of wide-format release files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelscore.operators import reshape
from panelscore.session import run_concurrently
from panelscore.sources import csv_files, tables
from panelscore.sources.warehouse import Draft, Warehouse
from panelscore.streaming.runner import start_committing


def _append_lines(draft: Draft, lines: DataFrame) -> None:
    wide_df = reshape.parse_release(csv_files.parse_lines(lines))
    run_concurrently(
        draft.spark,
        lambda: draft.append(tables.INGESTED_PANEL, reshape.to_long(wide_df)),
        lambda: draft.append(tables.BAD_LINE_CELLS, reshape.unreadable_cells(wide_df)),
        lambda: draft.append(tables.BAD_LINES, csv_files.select_malformed_lines(lines)),
    )


def ingest_lines(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of release lines and append their values to ``ingested_panel`` exactly once.

    Header lines are dropped. Malformed lines and unparseable cells are quarantined in the same
    commit as the valid values.
    """
    return start_committing(lines, warehouse, "ingest_lines", _append_lines, interval)


def ingest_files(
    paths: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Parse incoming wide CSV files of any size and append their values to ``ingested_panel``."""

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        if new_paths := [row.path for row in batch.collect()]:
            _append_lines(draft, csv_files.read_numbered_lines(draft.spark, new_paths))

    return start_committing(paths, warehouse, "ingest_files", apply_batch, interval)
