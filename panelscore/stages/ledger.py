"""Ledgers that track the current revision of each revised cell.

Deletes are retained as tombstones, so a late-arriving older upsert cannot restore a deleted cell
and replaying a batch is idempotent. Each batch appends only its changes. Runs of similar size are
merged (size-tiered compaction), so both the run count and the rewrites per entry are logarithmic.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.operators import revisions
from panelscore.operators.layout import partition_filter
from panelscore.session import run_concurrently
from panelscore.sources import tables
from panelscore.sources.scratch import checkpointed
from panelscore.sources.warehouse import Draft, Table

AREA_BUCKETS_SETTING = "spark.panelscore.areaBuckets"
DEFAULT_AREA_BUCKETS = 1024


def with_bucket(draft: Draft, df: DataFrame) -> DataFrame:
    """Add a ``bucket`` by hashing the country code. A warehouse keeps its initial bucket count."""
    configured_buckets = int(
        draft.spark.conf.get(AREA_BUCKETS_SETTING, str(DEFAULT_AREA_BUCKETS))
    )
    num_buckets = draft.marks["area_buckets"] = draft.warehouse.mark(
        "area_buckets", configured_buckets
    )
    return df.withColumn("bucket", F.pmod(F.hash("country_code"), F.lit(num_buckets)))


def quarantine_revisions(draft: Draft, batch_df: DataFrame) -> None:
    """Append invalid revisions to the quarantine table, skipping those already in it."""
    existing_df = draft.read(tables.BAD_REVISIONS)
    new_df = revisions.invalid_revisions(batch_df).join(
        existing_df, "revision_id", "left_anti"
    )
    draft.append(tables.BAD_REVISIONS, new_df)


def clear_correction_state(draft: Draft) -> None:
    """Clear the panel ledger and applied batches for a full overwrite of the long panel."""
    for table in filter(
        draft.warehouse.has, (tables.PANEL_LEDGER, tables.APPLIED_BATCHES)
    ):
        draft.tables[table.name] = []


def _append_to_ledger(draft: Draft, ledger: Table, changes: DataFrame) -> None:
    marker_key = f"run_sizes:{ledger.name}"
    runs = draft.folders(ledger)
    run_sizes = draft.warehouse.mark(marker_key, [])[: len(runs)]
    new_run_size = changes.count()
    if not new_run_size and runs:
        return
    while run_sizes and run_sizes[-1] < 2 * new_run_size:
        new_run_size += run_sizes.pop()
    if runs_to_compact := runs[len(run_sizes) :]:
        entries = draft.warehouse.read_folders(ledger, runs_to_compact).union(
            ledger.conform(changes)
        )
        changes = with_bucket(draft, revisions.winning_revisions(entries))
    draft.tables[ledger.name], draft.marks[marker_key] = runs[: len(run_sizes)], [
        *run_sizes,
        new_run_size,
    ]
    draft.append(ledger, changes)


def record_revisions(
    draft: Draft,
    batch_df: DataFrame,
    ledger: Table,
    apply_changes: Callable[[DataFrame], None] | None = None,
) -> None:
    """Record revisions in a ledger and pass those that change a cell to ``apply_changes``.

    Only one batch per transaction is supported. Each invalid revision is quarantined once.
    """

    def update_ledger() -> None:
        latest_df = checkpointed(
            with_bucket(draft, revisions.winning_revisions(batch_df))
        )
        existing_df = draft.read(ledger).filter(
            partition_filter(latest_df, ledger.cluster_by)
        )
        changes = checkpointed(
            revisions.superseding(latest_df, revisions.winning_revisions(existing_df))
        )
        steps = [lambda: apply_changes(changes)] if apply_changes else []
        run_concurrently(
            draft.spark, lambda: _append_to_ledger(draft, ledger, changes), *steps
        )

    run_concurrently(
        draft.spark, update_ledger, lambda: quarantine_revisions(draft, batch_df)
    )
