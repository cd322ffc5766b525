"""Incrementally update indicator statistics and scores from batches of revisions.

The initial cells are written once, sorted by indicator and area, and never rewritten. The
current panel is those cells with the revision ledger applied. Each batch is converted to signed
delta rows against that panel.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.config import ScoringConfig
from panelscore.functions.scores import in_used_years
from panelscore.operators import catalog, incremental
from panelscore.operators.composite import (
    COUNT_COLUMNS,
    SCORE_COLUMNS,
    with_composite_and_tier,
)
from panelscore.operators.incremental import Batch
from panelscore.operators.layout import partition_sizes
from panelscore.operators.scale import (
    build_scale,
    compute_indicator_stats,
    with_row_coverage,
)
from panelscore.operators.scoring import ScoredPanel
from panelscore.session import run_concurrently
from panelscore.sources import tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.scratch import checkpointed
from panelscore.sources.warehouse import Draft, Warehouse
from panelscore.stages.ledger import record_revisions, with_bucket

_RULE_INPUTS = ("series_meta", "direction_overrides")


def _require_incremental_config(config: ScoringConfig) -> None:
    if config.coverage_basis != "rows" or config.bound_percentiles:
        raise ValueError(
            "grid coverage and percentile bounds can't be updated from changes alone"
        )


def _store_cells(draft: Draft, inputs: Inputs, config: ScoringConfig) -> DataFrame:
    observations = inputs.read("observations").filter(in_used_years(config))
    draft.replace(tables.INITIAL_CELLS, with_bucket(draft, observations))
    return draft.read(tables.INITIAL_CELLS)


def _with_scores(totals: DataFrame, config: ScoringConfig) -> DataFrame:
    """Add scores and tiers where defined. Keep unscored totals, as they may be scored later."""
    if config.missing_pillar == "zero":
        return with_composite_and_tier(totals, config)
    totals = checkpointed(totals)
    unscored = totals.filter(sum(map(F.col, COUNT_COLUMNS)) == 0)
    return with_composite_and_tier(totals, config).unionByName(
        unscored, allowMissingColumns=True
    )


def _store_scores(draft: Draft, totals: DataFrame, config: ScoringConfig) -> None:
    draft.replace(tables.LIVE_SCORES, _with_scores(totals, config), arranged=True)


def _apply_score_deltas(draft: Draft, scored: DataFrame, config: ScoringConfig) -> None:
    """Add signed, scored rows to the stored totals and recompute tiers for the affected years."""
    deltas = checkpointed(incremental.aggregate_score_deltas(scored))
    years = list(partition_sizes(deltas, "year"))
    if years:
        stored_totals = draft.read(tables.LIVE_SCORES).filter(F.col("year").isin(years))
        scores = _with_scores(incremental.update_totals(stored_totals, deltas), config)
        draft.replace_partitions(tables.LIVE_SCORES, scores, years, arranged=True)


def _update_aggregates(draft: Draft, batch: Batch, config: ScoringConfig) -> None:
    aggregates = incremental.update_indicator_stats(
        draft.read(tables.INDICATOR_AGGREGATES), batch, config
    )
    draft.replace(tables.INDICATOR_AGGREGATES, aggregates)


def _store_stats(draft: Draft, config: ScoringConfig) -> None:
    current, published = (
        with_row_coverage(draft.read(table), config)
        for table in (tables.INDICATOR_AGGREGATES, tables.PUBLISHED_AGGREGATES)
    )
    draft.replace(
        tables.INDICATOR_STATS, incremental.with_rescore_flag(current, published)
    )


def _store_scale(draft: Draft, config: ScoringConfig) -> DataFrame:
    stats = with_row_coverage(draft.read(tables.INDICATOR_AGGREGATES), config)
    scale = build_scale(
        stats, draft.read(tables.CATEGORIES), draft.read(tables.DIRECTIONS)
    )
    draft.replace(tables.SCALE, scale)
    return draft.read(tables.SCALE)


def _record_batch(
    draft: Draft, revisions: DataFrame, on_batch: Callable[[Batch], None]
) -> None:
    snapshot = draft.read(tables.INITIAL_CELLS), draft.read(tables.INCREMENTAL_LEDGER)
    record_revisions(
        draft,
        revisions,
        tables.INCREMENTAL_LEDGER,
        lambda new: on_batch(Batch(*snapshot, new)),
    )


def ensure_initialized(
    warehouse: Warehouse,
    inputs: Inputs,
    config: ScoringConfig,
    initializer: Callable[[Draft, Inputs, ScoringConfig], None],
) -> None:
    """Initialize the tables on the first run, and validate their fingerprint on restart.

    The initializer, observations and config must be unchanged. Otherwise new deltas would be
    inconsistent with the stored totals.
    """
    fingerprint = (
        f"{initializer.__name__} {inputs.fingerprint(['observations'], config)}"
    )
    if warehouse.mark("opened_on") is None:
        with warehouse.draft() as draft:
            initializer(draft, inputs, config)
            draft.marks["opened_on"] = fingerprint
    elif warehouse.mark("opened_on") != fingerprint:
        raise ValueError(
            f"{warehouse.location} belongs to another job, panel or method"
        )


def initialize_stats(draft: Draft, inputs: Inputs, config: ScoringConfig) -> None:
    """Store the coverage and bounds of the unrevised panel."""
    _require_incremental_config(config)
    aggregates = checkpointed(
        compute_indicator_stats(_store_cells(draft, inputs, config), config)
    )
    draft.replace_all(
        {
            tables.INDICATOR_AGGREGATES: aggregates,
            tables.PUBLISHED_AGGREGATES: aggregates,
        }
    )
    _store_stats(draft, config)


def update_stats(draft: Draft, revisions: DataFrame, config: ScoringConfig) -> None:
    """Update the stored coverage and bounds from a batch of revisions."""

    def apply_batch(batch: Batch) -> None:
        _update_aggregates(draft, batch, config)
        _store_stats(draft, config)

    _record_batch(draft, revisions, apply_batch)


def initialize_frozen_scores(
    draft: Draft, inputs: Inputs, config: ScoringConfig
) -> None:
    """Fit and store a frozen scale, along with the unrevised panel's scores on that scale."""
    scored = ScoredPanel.from_inputs(
        inputs, config, _store_cells(draft, inputs, config)
    )
    draft.replace(tables.SCALE, scored.scale)
    _store_scores(draft, incremental.initial_totals(scored), config)


def update_frozen_scores(
    draft: Draft, revisions: DataFrame, config: ScoringConfig
) -> None:
    """Update the stored scores from a batch of revisions, using the frozen scale."""
    scale = draft.read(tables.SCALE)

    def apply_batch(batch: Batch) -> None:
        _apply_score_deltas(
            draft, ScoredPanel(batch.signed_rows, scale, config).rows(), config
        )

    _record_batch(draft, revisions, apply_batch)


def _store_rules(draft: Draft, inputs: Inputs, config: ScoringConfig) -> None:
    draft.marks["rules"] = inputs.fingerprint(_RULE_INPUTS)
    metadata, overrides = map(inputs.read, _RULE_INPUTS)
    draft.replace_all(
        {
            tables.CATEGORIES: catalog.indicator_categories(metadata, config),
            tables.DIRECTIONS: catalog.indicator_directions(
                metadata, overrides, config
            ),
        }
    )


def initialize_scores(draft: Draft, inputs: Inputs, config: ScoringConfig) -> None:
    """Store the unrevised panel's scores and the state needed to refit the scale."""
    _require_incremental_config(config)
    steps = [
        partial(store, draft, inputs, config) for store in (_store_cells, _store_rules)
    ]
    panel, _ = run_concurrently(draft.spark, *steps)
    draft.replace(tables.INDICATOR_AGGREGATES, compute_indicator_stats(panel, config))
    # Read the input: the stored cells are the same rows, but sorting scatters each country-year.
    scored = ScoredPanel(
        inputs.read("observations"), _store_scale(draft, config), config
    )
    _store_scores(draft, incremental.initial_totals(scored), config)


def update_scores(draft: Draft, revisions: DataFrame, config: ScoringConfig) -> None:
    """Update the stored scale and scores from a batch of revisions."""
    old_scale = draft.read(tables.SCALE)

    def apply_batch(batch: Batch) -> None:
        _update_aggregates(draft, batch, config)
        new_scale = _store_scale(draft, config)
        _apply_score_deltas(
            draft,
            incremental.compute_score_deltas(batch, old_scale, new_scale, config),
            config,
        )

    _record_batch(draft, revisions, apply_batch)


def apply_rule_changes(
    warehouse: Warehouse, inputs: Inputs, config: ScoringConfig
) -> None:
    """Rescore the affected indicators if the metadata or overrides have changed."""
    if warehouse.mark("rules") != inputs.fingerprint(_RULE_INPUTS):
        with warehouse.draft() as draft:
            _store_rules(draft, inputs, config)
            update_scores(draft, inputs.read("revisions").limit(0), config)


def read_live_scores(warehouse: Warehouse) -> DataFrame:
    """Return the published scores and tiers, excluding the running-total columns."""
    scored = warehouse.read(tables.LIVE_SCORES).filter(F.col("esg_tier").isNotNull())
    return scored.select(*SCORE_COLUMNS)
