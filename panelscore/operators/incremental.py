"""Update statistics and scores incrementally, without reprocessing the whole panel.

A delta is a set of signed rows: ``weight`` is 1 for a row added to the panel and -1 for a row
removed from it. Counts and sums are integers (scores are in hundredths), so deltas apply exactly.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.config import ScoringConfig
from panelscore.functions.scores import (
    in_baseline_years,
    in_scored_years,
    in_used_years,
)
from panelscore.operators.composite import (
    COUNT_COLUMNS,
    TOTAL_COLUMNS,
    sum_columns,
    pillar_sums,
)
from panelscore.operators.joins import semi_join
from panelscore.operators.layout import partition_filter, spread
from panelscore.operators.revisions import is_upsert, overlay, winning_revisions
from panelscore.operators.scale import (
    BOUND_COLUMNS,
    indicator_bounds,
    compute_yearly_stats,
)
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import CELL_KEY, COUNTRY_YEAR_KEY
from panelscore.sources.scratch import checkpointed

RUNNING_TOTAL_COLUMNS = ["row_count", *TOTAL_COLUMNS, *COUNT_COLUMNS]


def _with_weight(df: DataFrame, weight: int) -> DataFrame:
    return df.select(*CELL_KEY, "value", F.lit(weight).alias("weight"))


@dataclass(frozen=True)
class Batch:
    """A batch of superseding revisions (``changes``) and the state they apply to.

    The state is the original ``panel`` overlaid with the ``ledger`` of earlier revisions. Both are
    stored sorted by indicator and area ``bucket``, so reads skip data the batch doesn't affect.
    """

    panel: DataFrame
    ledger: DataFrame
    changes: DataFrame

    def _originals(self, cells_df: DataFrame) -> DataFrame:
        """Return the original panel rows for the given cell keys."""
        pruned_df = self.panel.filter(
            partition_filter(cells_df, ["indicator_code", "bucket"])
        )
        return semi_join(pruned_df, cells_df.select(*CELL_KEY), CELL_KEY)

    @cached_property
    def signed_rows(self) -> DataFrame:
        """The rows this batch adds to (weight 1) and removes from (weight -1) the revised panel.

        A cell's first revision replaces its original rows. Each later revision replaces
        the previous one.
        """
        first_revisions_df = self.changes.filter(F.col("displaced").isNull())
        superseded_df = self.changes.select(*CELL_KEY, "displaced.*")
        return checkpointed(
            _with_weight(self.changes.filter(is_upsert()), 1)
            .union(_with_weight(superseded_df.filter(is_upsert()), -1))
            .union(_with_weight(self._originals(first_revisions_df), -1))
        )

    def revised_rows(self, indicators_df: DataFrame, year_filter: Column) -> DataFrame:
        """Return the rows for a small set of indicators and years after applying the batch."""
        predicate = year_filter & partition_filter(indicators_df, ["indicator_code"])
        revisions_df = self.ledger.unionByName(
            self.changes.select(*self.ledger.columns)
        )
        latest_df = checkpointed(winning_revisions(revisions_df.filter(predicate)))
        return overlay(self.panel.filter(predicate), latest_df).select(
            *CELL_KEY, "value"
        )


def update_indicator_stats(
    stats_df: DataFrame, batch: Batch, config: ScoringConfig
) -> DataFrame:
    """Apply a revision batch to the per-indicator statistics.

    Counts are adjusted by the row weights and bounds are extended to cover new values. Bounds are
    recomputed only for indicators whose minimum or maximum was removed.
    """
    weight, value = F.col("weight"), F.col("value")
    is_scored = in_scored_years(config)
    is_baseline = in_baseline_years(config)
    added_value = F.when(is_baseline & (weight > 0), value)
    deltas_df = batch.signed_rows.filter(is_scored | is_baseline).select(
        "indicator_code",
        F.when(is_scored, weight).otherwise(0).alias("total_records"),
        F.when(is_scored & value.isNotNull(), weight)
        .otherwise(0)
        .alias("non_null_records"),
        added_value.alias("min_value"),
        added_value.alias("max_value"),
        F.when(is_baseline & (weight < 0), value).alias("departed"),
    )
    min_value = F.min("min_value")
    max_value = F.max("max_value")
    is_bound_removed = F.min("departed").eqNullSafe(min_value) | F.max(
        "departed"
    ).eqNullSafe(max_value)
    updated_df = checkpointed(
        stats_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy("indicator_code")
        .agg(
            *sum_columns(["total_records", "non_null_records"]),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            (is_bound_removed & min_value.isNotNull()).alias("stale"),
        )
    )
    stale_df = updated_df.filter("stale").drop(*BOUND_COLUMNS)
    if not stale_df.isEmpty():
        bounds_df = indicator_bounds(batch.revised_rows(stale_df, is_baseline), config)
        recomputed_df = stale_df.join(bounds_df, "indicator_code", "left")
        updated_df = updated_df.filter(~F.col("stale")).unionByName(recomputed_df)
    return updated_df.drop("stale")


def update_yearly_stats(
    yearly_stats_df: DataFrame,
    removed_stats_df: DataFrame,
    added_df: DataFrame,
    panel_df: DataFrame,
    config: ScoringConfig,
) -> DataFrame:
    """Update yearly statistics by subtracting ``removed_stats_df`` and adding ``added_df`` rows.

    Statistics are recomputed from the updated ``panel_df`` only for indicators and years whose
    minimum or maximum was removed.
    """
    count_columns = ["total_records", "non_null_records"]
    retractions_df = removed_stats_df.filter(in_used_years(config)).selectExpr(
        "indicator_code",
        "year",
        *[f"-{name} as {name}" for name in count_columns],
        *[f"{bound} as lost_{bound}" for bound in BOUND_COLUMNS],
    )
    min_value = F.min("min_value")
    max_value = F.max("max_value")
    is_stale = (F.min("lost_min_value") <= min_value) | (
        F.max("lost_max_value") >= max_value
    )
    updated_df = checkpointed(
        yearly_stats_df.unionByName(compute_yearly_stats(added_df, config))
        .unionByName(retractions_df, allowMissingColumns=True)
        .groupBy("indicator_code", "year")
        .agg(
            *sum_columns(count_columns),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            is_stale.alias("stale"),
        )
        .filter("total_records > 0")
    )
    recompute_filter = partition_filter(
        updated_df.filter("stale"), ["indicator_code", "year"]
    )
    valid_df = updated_df.filter(~recompute_filter.eqNullSafe(True)).drop("stale")
    return valid_df.unionByName(
        compute_yearly_stats(panel_df.filter(recompute_filter), config)
    )


def scale_changes(old_scale_df: DataFrame, new_scale_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two scales, with ``weight`` -1 if old and 1 if new."""
    return (
        old_scale_df.withColumn("weight", F.lit(-1))
        .unionByName(new_scale_df.withColumn("weight", F.lit(1)))
        .groupBy(*old_scale_df.columns)
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") != 0)
    )


def with_rescore_flag(stats_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Add ``rescore_due``, which is true if eligibility or bounds differ from ``published_df``."""
    scoring_params = F.struct("meets_threshold", *BOUND_COLUMNS)
    published_df = published_df.select("indicator_code", scoring_params.alias("was"))
    return (
        stats_df.join(published_df, "indicator_code", "left")
        .withColumn("rescore_due", ~scoring_params.eqNullSafe(F.col("was")))
        .drop("was")
    )


def compute_score_deltas(
    batch: Batch,
    old_scale_df: DataFrame,
    new_scale_df: DataFrame,
    config: ScoringConfig,
) -> DataFrame:
    """Return the score changes caused by a batch as signed, scored rows.

    Revised cells are scored on the old scale. Then, only for indicators whose bounds or
    eligibility changed, all old scores are retracted and the rows are rescored on the new scale.
    """
    revision_deltas_df = ScoredPanel(batch.signed_rows, old_scale_df, config).rows()
    scale_diff_df = checkpointed(scale_changes(old_scale_df, new_scale_df))
    if scale_diff_df.isEmpty():
        return revision_deltas_df
    # The data is clustered by indicator, so map-side aggregation by country-year is ineffective.
    row_count = batch.panel.filter(
        partition_filter(scale_diff_df, ["indicator_code"])
    ).count()
    affected_df = spread(
        batch.revised_rows(scale_diff_df, in_scored_years(config)),
        COUNTRY_YEAR_KEY,
        row_count,
    )
    return revision_deltas_df.unionByName(
        ScoredPanel(affected_df, scale_diff_df, config).rows()
    )


def aggregate_score_deltas(scored_df: DataFrame) -> DataFrame:
    """Aggregate signed, scored rows into running total deltas per country and year."""
    weight = F.col("weight")
    return (
        scored_df.filter(F.col("country_code").isNotNull())
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            F.sum(weight).alias("row_count"),
            *pillar_sums(F.col("score") * weight, weight),
        )
    )


def rescale_totals(
    totals_df: DataFrame,
    panel_df: DataFrame,
    scale_diff_df: DataFrame,
    config: ScoringConfig,
) -> DataFrame:
    """Update pillar totals from ``scale_diff_df``, a materialized :func:`scale_changes` result.

    Only the affected indicators are rescored: old scores are subtracted and new scores added.
    """
    affected_df = panel_df.filter(partition_filter(scale_diff_df, ["indicator_code"]))
    deltas_df = aggregate_score_deltas(
        ScoredPanel(affected_df, scale_diff_df, config).rows()
    ).drop("row_count")
    return (
        deltas_df.unionByName(totals_df.select(*deltas_df.columns))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(*sum_columns(TOTAL_COLUMNS + COUNT_COLUMNS))
    )


def initial_totals(scored_panel: ScoredPanel) -> DataFrame:
    """Compute a panel's running totals before any revisions are applied."""
    return aggregate_score_deltas(scored_panel.rows().withColumn("weight", F.lit(1)))


def update_totals(totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Apply deltas to the running totals and drop country-years with no remaining rows."""
    return (
        deltas_df.unionByName(totals_df.select(*deltas_df.columns))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(*sum_columns(RUNNING_TOTAL_COLUMNS))
        .filter(F.col("row_count") > 0)
    )
