"""Score a panel and expose its scores per row, per cell or per country and year."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, PILLARS, STANDARD_OVERRIDES, ScoringConfig
from panelscore.functions.rounding import (
    as_hundredths,
    as_points,
    as_six_decimals,
    rounded_ratio,
)
from panelscore.functions.scores import in_scored_years, minmax_score
from panelscore.operators import catalog
from panelscore.operators.composite import (
    SCORE_COLUMNS,
    pillar_sums,
    pillar_totals,
    with_composite,
    with_composite_and_tier,
)
from panelscore.operators.joins import join_lookup
from panelscore.operators.keys import all_not_null
from panelscore.operators.scale import BOUND_COLUMNS, build_scale, measure_indicators
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import CELL_KEY, SERIES_KEY
from panelscore.sources.scratch import checkpointed

DISPLAY_NUMBER_COLUMNS = ["value", *BOUND_COLUMNS]


def to_display_decimal(col_name: str) -> Column:
    """Convert a numeric column to the normalized table's decimal type, or null on overflow."""
    return as_six_decimals(F.col(col_name))


@dataclass(frozen=True)
class ScoredPanel:
    """A panel together with the scale on which it is scored.

    ``scale`` has one row per scored indicator and is already materialized, so each of the views
    below costs one pass over the panel.
    """

    panel: DataFrame
    scale: DataFrame
    config: ScoringConfig = DEFAULT

    @classmethod
    def fit(
        cls,
        panel: DataFrame,
        metadata: DataFrame,
        overrides: catalog.Overrides = STANDARD_OVERRIDES,
        config: ScoringConfig = DEFAULT,
    ) -> ScoredPanel:
        """Fit the scoring scale from the panel's own coverage and bounds."""
        scale = build_scale(
            measure_indicators(panel, config),
            catalog.indicator_categories(metadata, config),
            catalog.indicator_directions(metadata, overrides, config),
        )
        return cls(panel, checkpointed(scale), config)

    @classmethod
    def from_inputs(
        cls,
        inputs: Inputs,
        config: ScoringConfig = DEFAULT,
        panel: DataFrame | None = None,
    ) -> ScoredPanel:
        """Fit the stored observations, or another panel, with the stored metadata and overrides."""
        panel = inputs.read("observations") if panel is None else panel
        metadata = inputs.read("series_meta")
        overrides = inputs.read("direction_overrides")
        return cls.fit(panel, metadata, overrides, config)

    def in_years(self, first_year: int, last_year: int) -> ScoredPanel:
        """Filter to an inclusive year range, keeping the same scale."""
        return replace(
            self, panel=self.panel.filter(F.col("year").between(first_year, last_year))
        )

    def in_report_year(self) -> ScoredPanel:
        """Filter to the report year, keeping the same scale."""
        return self.in_years(self.config.report_year, self.config.report_year)

    def rows(self) -> DataFrame:
        """Return rows of scored years and indicators, with their scale and ``score`` in hundredths."""
        operands = map(F.col, ["value", *BOUND_COLUMNS, "directionality"])
        panel = self.panel.drop("esg_category").filter(in_scored_years(self.config))
        joined_df = join_lookup(panel, self.scale, ["indicator_code"])
        return joined_df.withColumn("score", minmax_score(*operands, self.config))

    def counted_rows(self) -> DataFrame:
        """Return the rows that count toward a country's pillar score."""
        is_counted = all_not_null(["country_code", "score"]) & F.col(
            "esg_category"
        ).isin(*PILLARS)
        return self.rows().filter(is_counted)

    def cell_totals(self, *extra_aggs: Column) -> DataFrame:
        """Compute the score ``total`` and ``count`` per counted cell, plus any extra aggregates."""
        return (
            self.counted_rows()
            .groupBy(*CELL_KEY, "esg_category")
            .agg(
                F.sum("score").alias("total"), F.count("*").alias("count"), *extra_aggs
            )
        )

    def cells(self) -> DataFrame:
        """Return one ``score`` in hundredths per counted cell, averaging any duplicates."""
        mean = rounded_ratio(F.col("total"), F.col("count")).cast("int")
        return self.cell_totals().select(*CELL_KEY, "esg_category", mean.alias("score"))

    def composites(self) -> DataFrame:
        """Compute the pillar and composite scores per country and year."""
        return with_composite(pillar_totals(self.rows()), self.config)

    def tiers(self) -> DataFrame:
        """Compute the composite scores with their ``esg_tier``, which requires a sort."""
        return with_composite_and_tier(pillar_totals(self.rows()), self.config)

    def final(self) -> DataFrame:
        """Build the final table: name, scores, tier and counts per country and year."""
        tiered_df = with_composite_and_tier(
            pillar_totals(self.rows(), named=True), self.config
        )
        return tiered_df.select("country_name", *SCORE_COLUMNS)


class PublishedScores(ScoredPanel):
    """A :class:`ScoredPanel` whose ``panel`` is a stored normalized table. Nothing is rescored."""

    def rows(self) -> DataFrame:
        """Return the stored rows, with their scale and stored ``score`` in hundredths."""
        score = as_hundredths("normalized_score").alias("score")
        stored_df = self.panel.select(
            "country_name", *CELL_KEY, F.col("value").cast("double"), score
        )
        return join_lookup(stored_df, self.scale, ["indicator_code"])


def as_normalized(scored_df: DataFrame) -> DataFrame:
    """Format scored rows for the normalized table, with values, bounds and scores as decimals."""
    decimal_cols = {name: to_display_decimal(name) for name in DISPLAY_NUMBER_COLUMNS}
    return scored_df.withColumns(
        {**decimal_cols, "normalized_score": as_points(F.col("score"))}
    )


def stored_totals(normalized_df: DataFrame) -> DataFrame:
    """Compute pillar totals, with country names, from a stored normalized table."""
    scored_df = normalized_df.withColumn("score", as_hundredths("normalized_score"))
    return pillar_totals(scored_df, named=True)


def latest_value_tiers(scored_panel: ScoredPanel) -> DataFrame:
    """Score the report year from each series' latest cell since the start of the baseline.

    Adds ``carried_count``, the number of scores carried forward, and ``oldest_year``.
    """
    config, year = scored_panel.config, F.col("year")
    country_name = F.min("country_name").alias("country_name")
    carried_count = F.when(year < config.report_year, F.col("count")).otherwise(0)
    totals = (
        scored_panel.in_years(config.baseline_years[0], config.report_year)
        .cell_totals(country_name)
        .repartition("country_code")
        .withColumn("latest", F.max(year).over(Window.partitionBy(*SERIES_KEY)))
        .filter(year == F.col("latest"))
        .groupBy("country_code")
        .agg(
            country_name,
            *pillar_sums(F.col("total"), F.col("count")),
            F.sum(carried_count).alias("carried_count"),
            F.min(year).alias("oldest_year"),
        )
        .withColumn("year", F.lit(config.report_year))
    )
    return with_composite_and_tier(totals, config).select(
        "country_name", *SCORE_COLUMNS, "carried_count", "oldest_year"
    )
