"""Shared helpers for loading job inputs and scores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import ScoringConfig
from panelscore.operators import catalog, reshape
from panelscore.operators.scoring import PublishedScores, ScoredPanel
from panelscore.sources import tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.warehouse import Warehouse
from panelscore.stages.building import stored_scale


@dataclass(frozen=True)
class _InputsWithPanel(Inputs):
    """Input tables with the observations replaced by ``panel``."""

    panel: DataFrame

    def read(self, name: str) -> DataFrame:
        return self.panel if name == "observations" else super().read(name)


def load_inputs(spark: SparkSession, data_dir: str, location: str | None) -> Inputs:
    """Load the inputs, using the long panel at ``location``, if given, as the observations."""
    if location is None:
        return Inputs(spark, data_dir)
    return _InputsWithPanel(
        spark, data_dir, Warehouse(spark, location).read(tables.LONG_PANEL)
    )


def score_observations(
    spark: SparkSession, data_dir: str, config: ScoringConfig
) -> ScoredPanel:
    """Score the observations on a scale derived from them, without storing intermediate tables."""
    return ScoredPanel.from_inputs(Inputs(spark, data_dir), config)


def load_scores(
    spark: SparkSession, data_dir: str, location: str | None, config: ScoringConfig
) -> ScoredPanel:
    """Load the scores published at ``location``, or score the observations if it is None.

    If given, ``location`` must already contain published scores.
    """
    if location is None:
        return score_observations(spark, data_dir, config)
    warehouse = Warehouse(spark, location)
    return PublishedScores(
        warehouse.read(tables.NORMALIZED), stored_scale(warehouse), config
    )


def load_release(inputs: Inputs) -> DataFrame:
    """Parse the wide import into data rows with named columns."""
    return reshape.parse_release(inputs.read("wide_import"))


def load_directions(inputs: Inputs, config: ScoringConfig) -> DataFrame:
    """Resolve each indicator's direction from the input metadata and overrides."""
    metadata = inputs.read("series_meta")
    overrides = inputs.read("direction_overrides")
    return catalog.indicator_directions(metadata, overrides, config)
