"""Compute each indicator's scale: whether it has enough coverage to be scored, and its bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.functions.rounding import percentage
from panelscore.functions.scores import (
    in_baseline_years,
    in_scored_years,
    in_used_years,
)
from panelscore.operators.keys import all_not_null
from panelscore.operators.ranking import exact_percentiles
from panelscore.sources.schemas import SERIES_KEY
from panelscore.sources.scratch import checkpointed

BOUND_COLUMNS = ["min_value", "max_value"]
_RECORD_COUNT_COLUMNS = ["total_records", "non_null_records"]


def _with_coverage(
    counts: DataFrame, filled_col: str, total_col: str, config: ScoringConfig
) -> DataFrame:
    return counts.withColumn(
        "coverage_pct", percentage(F.col(filled_col), F.col(total_col))
    ).withColumn("meets_threshold", F.col("coverage_pct") > config.coverage_threshold)


def stats_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count, non-null count, and min and max value."""
    return [
        F.count("*").alias("total_records"),
        F.count("value").alias("non_null_records"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def compute_yearly_stats(
    panel: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compute record counts and min/max per indicator code (including null) and year in use."""
    return (
        panel.filter(in_used_years(config))
        .groupBy("indicator_code", "year")
        .agg(*stats_aggregates())
    )


def _merge_yearly_stats(yearly_stats: DataFrame, config: ScoringConfig) -> DataFrame:
    is_scored = in_scored_years(config)
    is_baseline = in_baseline_years(config)
    return (
        yearly_stats.filter(F.col("indicator_code").isNotNull())
        .groupBy("indicator_code")
        .agg(
            *[
                F.sum(F.when(is_scored, F.col(name)).otherwise(0)).alias(name)
                for name in _RECORD_COUNT_COLUMNS
            ],
            F.min(F.when(is_baseline, F.col("min_value"))).alias("min_value"),
            F.max(F.when(is_baseline, F.col("max_value"))).alias("max_value"),
        )
    )


def compute_indicator_stats(
    panel: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compute each indicator's scored-year record counts and baseline min/max in one pass."""
    return _merge_yearly_stats(_to_row_stats(panel, config), config)


def _to_row_stats(panel: DataFrame, config: ScoringConfig) -> DataFrame:
    """Project each row of the years in use onto the yearly stats schema, without aggregating."""
    count_exprs = "1 as total_records", "int(value is not null) as non_null_records"
    bound_exprs = [f"value as {bound}" for bound in BOUND_COLUMNS]
    filtered_df = panel.filter(in_used_years(config))
    return filtered_df.selectExpr("indicator_code", "year", *count_exprs, *bound_exprs)


def with_row_coverage(stats: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Add ``coverage_pct`` and ``meets_threshold``, keeping only indicators with scored rows."""
    reported_df = stats.filter(F.col("total_records") > 0)
    return _with_coverage(reported_df, "non_null_records", "total_records", config)


def row_coverage(panel: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Compute each indicator's share of rows with a non-null value in the scored years."""
    return with_row_coverage(compute_indicator_stats(panel, config), config).drop(
        *BOUND_COLUMNS
    )


def cell_coverage(panel: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Compute each indicator's share of all country-year cells that have a value.

    The years of a series are aggregated into bitmasks before the shuffle, which deduplicates them
    and shuffles one row per series instead of one per cell.
    """
    first_year, last_year = config.grid_years
    year_bit = F.expr(
        f"if(value is null, 0L, shiftleft(1L, (year - {first_year}) % 64))"
    )
    series = checkpointed(
        panel.filter(
            F.col("year").between(first_year, last_year) & all_not_null(SERIES_KEY)
        )
        .groupBy(*SERIES_KEY, F.expr(f"(year - {first_year}) div 64").alias("word"))
        .agg(F.bit_count(F.bit_or(year_bit)).alias("filled"))
    )
    expected_cells = series.select("country_code").distinct().count() * (
        last_year - first_year + 1
    )
    counts = series.groupBy("indicator_code").agg(
        F.lit(expected_cells).cast("bigint").alias("expected_cells"),
        F.sum("filled").alias("filled_cells"),
    )
    return _with_coverage(counts, "filled_cells", "expected_cells", config)


def baseline_values(panel: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Return the baseline-year rows with a non-null indicator and value, which set the bounds."""
    return panel.filter(
        in_baseline_years(config) & all_not_null(["indicator_code", "value"])
    )


def indicator_bounds(panel: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Compute each indicator's baseline bounds: min and max, or the configured percentiles."""
    baseline_df = baseline_values(panel, config)
    if config.bound_percentiles:
        low, high = config.bound_percentiles
        return exact_percentiles(
            baseline_df, ["indicator_code"], "value", min_value=low, max_value=high
        )
    return baseline_df.groupBy("indicator_code").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )


def measure_indicators(
    panel: DataFrame,
    config: ScoringConfig = DEFAULT,
    yearly_stats: DataFrame | None = None,
) -> DataFrame:
    """Compute the coverage and bounds of every indicator.

    The default method scans the panel once, or not at all if given ``yearly_stats`` from
    :func:`compute_yearly_stats`.
    """
    if config.coverage_basis == "grid":
        coverage = cell_coverage(panel, config).withColumnsRenamed(
            {"expected_cells": "total_records", "filled_cells": "non_null_records"}
        )
    elif config.bound_percentiles:
        coverage = row_coverage(panel, config)
    else:
        yearly_stats = (
            _to_row_stats(panel, config) if yearly_stats is None else yearly_stats
        )
        return with_row_coverage(_merge_yearly_stats(yearly_stats, config), config)
    return coverage.join(indicator_bounds(panel, config), "indicator_code", "left")


def build_scale(
    indicator_stats: DataFrame, categories: DataFrame, directions: DataFrame
) -> DataFrame:
    """Build one row per eligible indicator, with its bounds, category and direction where known.

    Joining these small tables first means the panel is joined only once.
    """
    return (
        indicator_stats.filter("meets_threshold")
        .join(categories, "indicator_code", "left")
        .join(directions, "indicator_code", "left")
        .select("indicator_code", *BOUND_COLUMNS, "esg_category", "directionality")
    )
