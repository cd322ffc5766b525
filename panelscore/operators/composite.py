"""Aggregate indicator scores into pillar means, a composite score and a yearly tier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, PILLARS, ScoringConfig
from panelscore.functions.rounding import as_points, div, rounded_ratio, scaled_ratio
from panelscore.functions.scores import ntile_bucket, tier_label
from panelscore.operators.ranking import with_position
from panelscore.sources.schemas import COUNTRY_YEAR_KEY

TOTAL_COLUMNS = [f"{pillar.lower()}_total" for pillar in PILLARS]
COUNT_COLUMNS = [f"{pillar.lower()}_indicator_count" for pillar in PILLARS]
PILLAR_SCORE_COLUMNS = [f"{pillar.lower()}_score" for pillar in PILLARS]
SCORE_COLUMNS = [
    *COUNTRY_YEAR_KEY,
    *PILLAR_SCORE_COLUMNS,
    "esg_score",
    "esg_tier",
    *COUNT_COLUMNS,
]

# The composite uses pillar means in millionths of a point. Scaling by a further factor of 6 keeps
# the mean of one, two or three pillars an integer, so it can be ranked exactly.
_MILLIONTHS_PER_HUNDREDTH = 10_000
_PILLAR_COUNT_LCM = 6


def pillar_sums(total: Column, count: Column) -> list[Column]:
    """Return aggregate expressions that sum ``total`` and ``count`` for each pillar."""
    agg_exprs = []
    for pillar, total_name, count_name in zip(PILLARS, TOTAL_COLUMNS, COUNT_COLUMNS):
        has_pillar_score = (F.col("esg_category") == pillar) & total.isNotNull()
        agg_exprs.append(
            F.sum(F.when(has_pillar_score, total).otherwise(0)).alias(total_name)
        )
        agg_exprs.append(
            F.sum(F.when(has_pillar_score, count).otherwise(0)).alias(count_name)
        )
    return agg_exprs


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]


def pillar_totals(scored_df: DataFrame, named: bool = False) -> DataFrame:
    """Return the sum and count of each pillar's scores per country and year.

    If ``named`` is set, also return the minimum ``country_name`` and the ``name_count``. Rows are
    pre-aggregated by name, because ``min`` on strings would make Spark sort the whole panel.
    """
    scored_df = scored_df.filter(F.col("country_code").isNotNull())
    agg_exprs = pillar_sums(F.col("score"), F.lit(1))
    if not named:
        return scored_df.groupBy(*COUNTRY_YEAR_KEY).agg(*agg_exprs)
    return (
        scored_df.groupBy(*COUNTRY_YEAR_KEY, "country_name")
        .agg(*agg_exprs)
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            F.min("country_name").alias("country_name"),
            F.count("country_name").alias("name_count"),
            *sum_columns(TOTAL_COLUMNS + COUNT_COLUMNS),
        )
    )


def _pillar_total_count_pairs() -> list[tuple[Column, Column]]:
    return [
        (F.col(total), F.col(count))
        for total, count in zip(TOTAL_COLUMNS, COUNT_COLUMNS)
    ]


def _with_exact_composite(totals_df: DataFrame, config: ScoringConfig) -> DataFrame:
    sum_of_means = sum(
        F.coalesce(scaled_ratio(total, count, _MILLIONTHS_PER_HUNDREDTH), F.lit(0))
        for total, count in _pillar_total_count_pairs()
    )
    if config.missing_pillar == "zero":
        return totals_df.withColumn(
            "composite", sum_of_means * (_PILLAR_COUNT_LCM // len(PILLARS))
        )
    pillar_count = sum(
        (count > 0).cast("int") for _, count in _pillar_total_count_pairs()
    )
    return totals_df.filter(pillar_count > 0).withColumn(
        "composite", div(sum_of_means * _PILLAR_COUNT_LCM, pillar_count)
    )


def _with_rounded_scores(composite_df: DataFrame) -> DataFrame:
    ratios = [
        *_pillar_total_count_pairs(),
        (F.col("composite"), _PILLAR_COUNT_LCM * _MILLIONTHS_PER_HUNDREDTH),
    ]
    scores = [as_points(rounded_ratio(*ratio)) for ratio in ratios]
    return composite_df.withColumns(
        dict(zip([*PILLAR_SCORE_COLUMNS, "esg_score"], scores))
    )


def with_composite(totals_df: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Add the rounded pillar scores and ``esg_score``, and the unrounded ``composite``."""
    return _with_rounded_scores(_with_exact_composite(totals_df, config))


def tier_sort_order() -> list[Column]:
    """Return the sort order used to assign tiers."""
    return [F.desc("composite"), F.asc("country_code")]


def tier_at(
    position: Column, group_size: Column, config: ScoringConfig = DEFAULT
) -> Column:
    """Return the tier for an area's rank within its year, where position 1 is the best."""
    return tier_label(
        ntile_bucket(position, group_size, config.tier_buckets), config.tier_buckets
    )


def with_composite_and_tier(
    totals_df: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Add the scores, ``esg_tier``, ``position`` within the year and the year's ``group_size``."""
    ranked_df = with_position(
        _with_exact_composite(totals_df, config), ["year"], tier_sort_order()
    )
    tier = tier_at(F.col("position"), F.col("group_size"), config)
    return _with_rounded_scores(ranked_df).withColumn("esg_tier", tier)
