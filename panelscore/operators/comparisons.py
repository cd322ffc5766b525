"""Compare areas by region and peer group, and under alternative weights and scales."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, LOWER_BETTER, ScoringConfig
from panelscore.functions.rounding import as_hundredths, as_points, div, rounded_ratio
from panelscore.functions.scores import TIERS, in_scored_years
from panelscore.operators.composite import PILLAR_SCORE_COLUMNS
from panelscore.operators.joins import broadcast_if_small, fits_broadcast, join_lookup
from panelscore.operators.keys import all_not_null
from panelscore.operators.ranking import (
    rank_distinct_scores,
    with_rank,
    with_score_rank,
)
from panelscore.session import run_concurrently
from panelscore.sources.schemas import CELL_KEY, COUNTRY_YEAR_KEY
from panelscore.sources.scratch import checkpointed, materialize_to_parquet

HIGH, MEDIUM, LOW = TIERS
PEER_GROUP_COLUMNS = ["area_kind", "region_name", "income_group"]


def sovereign_countries(countries: DataFrame) -> DataFrame:
    """Filter to sovereign countries, excluding aggregates and subnational areas."""
    return countries.filter(F.col("area_kind") == "country")


def sovereign_rows(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Filter the panel to sovereign countries, materializing it if the join needs a shuffle."""
    codes = sovereign_countries(countries).select("country_code")
    filtered = join_lookup(panel, codes, ["country_code"], "left_semi")
    return filtered if fits_broadcast(codes) else materialize_to_parquet(filtered)


def summarize_by_region_and_income(
    scores: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate sovereign scores by year, region and income, with subtotals and yearly totals."""
    country_dim = sovereign_countries(countries).select(
        "country_code", *PEER_GROUP_COLUMNS, "population"
    )
    population = F.when(
        F.col("population") > 0, F.col("population").cast("decimal(20,0)")
    )
    score = F.col("esg_score")
    levels = {
        "region_income": ["region_name", "income_group"],
        "region": ["region_name"],
        "income": ["income_group"],
        "all": [],
    }
    metrics = {
        "country_count": F.count("*"),
        "high_count": F.count_if(F.col("esg_tier") == HIGH),
        "mean_score": F.sum(score).cast("double") / F.count("*"),
        "weighted_score": F.sum(score * population).cast("double") / F.sum(population),
    }
    return (
        scores.join(broadcast_if_small(country_dim), "country_code")
        .groupingSets(
            [["year", *cols] for cols in levels.values()],
            "year",
            *levels["region_income"],
        )
        .agg(
            F.lit(list(levels))[F.grouping_id().cast("int")].alias("group_level"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("year", "group_level", "region_name", "income_group", *metrics)
    )


def compare_to_peers(scores: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each score's rank and gap to the median within its peer group.

    Peers share the same year, area kind, region and income group.
    """
    group_cols = ["year", *PEER_GROUP_COLUMNS]
    country_dim = countries.filter(all_not_null(PEER_GROUP_COLUMNS)).select(
        "country_code", *PEER_GROUP_COLUMNS
    )
    peer_scores = checkpointed(
        scores.select(*COUNTRY_YEAR_KEY, "esg_score").join(
            broadcast_if_small(country_dim), "country_code"
        )
    )
    score = F.col("esg_score")
    rank = F.col("rank")
    size = F.col("group_size")
    is_median_rank = (rank <= div(size, 2) + 1) & (
        rank + F.col("ties") > div(size + 1, 2)
    )
    median = (
        F.avg(F.when(is_median_rank, score))
        .over(Window.partitionBy(*group_cols))
        .cast("decimal(6,3)")
    )
    ranks = rank_distinct_scores(peer_scores, group_cols, "esg_score").withColumn(
        "peer_median", median
    )
    return join_lookup(
        peer_scores, checkpointed(ranks), [*group_cols, "esg_score"]
    ).select(
        *COUNTRY_YEAR_KEY,
        score,
        size.alias("peer_count"),
        rank.alias("peer_rank"),
        "peer_median",
        (score - F.col("peer_median")).alias("gap_to_median"),
    )


def score_weight_scenarios(
    scores: DataFrame, scenarios: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Recompute scores and ranks for each scenario of integer pillar weights.

    ``rank_gain`` is relative to the first scenario.
    """
    pillars = [
        F.coalesce(as_hundredths(name), F.lit(0)) for name in PILLAR_SCORE_COLUMNS
    ]
    scenario_structs = []
    for name, weights in scenarios.items():
        weighted_sum = sum(
            pillar * weight for pillar, weight in zip(pillars, weights, strict=True)
        )
        score = rounded_ratio(weighted_sum, sum(weights))
        scenario_structs.append(
            F.struct(F.lit(name).alias("scenario"), score.alias("score"))
        )
    rescored = checkpointed(
        scores.select(*COUNTRY_YEAR_KEY, *PILLAR_SCORE_COLUMNS)
    ).select(*COUNTRY_YEAR_KEY, F.inline(F.array(*scenario_structs)))
    base_rank = F.max(F.when(F.col("scenario") == next(iter(scenarios)), F.col("rank")))
    return with_score_rank(rescored, ["scenario", "year"], "score").select(
        "scenario",
        *COUNTRY_YEAR_KEY,
        as_points(F.col("score")).alias("scenario_score"),
        F.col("rank").alias("scenario_rank"),
        (base_rank.over(Window.partitionBy(*COUNTRY_YEAR_KEY)) - F.col("rank")).alias(
            "rank_gain"
        ),
    )


def standardize_values(
    panel: DataFrame, directions: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Compute z-scores and percentiles per indicator and year, oriented so higher is better."""
    group_cols = ["indicator_code", "year"]
    value = F.col("value")
    oriented_value = F.col("merit")
    oriented_expr = F.when(F.col("directionality") == LOWER_BETTER, -value).otherwise(
        value
    )
    directions = checkpointed(directions.select("indicator_code", "directionality"))
    values = (
        panel.filter(in_scored_years(config) & value.isNotNull())
        .transform(join_lookup, directions, ["indicator_code"])
        .select(*CELL_KEY, value, oriented_expr.alias("merit"))
    )
    moments = values.groupBy(*group_cols).agg(
        F.avg(oriented_value).alias("mean"),
        F.stddev_samp(oriented_value).alias("deviation"),
        (F.min(oriented_value) < F.max(oriented_value)).alias("varies"),
    )
    z_score = F.try_divide(oriented_value - F.col("mean"), "deviation")
    percentile = F.try_divide((F.col("rank") - 1) * 100, F.col("group_size") - 1)
    ranked, moments = run_concurrently(
        panel.sparkSession,
        partial(with_rank, values, group_cols, "merit"),
        partial(checkpointed, moments),
    )
    return join_lookup(ranked, moments, group_cols).select(
        *CELL_KEY,
        value,
        F.when(F.col("varies"), z_score).otherwise(0.0).alias("z_score"),
        F.when(F.col("varies"), percentile).otherwise(50.0).alias("percentile_score"),
    )


def tiers_by_cutoff(
    scores: DataFrame, config: ScoringConfig = DEFAULT, relative_error: float = 0.001
) -> DataFrame:
    """Assign tiers from approximate yearly percentiles, avoiding a sort. Ties share a tier."""
    scores = checkpointed(scores.select(*COUNTRY_YEAR_KEY, "esg_score"))
    fraction = 1 / config.tier_buckets
    score = F.col("esg_score")
    cutoffs = F.percentile_approx(
        score, [fraction, 1 - fraction], round(1 / relative_error)
    )
    yearly_cutoffs = scores.groupBy("year").agg(
        cutoffs[0].alias("low_cut"), cutoffs[1].alias("high_cut")
    )
    tier = F.when(score > F.col("high_cut"), HIGH).when(score <= F.col("low_cut"), LOW)
    return join_lookup(scores, checkpointed(yearly_cutoffs), ["year"]).select(
        *scores.columns,
        "low_cut",
        "high_cut",
        tier.otherwise(MEDIUM).alias("approx_tier"),
    )
