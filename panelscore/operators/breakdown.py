"""Break down composite scores by indicator.

Each window partition here holds cells from a single country, at most one per indicator and year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, HIGHER_BETTER, PILLARS, ScoringConfig
from panelscore.functions.rounding import as_points
from panelscore.functions.scores import income_level
from panelscore.operators.joins import join_lookup
from panelscore.operators.ranking import with_score_rank
from panelscore.operators.scale import baseline_values
from panelscore.operators.timeseries import previous_year_value
from panelscore.sources.schemas import CELL_KEY, COUNTRY_YEAR_KEY, SERIES_KEY
from panelscore.sources.scratch import materialize_to_parquet


def rank_by_indicator(cells: DataFrame) -> DataFrame:
    """Rank countries by cell score within each indicator and year."""
    return with_score_rank(
        materialize_to_parquet(cells), ["indicator_code", "year"], "score"
    ).select(
        *CELL_KEY,
        "esg_category",
        as_points(F.col("score")).alias("cell_score"),
        F.col("rank").alias("indicator_rank"),
        F.col("group_size").alias("ranked_countries"),
    )


def _with_points(cell_totals: DataFrame, config: ScoringConfig) -> DataFrame:
    """Add each cell's ``mean`` score, composite weight (``share``) and weighted ``points``."""
    num_pillars = F.lit(len(PILLARS))
    if config.missing_pillar == "skip":
        num_pillars = F.size(
            F.collect_set("esg_category").over(Window.partitionBy(*COUNTRY_YEAR_KEY))
        )
    pillar_size = F.sum("count").over(
        Window.partitionBy(*COUNTRY_YEAR_KEY, "esg_category")
    )
    mean = F.col("total") / F.col("count") / 100
    share = F.col("count") / (pillar_size * num_pillars)
    weighted = cell_totals.withColumns({"mean": mean, "share": share})
    return weighted.withColumn("points", F.col("mean") * F.col("share"))


def contributions(cell_totals: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Return the ``points`` each cell contributes to its composite score.

    ``headroom`` is the additional points the cell would contribute if it scored 100.
    """
    headroom = ((100 - F.col("mean")) * F.col("share")).alias("headroom")
    return _with_points(cell_totals, config).select(
        *CELL_KEY, "esg_category", "points", headroom
    )


def decompose_score_changes(
    cell_totals: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Decompose the year-over-year change in each unrounded composite score.

    ``like_for_like`` is the change due to indicators scored in both years, at the previous year's
    weights. ``coverage_effect`` is the remainder, caused by added and dropped indicators.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    country_window = Window.partitionBy("country_code").orderBy("year")
    weighted_delta = (
        F.col("mean") - previous_year_value("mean", series_window)
    ) * previous_year_value("share", series_window)
    change = F.col("composite") - previous_year_value("composite", country_window)
    return (
        _with_points(cell_totals.repartition("country_code"), config)
        .withColumn("moved", weighted_delta)
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            F.sum("points").alias("composite"),
            F.coalesce(F.sum("moved"), F.lit(0.0)).alias("like_for_like"),
            F.count("*").alias("cells"),
            F.count("moved").alias("kept"),
        )
        .select(
            *COUNTRY_YEAR_KEY,
            change.alias("score_change"),
            "like_for_like",
            (change - F.col("like_for_like")).alias("coverage_effect"),
            (F.col("cells") - F.col("kept")).alias("indicators_added"),
            (previous_year_value("cells", country_window) - F.col("kept")).alias(
                "indicators_dropped"
            ),
        )
        .filter(F.col("score_change").isNotNull())
    )


def strengths_and_weaknesses(cells: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` highest- and lowest-scoring indicators for each country-year.

    Country-years with fewer than ``2 * top_n`` indicators are excluded.
    """
    rank_window = Window.partitionBy(*COUNTRY_YEAR_KEY).orderBy(
        F.desc("score"), "indicator_code"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_num = F.col("from_top")
    group_size = F.col("size")
    position = F.least(row_num, group_size + 1 - row_num).cast("int")
    return (
        cells.withColumn("from_top", F.row_number().over(rank_window))
        .withColumn("size", F.count("*").over(full_window))
        .filter((group_size >= 2 * top_n) & (position <= top_n))
        .select(
            *COUNTRY_YEAR_KEY,
            F.when(row_num <= top_n, "strength").otherwise("weakness").alias("side"),
            position.alias("position"),
            "indicator_code",
            "esg_category",
            as_points(F.col("score")).alias("cell_score"),
        )
    )


def check_directions_against_income(
    panel: DataFrame,
    directions: DataFrame,
    countries: DataFrame,
    config: ScoringConfig = DEFAULT,
    min_pairs: int = 30,
    min_correlation: float = 0.2,
) -> DataFrame:
    """Check each indicator's direction against how its baseline values correlate with income."""
    value = F.col("value")
    level = F.col("level")
    correlation = F.col("correlation")
    levels = countries.select(
        "country_code", income_level(F.col("income_group")).alias("level")
    )
    both_vary = (F.min(value) < F.max(value)) & (F.min(level) < F.max(level))
    pearson = F.try_divide(
        F.covar_pop(value, level), F.stddev_pop(value) * F.stddev_pop(level)
    )
    verdict = (
        F.when(correlation.isNull() | (F.abs(correlation) < min_correlation), "unclear")
        .when((correlation > 0) == (F.col("directionality") == HIGHER_BETTER), "agrees")
        .otherwise("conflicts")
    )
    return (
        baseline_values(panel, config)
        .transform(join_lookup, levels.filter(level.isNotNull()), ["country_code"])
        .groupBy("indicator_code")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
        .join(directions, "indicator_code")
        .select("indicator_code", "directionality", "pair_count", correlation)
        .withColumn("verdict", verdict)
    )
