"""Summary reports that accompany a set of scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions.rounding import (
    as_hundredths,
    as_points,
    percentage,
    rounded_ratio,
)
from panelscore.functions.scores import TIERS
from panelscore.operators.ranking import top_n_rows

NO_CATEGORY = "N/A"


def count_rows_by_category(panel: DataFrame, categories: DataFrame) -> DataFrame:
    """Count indicators and rows per category, pre-aggregating to keep the join small."""
    return (
        panel.groupBy("indicator_code")
        .count()
        .join(categories, "indicator_code")
        .groupBy("esg_category")
        .agg(F.count("*").alias("indicator_count"), F.sum("count").alias("total_rows"))
        .orderBy("esg_category")
    )


def coverage_by_category(coverage: DataFrame, categories: DataFrame) -> DataFrame:
    """Count the indicators in each category that meet the coverage threshold."""
    passed_count = F.count_if("meets_threshold")
    total_count = F.count("*")
    return (
        coverage.join(categories, "indicator_code", "left")
        .groupBy(F.coalesce("esg_category", F.lit(NO_CATEGORY)).alias("esg_category"))
        .agg(
            total_count.alias("total_indicators"),
            passed_count.alias("above_30pct_coverage"),
            percentage(passed_count, total_count).alias("coverage_rate_pct"),
        )
        .orderBy("esg_category")
    )


def codes_by_direction(directions: DataFrame) -> DataFrame:
    """Count the indicators per scoring direction and list their sorted codes."""
    codes = F.array_join(F.sort_array(F.collect_list("indicator_code")), ", ")
    return directions.groupBy("directionality").agg(
        F.count("*").alias("indicator_count"), codes.alias("examples")
    )


def leaderboard(scores: DataFrame, year: int, limit: int = 20) -> DataFrame:
    """Return a year's top composite scores, breaking ties by ascending country code."""
    year_scores = scores.filter(F.col("year") == year)
    return top_n_rows(year_scores, [F.desc("esg_score"), "country_code"], limit)


def scores_by_tier(scores: DataFrame, year: int) -> DataFrame:
    """Summarize each tier's country count and scores for a year, ordered from High to Low."""
    tier_order = F.array_position(F.lit(list(TIERS)), F.col("esg_tier")).cast("int")
    mean = as_points(rounded_ratio(F.sum(as_hundredths("esg_score")), F.count("*")))
    return (
        scores.filter(F.col("year") == year)
        .groupBy("esg_tier", tier_order.alias("tier_order"))
        .agg(
            F.count("*").alias("country_count"),
            mean.alias("avg_esg_score"),
            F.min("esg_score").alias("min_esg_score"),
            F.max("esg_score").alias("max_esg_score"),
        )
        .orderBy("tier_order")
    )
