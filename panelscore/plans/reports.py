"""Jobs that build the standard reports.

Given a ``location``, each job reads only the tables published there, writes nothing and fails
if a table is missing. Otherwise the report is computed directly from the inputs.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.operators import catalog, summaries
from panelscore.operators.scale import measure_indicators
from panelscore.plans.common import load_directions, score_observations
from panelscore.sources import tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.warehouse import Warehouse

__all__ = [
    "category_summary",
    "coverage_summary",
    "direction_summary",
    "top_countries",
    "tier_distribution",
]


def category_summary(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Count the indicators and observations in each category."""
    if location:
        read = Warehouse(spark, location).read
        return summaries.count_rows_by_category(
            read(tables.LONG_PANEL), read(tables.CATEGORIES)
        )
    inputs = Inputs(spark, data_dir)
    categories = catalog.indicator_categories(inputs.read("series_meta"), config)
    return summaries.count_rows_by_category(inputs.read("observations"), categories)


def coverage_summary(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Report how many indicators of each category pass the coverage threshold."""
    if location:
        read = Warehouse(spark, location).read
        return summaries.coverage_by_category(
            read(tables.COVERAGE), read(tables.CATEGORIES)
        )
    inputs = Inputs(spark, data_dir)
    return summaries.coverage_by_category(
        measure_indicators(inputs.read("observations"), config),
        catalog.indicator_categories(inputs.read("series_meta"), config),
    )


def direction_summary(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Count and list the indicators scored in each direction."""
    if location:
        return summaries.codes_by_direction(
            Warehouse(spark, location).read(tables.DIRECTIONS)
        )
    return summaries.codes_by_direction(
        load_directions(Inputs(spark, data_dir), config)
    )


def top_countries(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
    count: int = 20,
) -> DataFrame:
    """Return the top ``count`` countries by composite score in the report year."""
    if location:
        scores = Warehouse(spark, location).read(tables.FINAL_SCORES)
    else:
        scores = score_observations(spark, data_dir, config).in_report_year().final()
    return summaries.leaderboard(scores, config.report_year, count)


def tier_distribution(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Return the country count and score range of each tier in the report year."""
    if location:
        scores = Warehouse(spark, location).read(tables.FINAL_SCORES)
    else:
        scores = score_observations(spark, data_dir, config).in_report_year().tiers()
    return summaries.scores_by_tier(scores, config.report_year)


def build_all_reports(
    spark: SparkSession, location: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Union all five warehouse reports by column name, tagging each row with its ``report``."""
    jobs = (
        category_summary,
        coverage_summary,
        direction_summary,
        top_countries,
        tier_distribution,
    )
    reports = [
        job(spark, "", location, config).withColumn("report", F.lit(job.__name__))
        for job in jobs
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)
    key_cols = ["report", "esg_category", "directionality", "position", "esg_tier"]
    return combined.select(*key_cols, *combined.drop(*key_cols).columns)
