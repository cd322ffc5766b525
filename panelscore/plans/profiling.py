"""Jobs that profile a release, the metadata or the stored panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.operators import profiling, reshape
from panelscore.operators.catalog import classify_topics
from panelscore.operators.ranking import top_n_rows
from panelscore.operators.scale import baseline_values
from panelscore.plans.common import load_release, load_inputs
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import RELEASE_YEARS

__all__ = [
    "wide_cardinality",
    "wide_nulls_by_year",
    "wide_value_range",
    "wide_recent_complete",
    "long_panel_verify",
    "long_sorted_preview",
    "topic_list",
    "approx_reporter_counts",
    "approx_value_quantiles",
]


def wide_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and the distinct country and indicator names in the wide release."""
    return profiling.release_cardinality(load_release(Inputs(spark, data_dir)))


def wide_nulls_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank cells in the wide release for each decade's first year and the latest year."""
    years = sorted({*RELEASE_YEARS[::10], RELEASE_YEARS[-1]})
    return profiling.count_blanks_by_year(load_release(Inputs(spark, data_dir)), years)


def wide_value_range(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Return the min, max and mean of one year's numeric values in the wide release."""
    return profiling.value_range(load_release(Inputs(spark, data_dir)), year)


def wide_recent_complete(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Preview the last seven years of series with values in both latest years, sorted by name."""
    release = load_release(Inputs(spark, data_dir))
    return profiling.recently_reported(release, RELEASE_YEARS[-7:], count)


def long_panel_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpivoted release's row count, year range, distinct counts and value stats."""
    return profiling.panel_statistics(
        reshape.to_long(load_release(Inputs(spark, data_dir)))
    )


def long_sorted_preview(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first rows of the unpivoted release, sorted by country, indicator and year."""
    sort_cols = [
        "country_name",
        "indicator_code",
        "year",
        "country_code",
        "indicator_name",
        "value",
    ]
    return top_n_rows(
        reshape.to_long(load_release(Inputs(spark, data_dir))), sort_cols, count
    )


def topic_list(
    spark: SparkSession, data_dir: str, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """List each metadata topic with its category, for reviewing the classification rules."""
    classified = classify_topics(Inputs(spark, data_dir).read("series_meta"), config)
    return classified.groupBy("topic", "esg_category").agg(
        F.count("*").alias("series_rows")
    )


def approx_reporter_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate how many countries report each indicator, by year and overall."""
    return profiling.estimate_reporting_countries(
        load_inputs(spark, data_dir, location).read("observations")
    )


def approx_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    config: ScoringConfig = DEFAULT,
) -> DataFrame:
    """Estimate each indicator's baseline quantiles to check whether outliers skew its scaling."""
    values = baseline_values(
        load_inputs(spark, data_dir, location).read("observations"), config
    )
    return profiling.estimate_quantiles(values, [1, 5, 25, 50, 75, 95, 99])
