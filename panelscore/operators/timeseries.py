"""Time series operations on indicator values and scores.

Every window here runs over rows that are already unique per year, so partition size is bounded
by the number of years.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelscore.config import PILLARS
from panelscore.operators.composite import PILLAR_SCORE_COLUMNS
from panelscore.operators.keys import all_not_null
from panelscore.operators.ranking import with_score_rank
from panelscore.sources.schemas import CELL_KEY, COUNTRY_YEAR_KEY, SERIES_KEY
from panelscore.sources.scratch import checkpointed


def _country_window() -> WindowSpec:
    return Window.partitionBy("country_code").orderBy("year")


def previous_year_value(col_name: str, year_window: WindowSpec) -> Column:
    """Return a column's value for the previous calendar year, or null if that year is missing."""
    is_consecutive = F.lag("year").over(year_window) == F.col("year") - 1
    return F.when(is_consecutive, F.lag(col_name).over(year_window))


def fill_gaps(
    panel: DataFrame, first_year: int, last_year: int, max_fill_years: int = 5
) -> DataFrame:
    """Linearly interpolate gaps and forward-fill the last value for up to ``max_fill_years``."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("known_year")
    year = F.col("year")
    known_year = F.col("known_year")
    next_year = F.col("next_year")
    known_value = F.col("known_value")
    next_value = F.col("next_value")
    fill_end_year = F.coalesce(
        next_year - 1, F.least(known_year + max_fill_years, F.lit(last_year))
    )
    interpolated = known_value + (next_value - known_value) * (year - known_year) / (
        next_year - known_year
    )
    fill_kind = F.when(year == known_year, "observed").when(
        next_year.isNull(), "carried"
    )
    return (
        panel.filter(
            year.between(first_year, last_year) & all_not_null([*SERIES_KEY, "value"])
        )
        .groupBy(*SERIES_KEY, year.alias("known_year"))
        .agg(F.avg("value").alias("known_value"))
        .withColumns(
            {
                "next_year": F.lead(known_year).over(series_window),
                "next_value": F.lead(known_value).over(series_window),
            }
        )
        .withColumn("year", F.explode(F.sequence(known_year, fill_end_year)))
        .select(
            *CELL_KEY,
            F.when(fill_kind.isNull(), interpolated)
            .otherwise(known_value)
            .alias("value"),
            fill_kind.otherwise("interpolated").alias("fill_kind"),
        )
    )


def yearly_movement(scores: DataFrame) -> DataFrame:
    """Return each score with its rank, year-over-year change and five-year rolling mean."""
    scores = checkpointed(scores.select(*COUNTRY_YEAR_KEY, "esg_score"))
    rolling_window = _country_window().rangeBetween(-4, 0)
    years_in_mean = F.count("*").over(rolling_window)
    return with_score_rank(scores, ["year"], "esg_score").select(
        *scores.columns,
        F.col("rank").alias("year_rank"),
        (
            F.col("esg_score") - previous_year_value("esg_score", _country_window())
        ).alias("score_change"),
        (previous_year_value("rank", _country_window()) - F.col("rank")).alias(
            "rank_gain"
        ),
        (F.sum("esg_score").over(rolling_window).cast("double") / years_in_mean).alias(
            "mean_5y"
        ),
        years_in_mean.alias("years_in_mean"),
    )


def linear_trends(scores: DataFrame, min_years: int = 5) -> DataFrame:
    """Fit a least-squares trend to each country's pillar and composite scores."""
    measures = dict(zip([*PILLAR_SCORE_COLUMNS, "esg_score"], [*PILLARS, "ESG"]))
    has_variance = F.min("score") < F.max("score")
    return (
        scores.withColumnsRenamed(measures)
        .unpivot(COUNTRY_YEAR_KEY, list(measures.values()), "measure", "score")
        .filter(F.col("score").isNotNull())
        .groupBy("country_code", "measure")
        .agg(
            F.count("*").alias("years_used"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.when(has_variance, F.regr_slope("score", "year"))
            .otherwise(0.0)
            .alias("slope"),
            F.when(has_variance, F.regr_r2("score", "year")).alias("r_squared"),
        )
        .filter(F.col("years_used") >= min_years)
    )


def count_tier_transitions(scores: DataFrame) -> DataFrame:
    """Count countries per year and tier transition, with their share of the source tier."""
    from_tier_total = F.sum("country_count").over(
        Window.partitionBy("year", "from_tier")
    )
    return (
        scores.withColumn(
            "from_tier", previous_year_value("esg_tier", _country_window())
        )
        .filter(F.col("from_tier").isNotNull())
        .groupBy("year", "from_tier", F.col("esg_tier").alias("to_tier"))
        .agg(F.count("*").alias("country_count"))
        .withColumn("share", F.col("country_count") / from_tier_total)
    )


def find_tier_streaks(scores: DataFrame) -> DataFrame:
    """Find each run of consecutive calendar years that a country spent in one tier."""
    # Gaps and islands: the year minus its row number in the tier is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("country_code", "esg_tier").orderBy("year")
    )
    return (
        scores.withColumn("run", F.col("year") - row_number)
        .groupBy("country_code", "esg_tier", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("year_count"),
            F.max("esg_score").alias("best_score"),
        )
        .select(
            "country_code",
            "first_year",
            "last_year",
            "esg_tier",
            "year_count",
            "best_score",
        )
    )
