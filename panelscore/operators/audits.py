"""Data quality checks for invalid keys, unmatched codes and outliers, run before publishing."""

from collections.abc import Iterable, Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.functions.scores import in_scored_years
from panelscore.operators.catalog import classify_topics
from panelscore.operators.joins import join_lookup
from panelscore.operators.keys import all_not_null, find_invalid_keys
from panelscore.operators.layout import spread
from panelscore.operators.ranking import exact_percentiles, first_per_group
from panelscore.operators.scale import BOUND_COLUMNS
from panelscore.operators.scoring import to_display_decimal
from panelscore.sources.schemas import CELL_KEY, COUNTRY_YEAR_KEY, SERIES_KEY
from panelscore.sources.scratch import checkpointed, materialize_to_parquet


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_key_violations(
    panel: DataFrame, metadata: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Find null and duplicate keys in the inputs, labelled by the table they would affect."""
    series = classify_topics(metadata, config).withColumnRenamed(
        "series_code", "indicator_code"
    )
    names = (
        panel.filter(in_scored_years(config))
        .select("country_name", *COUNTRY_YEAR_KEY)
        .distinct()
    )
    keys = ["indicator_code"]
    checks = {
        "category_lookup": find_invalid_keys(
            series.select(*keys, "esg_category").distinct(), keys
        ),
        "direction_table": find_invalid_keys(series.filter(all_not_null(keys)), keys),
        "country_year_scores": find_invalid_keys(names, COUNTRY_YEAR_KEY),
        "observations": find_invalid_keys(
            spread(panel, SERIES_KEY, panel.count()), CELL_KEY
        ),
    }
    violations = _union_all(
        df.withColumn("check_name", F.lit(name)) for name, df in checks.items()
    )
    return violations.select("check_name", *CELL_KEY, "problem", "row_count")


def find_unmatched_codes(
    checks: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Find source codes that are missing from a reference table.

    ``checks`` maps each check name to a ``(source, reference)`` pair of single-column DataFrames.
    ``near_match`` is the smallest reference code that differs only in ASCII case or in leading
    and trailing spaces.
    """

    def count_codes(check: str, df: DataFrame, is_reference: bool) -> DataFrame:
        counts = (
            df.toDF("code").filter(F.col("code").isNotNull()).groupBy("code").count()
        )
        return counts.withColumns(
            {"check_name": F.lit(check), "listed": F.lit(is_reference)}
        )

    codes = checkpointed(
        _union_all(
            count_codes(check, source_df, False).union(
                count_codes(check, reference_df, True)
            )
            for check, (source_df, reference_df) in checks.items()
        )
        .groupBy("check_name", "code")
        .agg(F.sum("count").alias("row_count"), F.bool_or("listed").alias("listed"))
        .withColumn(
            "folded", F.translate(F.trim("code"), ascii_uppercase, ascii_lowercase)
        )
    )
    near_matches = (
        codes.filter("listed")
        .groupBy("check_name", "folded")
        .agg(F.min("code").alias("near_match"))
    )
    return (
        codes.filter(~F.col("listed"))
        .join(near_matches, ["check_name", "folded"], "left")
        .select("check_name", "code", "row_count", "near_match")
    )


def _outcome() -> Column:
    score = F.col("score")
    return (
        F.when(F.col("value").isNull(), "no_value")
        .when(F.col("min_value").isNull(), "no_baseline")
        .when(F.col("min_value") == F.col("max_value"), "flat")
        .when(F.col("directionality").isNull(), "no_direction")
        .when(score.isNull(), "overflow")
        .when(score < 0, "below_0")
        .when(score > 100_00, "above_100")
        .otherwise("in_range")
    )


def _count_and_span() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    ]


def score_outcomes(scored: DataFrame) -> DataFrame:
    """Count rows per indicator and outcome: in range, out of range or the reason for no score."""
    return scored.groupBy("indicator_code", _outcome().alias("outcome")).agg(
        *_count_and_span()
    )


def count_overflows(
    normalized: DataFrame, yearly_stats: DataFrame, scale: DataFrame
) -> DataFrame:
    """Count the values that overflowed in the normalized table, per indicator and column.

    These are values that ``yearly_stats`` and ``scale`` imply should exist but are stored as null.
    """
    low = F.col("min_value")
    high = F.col("max_value")
    value_count = F.col("non_null_records")
    is_scorable = (low == high) | (
        low.isNotNull() & F.col("directionality").isNotNull()
    )
    overflows = {
        "value": value_count - F.col("stored_values"),
        "normalized_score": F.when(is_scorable, value_count - F.col("stored_scores")),
    }
    for bound in BOUND_COLUMNS:
        is_overflow = F.col(bound).isNotNull() & to_display_decimal(bound).isNull()
        overflows[bound] = F.when(is_overflow, F.col("total_records"))
    return (
        normalized.groupBy("indicator_code", "year")
        .agg(
            F.count("value").alias("stored_values"),
            F.count("normalized_score").alias("stored_scores"),
        )
        .join(
            yearly_stats.drop(*BOUND_COLUMNS).join(scale, "indicator_code"),
            ["indicator_code", "year"],
        )
        .select(
            "indicator_code",
            "year",
            *[count.alias(name) for name, count in overflows.items()],
        )
        .unpivot(["indicator_code", "year"], list(overflows), "column_name", "lost")
        .filter("lost > 0")
        .groupBy("indicator_code", "column_name")
        .agg(
            F.sum("lost").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def find_bound_setters(values: DataFrame) -> DataFrame:
    """Find the area that sets each indicator's min and max ``bound``, and the runner-up's value.

    ``range_share`` is the gap between the two as a fraction of the range, i.e. how much of the
    range depends on that one area. Ties are broken by the smallest country code, and rows with a
    null code are treated as one area.
    """
    bound_structs = [
        F.struct(F.lit(bound).alias("bound"), agg_fn("value").alias("value"))
        for bound, agg_fn in (("min", F.min), ("max", F.max))
    ]
    value = F.col("value")
    position = F.col("position")
    sort_keys = [
        F.when(F.col("bound") == "min", value).otherwise(-value),
        "country_code",
    ]
    indicator_window = Window.partitionBy("indicator_code")
    runner_up = F.lead(value).over(
        Window.partitionBy("indicator_code", "bound").orderBy(position)
    )
    value_range = F.max(value).over(indicator_window) - F.min(value).over(
        indicator_window
    )
    return (
        values.groupBy(*SERIES_KEY)
        .agg(F.array(*bound_structs).alias("ends"))
        .select(*SERIES_KEY, F.inline("ends"))
        .transform(first_per_group, ["indicator_code", "bound"], sort_keys, 2)
        .withColumn("next_value", runner_up)
        .withColumn(
            "range_share", F.try_divide(F.abs(value - F.col("next_value")), value_range)
        )
        .filter(position == 1)
        .select(
            "indicator_code",
            "bound",
            "country_code",
            value,
            "next_value",
            "range_share",
        )
    )


def _lower_median(values: Column) -> Column:
    return F.sort_array(values)[F.shiftright(F.size("points") - 1, 1)]


def _short_series_mad(values: DataFrame, min_rows: int) -> DataFrame:
    value_array = F.col("points.value")
    deviations = F.transform(
        value_array, lambda value: F.abs(value - F.col("series_median"))
    )
    return (
        values.groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("year", "value")).alias("points"))
        .filter(F.size("points") >= min_rows)
        .withColumn("series_median", _lower_median(value_array))
        .withColumn("series_mad", _lower_median(deviations))
        .select(*SERIES_KEY, F.inline("points"), "series_median", "series_mad")
    )


def _long_series_mad(values: DataFrame) -> DataFrame:
    medians = exact_percentiles(values, SERIES_KEY, "value", series_median=50)
    centred = join_lookup(values, checkpointed(medians), SERIES_KEY).withColumn(
        "deviation", F.abs(F.col("value") - F.col("series_median"))
    )
    mad_df = exact_percentiles(centred, SERIES_KEY, "deviation", series_mad=50)
    return join_lookup(centred, checkpointed(mad_df), SERIES_KEY).drop("deviation")


def series_outliers(
    panel: DataFrame,
    mad_threshold: float = 10,
    min_rows: int = 8,
    long_series_rows: int = 10_000,
) -> DataFrame:
    """Find values more than ``mad_threshold`` median absolute deviations from the series median.

    A series normally has a few dozen rows and is collected into one array. If duplicates push it
    past ``long_series_rows``, the same exact medians are computed without collecting it.
    """
    values = panel.filter(all_not_null([*SERIES_KEY, "value"])).select(
        *CELL_KEY, "value"
    )
    row_counts = values.groupBy(*SERIES_KEY).count()
    long_series = checkpointed(
        row_counts.filter(F.col("count") > max(long_series_rows, min_rows))
    )
    if long_series.isEmpty():
        with_mad = _short_series_mad(values, min_rows)
    else:
        short_df = join_lookup(values, long_series, SERIES_KEY, "left_anti")
        long_df = materialize_to_parquet(
            join_lookup(values, long_series, SERIES_KEY, "left_semi")
        )
        with_mad = _short_series_mad(short_df, min_rows).union(
            _long_series_mad(long_df)
        )
    deviation = F.abs(F.col("value") - F.col("series_median"))
    mad = F.col("series_mad")
    return with_mad.filter(deviation > F.when(mad > 0, mad * mad_threshold))
