"""Profiles of a release or a panel. Each reads its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions.cells import is_blank, is_numeric, is_unparseable
from panelscore.operators.keys import all_not_null
from panelscore.operators.ranking import top_n_rows
from panelscore.operators.reshape import nullify_blank_cells, unpivot_cells, year_column
from panelscore.sources.schemas import SERIES_KEY

# 2**13 registers give distinct counts with a standard error of about 1.1%.
_SKETCH_BITS = 13


def release_cardinality(wide: DataFrame) -> DataFrame:
    """The rows of a release and its distinct country and indicator names."""
    return wide.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("country_name").alias("total_countries"),
        F.count_distinct("indicator_name").alias("total_indicators"),
    )


def count_blanks_by_year(wide: DataFrame, years: Sequence[int]) -> DataFrame:
    """For each of the years, in ascending order: its blank cells and all rows."""
    counts = [
        F.struct(
            F.lit(str(year)).alias("year"),
            F.count_if(is_blank(F.col(year_column(year)))).alias("null_count"),
            F.count("*").alias("total"),
        )
        for year in sorted(years)
    ]
    return wide.agg(F.array(*counts).alias("years")).select(F.inline("years"))


def value_range(wide: DataFrame, year: int) -> DataFrame:
    """The least, greatest and mean number in a year's column, as ``metric`` and ``value`` rows."""
    text = F.col(year_column(year))
    value = text.try_cast("double")
    figures = {
        "Min value": F.min(value),
        "Max value": F.max(value),
        "Avg value": F.avg(value),
    }
    return (
        wide.filter(is_numeric(text))
        .agg(*[figure.alias(label) for label, figure in figures.items()])
        .unpivot([], list(figures), "metric", "value")
    )


def recently_reported(wide: DataFrame, years: Sequence[int], count: int) -> DataFrame:
    """The first series by name that report the last two of the years, with all those years."""
    columns = ["country_name", "indicator_name", *map(year_column, years)]
    shown = nullify_blank_cells(wide, years).select(*columns)
    return top_n_rows(shown.filter(all_not_null(columns[-2:])), columns, count)


def profile_cell_quality(wide: DataFrame) -> DataFrame:
    """Per indicator and year: numeric, blank and unreadable cells, and the least bad text.

    Cells are counted per kind first, because taking the minimum of text would sort them all.
    """
    text = F.col("cell_text")
    blank = F.col("blank")
    bad_text = F.col("bad_text")
    kinds = {
        "numeric_cells": ~blank & bad_text.isNull(),
        "blank_cells": blank,
        "unreadable_cells": bad_text.isNotNull(),
    }
    counts = [
        F.sum(F.when(is_kind, F.col("count")).otherwise(0)).alias(name)
        for name, is_kind in kinds.items()
    ]
    return (
        unpivot_cells(wide)
        .withColumns(
            {"blank": is_blank(text), "bad_text": F.when(is_unparseable(text), text)}
        )
        .groupBy("indicator_code", "year", "blank", "bad_text")
        .count()
        .groupBy("indicator_code", "year")
        .agg(*counts, F.min(bad_text).alias("example"))
    )


def panel_statistics(panel: DataFrame) -> DataFrame:
    """A panel's size, span of years, distinct names and pooled value statistics."""
    return panel.agg(
        F.count("*").alias("row_count"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count_distinct("country_name").alias("country_count"),
        F.count_distinct("indicator_name").alias("indicator_count"),
        F.min("value").alias("min_val"),
        F.max("value").alias("max_val"),
        F.avg("value").alias("avg_val"),
        F.stddev_samp("value").alias("standard_deviation"),
    )


def summarize_by_year_and_category(panel: DataFrame) -> DataFrame:
    """Per year and category: rows, values, distinct countries and the range of values."""
    return panel.groupBy("year", "esg_category").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.count_distinct("country_code").alias("country_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def estimate_reporting_countries(panel: DataFrame) -> DataFrame:
    """Values and estimated distinct countries per indicator and year, and for all years (null).

    The all-years figure merges the yearly sketches instead of reading the rows again.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("country_code"), _SKETCH_BITS)
    return (
        panel.filter(all_not_null([*SERIES_KEY, "value"]))
        .groupBy("indicator_code", "year")
        .agg(F.count("*").alias("values"), sketch.alias("sketch"))
        .withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy("indicator_code", "year")
        .agg(
            F.sum("values").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reporters"),
        )
    )


def estimate_quantiles(
    values: DataFrame, percents: Sequence[int], rank_error: float = 0.0002
) -> DataFrame:
    """Per indicator and percent, a value whose rank is within ``rank_error`` of the true one."""
    fractions = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx("value", fractions, round(1 / rank_error))
    return (
        values.groupBy("indicator_code")
        .agg(F.count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("index", "quantile_value"))
        .withColumn("quantile_pct", F.lit(list(percents))[F.col("index")])
        .select("indicator_code", "quantile_pct", "value_count", "quantile_value")
    )
