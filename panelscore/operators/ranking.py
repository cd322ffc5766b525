"""Exact row numbers, ranks and running totals in groups of any size.

A window partitioned by year or indicator would sort a large share of the data in one task.
Here the rows are instead range-partitioned into sorted partitions (slices) of even size. A summary
with one row per slice and group provides each slice's offset. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions.rounding import div
from panelscore.operators.joins import materialize_lookup, join_lookup
from panelscore.operators.layout import Order, range_sort
from panelscore.sources.scratch import checkpointed

SLICE, ROW = "_slice", "_row"

# The number of ids that monotonically_increasing_id reserves for each partition.
_ROWS_PER_SLICE = 2**33

# A quantile sketch's rank error is at most 1 / accuracy. The margin allows three times that.
_SKETCH_ACCURACY = 5_000
_SKETCH_MARGIN = 3 / _SKETCH_ACCURACY


def sort_into_slices(rows: DataFrame, order: Order) -> DataFrame:
    """Sort rows, adding the partition id ``SLICE`` and a ``ROW`` id that is consecutive within it.

    Partition boundaries come from a sample, so the result is checkpointed to keep them stable.
    """
    id_columns = {SLICE: F.spark_partition_id(), ROW: F.monotonically_increasing_id()}
    return checkpointed(range_sort(rows, order).withColumns(id_columns))


def _sum_preceding_slices(amount_col: str, group: Sequence[str]) -> Column:
    return F.sum(amount_col).over(Window.partitionBy(*group).orderBy(SLICE)) - F.col(
        amount_col
    )


def _slice_offsets(
    sorted_df: DataFrame, group: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the offset ``_shift`` from ``ROW`` to a position in the group, per slice and group."""
    return (
        sorted_df.groupBy(SLICE, *group)
        .agg(F.count("*").alias("_size"), F.min(ROW).alias("_first"), *extra_aggs)
        .withColumns(
            {
                "_shift": _sum_preceding_slices("_size", group) - F.col("_first") + 1,
                "group_size": F.sum("_size").over(Window.partitionBy(*group)),
            }
        )
        .drop("_size", "_first")
    )


def with_position(rows: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``."""
    sorted_df = sort_into_slices(rows, [*group, *order])
    return (
        sorted_df.join(
            materialize_lookup(_slice_offsets(sorted_df, group)), [SLICE, *group]
        )
        .withColumn("position", F.col(ROW) + F.col("_shift"))
        .select(*rows.columns, "position", "group_size")
    )


def with_rank(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add each row's ascending ``rank`` in its group, like ``RANK``, and the ``group_size``.

    A run of ties may span slices, so each slice is joined with the previous slice's last value
    and the position at which that value first appeared.
    """
    sorted_df = sort_into_slices(rows, [*group, value])
    last_run = F.max(
        F.struct(F.col(value).alias("value"), (-F.col(ROW)).alias("start"))
    )
    run_start = F.min(F.col("_shift") - F.col("_run.start")).over(
        Window.partitionBy(*group, "_run.value")
    )
    offsets = (
        _slice_offsets(sorted_df, group, last_run.alias("_run"))
        .withColumn("_run", F.struct("_run.value", run_start.alias("start")))
        .withColumn(
            "_run", F.lag("_run").over(Window.partitionBy(*group).orderBy(SLICE))
        )
    )
    first_tie = F.min(ROW).over(Window.partitionBy(SLICE, *group, value))
    rank = F.when(F.col(value) == F.col("_run.value"), F.col("_run.start")).otherwise(
        F.col("_first_tie") + F.col("_shift")
    )
    return (
        sorted_df.withColumn("_first_tie", first_tie)
        .join(materialize_lookup(offsets), [SLICE, *group])
        .select(*rows.columns, rank.alias("rank"), "group_size")
    )


def with_running_total(
    rows: DataFrame, group: Sequence[str], order: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""
    sorted_df = sort_into_slices(rows, [*group, *order])
    offsets = (
        sorted_df.groupBy(SLICE, *group)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            SLICE, *group, _sum_preceding_slices("_amount", group).alias("_carried")
        )
    )
    partial_sum = F.sum(amount).over(Window.partitionBy(SLICE, *group).orderBy(ROW))
    return (
        sorted_df.withColumn(output_col, partial_sum)
        .join(materialize_lookup(offsets), [SLICE, *group])
        .select(
            *rows.columns, (F.col(output_col) + F.col("_carried")).alias(output_col)
        )
    )


def with_next_value(
    rows: DataFrame, group: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add the value of ``order`` in the group's next row, like ``LEAD``."""
    sorted_df = sort_into_slices(rows, [*group, order])
    first_rows = (
        sorted_df.filter(F.col(ROW) % _ROWS_PER_SLICE == 0)
        .groupBy(*group)
        .agg(F.collect_list(F.struct(SLICE, order)).alias("_heads"))
    )
    next_in_slice = F.lead(order).over(Window.partitionBy(SLICE, *group).orderBy(ROW))
    first_in_next_slice = F.array_min(
        F.filter("_heads", lambda row: row[SLICE] > F.col(SLICE))
    )[order]
    return (
        sorted_df.withColumn(output_col, next_in_slice)
        .join(materialize_lookup(first_rows), list(group), "left")
        .select(
            *rows.columns, F.coalesce(output_col, first_in_next_slice).alias(output_col)
        )
    )


def _percentile_brackets(
    rows: DataFrame, group: Sequence[str], value: str, percentiles: list[int]
) -> DataFrame:
    """Compute the target position and bounds on the value there, per group and percentile."""
    quantiles = [
        min(max(percentile / 100 + margin, 0.0), 1.0)
        for percentile in percentiles
        for margin in (-_SKETCH_MARGIN, _SKETCH_MARGIN)
    ]
    approx_values = F.percentile_approx(value, quantiles, _SKETCH_ACCURACY)
    brackets = [
        F.struct(
            F.lit(percentile).alias("_percent"),
            div(F.count("*") * percentile + 99, 100).alias("_wanted"),
            approx_values[2 * index].alias("_low"),
            approx_values[2 * index + 1].alias("_high"),
        )
        for index, percentile in enumerate(percentiles)
    ]
    by_group = rows.groupBy(*group).agg(F.array(*brackets).alias("_brackets"))
    return by_group.select(*group, F.inline("_brackets"))


def exact_percentiles(
    rows: DataFrame, group: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute each named percentile per group: the value at position ``ceil(percentile * n / 100)``.

    A quantile sketch narrows each percentile down to a bracket. Values below it are only counted,
    so just the distinct values inside it, about one in a thousand, are sorted.
    """
    brackets = checkpointed(
        _percentile_brackets(rows, group, value, sorted(set(percentiles.values())))
    )
    bracket_key = [*group, "_percent", "_wanted"]
    counts = (
        join_lookup(rows.select(*group, value), brackets, group)
        .filter(F.col(value) <= F.col("_high"))
        .groupBy(
            *bracket_key,
            F.when(F.col(value) >= F.col("_low"), F.col(value)).alias(value),
        )
        .count()
    )
    running_count = F.col("_reached")
    target = F.col("_wanted")
    matched_value = F.when(
        (running_count >= target) & (running_count - F.col("count") < target),
        F.col(value),
    )
    bounds_error = F.raise_error(
        "a percentile lies outside the bracket that its sketch guarantees"
    )
    percentile_aggs = [
        F.coalesce(
            F.max(F.when(F.col("_percent") == percentile, matched_value)), bounds_error
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    cumulative_df = with_running_total(
        counts, bracket_key, [value], F.col("count"), "_reached"
    )
    return cumulative_df.groupBy(*group).agg(*percentile_aggs)


def rank_distinct_scores(
    rows: DataFrame, group: Sequence[str], score_col: str
) -> DataFrame:
    """Compute ``ties``, descending ``rank`` and ``group_size`` per group and distinct score.

    A two-decimal score has fewer than 200,000 possible values, which bounds the size of each
    window partition regardless of the row count.
    """
    running_count = F.sum("ties").over(
        Window.partitionBy(*group).orderBy(F.desc(score_col))
    )
    return (
        rows.groupBy(*group, score_col)
        .agg(F.count("*").alias("ties"))
        .withColumns(
            {
                "rank": running_count - F.col("ties") + 1,
                "group_size": F.sum("ties").over(Window.partitionBy(*group)),
            }
        )
    )


def with_score_rank(
    materialized_df: DataFrame, group: Sequence[str], score_col: str
) -> DataFrame:
    """Add descending ``rank`` and ``group_size``, scanning the input twice without sorting it."""
    score_ranks = checkpointed(
        rank_distinct_scores(materialized_df, group, score_col).drop("ties")
    )
    ranked_df = join_lookup(materialized_df, score_ranks, [*group, score_col])
    return ranked_df.select(*materialized_df.columns, "rank", "group_size")


def top_n_rows(rows: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the top ``count`` rows, with their 1-based ``position`` as the first column."""
    top_df = rows.orderBy(*order).limit(count).coalesce(1).sortWithinPartitions(*order)
    # In a single partition, generated ids are consecutive from zero.
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so large groups are safe.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= count)
