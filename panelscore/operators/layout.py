"""Partitioning helpers that balance rows across tasks despite key skew.

Rows with equal keys are salted by source partition ID. Unlike a random salt, it is stable across
task retries, and unlike a row hash, it also separates identical rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.operators.joins import fits_broadcast, get_shuffle_partitions
from panelscore.sources.scratch import checkpointed

Order = Sequence[Column | str]

MAX_PARTITIONS = 100_000
_MIN_ROWS_PER_FILE = 100_000
# Sub-partitions are hashed to tasks, so the load is balanced only if each task gets several.
_PARTITIONS_PER_TASK = 4
# A longer IN list of areas would skip too little Parquet data to be worth evaluating.
_MAX_FILTER_AREAS = 1000
# Up to this row count, a shuffle is cheap and minimizes the number of output files.
_SMALL_TABLE_ROWS = 2_000_000
# Target rows per task for in-memory sorts and aggregations, and the maximum allowed before using
# more than 200 tasks. Above that threshold, Spark buffers and spills rows during shuffle writes.
_ROWS_PER_TASK = 500_000
_MAX_ROWS_PER_TASK = 4_000_000
_UNBUFFERED_TASKS = 200
_SAMPLES_PER_TASK = 100


def is_large(size: int) -> bool:
    """Return whether the row count is large enough that optional shuffles should be avoided."""
    return size > _SMALL_TABLE_ROWS


def estimate_task_count(df: DataFrame, size: int) -> int:
    """Estimate the number of tasks needed to sort or aggregate ``size`` rows in memory."""
    target_tasks = min(math.ceil(size / _ROWS_PER_TASK), _UNBUFFERED_TASKS)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, target_tasks, math.ceil(size / _MAX_ROWS_PER_TASK))


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching hot keys, or None if there are none.

    A key is hot if its row count, estimated from a sample, exceeds the per-task target.
    """
    key_hash = F.xxhash64(*keys)
    sample_df = df.sample(_SAMPLES_PER_TASK / _ROWS_PER_TASK, seed=0)
    hot_keys = (
        sample_df.groupBy(key_hash)
        .count()
        .filter(F.col("count") > _SAMPLES_PER_TASK)
        .collect()
    )
    return key_hash.isin([value for value, _ in hot_keys]) if hot_keys else None


def spread(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition about ``size`` rows by key so that each task can aggregate in memory.

    Intended for small or scattered groups, where map-side aggregation would only fill memory and
    spill. A later grouping that includes the keys needs no second shuffle. Input that is small or
    has a hot key is returned unchanged and relies on map-side aggregation.
    """
    if not is_large(size) or hot_key_filter(df, keys) is not None:
        return df
    return df.repartition(estimate_task_count(df, size), *keys)


def shuffle_dictionary_encoded(
    df: DataFrame, columns: Sequence[str], shuffle_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Dictionary-encode low-cardinality ``columns`` as one ID, shuffle the rows, then decode.

    ``shuffle_fn`` must not reference the encoded columns. Building the dictionary takes an extra
    pass. If it is too large to broadcast, the rows are shuffled without encoding.
    """
    entry = F.struct(*columns)
    entries_df = df.select(*columns).distinct().select(entry.alias("_entry"))
    dictionary_df = checkpointed(
        entries_df.withColumn("_number", F.monotonically_increasing_id())
    )
    if not fits_broadcast(dictionary_df):
        return shuffle_fn(df)
    encoded_df = df.join(F.broadcast(dictionary_df), entry == F.col("_entry"), "left")
    shuffled_df = shuffle_fn(encoded_df.drop("_entry", *columns))
    decoded_df = shuffled_df.join(F.broadcast(dictionary_df), "_number", "left")
    return decoded_df.select("*", "_entry.*").select(df.columns)


def range_sort(
    df: DataFrame, sort_order: Order, size: int = 0, expanded_size: int = 0
) -> DataFrame:
    """Sort rows globally with range partitioning, splitting skewed sort keys across partitions.

    For large inputs, the expected row count, ``size``, sets the task count so that sorts fit in
    memory. ``expanded_size`` also accounts for the row count after any downstream expansion.
    """
    partition_args = []
    if is_large(max(size, expanded_size)):
        partition_args = [
            max(
                estimate_task_count(df, size),
                math.ceil(expanded_size / _MAX_ROWS_PER_TASK),
            )
        ]
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*partition_args, *sort_order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_order)
    )


def cluster_by_keys(
    df: DataFrame,
    partition_column: str | None,
    keys: Sequence[str],
    sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Cluster rows so that each file in a table partition covers its own range of ``keys``.

    Key lookups then read one or two files and skip the rest using file statistics. Only hot keys
    span more files. If the expected ``sizes`` show that every partition fits in one file, range
    partitioning and its sampling pass are skipped.
    """
    sort_order = [name for name in (partition_column, *keys) if name]
    if sizes is None or max(sizes.values(), default=0) > _MIN_ROWS_PER_FILE:
        return range_sort(df, sort_order, sum(sizes.values()) if sizes else 0)
    return df.hint("rebalance", partition_column).sortWithinPartitions(*sort_order)


def partition_sizes(df: DataFrame, column: str) -> dict[int, int]:
    """Return the row count for each value of a partition column."""
    sizes = df.groupBy(column).count().orderBy(column).take(MAX_PARTITIONS + 1)
    if len(sizes) > MAX_PARTITIONS:
        raise ValueError(f"{column} has too many values to partition a table by")
    return dict(sizes)


def partition_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build an IN filter from the distinct values of the given low-cardinality columns.

    Unlike a join, it is pushed down to the Parquet reader, enabling data skipping on tables
    sorted by those columns.
    """

    def to_sql_literal(value: str | int) -> str:
        return (
            f"string(x'{value.encode().hex()}')"
            if isinstance(value, str)
            else str(value)
        )

    distinct_values = df.agg(*map(F.collect_set, columns)).first()
    predicates = [
        f"{c} in ({', '.join(map(to_sql_literal, values))})"
        for c, values in zip(columns, distinct_values)
    ]
    return F.expr(" and ".join(predicates)) if all(distinct_values) else F.lit(False)


def year_area_filter(materialized_df: DataFrame) -> Column:
    """Build a filter on the input's years, and also on its areas unless there are too many."""
    area_count = (
        materialized_df.select("country_code")
        .distinct()
        .limit(_MAX_FILTER_AREAS + 1)
        .count()
    )
    return partition_filter(
        materialized_df,
        ["year"] if area_count > _MAX_FILTER_AREAS else ["year", "country_code"],
    )


def repartition_by_size(
    df: DataFrame, column: str, sizes: Mapping[int, int]
) -> DataFrame:
    """Repartition by ``column``, salting large partitions according to their expected sizes."""
    target_splits = _PARTITIONS_PER_TASK * get_shuffle_partitions(df)
    rows_per_split = max(sum(sizes.values()) / target_splits, _MIN_ROWS_PER_FILE)
    large_partitions = {
        value: size
        for value, size in sizes.items()
        if size > rows_per_split and value is not None
    }
    if not large_partitions:
        return df.hint("rebalance", column)
    when_clauses = " ".join(
        f"when {v} then {math.ceil(size / rows_per_split)}"
        for v, size in large_partitions.items()
    )
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *df.columns),
        F.expr(f"case {column} {when_clauses} end"),
    )
    return df.withColumn("_part", salt).hint("rebalance", column, "_part").drop("_part")
