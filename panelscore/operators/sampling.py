"""Reproducible random sampling that is independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.operators.joins import join_lookup
from panelscore.operators.ranking import first_per_group
from panelscore.sources.scratch import checkpointed


def _sample_without_replacement(
    items: DataFrame, group: Sequence[str], item_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` items per group without replacement, given ``count`` copies of each item.

    Each copy gets an exponential arrival time and the earliest are selected. Only an item's first
    ``size`` arrivals are generated, from inter-arrival times, so cost doesn't grow with its count.
    """
    copy_number = F.col("_copy")
    intervals = []
    for index in range(size):
        random_bits = F.shiftrightunsigned(
            F.xxhash64(*group, item_col, F.lit(seed), F.lit(index)), 12
        )
        interval = F.try_divide(
            -F.log((random_bits + 0.5) / 2**52), F.col("count") - index
        )
        intervals.append(F.when(copy_number > index, interval).otherwise(0.0))
    copies = items.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.least("count", F.lit(size))))
    ).withColumn("_wait", sum(intervals))
    return first_per_group(copies, group, ["_wait", item_col], size).drop(
        "_copy", "_wait", "count"
    )


def stratified_sample(
    df: DataFrame, stratum_cols: Sequence[str], size: int, seed: int, lots: int = 64
) -> DataFrame:
    """Sample ``size`` rows uniformly per stratum, adding ``draw_no`` and ``stratum_rows``.

    Rows are hashed into ``lots`` buckets. A first pass, which shuffles only counts, allocates the
    draws to buckets. The second pass then shuffles only the rows of the selected buckets. Duplicate
    rows are treated as separate candidates. Stratum columns must not be null.
    """
    bucket_key = [*stratum_cols, "_lot"]
    # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.col(name).isNull())
    ]
    hashed_df = df.withColumn(
        "_hash", F.xxhash64(F.lit(seed), *hash_inputs)
    ).withColumn("_lot", F.pmod("_hash", F.lit(lots)))
    bucket_sizes = (
        hashed_df.groupBy(*bucket_key)
        .count()
        .withColumn(
            "stratum_rows", F.sum("count").over(Window.partitionBy(*stratum_cols))
        )
    )
    selected_buckets = (
        _sample_without_replacement(bucket_sizes, stratum_cols, "_lot", size, seed)
        .groupBy(*bucket_key, "stratum_rows")
        .agg(F.sort_array(F.collect_list("position")).alias("_draws"))
    )
    candidates = (
        join_lookup(hashed_df, checkpointed(selected_buckets), bucket_key)
        .groupBy(*hashed_df.columns, "stratum_rows", "_draws")
        .count()
    )
    return (
        _sample_without_replacement(candidates, bucket_key, "_hash", size, seed)
        .withColumn("draw_no", F.try_element_at("_draws", "position"))
        .filter(F.col("draw_no").isNotNull())
        .select(
            *stratum_cols,
            "draw_no",
            "stratum_rows",
            *[c for c in df.columns if c not in stratum_cols]
        )
    )
