"""Join helpers that broadcast based on measured size and otherwise salt hot keys."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.sources.scratch import checkpointed

BROADCAST_LIMIT_SETTING = "spark.panelscore.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Keys with this fraction of the rows are salted. Adaptive query execution handles milder skew.
_HOT_KEY_FRACTION = 0.005

# Each key sets four bits in one 64-bit word of a Bloom filter. The false positive rate is
# under 1% at 4 keys per word and over 50% at 32.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 32
_BROADCAST_BYTES_PER_WORD = 32


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    dtypes = dict(rows.dtypes)
    return F.xxhash64(*[F.col(name).try_cast(dtypes[name]) for name in keys])


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether the DataFrame's estimated hash table size is within the broadcast limit."""
    size_exprs = [f"{16 + 8 * len(stored.columns)}L"]
    for name, dtype in stored.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(to_json({name})), 0)")
    size_bytes = stored.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return size_bytes <= _broadcast_limit(stored)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``stored`` is small, and a sort-merge join otherwise.

    ``stored`` should be cheap to scan. If the join keys may be skewed, use :func:`join_lookup`.
    """
    return stored.hint("broadcast" if fits_broadcast(stored) else "merge")


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits the limit.

    Otherwise, Spark would learn the size of an aggregate only after it had already
    shuffled the large side.
    """
    return broadcast_if_small(checkpointed(rows))


def join_lookup(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows with a lookup table that is cheap to scan.

    A small lookup is broadcast. A large one uses :func:`join_salted`, or a plain sort-merge join
    for streaming input. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(stored):
        return rows.join(F.broadcast(stored), list(keys), how)
    if rows.isStreaming:
        return rows.join(stored.hint("merge"), list(keys), how)
    return join_salted(rows, stored, keys, how)


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows with a lookup of any size using a salted sort-merge join.

    An extra pass detects hot keys. Their rows are salted across the shuffle partitions, and the
    matching lookup rows are replicated for each salt value.
    """
    key_hash = _key_hash(rows, keys)
    num_salts = get_shuffle_partitions(rows)
    is_hot_key = key_hash.isin(
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    # Salt by source partition ID, which is stable across task retries.
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", F.explode(salt_values))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _split_by_bloom_filter(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and candidate matches without shuffling them.

    Uses a Bloom filter of the lookup keys, with its size capped at the broadcast limit.
    """
    lookup_count = stored.count()
    max_words = _broadcast_limit(stored) // _BROADCAST_BYTES_PER_WORD
    if not 0 < lookup_count <= max_words * _MAX_KEYS_PER_WORD:
        return rows.limit(0), rows
    num_words = min(math.ceil(lookup_count / _KEYS_PER_WORD), max_words)
    word_index = F.shiftrightunsigned("_hash", 24) % num_words
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))") for n in range(4)
    ]
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    key_hash = _key_hash(rows, keys)
    hashed_df = stored.select(key_hash.alias("_hash"))
    bloom_df = checkpointed(
        hashed_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    probed_df = rows.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_df), word_index == F.col("_word"), "left"
    )
    might_match = F.bitwise_not("_bits").bitwiseAND(bitmask).eqNullSafe(0)
    return probed_df.filter(~might_match).select(rows.columns), probed_df.filter(
        might_match
    ).select(rows.columns)


def semi_join(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an exact semi join, using a broadcast or Bloom filter to minimize the shuffle.

    Both sides may be scanned more than once.
    """
    if fits_broadcast(stored):
        return rows.join(F.broadcast(stored), list(keys), "left_semi")
    return join_salted(
        _split_by_bloom_filter(rows, stored, keys)[1], stored, keys, "left_semi"
    )


def anti_join_parts(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return an exact anti join as two DataFrames: the unshuffled rows and the shuffled rows.

    Both sides may be scanned more than once.
    """
    if fits_broadcast(stored):
        return rows.join(F.broadcast(stored), list(keys), "left_anti"), rows.limit(0)
    unshuffled_df, candidates_df = _split_by_bloom_filter(rows, stored, keys)
    unmatched_df = join_salted(candidates_df, stored, keys, "left_anti")
    return unshuffled_df.select(unmatched_df.columns), unmatched_df
