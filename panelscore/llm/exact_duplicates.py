"""Exact deduplication that shuffles only candidate duplicates.

The first pass inserts every text's hash into a Bloom filter that is sharded across the cluster and
scales with the corpus. Tasks send each shard only the bit positions they set. Equal texts set the
same bit, so the bits set more than once identify every possibly duplicated hash (Sanders et al.,
"Communication efficient algorithms for fundamental big data problems", 2013). These bits are
inserted into a second, much smaller filter of bounded size.

The second pass probes that filter for each row. Rows that miss are unique and skip the shuffle. The
remaining candidates are grouped by their full SHA-256, which eliminates false positives.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.llm.arrays import binary_array, flat_values, run_offsets
from panelscore.llm.bloom import DEFAULT_FILTER_BYTES, BloomFilter
from panelscore.operators.joins import join_lookup, get_shuffle_partitions
from panelscore.sources.scratch import materialize_to_parquet

_WHITE_SPACE = " \t\n\v\f\r"
# Each row sets one bit in the sharded filter, so about one in this many rows collides by chance.
_BITS_PER_ROW = 256
_BITS_PER_SHARD = 2**28
_ROWS_PER_MESSAGE = 2**20


def exact_duplicate_groups(
    docs: DataFrame, filter_bytes: int = DEFAULT_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared and hashed as bytes after removing ASCII whitespace, so null, empty and blank
    texts form one group. Texts of any length are compared in full. Each group keeps the row with
    the most characters, breaking ties by lowest ID (nulls last). Repeated rows are all counted, and
    exactly one row per group is marked ``kept``. Other columns are ignored, and empty input gives
    an empty result.

    The Bloom filter held by each task uses at most ``filter_bytes``. If the corpus has more
    duplicates than the filter is sized for, more rows are shuffled but the result is the same.
    """
    digests = _compute_digests(docs)
    is_candidate = _possibly_repeated(digests, filter_bytes)
    unique_rows = digests.filter(~is_candidate).withColumns(
        {"keeper": _dedup_sort_key(), "group_size": F.lit(1)}
    )
    candidates = materialize_to_parquet(digests.filter(is_candidate))
    groups = candidates.groupBy("digest").agg(
        F.min(_dedup_sort_key()).alias("keeper"), F.count("*").alias("group_size")
    )
    return unique_rows.unionByName(
        join_lookup(candidates, materialize_to_parquet(groups), ["digest"])
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("group_size").cast("long"),
        (F.col("keeper.number") == F.col("number")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = DEFAULT_FILTER_BYTES
) -> DataFrame:
    """Return the rows that :func:`exact_duplicate_groups` keeps, with all columns unchanged.

    Partial aggregation shuffles only each task's best row per group, so heavily duplicated texts
    don't cause skew.
    """
    is_candidate = _possibly_repeated(_compute_digests(docs), filter_bytes)
    rows = docs.select(
        F.struct("*").alias("row"),
        *_fingerprint_columns(),
        F.xxhash64("text").alias("number")
    )
    deduped = (
        rows.filter(is_candidate)
        .groupBy("digest")
        .agg(F.min_by("row", _dedup_sort_key()).alias("row"))
    )
    return (
        rows.filter(~is_candidate)
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def _fingerprint_columns() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    # Unlike a regex, literal replacements preserve bytes that aren't valid UTF-8.
    stripped = reduce(lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, text)
    digest = F.unhex(F.sha2(stripped, 256)).alias("digest")
    return [F.col("doc_id"), F.length(text).alias("characters"), digest]


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize_to_parquet(
        docs.select(
            *_fingerprint_columns(), F.monotonically_increasing_id().alias("number")
        )
    )


def _dedup_sort_key() -> Column:
    """Build the sort key for a duplicate group. The row to keep sorts first."""
    neg_length = -F.col("characters")
    is_null_id = F.isnull("doc_id")
    return F.struct(
        neg_length.alias("shortness"), is_null_id.alias("unnamed"), "doc_id", "number"
    )


def _possibly_repeated(digests: DataFrame, filter_bytes: int) -> Column:
    """Build a predicate that matches every duplicated ``digest``, with few false positives."""
    filter_bits = max(digests.count(), 1) * _BITS_PER_ROW
    bit = F.pmod(F.xxhash64("digest"), F.lit(filter_bits))
    shard_bits = min(
        _BITS_PER_SHARD, filter_bits // get_shuffle_partitions(digests) + 1
    )
    repeated_bits = materialize_to_parquet(
        _find_repeated_bits(digests.select(bit.alias("bit")), shard_bits)
    )
    bloom = BloomFilter.of(
        repeated_bits.selectExpr("xxhash64(bit) as key"),
        repeated_bits.count(),
        filter_bytes,
    )
    return bloom.as_function(digests.sparkSession)(F.xxhash64(bit))


def _find_repeated_bits(bits: DataFrame, shard_bits: int) -> DataFrame:
    """Return every ``bit`` that is set by more than one row."""

    def pack_by_shard(buffer: list[np.ndarray]) -> pa.RecordBatch:
        # Emit each bit at most twice per batch, regardless of how many rows set it.
        distinct, counts = np.unique(np.concatenate(buffer), return_counts=True)
        shards, positions = np.divmod(
            np.repeat(distinct, np.minimum(counts, 2)), shard_bits
        )
        offsets = run_offsets(shards)
        packed = binary_array(positions.astype(np.uint32), offsets)
        return pa.record_batch({"shard": shards[offsets[:-1]], "places": packed})

    def emit_shard_updates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch["bit"].to_numpy())
            if sum(map(len, buffer)) >= _ROWS_PER_MESSAGE:
                yield pack_by_shard(buffer)
                buffer = []
        if buffer:
            yield pack_by_shard(buffer)

    def detect_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard, bitmap = None, None
        for batch in filter(len, batches):
            shards = batch["shard"].to_numpy()
            offsets = run_offsets(shards)
            for start, end in zip(offsets, offsets[1:]):
                if shards[start] != shard:
                    shard = shards[start]
                    bitmap = np.zeros(shard_bits // 8 + 1, np.uint8)
                received, _ = flat_values(batch["places"][start:end], np.uint32)
                positions, counts = np.unique(received, return_counts=True)
                masks = (1 << (positions & 7)).astype(np.uint8)
                is_repeated = (counts > 1) | (bitmap[positions >> 3] & masks > 0)
                np.bitwise_or.at(bitmap, positions >> 3, masks)
                yield pa.record_batch(
                    {"bit": shard * shard_bits + positions[is_repeated]}
                )

    num_partitions = get_shuffle_partitions(bits)
    return (
        bits.mapInArrow(emit_shard_updates, "shard long, places binary")
        .repartitionById(num_partitions, (F.col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard")
        .mapInArrow(detect_collisions, "bit long")
    )
