"""Word shingle sets, represented as sorted 64-bit hashes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    chunk_bounds,
    flat_values,
    mix64,
    lengths_to_offsets,
    is_run_start,
    segment_sums,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
    window_hashes,
)
from panelscore.llm.texts import CHUNK_BYTES, hash_words, text_chunks
from panelscore.sources.scratch import materialize_to_parquet

_MIN_BUCKETS = 256
_SHINGLES_PER_BUCKET = 2**19
_PACKED_BUCKET_SCHEMA = "bucket long, size long, owners binary, values binary"


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` with each segment sorted."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def deduplicate_within_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = sort_segments(values, offsets)
    is_first = is_run_start(values)
    is_first[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def shingle_sets(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of ``width`` hashed words, and the set offsets.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    counts = np.diff(offsets)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(words, np.repeat(offsets[1:], padding), GOLDEN_RATIO_64)
    num_windows = np.maximum(counts + padding - width + 1, 0)
    starts = lengths_to_offsets(counts + padding)[:-1]
    bounds = lengths_to_offsets(num_windows)
    return deduplicate_within_segments(
        mix64(window_hashes(padded, width)[concat_ranges(starts, num_windows)]), bounds
    )


def shingled_chunks(
    batches: Iterable[pa.RecordBatch], width: int, limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Shingle the ``text`` column and yield ``(rows, shingles, offsets)`` for each chunk."""
    for chunk in text_chunks(batches, limit):
        words, _, offsets = hash_words(chunk["text"])
        yield chunk, *shingle_sets(words, offsets, width)


def stored_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Like :func:`shingled_chunks`, but read precomputed sets from the ``shingles`` column."""
    for batch in batches:
        for start, end in chunk_bounds(
            pc.binary_length(batch["shingles"]).to_numpy(), limit
        ):
            yield batch[start:end], *flat_values(
                batch["shingles"][start:end], np.uint64
            )


def count_private_shingles(
    df: DataFrame,
    iter_chunks: Callable[..., Iterator],
    sample_fraction: float,
    total_shingles: int,
) -> DataFrame:
    """Return ``private``, a lower bound on the number of shingles unique to each ``owner``'s row.

    ``iter_chunks`` yields the rows' shingle sets, like :func:`stored_chunks`. Only
    ``sample_fraction`` of the hash space is sampled, and shingles are truncated to a bucket id and
    32 bits. Both approximations can only undercount. Shingles are shuffled as packed arrays, which
    is much faster and more compact than one row per shingle.
    """
    num_buckets = max(
        _MIN_BUCKETS, int(total_shingles * sample_fraction) // _SHINGLES_PER_BUCKET
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, shingles, offsets in iter_chunks(batches, limit=4 * CHUNK_BYTES):
            sample = np.flatnonzero(shingles >> 32 < int(sample_fraction * 2**32))
            # Two occurrences prove a shingle is shared, so cap hot keys at two per chunk.
            sample = np.sort(sample[_first_two_per_key(shingles[sample])])
            owners = np.repeat(chunk["owner"].to_numpy(), np.diff(offsets))[sample]
            high = (shingles[sample] >> 32).view(np.int64)
            low = shingles[sample].astype(np.uint32)
            yield _pack_buckets(high % num_buckets, owners, low)

    def count_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingle_owners in _unique_shingle_owners(batches):
            owners, counts = np.unique(shingle_owners, return_counts=True)
            yield _pack_buckets(
                mix64(owners).view(np.int64) % num_buckets,
                owners,
                counts.astype(np.uint32),
            )

    def shuffle_by_bucket(packed: DataFrame) -> DataFrame:
        return packed.repartition("bucket").sortWithinPartitions("bucket")

    partial_counts = shuffle_by_bucket(
        df.mapInArrow(bucket_shingles, _PACKED_BUCKET_SCHEMA)
    ).mapInArrow(count_unique, _PACKED_BUCKET_SCHEMA)
    return shuffle_by_bucket(partial_counts).mapInArrow(
        _sum_counts_by_owner, "owner long, private long"
    )


def count_shareable_shingles(df: DataFrame) -> DataFrame:
    """Return an upper bound on the distinct ``shingles`` each ``owner`` shares with other owners.

    The bound is returned as ``shareable``, only for owners with at least one private shingle. Each
    owner's sets are unioned in a single task, so their combined size must be bounded.
    """

    def union_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "owner", "bytes", CHUNK_BYTES):
            shingles, offsets = flat_values(batch["shingles"], np.uint64)
            runs = run_offsets(batch["owner"].to_numpy())
            shingles, offsets = deduplicate_within_segments(shingles, offsets[runs])
            owners = (
                batch.select(["owner"])
                .take(runs[:-1])
                .append_column("size", np.diff(offsets))
            )
            yield owners.append_column("shingles", binary_array(shingles, offsets))

    owner_sets = materialize_to_parquet(
        df.select("owner", "shingles", F.octet_length("shingles").alias("bytes"))
        .repartition("owner")
        .sortWithinPartitions("owner")
        .mapInArrow(union_by_owner, "owner long, size long, shingles binary")
    )
    total = owner_sets.agg(F.sum("size")).first()[0] or 0
    private_counts = count_private_shingles(
        owner_sets.drop("size"), stored_chunks, 1.0, total
    )
    return owner_sets.join(private_counts, "owner").selectExpr(
        "owner", "size - private as shareable"
    )


def _pack_buckets(
    buckets: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket, with its owners and their 32-bit values as packed arrays."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]],
            "size": np.diff(offsets),
            "owners": binary_array(owners[order], offsets),
            "values": binary_array(values[order], offsets),
        }
    )


def _unpack_buckets(packed: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        flat_values(packed["owners"], np.int64)[0],
        flat_values(packed["values"], np.uint32)[0],
    )


def _first_two_per_key(keys: np.ndarray) -> np.ndarray:
    """Return the indices of at most two occurrences of each key, ordered by key."""
    order = np.argsort(keys)
    keys = keys[order]
    return np.append(order[:2], order[2:][keys[2:] != keys[:-2]])


def _unique_shingle_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the owner of each shingle that occurs once. Packed rows must be sorted by bucket."""

    def find_singletons(keys: np.ndarray) -> np.ndarray:
        runs = run_offsets(keys)
        return runs[:-1][np.diff(runs) == 1]

    keys = owners = np.empty(0, np.int64)
    for batch in batches:
        for start, end in chunk_bounds(batch["size"].to_numpy(), _SHINGLES_PER_BUCKET):
            packed = batch[start:end]
            new_owners, low = _unpack_buckets(packed)
            high = np.repeat(
                packed["bucket"].to_numpy() << 32, packed["size"].to_numpy()
            )
            keys, owners = np.append(keys, high | low), np.append(owners, new_owners)
            indices = _first_two_per_key(keys)
            keys, owners = keys[indices], owners[indices]
            # Buffer the last bucket because it may continue in the next chunk.
            last_bucket_start = keys.searchsorted(high[-1])
            yield owners[find_singletons(keys[:last_bucket_start])]
            keys, owners = keys[last_bucket_start:], owners[last_bucket_start:]
    yield owners[find_singletons(keys)]


def _sum_counts_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for packed in rebatch_by_group(batches, "bucket", "size", _SHINGLES_PER_BUCKET):
        owners, counts = _unpack_buckets(packed)
        owners, owner_indices = np.unique(owners, return_inverse=True)
        totals = np.bincount(owner_indices, counts).astype(np.int64)
        yield pa.record_batch({"owner": owners, "private": totals})
