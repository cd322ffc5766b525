"""Pack documents into training sequences with as little padding as possible.

Pieces are hash-partitioned into shards of a fixed target size, so every shard has a similar length
distribution. Each task packs a shard with best-fit decreasing and then refines the result with
local search: it moves and swaps pieces between underfull sequences whenever that increases the sum
of their squared loads, which gradually empties and eliminates the least-filled sequences.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from panelscore.llm.tokenizing import TextEncoder
from panelscore.operators.joins import join_lookup, get_shuffle_partitions
from panelscore.sources.scratch import materialize_to_parquet


def cut_documents(docs: DataFrame, encoder: TextEncoder, capacity: int) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` in the document, ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing the
    end token. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, offsets in encoder.encode(batches):
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            piece_offsets = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": binary_array(ids, piece_offsets),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Sequences are filled contiguously from offset 0, up to ``capacity``. All rows (including
    duplicates) and columns are preserved; existing ``sequence_id`` and ``offset`` columns are
    overwritten. A null length is treated as 0, and a length above ``capacity`` raises an error.
    Each task holds about ``shard_pieces`` lengths, and sharding wastes about one sequence per shard.

    Input order breaks ties between pieces of equal length and also determines shard assignment,
    so partitioning the same rows differently can change their placement.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        lengths = shard["length"].to_numpy()
        if lengths.min() < 0 or lengths.max() > capacity:
            raise ValueError(f"every piece must have a length from 0 to {capacity}")
        sizes = lengths.tolist()
        bins = improve_by_swaps(best_fit(sizes, capacity), sizes, capacity)
        order = np.concatenate(bins)
        counts = [len(items) for items in bins]
        bin_starts = np.repeat(lengths_to_offsets(counts)[:-1], counts)
        cumsum = lengths_to_offsets(lengths[order])
        row_ids = shard["number"].to_numpy()[order]
        offsets = cumsum[:-1] - cumsum[bin_starts]
        return pa.table(
            {"number": row_ids, "sequence_id": row_ids[bin_starts], "offset": offsets}
        )

    # Materialize the row ids so that a retried task gets the same shard.
    indexed_df = materialize_to_parquet(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    num_shards = max(1, math.ceil(indexed_df.count() / shard_pieces))
    placements_df = materialize_to_parquet(
        indexed_df.select(
            "number",
            "length",
            F.pmod(F.hash("number"), F.lit(num_shards)).alias("shard"),
        )
        .repartitionById(min(num_shards, get_shuffle_partitions(pieces)), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "number long, sequence_id long, offset long")
    )
    return join_lookup(indexed_df, placements_df, ["number"]).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and each piece's doc id and offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack items with best-fit decreasing and return the item indices in each bin."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        pos = bisect_left(bins_by_free_space, (sizes[item], 0))
        if pos < len(bins_by_free_space):
            free_space, bin_idx = bins_by_free_space.pop(pos)
        else:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(item)
        insort(bins_by_free_space, (free_space - sizes[item], bin_idx))
    return bins


def improve_by_swaps(
    bins: list[list[int]], sizes: list[int], capacity: int
) -> list[list[int]]:
    """Reduce the bin count by local search until it reaches the lower bound or no swap helps.

    Every swap increases the sum of squared loads, so the search always terminates.
    """
    min_bins = max(
        1, math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    bins = [list(items) for items in bins]
    while len(bins) > min_bins and _run_swap_pass(
        bins, sizes, capacity, len(bins) - min_bins
    ):
        bins = [items for items in bins if items]
    return bins


def _subsets_by_size(items: list[int], sizes: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each total size reachable with up to two items to a subset with the fewest items."""
    ordered = sorted(items, key=sizes.__getitem__)
    two_per_size = ordered[:2] + [
        b for a, b in zip(ordered, ordered[2:]) if sizes[a] != sizes[b]
    ]
    pairs = {sizes[a] + sizes[b]: (a, b) for a, b in combinations(two_per_size, 2)}
    return pairs | {sizes[item]: (item,) for item in two_per_size} | {0: ()}


def _run_swap_pass(
    bins: list[list[int]], sizes: list[int], capacity: int, excess_bins: int
) -> bool:
    """Unload each underfull bin, emptiest first, while that increases the sum of squared loads.

    Each step applies the best swap of one or two of the bin's items for up to two items of another
    bin. The pass stops early once ``excess_bins`` bins are empty. Returns whether any item moved.
    """
    loads = np.array([sum(sizes[item] for item in items) for items in bins])
    underfull = [
        idx for idx in np.argsort(loads, kind="stable") if loads[idx] < capacity
    ]
    candidates = [
        (i, *entry)
        for i in underfull
        for entry in _subsets_by_size(bins[i], sizes).items()
    ]
    targets, in_sizes = np.array([candidate[:2] for candidate in candidates]).T
    free_space = capacity - loads[targets] + in_sizes
    # Once a bin is modified, its swap candidates are stale until the next pass.
    modified = np.zeros(len(bins), bool)
    for source in underfull:
        while bins[source]:
            subsets = _subsets_by_size(bins[source], sizes)
            subset_sizes = np.zeros(capacity + 1, np.int64)
            subset_sizes[list(subsets)] = list(subsets)
            out_sizes = np.maximum.accumulate(subset_sizes)[free_space]
            deltas = np.where(
                modified[targets] | (targets == source),
                0,
                np.maximum(out_sizes - in_sizes, 0),
            )
            gains = deltas * (loads[targets] - loads[source] + deltas)
            best = gains.argmax()
            if gains[best] <= 0:
                break
            (target, _, incoming), outgoing = candidates[best], subsets[out_sizes[best]]
            bins[source] = [
                item for item in bins[source] if item not in outgoing
            ] + list(incoming)
            bins[target] = [
                item for item in bins[target] if item not in incoming
            ] + list(outgoing)
            loads[[source, target]] += -deltas[best], deltas[best]
            modified[[source, target]] = True
        excess_bins -= not bins[source]
        if not excess_bins:
            break
    return bool(modified.any())
