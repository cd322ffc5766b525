"""Hashing, slicing and regrouping the flat arrays that tasks work on."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, so that every bit of the result depends on all of theirs."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Combine every ``width`` consecutive values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""

    def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        chained = left * _MIX_MULTIPLIERS[0]
        chained ^= chained >> 29
        chained += right
        return chained

    return (
        sliding_reduce(values.astype(np.uint64, copy=False), width, chain)
        * GOLDEN_RATIO_64
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For pieces laid end to end, the number of the piece at each position."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of these starts and lengths, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of the values in each piece; 0 for an empty piece."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs in any key from the one before."""
    opens = np.ones(len(keys[0]), bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return opens


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive ranges that exceed ``limit`` by their last item at most."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pieces of a flat array as Arrow binary values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flat_values(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Arrow strings or binary values as one flat array and its offsets. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Pieces of a flat array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, size: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Recut rows that are sorted by ``key`` into batches of whole groups.

    The ``size`` column of a batch adds up to ``limit`` and one more group at most. This lets a
    task treat thousands of small groups in one vectorized step.
    """
    held = None
    for batch in filter(len, batches):
        held = batch if held is None else pa.concat_batches([held, batch])
        groups = run_offsets(held[key].to_numpy())
        *finished, (last, _) = chunk_bounds(
            segment_sums(held[size].to_numpy(), groups), limit
        )
        for first, end in finished:
            yield held[groups[first] : groups[end]]
        held = held[groups[last] :]
    if held is not None:
        yield held
