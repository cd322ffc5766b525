"""Convert batches of texts to character and word arrays. Null texts are treated as empty."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelscore.llm.arrays import (
    chunk_bounds,
    flat_values,
    mix64,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
)

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18
SPACE = ord(" ")


def text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in chunk_bounds(sizes, target_bytes):
            yield batch[start:end]
    release_freed_memory()


def release_freed_memory() -> None:
    """Release unused memory so a reused worker doesn't retain the peak usage of earlier stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_in_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to each chunk of texts and concatenate the results."""
    chunks = text_chunks([pa.record_batch({"text": texts})])
    return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of SQL type ``return_type`` that runs ``func`` on chunks of texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(func, texts)

    return F.arrow_udf(apply, return_type)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, using the replacement character for invalid UTF-8."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    return [text.decode(errors="replace") for text in raw.to_pylist()]


def code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and the per-string offsets."""
    codepoints = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_offsets([len(string) for string in strings])


def map_characters(codepoints: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map characters through a lookup table, calling ``func`` once per distinct character."""
    codepoints = codepoints.astype(np.intp)
    lookup = np.bincount(codepoints).astype(np.uint32)
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [func(chr(codepoint)) for codepoint in distinct]
    return lookup.take(codepoints)


def normalize_characters(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points in the given Unicode categories (e.g. ``LN``) and text offsets.

    Each run of other characters collapses to one space. Every text starts and ends with a space.
    """

    def normalize_char(char: str) -> int:
        is_allowed = unicodedata.category(char)[0] in categories
        return ord(char.lower()[0]) if is_allowed else SPACE

    codepoints, offsets = code_points([f" {text} " for text in decode_texts(texts)])
    normalized = map_characters(codepoints, normalize_char)
    keep_mask = normalized != SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    return normalized[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's 64-bit hash and byte length, and the per-text word offsets.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    text_bytes, offsets = flat_values(texts, np.uint8)
    delimited = np.insert(text_bytes, offsets, SPACE)
    is_whitespace = (delimited == SPACE) | (delimited - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte blocks, hashing each block with the word's remaining byte count.
    lowercased = delimited.tobytes().lower() + bytes(8)
    uint64_view = np.ndarray(len(delimited), "<u8", lowercased, strides=1)
    block_counts = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, block_counts) << 3
    remaining = np.repeat(lengths, block_counts) - byte_offsets
    excess_bits = (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
    blocks = uint64_view[np.repeat(starts, block_counts) + byte_offsets] << excess_bits
    hashes = segment_sums(
        mix64(mix64(blocks) + remaining.view(np.uint64)),
        lengths_to_offsets(block_counts),
        np.uint64,
    )
    return hashes, lengths, np.searchsorted(starts, offsets + np.arange(len(offsets)))
