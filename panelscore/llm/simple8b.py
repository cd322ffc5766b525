"""Simple-8b compression: pack as many equal-width integers as fit into each 64-bit word.

The top four bits of a word are its selector, and the other 60 hold the integers, starting from the
least significant bits (Anh and Moffat, "Index compression using 64-bit words", 2010). Two selectors
are escape codes:

* 0, run-length encoding: a 32-bit integer, with its repeat count in the bits above it.
* 1, overflow: the top four bits of an integer wider than 60 bits. The next word holds the rest.

Integers are encoded in blocks, and no word spans two blocks. A block can be decoded independently
given its offset, and any number of blocks can be decoded with one pass per selector.
"""

import numpy as np

from panelscore.llm.arrays import lengths_to_offsets, run_offsets

WORD = np.dtype("<u8")

_RUN, _OVERFLOW, _DENSEST, _WIDEST = 0, 1, 2, 15
# Integers per word and bits per integer, indexed by selector.
_COUNTS = np.array([0, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
_PAYLOAD_BITS = 60
_RUN_VALUE_BITS = 32
_MAX_RUN_LENGTH = 2 ** (_PAYLOAD_BITS - _RUN_VALUE_BITS) - 1


def _shifts(selector: int) -> np.ndarray:
    return np.arange(_COUNTS[selector], dtype=np.uint64) * _BITS[selector]


def _best_words(
    values: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selector and value count of the densest word that can start at each position."""
    selectors = np.full(len(values), _WIDEST, np.uint8)
    max_bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    limits = np.minimum(remaining, _COUNTS[_DENSEST]).astype(np.uint8)
    for selector in range(_WIDEST - 1, _DENSEST - 1, -1):
        step = _COUNTS[selector] - _COUNTS[selector + 1]
        max_bits = np.maximum(max_bits[:-step], max_bits[step:])
        # If a selector fits, so does every selector that holds fewer integers.
        fits = (max_bits <= _BITS[selector]) & (
            limits[: len(max_bits)] >= int(_COUNTS[selector])
        )
        selectors[: len(fits)] -= fits
    counts = _COUNTS[selectors]

    runs = run_offsets(values)
    run_lengths = np.repeat(runs[1:], np.diff(runs)) - np.arange(len(values))
    run_lengths = np.minimum(run_lengths, remaining)
    rle_idx = np.flatnonzero((run_lengths > counts) & (values < 2**_RUN_VALUE_BITS))
    selectors[rle_idx], counts[rle_idx] = _RUN, np.minimum(
        run_lengths[rle_idx], _MAX_RUN_LENGTH
    )
    return selectors, counts


def encode(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode blocks of unsigned integers, returning the words and each block's word offset."""
    values = values.astype(np.uint64)
    remaining = np.repeat(block_offsets[1:], np.diff(block_offsets)) - np.arange(
        len(values)
    )
    selectors, counts = _best_words(values, remaining)

    # Advance through all blocks in lockstep, one word at a time.
    is_word_start = np.zeros(len(values), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        is_word_start[positions] = True
        positions = positions + counts[positions]
    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]

    words = selectors.astype(WORD) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        positions = starts[word_idx]
        if selector == _RUN:
            payload = (
                counts[positions].astype(np.uint64) << _RUN_VALUE_BITS
                | values[positions]
            )
        else:
            slots = values[np.arange(_COUNTS[selector])[:, None] + positions]
            payload = np.bitwise_or.reduce(slots << _shifts(selector)[:, None])
        words[word_idx] |= payload & (2**_PAYLOAD_BITS - 1)

    top_bits = values[starts] >> _PAYLOAD_BITS
    overflows = np.flatnonzero(top_bits)
    words = np.insert(
        words, overflows, top_bits[overflows] | _OVERFLOW << _PAYLOAD_BITS
    )
    return words, np.searchsorted(
        np.insert(starts, overflows, starts[overflows]), block_offsets
    )


def decode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode complete blocks, returning the integers and each word's offset into them."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    payloads = words & (2**_PAYLOAD_BITS - 1)
    counts = _COUNTS[selectors]
    is_run = selectors == _RUN
    counts[is_run] = payloads[is_run] >> _RUN_VALUE_BITS
    offsets = lengths_to_offsets(counts)

    values = np.repeat(payloads & (2**_RUN_VALUE_BITS - 1), counts)
    for selector in range(_DENSEST, _WIDEST + 1):
        word_idx = np.flatnonzero(selectors == selector)
        slots = payloads[word_idx] >> _shifts(selector)[:, None] & (
            2 ** int(_BITS[selector]) - 1
        )
        values[np.arange(_COUNTS[selector])[:, None] + offsets[word_idx]] = slots
    overflows = np.flatnonzero(selectors == _OVERFLOW)
    values[offsets[overflows]] |= payloads[overflows] << _PAYLOAD_BITS
    return values, offsets
