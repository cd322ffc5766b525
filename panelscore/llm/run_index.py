"""A run-length Burrows-Wheeler transform (BWT) index for finding repeats in a string collection.

The index stores one entry per run of equal symbols in the BWT, with suffix array samples at both
ends of the run (Gagie et al., "Fully functional suffix trees and optimal text searching in BWT-runs
bounded space", 2020). Duplicates of a string only lengthen its runs.

Matching statistics are computed right to left, as in Boucher et al., "PHONI: streamed matching
statistics with multi-genome references", 2021. A suffix's longest match with another suffix is in
an adjacent row. Within a run, that neighbour is preceded by the same symbol, so the match extends
by one. At a run boundary, the new neighbour comes from the nearest run of the same symbol, and the
match length follows from the longest common prefix (LCP) of the two samples.
"""

import numpy as np

from panelscore.llm.arrays import lengths_to_offsets, is_run_start, run_offsets

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 2**_POSITION_BITS - 1


class RunLengthIndex:
    """An index over concatenated byte strings, with the multiplicity of each in ``copies``."""

    def __init__(self, content: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        # Map bytes to symbols 1 to 256, reserving 0 as the string terminator.
        symbols = np.insert(content.astype(np.uint16) + 1, offsets[1:], 0)
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols")
        self._offsets = offsets
        self._last_rows = lengths_to_offsets(copies)[:-1]
        sizes = np.diff(offsets) + 1
        suffix_lengths = (
            np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(symbols))
        ).astype("i4")
        suffix_array = _sort_suffixes(symbols, suffix_lengths)

        bwt = symbols[suffix_array - 1]
        runs = run_offsets(bwt)
        self._run_rows = lengths_to_offsets(np.repeat(copies, sizes)[suffix_array])[
            runs
        ]
        first_samples = suffix_array[runs[:-1]]
        last_samples = suffix_array[runs[1:] - 1]

        run_heads = bwt[runs[:-1]]
        by_symbol = np.argsort(run_heads, kind="stable")
        self._targets = np.empty(len(run_heads), np.int64)
        self._targets[by_symbol] = lengths_to_offsets(
            np.diff(self._run_rows)[by_symbol]
        )[:-1]

        successors = np.flatnonzero(~is_run_start(run_heads[by_symbol]))
        prev_runs = by_symbol[successors - 1]
        next_runs = by_symbol[successors]
        lcp = _common_prefixes(
            symbols, suffix_lengths, last_samples[prev_runs], first_samples[next_runs]
        )
        self._match_above, self._match_below = np.zeros((2, len(run_heads)), np.int32)
        self._match_above[next_runs] = self._match_below[prev_runs] = lcp + 1

        run_start_mask = np.zeros((self._run_rows[-1] // 64 + 1) * 64, bool)
        run_start_mask[self._run_rows[:-1]] = True
        self._run_bits = np.packbits(run_start_mask, bitorder="little").view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._run_bits))

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._targets)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte position."""
        lengths = np.diff(self._offsets)
        longest_first = np.argsort(-lengths)
        positions = self._offsets[1:][longest_first]
        rows = self._last_rows[longest_first]
        above = below = np.zeros(len(rows), np.int32)
        match_lengths = np.empty(self._offsets[-1], np.int32)
        # Scan all strings right to left in lockstep, dropping each once it is exhausted.
        for num_active in len(rows) - np.cumsum(np.bincount(lengths))[:-1]:
            positions = positions[:num_active] - 1
            rows = rows[:num_active]
            runs = self._run_of(rows)
            offset = rows - self._run_rows[runs]
            is_run_end = rows + 1 == self._run_rows[runs + 1]
            above = np.where(
                offset == 0, self._match_above[runs], above[:num_active] + 1
            )
            below = np.where(
                is_run_end, self._match_below[runs], below[:num_active] + 1
            )
            match_lengths[positions] = np.maximum(above, below)
            rows = self._targets[runs] + offset
        return match_lengths

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        word_ranks = np.bitwise_count(
            self._run_bits[word_indices] << (~rows & 63).view(np.uint64)
        )
        return self._runs_before[word_indices] + word_ranks - 1


def _sort_suffixes(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Suffixes end at terminators; position breaks ties."""
    positions = np.arange(len(symbols))
    ranks = symbols.astype(np.int32)
    width = 1
    max_rank = 256
    while True:
        # Pack as many consecutive ranks as fit into each key (always at least two).
        rank_bits = max_rank.bit_length()
        ranks_per_key = 2 * _POSITION_BITS // rank_bits
        keys = ranks.astype(np.int64)
        for offset in range(width, ranks_per_key * width, width):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:] * (suffix_lengths[:-offset] >= offset)
        keys = keys << _POSITION_BITS | positions
        keys.sort()
        suffix_array = keys & MAX_SYMBOLS
        width = ranks_per_key * width
        sorted_ranks = np.cumsum(is_run_start(keys >> _POSITION_BITS), dtype=np.int32)
        max_rank = int(sorted_ranks[-1])
        if width > suffix_lengths.max() or max_rank == len(symbols):
            return suffix_array
        ranks[suffix_array] = sorted_ranks


def _common_prefixes(
    symbols: np.ndarray, suffix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    content = symbols.astype(np.uint8).tobytes() + bytes(8)
    words = np.ndarray(len(symbols), "<u8", content, strides=1)
    limits = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lcp = np.zeros(len(left), np.int32)
    pending = np.arange(len(left))
    while len(pending):
        matched = lcp[pending]
        diff_bits = words[left[pending] + matched] ^ words[right[pending] + matched]
        lcp[pending] = matched = matched + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        )
        pending = pending[(diff_bits == 0) & (matched < limits[pending])]
    return np.minimum(lcp, limits)
