"""Approximate passage matching within a maximum edit distance, using the q-gram lemma.

An edit changes at most ``q`` of a passage's ``m + 1 - q`` character q-grams, and shifts the rest
by at most one diagonal. So a match with ``k`` edits leaves ``m + 1 - q * (k + 1)`` shared q-grams
within ``k + 1`` adjacent diagonals. Shared q-grams are counted in bands of diagonals that overlap
by ``k``, and only bands that meet this threshold are aligned. The filter has no false negatives
(Rasmussen et al., "Efficient q-gram filters for finding all epsilon-matches over a given length",
2006).

For windowed matching, ``m`` is the window length. The window slides along each candidate band, and
is aligned wherever its q-gram count could improve on the best match so far.
"""

from collections.abc import Iterator

import numpy as np

from panelscore.llm.arrays import (
    chunk_bounds,
    mix64,
    is_run_start,
    segment_ids,
    concat_ranges,
    sliding_reduce,
    window_hashes,
)
from panelscore.llm.texts import code_points

_MAX_GRAM_LENGTH = 8
_BAND_DIAGONALS = 32
# Text positions times passages per counting round. Bounds the number of counts held in memory.
_CELLS_PER_ROUND = 2**26
_HIT_BATCH_SIZE = 2**19
_BAND_BATCH_SIZE = 1024
_WINDOW_BATCH_SIZE = 4096


class PassageIndex:
    """A q-gram index for matching passages with up to ``error_rate`` edits per character.

    If ``window`` is set, a longer passage matches when any of its substrings of that length does.
    """

    def __init__(
        self, passages: list[str], error_rate: float, window: int | None = None
    ):
        symbols, offsets = code_points(passages)
        self._lengths = lengths = np.diff(offsets)
        self._windows = windows = (
            lengths if window is None else np.minimum(lengths, window)
        )
        self._budgets = max_edits = (windows * error_rate + 1e-9).astype(np.int64)
        self._q = int(min(_MAX_GRAM_LENGTH, (windows // (max_edits + 1)).min()))
        self._needed = windows + 1 - self._q * (max_edits + 1)
        self._longest = int(lengths.max())
        self._overlap = int(max_edits.max())
        self._step = max(_BAND_DIAGONALS, self._overlap)
        self._symbols = symbols.take(
            offsets[:-1, None] + np.arange(self._longest), mode="clip"
        )

        gram_counts = lengths + 1 - self._q
        self._slot_bits = min(23, int(gram_counts.sum()).bit_length() + 4)
        slots = self._slots(symbols)[concat_ranges(offsets[:-1], gram_counts)]
        order = np.argsort(slots)
        self._gram_passages = segment_ids(gram_counts)[order]
        self._gram_places = concat_ranges(0, gram_counts)[order]
        self._slot_sizes = np.bincount(slots, minlength=2**self._slot_bits).astype(
            np.int32
        )
        self._slot_starts = (
            np.cumsum(self._slot_sizes, dtype=np.int32) - self._slot_sizes
        )
        self._slot_used = self._slot_sizes > 0

    def find(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a (text index, passage index, minimum edit distance) row per matching pair."""
        # Pad between texts by more than the maximum edit distance, so no match spans two texts.
        gap = self._overlap + 1
        text = np.insert(symbols, np.repeat(offsets, gap), 0)
        starts = offsets + gap * np.arange(1, len(offsets) + 1)
        matches = np.empty((0, 3), np.int64)
        for passages, diagonals in self._promising_bands(text, starts):
            match_batches = [matches]
            for batch_start in range(0, len(passages), _BAND_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
                edits, ends = self._best_fits(text, passages[batch], diagonals[batch])
                midpoints = ends - self._windows[passages[batch]] // 2 - 1
                text_ids = starts.searchsorted(midpoints, "right") - 1
                alignments = np.column_stack([text_ids, passages[batch], edits])
                match_batches.append(
                    alignments[edits <= self._budgets[passages[batch]]]
                )
            matches = np.unique(np.concatenate(match_batches), axis=0)
            matches = matches[is_run_start(matches[:, 0], matches[:, 1])]
        return matches

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash table slot of each q-gram. Collisions can only increase a count."""
        return (window_hashes(symbols, self._q) >> (64 - self._slot_bits)).view(
            np.int64
        )

    def _promising_bands(
        self, text: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (passage, lowest diagonal) for bands that meet the q-gram threshold."""
        max_span = self._longest + self._overlap
        stride = int(np.clip(_CELLS_PER_ROUND // len(self._lengths), 2**12, 2**16))
        padding = max_span + self._step
        num_bands = (padding + stride + max_span) // self._step + 1
        passages, diagonals, is_novel = [], [], None
        for origin in range(0, len(text), stride):
            slots = self._slots(text[origin : origin + stride + max_span])
            positions = np.flatnonzero(self._slot_used.take(slots))
            if self._slot_sizes[slots[positions]].sum() > 2 * _HIT_BATCH_SIZE:
                is_novel = (
                    self._in_novel_stretch(text, starts)
                    if is_novel is None
                    else is_novel
                )
                positions = positions[is_novel[origin + positions]]
            cells, counts = self._band_counts(
                slots[positions], positions + padding, num_bands
            )
            passage, band = np.divmod(
                cells[counts >= self._needed[cells // num_bands]], num_bands
            )
            passages.append(passage)
            diagonals.append(origin - padding + band.astype(np.int64) * self._step)
            if sum(map(len, passages)) >= _BAND_BATCH_SIZE or origin + stride >= len(
                text
            ):
                yield np.concatenate(passages), np.concatenate(diagonals)
                passages, diagonals = [], []

    def _in_novel_stretch(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Flag positions covered by the first occurrence of a substring within its text.

        The substrings are as long as the longest possible match, so a match anywhere else
        duplicates an earlier one. Repetitive content, such as a run of zeros, is searched once.
        """
        width = int(self._windows.max()) + self._overlap
        text_ids = starts.searchsorted(np.arange(len(text)), "right")
        hashes = window_hashes(mix64(np.pad(text, (0, width - 1))), width) + mix64(
            text_ids
        )
        is_first = np.zeros(len(text), bool)
        is_first[np.unique(hashes, return_index=True)[1]] = True
        return sliding_reduce(np.pad(is_first, (width - 1, 0)), width, np.logical_or)

    def _band_counts(
        self, slots: np.ndarray, positions: np.ndarray, num_bands: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices and hit counts of (passage, band) cells with q-gram hits."""
        sizes = self._slot_sizes[slots]

        def get_hit_cells(start: int, end: int) -> np.ndarray:
            grams = concat_ranges(self._slot_starts[slots[start:end]], sizes[start:end])
            diagonal = (
                np.repeat(positions[start:end], sizes[start:end])
                - self._gram_places[grams]
            )
            band = diagonal // self._step
            cells = (self._gram_passages[grams] * num_bands + band).astype(np.int32)
            return np.append(
                cells, cells[diagonal - band * self._step < self._overlap] - 1
            )

        if sizes.sum() <= _HIT_BATCH_SIZE:
            return np.unique(get_hit_cells(0, len(slots)), return_counts=True)
        counts = np.zeros(len(self._lengths) * num_bands, np.int32)
        for start, end in chunk_bounds(sizes, _HIT_BATCH_SIZE):
            np.add.at(counts, get_hit_cells(start, end), np.int32(1))
        return np.flatnonzero(counts), counts[counts > 0]

    def _least_edits(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return an edit distance lower bound per window start and band, from missing q-grams."""
        width = self._step + self._overlap
        patterns = self._symbols[passages].T.copy()
        region = text.take(
            np.arange(width + self._longest)[:, None] + diagonals, mode="clip"
        )
        shared = np.zeros((self._longest + 1 - self._q, len(passages)), bool)
        for shift in range(width):
            equal = region[shift : shift + self._longest] == patterns
            shared |= sliding_reduce(equal, self._q, np.logical_and)
        cum_missing = np.pad(np.cumsum(~shared, axis=0), ((1, 0), (0, 0)))
        stops = np.arange((self._lengths - self._windows)[passages].max() + 1)[:, None]
        stops = stops + self._windows[passages]
        missing_at_stop = np.take_along_axis(
            cum_missing, np.minimum(stops + 1 - self._q, len(shared)), axis=0
        )
        lower_bounds = (
            missing_at_stop - cum_missing[: len(stops)] + self._q - 1
        ) // self._q
        return np.where(
            stops <= self._lengths[passages], lower_bounds, self._longest + 1
        )

    def _best_fits(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end position of the best window alignment in each band.

        Bands without a match get the maximum allowed distance plus one.
        """
        lower_bounds = self._least_edits(text, passages, diagonals)
        edits = self._budgets[passages] + 1
        ends = np.zeros(len(passages), np.int64)
        # Align the window with the lowest bound first, since an exact match prunes all the others.
        is_lowest = np.arange(len(lower_bounds))[:, None] == lower_bounds.argmin(axis=0)
        for window_mask in (is_lowest, ~is_lowest):
            starts, bands = np.nonzero(window_mask & (lower_bounds < edits))
            for batch_start in range(0, len(bands), _WINDOW_BATCH_SIZE):
                band = bands[
                    batch := slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
                ]
                costs, stops = self._align(
                    text, passages[band], diagonals[band], starts[batch]
                )
                np.minimum.at(edits, band, costs)
                is_best = costs == edits[band]
                ends[band[is_best]] = stops[is_best]
        return edits, ends

    def _align(
        self,
        text: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align each full window within its band and return the edit distance and end position."""
        width = self._step + self._overlap
        lengths = self._windows[passages]
        origins = diagonals + starts
        num_rows = lengths.max()
        band_offsets = np.arange(width, dtype=np.int16)[:, None]
        region = text.take(np.arange(width + num_rows)[:, None] + origins, mode="clip")
        costs = np.zeros((width, len(passages)), np.int16)
        for row, symbols in enumerate(
            self._symbols[passages, np.arange(num_rows)[:, None] + starts]
        ):
            next_costs = costs + (region[row : row + width] != symbols)
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < lengths, next_costs, costs)
        return costs.min(axis=0), origins + costs.argmin(axis=0) + lengths
