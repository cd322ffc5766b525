"""PartEnum signatures: sets with high Jaccard similarity are guaranteed to share a signature.

Sets are assigned to power-of-two size bands, and each pair is compared in the band of the smaller
set. Within a band, the similarity threshold bounds the Hamming distance between the sets. The
number of groups the domain is partitioned into exceeds half that bound, so some group contains at
most one difference. Each group is partitioned into three parts, and every pair of parts produces a
signature, so one signature of that group excludes the difference (Arasu et al., "Efficient exact
set-similarity joins", 2006).

Unrelated sets share the signatures of empty parts and boilerplate. To limit false positives, the
scheme adds extra groups, and each set probes for candidates using only its rarest signatures.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from panelscore.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
)

_PARTS_PER_GROUP = 3


class _Placements(NamedTuple):
    """The maximum Hamming distance to a match and the part count for each (set, band) pair."""

    sets: np.ndarray
    bands: np.ndarray
    budgets: np.ndarray
    parts: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard threshold. Sets are sorted, non-empty arrays of hashes."""

    threshold: Fraction

    def _place(self, sizes: np.ndarray) -> _Placements:
        numer, denom = self.threshold.as_integer_ratio()
        sizes = sizes.astype(np.int64)
        min_band = np.frexp(-(-sizes * numer // denom) - 1)[1]
        max_band = np.frexp(sizes - 1)[1]
        set_ids = segment_ids(max_band - min_band + 1)
        bands = concat_ranges(min_band, max_band - min_band + 1)
        sizes, band_limits = sizes[set_ids], 1 << bands
        max_match_sizes = np.where(
            sizes <= band_limits, sizes * denom // numer, band_limits
        )
        max_distances = (sizes + max_match_sizes) * (denom - numer) // (denom + numer)
        min_groups = band_limits * (denom - numer) // numer // 2 + 1
        return _Placements(
            set_ids, bands, max_distances, (min_groups * 5 // 4 + 2) * _PARTS_PER_GROUP
        )

    def signature_counts(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of signatures for each set size."""
        placements = self._place(sizes)
        return np.bincount(placements.sets, placements.parts).astype(np.int64)

    def signatures(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signatures of all sets, concatenated in set order."""
        placements = self._place(np.diff(offsets))
        sizes = np.diff(offsets)[placements.sets]
        part_offsets = lengths_to_offsets(placements.parts)
        elements = elements[concat_ranges(offsets[placements.sets], sizes)]
        part_idx = (elements >> 32).view(np.int64) * np.repeat(
            placements.parts, sizes
        ) >> 32
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(
            part_hashes, np.repeat(part_offsets[:-1], sizes) + part_idx, mix64(elements)
        )
        part_hashes = part_hashes.reshape(-1, _PARTS_PER_GROUP)
        leave_one_out = part_hashes.sum(axis=1, keepdims=True) - part_hashes
        return mix64(
            leave_one_out.ravel()
            + mix64(concat_ranges(placements.bands << 40, placements.parts))
        )

    def telling(
        self, sizes: np.ndarray, frequencies: np.ndarray, tiebreakers: np.ndarray
    ) -> np.ndarray:
        """Return a prefix-filter mask of the signatures each set must probe.

        ``frequencies`` is the number of sets containing each signature. A candidate missing one
        signature of a group has at least one difference in that group, and a candidate missing all
        of them has at least two. Each set selects signatures in order of ``frequencies`` and
        ``tiebreakers`` until missing them all would exceed its maximum distance. All sets use the
        same order, so two similar sets both select the first signature they share.
        """
        placements = self._place(sizes)
        placement_ids = segment_ids(placements.parts)
        order = np.lexsort((tiebreakers, placement_ids << 40 | frequencies))
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        implies_diff = np.zeros(len(order), bool)
        group_ranks = ranks.reshape(-1, _PARTS_PER_GROUP)
        implies_diff[group_ranks.min(axis=1)] = implies_diff[
            group_ranks.max(axis=1)
        ] = True
        diff_cumsum = lengths_to_offsets(implies_diff)
        prior_diffs = (
            diff_cumsum[ranks]
            - diff_cumsum[lengths_to_offsets(placements.parts)][placement_ids]
        )
        return (prior_diffs <= placements.budgets[placement_ids]) & (frequencies > 1)

    def connect(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        size_limits: np.ndarray,
    ) -> np.ndarray:
        """Merge similar sets into connected components, keeping each component's minimum label.

        Sets that share a prefix signature are verified by exact Jaccard similarity, unless they are
        already connected or one is larger than the other's entry in ``size_limits``. A cluster of
        near-duplicates therefore costs about one comparison per member.
        """
        numer, denom = self.threshold.as_integer_ratio()
        sizes, labels = np.diff(offsets), labels.copy()
        _, signatures, frequencies = np.unique(
            self.signatures(elements, offsets), return_inverse=True, return_counts=True
        )
        in_prefix = self.telling(sizes, frequencies[signatures], signatures)
        set_ids = segment_ids(self.signature_counts(sizes))[in_prefix]
        signatures = signatures[in_prefix]
        set_starts = lengths_to_offsets(np.bincount(set_ids, minlength=len(sizes)))
        postings = set_ids[np.argsort(signatures)]
        posting_sizes = np.bincount(signatures)
        posting_starts = lengths_to_offsets(posting_sizes)

        distinct, elements = np.unique(elements, return_inverse=True)
        last_seen_in = np.full(len(distinct), -1, np.int32)
        for probe in np.unique(set_ids):
            if (labels[probe:] == labels[probe]).all():
                break
            eligible = (
                (labels != labels[probe])
                & (sizes <= size_limits[probe])
                & (size_limits >= sizes[probe])
            )
            if not eligible[probe:].any():
                continue
            probe_sigs = signatures[set_starts[probe] : set_starts[probe + 1]]
            hits = postings[
                concat_ranges(posting_starts[probe_sigs], posting_sizes[probe_sigs])
            ]
            candidates = np.flatnonzero(np.bincount(hits))
            candidates = candidates[(candidates > probe) & eligible[candidates]]
            if not len(candidates):
                continue
            last_seen_in[elements[offsets[probe] : offsets[probe + 1]]] = probe
            in_probe = (
                last_seen_in[
                    elements[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == probe
            )
            overlap = segment_sums(in_probe, lengths_to_offsets(sizes[candidates]))
            matches = candidates[
                denom * overlap >= numer * (sizes[probe] + sizes[candidates] - overlap)
            ]
            labels_to_merge = labels[np.append(matches, probe)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels
