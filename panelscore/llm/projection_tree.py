"""Components of a kd-tree over random projections: the top levels and the per-shard subtree."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from panelscore.llm.arrays import lengths_to_offsets

RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_LEAF_POINTS = 64
_QUERY_BATCH_SIZE = 256
_MAX_POINTS_PER_STEP = 64
# Gather vectors in chunks small enough to stay in the CPU cache until they are multiplied.
_GATHERED_BYTES = 2**18
_ROUNDING_SLACK = 1e-12


@dataclass(frozen=True)
class Vectors:
    """A batch of float64 vectors of the same dimension, with their ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        """Build from ``vec_id`` and ``embedding`` columns. Vectors must be finite and nonzero."""
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        values = flat.reshape(len(table), -1).astype(np.float64)
        # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(table["vec_id"].to_numpy(), values, np.linalg.norm(values, axis=1))

    def __getitem__(self, index: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[index], self.values[index], self.norms[index])

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the vectors at the given row indices. Faster than fancy indexing."""
        return Vectors(
            self.ids.take(rows), self.values.take(rows, axis=0), self.norms.take(rows)
        )

    def first_copies(self, limit: int) -> np.ndarray:
        """Return one row index for each of the ``limit`` smallest ids of every distinct vector.

        The smallest ids are kept because they win ties.
        """
        rows_by_vector: dict[bytes, dict[int, int]] = {}
        for row in np.argsort(self.ids).tolist():
            rows_by_id = rows_by_vector.setdefault(self.values[row].tobytes(), {})
            if len(rows_by_id) < limit:
                rows_by_id[self.ids[row]] = row
        return np.array(
            [row for rows in rows_by_vector.values() for row in rows.values()]
        )


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection to ``axes`` dimensions.

    With high probability, it scales a squared distance by at most ``stretch``.
    """

    axes: int
    stretch: float
    seed: int

    def points(self, vectors: Vectors) -> np.ndarray:
        """Project the L2-normalized vectors.

        Results are rounded to float32 to mask differences caused by summation order.
        """
        axes = np.random.default_rng(self.seed).normal(
            size=(vectors.values.shape[1], self.axes)
        )
        return (vectors.values @ axes / vectors.norms[:, None]).astype(np.float32)

    def reach(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared projected search radius for each cosine similarity.

        Points outside the radius are unlikely to be that similar.
        """
        return self.stretch * (2 - 2 * cosines + _ROUNDING_SLACK)


@dataclass(frozen=True)
class TreeTop:
    """Splits that partition the projected space into cells. Node n has children 2n and 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "TreeTop":
        """Split distinct points ``depth`` times, at the median of the highest-variance axis."""
        axes = np.zeros(2**depth, np.intp)
        splits = np.zeros(2**depth)
        by_node = {1: np.unique(points, axis=0)}
        for node in range(1, 2**depth):
            node_points = by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                splits[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > splits[node]
            by_node[2 * node], by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, splits)

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.cuts).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes


class ShardTree:
    """A kd-tree over the projected vectors of a single task.

    ``verified`` counts the exact cosine similarities computed on the original vectors.
    """

    def __init__(self, vectors: Vectors, projection: Projection):
        self._projection = projection
        points = projection.points(vectors)
        leaves = self._split(points, np.arange(len(points)))
        leaf_order = np.concatenate(leaves)
        self._vectors = vectors[leaf_order]
        self._points = points[leaf_order].astype(np.float64)
        self._leaves = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(list(map(len, leaves))))
        ]
        self._lows = np.array([points[rows].min(axis=0) for rows in leaves])
        self._highs = np.array([points[rows].max(axis=0) for rows in leaves])
        self.verified = 0

    def _split(self, points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Recursively split ``rows`` at the median of the widest axis and return the leaves."""
        if len(rows) <= _LEAF_POINTS:
            return [rows]
        axis = np.ptp(points[rows], axis=0).argmax()
        mid = len(rows) // 2
        rows = rows[np.argpartition(points[rows, axis], mid)]
        return self._split(points, rows[:mid]) + self._split(points, rows[mid:])

    def search(self, queries: Vectors, min_scores: np.ndarray, k: int) -> pa.Table:
        """Return up to ``k`` approximate nearest neighbours for each query.

        Candidates are verified in order of projected distance, up to the search radius of the
        query's ``k``-th best cosine similarity so far. ``min_scores`` holds the ``k``-th best
        scores from another shard; results below them are dropped.
        """
        batches = [
            slice(i, i + _QUERY_BATCH_SIZE)
            for i in range(0, len(min_scores), _QUERY_BATCH_SIZE)
        ]
        return pa.concat_tables(
            [self._search(queries[batch], min_scores[batch], k) for batch in batches]
        )

    def _search(self, queries: Vectors, min_scores: np.ndarray, k: int) -> pa.Table:
        points = self._projection.points(queries)
        leaf_distances = box_distances(points, self._lows, self._highs)
        scores = np.full((len(min_scores), k), -np.inf)
        ids = np.zeros((len(min_scores), k), np.int64)

        def get_thresholds() -> np.ndarray:
            return np.maximum(scores[:, -1], min_scores)[:, None]

        # Search the nearest leaf first to get an initial radius for pruning the other leaves.
        is_nearest = (
            np.arange(len(self._leaves)) == leaf_distances.argmin(axis=1)[:, None]
        )
        for leaf_mask in (is_nearest, ~is_nearest):
            visit_mask = leaf_mask & (
                leaf_distances <= self._projection.reach(get_thresholds())
            )
            for rows, distances in self._nearest_first(points, visit_mask, k):
                in_radius = np.isfinite(distances) & (
                    distances <= self._projection.reach(get_thresholds())
                )
                if not in_radius.any():
                    break
                self.verified += int(in_radius.sum())
                cosines = self._verify(queries, rows, in_radius)
                mask = (cosines >= get_thresholds() - _ROUNDING_SLACK).any(axis=1)
                candidate_ids = np.hstack([ids[mask], self._vectors.ids[rows[mask]]])
                scores[mask], ids[mask] = _top_k(
                    np.hstack([scores[mask], cosines[mask]]), candidate_ids, k
                )
        found = scores > min_scores[:, None] - _ROUNDING_SLACK
        return pa.table(
            [queries.ids[found.nonzero()[0]], ids[found], scores[found]],
            RESULT_SCHEMA.names,
        )

    def _verify(
        self, queries: Vectors, rows: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute each query's exact cosine similarity to its ``rows`` selected by ``mask``."""
        query_rows = mask.nonzero()[0]
        candidate_rows = rows[mask]
        chunk_size = max(1, _GATHERED_BYTES // queries.values[0].nbytes)
        chunks = [
            slice(i, i + chunk_size) for i in range(0, len(query_rows), chunk_size)
        ]
        cosines = np.full(mask.shape, -np.inf)
        cosines[mask] = np.concatenate(
            [
                _cosines(
                    queries.take(query_rows[c]), self._vectors.take(candidate_rows[c])
                )
                for c in chunks
            ]
        )
        return cosines

    def _nearest_first(
        self, points: np.ndarray, visit_mask: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of rows and squared distances from each query's leaves, nearest first."""
        distances = np.full((len(points), len(self._points)), np.inf, np.float32)
        for leaf_idx in np.flatnonzero(visit_mask.any(axis=0)):
            query_rows = np.flatnonzero(visit_mask[:, leaf_idx])
            leaf = self._leaves[leaf_idx]
            # Use a point in the leaf as the origin to keep distances between near-duplicates exact.
            origin = self._points[leaf.start]
            query_points = points[query_rows] - origin
            leaf_points = self._points[leaf] - origin
            sq_norms = np.square(query_points).sum(axis=1)[:, None] + np.square(
                leaf_points
            ).sum(axis=1)
            distances[query_rows, leaf] = np.maximum(
                sq_norms - 2 * query_points @ leaf_points.T, 0
            )
        # Non-negative floats sort like their bit patterns. Sorting keys with the distance in the
        # high bits and the row index in the low bits is faster than an argsort.
        sort_keys = distances.view(np.int32).astype(np.int64)
        offset = 0
        sort_keys <<= 32
        sort_keys |= np.arange(len(self._points))
        sort_keys.sort(axis=1)
        while offset < len(self._points):
            batch = sort_keys[:, offset : offset + batch_size]
            yield batch & (2**32 - 1), (batch >> 32).astype(np.int32).view(np.float32)
            offset = offset + batch_size
            batch_size = min(2 * batch_size, _MAX_POINTS_PER_STEP)


def box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    distances = np.zeros((len(points), len(lows)), np.float32)
    for coords, low, high in zip(points.T[:, :, None], lows.T, highs.T):
        distances += np.square(coords - np.clip(coords, low, high))
    return distances


def _cosines(queries: Vectors, candidates: Vectors) -> np.ndarray:
    """Compute row-wise cosine similarity, with ``-inf`` where the two ids are equal.

    The summation order is fixed so that identical vectors get identical scores.
    """
    dot_products = np.einsum("pd,pd->p", queries.values, candidates.values)
    cosines = dot_products / (queries.norms * candidates.norms)
    return np.where(queries.ids == candidates.ids, -np.inf, cosines)


def _top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and ids, deduplicated by id. Ties go to the smaller id."""
    rows = np.arange(len(ids))[:, None]
    id_order = np.lexsort((-scores, ids))
    scores = scores[rows, id_order]
    ids = ids[rows, id_order]
    scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return scores[rows, top], ids[rows, top]
