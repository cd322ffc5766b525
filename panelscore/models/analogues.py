"""Exact or approximate k-nearest-neighbour search over full indicator profiles.

Profiles are stored in a two-level inverted file (IVF) index, with k-means centroids fitted on all
profiles and a fixed target list size. The coarse level (*regions*) is broadcast. The inverted lists
are built locally in the task that processes a region. A query probes its nearest regions and lists
first, then any others whose radius allows a match within its current k-th neighbour distance.
Pruning is less effective on poorly clustered data; at worst, exact search compares all pairs.

Most of that work goes into distant lists that rarely contain a match. Approximate search therefore
runs an exact search on a sample first and measures the distance to each true neighbour's centroids,
relative to the k-th neighbour distance. All queries then skip regions and lists beyond the
*horizon*: the cutoff on that ratio that achieves the target recall on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelscore.models.profiles import Axes, build_profiles
from panelscore.operators.joins import materialize_lookup, broadcast_if_small
from panelscore.operators.ranking import first_per_group
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import COUNTRY_YEAR_KEY
from panelscore.sources.scratch import checkpointed

_PROFILE_SCHEMA = "country_code string, year int"
_VECTOR_SCHEMA = f"{_PROFILE_SCHEMA}, vector array<int>"
# All three distances are squared: to the match, and to the centroids of its region and its list.
_MATCH_SCHEMA = (
    f"{_PROFILE_SCHEMA}, match_code string, match_year int,"
    " squared double, to_region double, to_list double"
)
_MATCH_ORDER = ["squared", "match_code", "match_year"]

_NEUTRAL_SCORE = 50_00
_KMEANS_ITERATIONS = 4
# Distances are computed in blocks of this many elements (32 MB).
_MAX_BLOCK_ELEMENTS = 2**22
# Pad radii by a hundredth of a point so that rounding errors never prune a true match.
_DISTANCE_TOLERANCE = 1.0


class _SearchParams(NamedTuple):
    """Parameters of :func:`nearest_vectors`, plus the horizons calibrated for the target recall."""

    count: int
    width: int
    list_rows: int
    shard_rows: int
    region_horizon: float = math.inf
    list_horizon: float = math.inf


class _Index(NamedTuple):
    """Region centroids and radii, plus the indexed profiles keyed by ``region``."""

    centroids: Broadcast
    radii: np.ndarray
    members: DataFrame


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat = pc.list_flatten(rows["vector"])
    return np.asarray(flat, dtype=np.float64).reshape(rows.num_rows, -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.int32).ravel())


def _distance_blocks(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice of each block of points and its squared distances to all targets."""
    norms = np.square(targets).sum(axis=1)
    step = max(1, _MAX_BLOCK_ELEMENTS // len(targets))
    for start in range(0, len(points), step):
        block = points[rows := slice(start, start + step)]
        distances = block @ (-2 * targets.T)
        distances += norms
        distances += np.einsum("ij,ij->i", block, block)[:, None]
        yield rows, distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    nearest = []
    for _, distances in _distance_blocks(points, centroids):
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, top_k, axis=1), axis=1)
        nearest.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(nearest)


def _build_inverted_lists(
    points: np.ndarray, list_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster points into lists of about ``list_rows``; return the k-means centroids and labels."""
    centroids = points[::list_rows].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids, 1)[:, 0]
        for list_id in np.unique(labels):
            centroids[list_id] = points[labels == list_id].mean(axis=0)
    return centroids, labels


def _distance_ratio(centroid_dist: np.ndarray, bound: np.ndarray) -> np.ndarray:
    return centroid_dist / (bound + _DISTANCE_TOLERANCE)


def _may_contain_match(
    centroid_dist: np.ndarray,
    radius: np.ndarray | float,
    bound: np.ndarray,
    horizon: float,
) -> np.ndarray:
    """Check whether a cluster is within the horizon and may contain a point within ``bound``.

    All distances except the radius are squared.
    """
    overlaps = centroid_dist <= np.square(np.sqrt(bound) + radius + _DISTANCE_TOLERANCE)
    return overlaps & (
        _distance_ratio(centroid_dist - _DISTANCE_TOLERANCE, bound) <= horizon
    )


def _iter_probes(
    query_points: np.ndarray,
    points: np.ndarray,
    centroids: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    params: _SearchParams,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and point indices to compare for each list, probing nearest lists first.

    The caller tightens ``bounds`` in place as it finds matches, which prunes later lists.
    """
    nearest = _nearest_centroids(
        query_points, centroids, min(params.width, len(centroids))
    )
    norms = np.square(query_points).sum(axis=1)
    for is_first_pass in (True, False):
        for list_id in np.unique(labels):
            member_ids = np.flatnonzero(labels == list_id)
            centroid = centroids[list_id]
            radius = np.linalg.norm(points[member_ids] - centroid, axis=1).max()
            centroid_dist = norms - 2 * (query_points @ centroid) + centroid @ centroid
            probe_mask = (nearest == list_id).any(axis=1) == is_first_pass
            probe_mask &= _may_contain_match(
                centroid_dist, radius, bounds, params.list_horizon
            )
            yield np.flatnonzero(probe_mask), member_ids


def _find_nearest_members(
    queries: pa.Table,
    members: pa.Table,
    region_centroids: np.ndarray,
    params: _SearchParams,
) -> pa.Table:
    """Find each query's nearest members from other countries within squared distance ``limit``."""
    match_dist = np.full((queries.num_rows, params.count), np.inf)
    match_ids = np.zeros(match_dist.shape, int)
    region_dist, list_dist = np.zeros((2, *match_dist.shape))
    if queries.num_rows and members.num_rows:
        members = members.sort_by([(key, "ascending") for key in COUNTRY_YEAR_KEY])
        codes = np.concatenate(
            [np.asarray(side["country_code"]) for side in (queries, members)]
        )
        query_codes, member_codes = np.split(
            np.unique(codes, return_inverse=True)[1], [queries.num_rows]
        )
        query_points = _to_matrix(queries)
        points = _to_matrix(members)
        bounds = queries["limit"].to_numpy().copy()
        centroids, labels = _build_inverted_lists(points, params.list_rows)
        for query_ids, member_ids in _iter_probes(
            query_points, points, centroids, labels, bounds, params
        ):
            for rows, distances in _distance_blocks(
                query_points[query_ids], points[member_ids]
            ):
                in_range = distances.min(axis=1) <= bounds[query_ids[rows]]
                active = query_ids[rows][in_range]
                distances = distances[in_range]
                excluded = (query_codes[active, None] == member_codes[member_ids]) | (
                    distances > bounds[active, None]
                )
                distances = np.hstack(
                    [match_dist[active], np.where(excluded, np.inf, distances)]
                )
                candidate_ids = np.hstack(
                    [match_ids[active], np.broadcast_to(member_ids, excluded.shape)]
                )
                top_k = np.lexsort((candidate_ids, distances))[:, : params.count]
                match_dist[active] = np.take_along_axis(distances, top_k, axis=1)
                match_ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
                bounds[active] = np.minimum(bounds[active], match_dist[active, -1])
        region_dist[:] = np.square(
            query_points - region_centroids[queries["region"][0].as_py()]
        ).sum(1)[:, None]
        for rank, list_ids in enumerate(labels[match_ids].T):
            list_dist[:, rank] = np.square(query_points - centroids[list_ids]).sum(
                axis=1
            )
    found = np.isfinite(match_dist)
    return pa.table(
        {
            **{
                key: queries[key].take(np.nonzero(found)[0]) for key in COUNTRY_YEAR_KEY
            },
            "match_code": members["country_code"].take(match_ids[found]),
            "match_year": members["year"].take(match_ids[found]),
            "squared": match_dist[found],
            "to_region": region_dist[found],
            "to_list": list_dist[found],
        }
    )


def _with_regions(vectors: DataFrame, centroids: Broadcast, k: int) -> DataFrame:
    """Add each vector's k nearest ``regions`` and its distance (``gap``) to the nearest centroid."""

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch)
            nearest = _nearest_centroids(points, centroids.value, k)
            distances = pa.array(
                np.linalg.norm(points - centroids.value[nearest[:, 0]], axis=1)
            )
            yield batch.append_column("regions", _to_list_array(nearest)).append_column(
                "gap", distances
            )

    return checkpointed(
        vectors.mapInArrow(
            assign_regions, f"{_VECTOR_SCHEMA}, regions array<int>, gap double"
        )
    )


def _with_remaining_regions(
    queries: DataFrame, index: _Index, horizon: float
) -> DataFrame:
    """Replace ``regions`` with the unsearched regions that may contain a match within ``limit``."""
    centroids, radii = index.centroids, index.radii

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, distances in _distance_blocks(_to_matrix(batch), centroids.value):
                block = batch[rows]
                probe_mask = _may_contain_match(
                    distances, radii, np.asarray(block["limit"])[:, None], horizon
                )
                searched = np.asarray(block["regions"].flatten()).reshape(
                    len(block), -1
                )
                np.put_along_axis(probe_mask, searched, False, axis=1)
                offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
                regions = pa.ListArray.from_arrays(
                    offsets, np.nonzero(probe_mask)[1].astype(np.int32)
                )
                yield block.drop_columns("regions").append_column("regions", regions)

    queries = queries.select(*COUNTRY_YEAR_KEY, "vector", "limit", "regions")
    return queries.mapInArrow(
        assign_regions, f"{_VECTOR_SCHEMA}, limit double, regions array<int>"
    )


def _explode_regions(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("region", F.explode("regions")).drop("regions")


def _country_year_hash() -> Column:
    return F.xxhash64(*COUNTRY_YEAR_KEY)


def limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep duplicates of a vector from at most ``k + 1`` countries, enough for any query's top k.

    Spark applies the limit in each task before the shuffle, so frequent vectors don't cause skew.
    """
    country_rank = F.dense_rank().over(
        Window.partitionBy("digest").orderBy("country_code")
    )
    return (
        vectors.withColumn("digest", F.md5(F.col("vector").cast("string")))
        .withColumn("nth", country_rank)
        .filter(F.col("nth") <= k + 1)
        .drop("digest", "nth")
    )


def _build_index(vectors: DataFrame, params: _SearchParams) -> _Index:
    candidates = checkpointed(limit_duplicate_vectors(vectors, params.count))
    num_regions = 2 + math.isqrt(candidates.count() // params.list_rows)
    # The block solver fails if it samples fewer distinct initial centroids than there are regions.
    model = KMeans(
        k=num_regions,
        initMode="random",
        maxIter=_KMEANS_ITERATIONS,
        seed=0,
        solver="row",
    ).fit(candidates.select(array_to_vector(F.col("vector")).alias("features")))
    centroids = vectors.sparkSession.sparkContext.broadcast(
        np.array(model.clusterCenters())
    )
    members = _explode_regions(_with_regions(candidates, centroids, 1))
    radius_by_region = dict(members.groupBy("region").agg(F.max("gap")).collect())
    radii = np.array(
        [radius_by_region.get(region, 0.0) for region in range(len(centroids.value))]
    )
    return _Index(centroids, radii, members.drop("gap"))


def _search_regions(
    queries: DataFrame, index: _Index, params: _SearchParams
) -> DataFrame:
    """Match queries to members within each region, sharding both sides of large regions."""
    centroids = index.centroids
    members = index.members
    sides = {"seeker": queries, "member": members}
    num_shards = F.ceil(F.count("*") / params.shard_rows)
    counts = [
        sides[side].groupBy("region").agg(num_shards.alias(f"{side}_shards"))
        for side in sides
    ]
    shard_counts = materialize_lookup(counts[0].join(counts[1], "region"))

    def group_by_shard(side: str, other: str) -> GroupedData:
        return (
            sides[side]
            .join(shard_counts, "region")
            .withColumn(f"{side}_shard", F.pmod(_country_year_hash(), f"{side}_shards"))
            .withColumn(
                f"{other}_shard", F.explode(F.expr(f"sequence(0, {other}_shards - 1)"))
            )
            .select(*sides[side].columns, "seeker_shard", "member_shard")
            .groupBy("region", "seeker_shard", "member_shard")
        )

    def search_shard(query_shard: pa.Table, member_shard: pa.Table) -> pa.Table:
        return _find_nearest_members(query_shard, member_shard, centroids.value, params)

    cogrouped = group_by_shard("seeker", "member").cogroup(
        group_by_shard("member", "seeker")
    )
    return cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA)


def _search(queries: DataFrame, index: _Index, params: _SearchParams) -> DataFrame:
    """Search the nearest regions, then any others that may match within the k-th best distance."""

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return first_per_group(candidates, COUNTRY_YEAR_KEY, _MATCH_ORDER, params.count)

    num_probes = min(params.width, len(index.radii))
    unbounded = F.lit(math.inf)
    queries = _with_regions(queries, index.centroids, num_probes).drop("gap")
    initial_probes = _explode_regions(queries.withColumn("limit", unbounded))
    top_k = checkpointed(select_top_k(_search_regions(initial_probes, index, params)))
    if num_probes == len(index.radii):
        return top_k
    kth_dist = top_k.filter(F.col("position") == params.count).select(
        *COUNTRY_YEAR_KEY, "squared"
    )
    queries = queries.join(broadcast_if_small(kth_dist), COUNTRY_YEAR_KEY, "left")
    queries = queries.withColumn("limit", F.coalesce("squared", unbounded))
    remaining_probes = checkpointed(
        _with_remaining_regions(queries, index, params.region_horizon)
    )
    extra_matches = _search_regions(_explode_regions(remaining_probes), index, params)
    return checkpointed(select_top_k(top_k.drop("position").unionByName(extra_matches)))


def _calibrate_horizons(
    sample: DataFrame, index: _Index, params: _SearchParams, recall: float
) -> _SearchParams:
    """Find the tightest horizons that achieve the target recall on a size-limited ``sample``.

    The allowed miss rate is split evenly between regions and lists. A query's distance bound is
    never below its true k-th neighbour distance, so a match within both horizons is always found.
    """
    kth_dist = F.when(F.col("position") == params.count, F.col("squared"))
    matches = (
        _search(sample, index, params)
        .withColumn(
            "limit", F.max(kth_dist).over(Window.partitionBy(*COUNTRY_YEAR_KEY))
        )
        .select("to_region", "to_list", "limit")
        .dropna()
        .collect()
    )
    if not matches:
        return params
    centroid_dists, bounds = np.hsplit(np.array(matches), [2])
    ratios = _distance_ratio(centroid_dists, bounds)
    region_horizon, list_horizon = np.quantile(
        ratios, (1 + recall) / 2, axis=0, method="higher"
    )
    return params._replace(region_horizon=region_horizon, list_horizon=list_horizon)


def nearest_vectors(
    vectors: DataFrame,
    k: int = 5,
    width: int = 4,
    list_rows: int = 128,
    shard_rows: int = 100_000,
    recall: float = 1.0,
    trial_rows: int = 2_000,
) -> DataFrame:
    """Find each country-year's k nearest neighbours from other countries.

    ``vector`` holds scores in hundredths of a point. Each query first probes ``width`` lists of
    about ``list_rows`` profiles in each of ``width`` regions. A task holds at most roughly
    ``shard_rows`` queries and as many indexed profiles. These three parameters don't affect the
    result of an exact search. Ties are broken by ascending country code and year.

    With ``recall`` below 1, the search achieves at least that recall on a sample of up to
    ``trial_rows`` profiles, and therefore about the same overall. Every profile is still indexed
    and gets its full number of matches, with exact distances.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    vectors = checkpointed(vectors)
    params = _SearchParams(k, width, list_rows, shard_rows)
    if vectors.isEmpty():
        matches = vectors.sparkSession.createDataFrame(
            [], f"{_MATCH_SCHEMA}, position int"
        )
    else:
        index = _build_index(vectors, params)
        if recall < 1:
            sample = checkpointed(
                vectors.orderBy(_country_year_hash()).limit(trial_rows)
            )
            params = _calibrate_horizons(sample, index, params, recall)
        matches = _search(vectors, index, params)
    distance = (F.sqrt("squared") / 100).alias("distance")
    return matches.select(
        *COUNTRY_YEAR_KEY, "position", "match_code", "match_year", distance
    )


def similar_profiles(
    scored: ScoredPanel, k: int = 5, min_cells: int = 60, recall: float = 1.0
) -> DataFrame:
    """Find the k most similar profiles for each country-year with at least ``min_cells`` scores.

    Missing scores are filled with 50.
    """
    axes = Axes.of(scored)

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in axes.in_blocks(batches):
            scores, present = axes.unpack(batch)
            filled = _to_list_array(np.where(present, scores, _NEUTRAL_SCORE))
            yield batch.select(COUNTRY_YEAR_KEY).append_column("vector", filled)

    profiles = build_profiles(scored, axes).filter(F.size("cells") >= min_cells)
    return nearest_vectors(
        profiles.mapInArrow(densify, _VECTOR_SCHEMA), k, recall=recall
    )
