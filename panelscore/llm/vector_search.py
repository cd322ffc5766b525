"""Approximate nearest neighbour search using a kd-tree of low-dimensional random projections.

Gaussian projections are 2-stable: the ratio of projected to true squared distance follows a
chi-square distribution. The search scans candidates in order of projected distance, scores each
using the original vectors, and terminates early once the remaining points are unlikely to improve
on the current neighbours (Sun et al., "SRS: solving c-approximate nearest neighbor queries in high
dimensional Euclidean space with a tiny index", 2014).

The top levels of the tree partition the table into *cells*, and tasks build the lower levels.
Large cells are hash-partitioned into *shards* by id, and the queries for a hot shard are split
into *blocks*. Each query first probes one shard of its nearest cell. The early termination test
uses those results to prune cells, and the query is routed only to the cells that remain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelscore.llm.arrays import list_array, lengths_to_offsets
from panelscore.llm.projection_tree import (
    RESULT_SCHEMA,
    Projection,
    ShardTree,
    TreeTop,
    Vectors,
    box_distances,
)
from panelscore.operators.joins import join_lookup
from panelscore.sources.scratch import materialize_to_parquet

_QUERY_BATCH_SIZE = 256
_SAMPLES_PER_CELL = 64
_SHARD_KEY = ["cell", "shard", "dimensions"]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = 0.97,
    projections: int = 32,
    block_rows: int = 8192,
    seed: int = 0,
    sample_rows: int = 2**19,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by cosine similarity, excluding itself.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and the exact cosine similarity as
    ``score``. Each true neighbour is found with probability at least ``confidence``. A task holds
    about ``block_rows`` rows of each input. Cell boundaries are fitted on the projections of at
    most ``sample_rows`` vectors, but all vectors are indexed. Increasing ``projections`` tightens
    the early termination test, so fewer candidates need exact scoring.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or
    non-finite component. Only vectors of the same dimension are compared. Results are deduplicated
    by id, keeping the highest score. Empty input produces an empty result.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1")
    projection = Projection(
        projections, chi_square_quantile(confidence, projections), seed
    )
    index = VectorIndex.build(vectors, k, projection, block_rows, sample_rows)
    initial_matches, remaining_probes = index.probe(queries)
    return _rank_top_k(initial_matches.unionByName(index.search(remaining_probes)), k)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute a chi-square quantile by bisection on the CDF."""

    def cdf(x: float) -> float:
        exponents = [degrees_of_freedom / 2 + n for n in range(int(x) + 100)]
        log_terms = [
            p * math.log(x / 2) - x / 2 - math.lgamma(p + 1) for p in exponents
        ]
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class VectorIndex:
    """An index of candidate vectors for top-``k`` search, partitioned by cell and shard.

    ``cells`` holds each cell's shard count and bounding box. There are fewer cells than sampled
    rows, regardless of table size.
    """

    rows: DataFrame
    cells: pa.Table
    k: int
    projection: Projection
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        projection: Projection,
        block_rows: int,
        sample_rows: int,
    ) -> "VectorIndex":
        """Partition vectors into cells of up to about ``block_rows`` and compute cell stats."""
        tree_top = _fit_tree_top(vectors, projection, block_rows, sample_rows)
        # Keep k + 1 duplicates because one of them may be the query itself.
        assigned = materialize_to_parquet(
            _assign_cells(
                _filter_valid_vectors(vectors), projection, tree_top, copies=k + 1
            )
        )
        coordinates = [F.col("point")[axis] for axis in range(projection.axes)]
        agg_exprs = (
            F.ceil(F.count("*") / block_rows).alias("shards"),
            F.array(*map(F.min, coordinates)).alias("low"),
            F.array(*map(F.max, coordinates)).alias("high"),
        )
        cells = assigned.groupBy("cell").agg(*agg_exprs).toArrow().sort_by("cell")
        sharded = _with_shard_counts(assigned, cells).withColumn("shard", _shard_id())
        return cls(
            sharded.select(*_SHARD_KEY, "vec_id", "embedding"),
            cells,
            k,
            projection,
            block_rows,
        )

    def probe(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Search one shard of each query's nearest cell; return matches and remaining probes."""
        queries = materialize_to_parquet(_filter_valid_vectors(queries).distinct())
        is_initial_probe = (F.col("cell") == F.col("home")) & (
            F.col("shard") == _shard_id()
        )
        # An infinite score threshold (``floor``) prunes every cell except the nearest (``home``).
        initial_probes = self._visits(
            queries.withColumn("floor", F.lit(math.inf))
        ).filter(is_initial_probe)
        matches = materialize_to_parquet(
            _rank_top_k(
                self.search(initial_probes.withColumn("floor", F.lit(-math.inf))),
                self.k,
            )
        )
        kth_matches = matches.filter(F.col("rank") == self.k)
        thresholds = kth_matches.selectExpr("query_id as vec_id", "score as floor")
        with_thresholds = join_lookup(queries, thresholds, ["vec_id"], "left").fillna(
            {"floor": -math.inf}
        )
        return matches.drop("rank"), self._visits(with_thresholds).filter(
            ~is_initial_probe
        )

    def search(self, probes: DataFrame) -> DataFrame:
        """Return the top matches scoring at least ``floor`` for each (query, shard) probe."""
        k, projection = self.k, self.projection

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(shard) or not len(query_block):
                return RESULT_SCHEMA.empty_table()
            shard_vectors = Vectors.of(shard)
            tree = ShardTree(
                shard_vectors[shard_vectors.first_copies(k + 1)], projection
            )
            return tree.search(
                Vectors.of(query_block), query_block["floor"].to_numpy(), k
            )

        num_blocks = F.ceil(F.count("*") / self.block_rows).alias("blocks")
        block_counts = materialize_to_parquet(
            probes.groupBy(*_SHARD_KEY).agg(num_blocks)
        )
        block_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.col("blocks"))
        replicated_shards = join_lookup(self.rows, block_counts, _SHARD_KEY).withColumn(
            "block", _explode_range("blocks")
        )
        salted_probes = join_lookup(probes, block_counts, _SHARD_KEY).withColumn(
            "block", block_id
        )
        group_keys = [*_SHARD_KEY, "block"]
        return (
            replicated_shards.select(*group_keys, "vec_id", "embedding")
            .groupBy(*group_keys)
            .cogroup(
                salted_probes.select(
                    *group_keys, "vec_id", "embedding", "floor"
                ).groupBy(*group_keys)
            )
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        )

    def _visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to all shards of its nearest cell and cells not pruned by ``floor``."""
        projection = self.projection
        cell_ids = self.cells["cell"].to_numpy()
        lows, highs = (
            _to_matrix(self.cells[bound], projection.axes) for bound in ("low", "high")
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dimension_group in _split_by_dimension(batches):
                for batch in _batch_queries(dimension_group) if len(cell_ids) else ():
                    distances = box_distances(
                        projection.points(Vectors.of(batch)), lows, highs
                    )
                    nearest_indices = distances.argmin(axis=1)
                    probe_mask = (
                        distances
                        <= projection.reach(batch["floor"].to_numpy())[:, None]
                    )
                    probe_mask[np.arange(len(batch)), nearest_indices] = True
                    cells = list_array(
                        cell_ids[probe_mask.nonzero()[1]],
                        lengths_to_offsets(probe_mask.sum(axis=1)),
                    )
                    routed = batch.append_column(
                        "home", pa.array(cell_ids[nearest_indices])
                    )
                    yield from routed.append_column("cells", cells).to_batches()

        routes = queries.mapInArrow(
            route_queries, _extend_schema(queries, "home long, cells array<long>")
        )
        by_cell = routes.withColumn("cell", F.explode("cells")).drop("cells")
        return _with_shard_counts(by_cell, self.cells).withColumn(
            "shard", _explode_range("shards")
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.filter(
        "vec_id is not null and exists(embedding, x -> x != 0) "
        "and forall(embedding, x -> abs(x) < double('infinity'))"
    ).selectExpr(
        "bigint(vec_id) as vec_id", "embedding", "size(embedding) as dimensions"
    )


def _fit_tree_top(
    vectors: DataFrame, projection: Projection, cell_rows: int, max_samples: int
) -> TreeTop:
    """Fit the top tree levels on a sample, with depth limited by table size and ``max_samples``."""
    row_count = vectors.count()
    required_depth = (max(row_count - 1, 0) // cell_rows).bit_length()
    depth = min(
        required_depth, max(max_samples // _SAMPLES_PER_CELL, 1).bit_length() - 1
    )
    single_cell_tree = TreeTop.fit(np.empty((0, projection.axes)), 0)
    if not depth:
        return single_cell_tree
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(row_count))
    sampled_vectors = _filter_valid_vectors(
        vectors.filter(hash_bucket < _SAMPLES_PER_CELL * 2**depth)
    )
    points = _assign_cells(
        sampled_vectors, projection, single_cell_tree, copies=1
    ).select("point")
    sample = points.orderBy(F.xxhash64("point")).limit(max_samples).toArrow()
    return TreeTop.fit(_to_matrix(sample["point"], projection.axes), depth)


def _assign_cells(
    vectors: DataFrame, projection: Projection, tree_top: TreeTop, copies: int
) -> DataFrame:
    """Add ``point`` and ``cell``. Keep the first ``copies`` ids of duplicate vectors per batch."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension_group in _split_by_dimension(batches):
            batch_vectors = Vectors.of(dimension_group)
            keep_indices = batch_vectors.first_copies(copies)
            points = projection.points(batch_vectors[keep_indices])
            point_array = list_array(
                points.ravel(), projection.axes * np.arange(len(keep_indices) + 1)
            )
            projected = dimension_group.take(keep_indices).append_column(
                "point", point_array
            )
            yield from projected.append_column(
                "cell", pa.array(tree_top.cells(points))
            ).to_batches()

    return vectors.mapInArrow(
        assign_batches, _extend_schema(vectors, "point array<float>, cell long")
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _with_shard_counts(df: DataFrame, cells: pa.Table) -> DataFrame:
    shard_counts = df.sparkSession.createDataFrame(cells.select(["cell", "shards"]))
    return df.join(F.broadcast(shard_counts), "cell")


def _shard_id() -> Column:
    return F.pmod(F.hash("vec_id"), F.col("shards"))


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([*df.schema.fields, *StructType.fromDDL(extra_fields_ddl).fields])


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split each batch into one table per vector dimension."""
    for batch in batches:
        for dimension in batch["dimensions"].unique():
            yield pa.table(batch.filter(pc.equal(batch["dimensions"], dimension)))


def _batch_queries(queries: pa.Table) -> Iterator[pa.Table]:
    return (
        queries.slice(offset, _QUERY_BATCH_SIZE)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE)
    )


def _to_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy().reshape(-1, width)
