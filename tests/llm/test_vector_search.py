"""Tests for approximate nearest-neighbour search, checked against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelscore.llm import jobs
from panelscore.llm.projection_tree import Projection, ShardTree, Vectors
from panelscore.llm.vector_search import (
    VectorIndex,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.llm.corpus import read_sample_rows
from tests.support import to_multiset, make_df, sample_folder

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string, shard string"
PROJECTION = Projection(12, chi_square_quantile(0.97, 12), seed=0)


def recall(results, vectors, query_ids, k=5):
    """Validate scores and ranks, then return recall@k. IDs are row indices into ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        rows = sorted(row for row in results if row.query_id == query_id)
        ids = [row.vec_id for row in rows]
        scores = [row.score for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(cosines[ids], abs=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(-cosines)[:k]))
    return hits / (k * len(query_ids))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_embedding_neighbours_recall_is_at_least_90_percent(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    results = jobs.embedding_neighbours(spark, sample_folder("sf0.1")).collect()
    vectors = np.array([row["embedding"] for row in rows])
    assert recall(results, vectors, range(0, len(rows), 50)) >= 0.9


def test_early_termination_prunes_candidates_for_uniform_vectors():
    vectors = Vectors.of(pq.read_table(f"{sample_folder('sf0.1')}/embeddings.parquet"))
    queries = vectors[::50]
    tree = ShardTree(vectors, Projection(32, chi_square_quantile(0.97, 32), 0))
    results = tree.search(queries, np.full(len(queries.ids), -np.inf), 5)
    cosines = queries.values @ vectors.values.T / np.outer(queries.norms, vectors.norms)
    fifth_best = np.sort(cosines)[:, -6].repeat(5)
    assert (results["score"].to_numpy() >= fifth_best - 1e-12).mean() >= 0.95
    assert tree.verified < 0.65 * cosines.size


def test_clustered_vector_recall_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 24)).repeat(60, axis=0) + 0.2 * rng.normal(
        size=(1200, 24)
    )
    vectors *= rng.uniform(0.01, 100, size=(1200, 1))
    df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    results = nearest_neighbours(
        df, df.filter("vec_id % 2 = 0"), block_rows=400
    ).collect()
    assert recall(results, vectors, range(0, 1200, 2)) >= 0.95


def test_queries_on_clustered_vectors_probe_few_cells(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 24)).repeat(32, axis=0) + 0.02 * rng.normal(
        size=(6400, 24)
    )
    df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries_df = df.filter("vec_id % 50 = 0")
    index = VectorIndex.build(df, 5, PROJECTION, block_rows=150, sample_rows=6400)
    _, probes_df = index.probe(queries_df)
    assert index.rows.count() == 6400 and len(index.cells) == 64
    assert probes_df.count() < 0.1 * 64 * queries_df.count()
    results = nearest_neighbours(df, queries_df, block_rows=150).collect()
    assert recall(results, vectors, range(0, 6400, 50)) >= 0.95


def test_oversized_cells_are_sharded_when_sample_cannot_split_them(spark, as_if_large):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 8))
    vectors[::3] = vectors[0] + 1e-3 * rng.normal(size=(500, 8))
    df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, 5, PROJECTION, block_rows=100, sample_rows=128)
    shard_sizes = [
        row["count"] for row in index.rows.groupBy("cell", "shard").count().collect()
    ]
    assert len(index.cells) == 2 and sum(shard_sizes) == 1500 and max(shard_sizes) < 140
    queries_df = df.filter("vec_id % 4 = 0")
    results = nearest_neighbours(
        df, queries_df, block_rows=100, sample_rows=128
    ).collect()
    assert recall(results, vectors, range(0, 1500, 4)) >= 0.95


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    df = make_df(spark, VECTORS_SCHEMA, [(n, [0.3, -1.7, 2.9]) for n in range(600)])
    result_df = nearest_neighbours(
        df, df.filter("vec_id in (1, 599)"), k=3, block_rows=200
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3, 0, 1, 2]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [(None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0]), (3, [0.0, 1e-300])]
    rows += [(1, [1e300, 0.0]), (2, [-2.0, 0.0])] * 2
    df = make_df(spark, VECTORS_SCHEMA, rows)
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert to_multiset(nearest_neighbours(df, df.filter("vec_id != 2"))) == to_multiset(
        [(1, 1, 3, 0.0), (1, 2, 2, -1.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    )
    assert nearest_neighbours(empty_df, df).isEmpty()
    assert nearest_neighbours(df, empty_df).isEmpty()
