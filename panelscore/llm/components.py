"""Connected components for graphs of any size and shape, using randomized contraction.

In each round, every node merges into the node with the lowest hash among itself and its neighbours.
This shrinks even a long chain by a constant factor (Bögeholz et al., "In-database connected
component analysis", 2020). Once few enough edges remain, a single task labels the contracted graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.operators.joins import join_lookup
from panelscore.sources.scratch import materialize_to_parquet


def connected_components(edges: DataFrame, max_task_edges: int = 250_000) -> DataFrame:
    """Return a component ``label`` for each ``node`` linked to another by an edge (``a``, ``b``).

    The label is the id of one node in the component. No task loads more than ``max_task_edges``
    edges at once, and the components don't depend on that limit.
    """
    return _contract(edges, max_task_edges, 0)


def _contract(edges: DataFrame, max_task_edges: int, salt: int) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) as a", "greatest(a, b) as b"
    )
    edges = materialize_to_parquet(canonical_edges.distinct())
    if edges.count() <= max_task_edges:
        return materialize_to_parquet(
            edges.coalesce(1).mapInArrow(_label_components, "node long, label long")
        )

    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) as (node, neighbour)"
    )
    min_neighbour = F.min_by("neighbour", F.xxhash64("neighbour", F.lit(salt)))
    parents = materialize_to_parquet(
        neighbours.groupBy("node").agg(min_neighbour.alias("parent"))
    )
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, parents.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("parent", endpoint)
    labels = _contract(edges, max_task_edges, salt + 1).withColumnRenamed(
        "node", "parent"
    )
    labelled = join_lookup(parents, labels, ["parent"], "left")
    return materialize_to_parquet(
        labelled.select("node", F.coalesce("label", "parent").alias("label"))
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components with vectorized union-find, linking higher root ids to lower ones."""
    pairs = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    nodes, edges = np.unique(
        np.vstack([np.empty((0, 2), np.int64), *pairs]), return_inverse=True
    )
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
