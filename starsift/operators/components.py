"""Connected components of a graph.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
shorten paths geometrically. Between rounds, each task also contracts the edges in its own partition.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrow import register_pickle_by_value
from starsift.operators.keyed import lookup
from starsift.operators.salting import salted_lookup
from starsift.sources.scratch import materialize

_BATCHES_PER_CONTRACTION = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every `node` to its `root`, the smallest node in its component. Roots themselves get no row.

    `edges` has two BIGINT columns. Edge direction, self-loops and duplicate edges are ignored.
    """
    register_pickle_by_value()
    current_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        current_edges = current_edges.filter("node != root").distinct()
        current_edges = materialize(
            current_edges.mapInArrow(_contract_edges, "node BIGINT, root BIGINT")
        )
        if _is_star_forest(current_edges):
            return current_edges
        current_edges = _small_star(materialize(_large_star(current_edges)))


def find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in the component of each node 0 to `num_nodes` - 1, given an in-memory edge list."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("points").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its root's minimum root. Salt the join, since a giant component's root is a hot key."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return salted_lookup(edges, min_roots, ["root"], "node").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its roots to its minimum root. After contraction, a node has one root per chunk."""
    with_min_root = lookup(edges, _min_root_per_node(edges), ["node"])
    return with_min_root.selectExpr(
        "stack(2, node, lowest, root, lowest) AS (node, root)"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with star graphs that preserve its connectivity."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        root = find_local_roots(*np.split(indices, 2), len(nodes))
        is_non_root = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
        )
