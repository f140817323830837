"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.functions.batches import gather
from citerate.runtime import materialize

EDGES_SCHEMA = "node bigint, parent bigint"

_EDGES_PER_BATCH = 2**20


class UnionFind:
    """Vectorised union-find. The root of each tree is its smallest node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._places = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._places[left]
        right = self._places[right]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from every non-root node to its root."""
        roots = self._nodes[self._roots]
        has_parent = roots != self._nodes
        return pa.record_batch(
            {"node": self._nodes[has_parent], "parent": roots[has_parent]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each iteration merges the edges within a partition and then applies pointer jumping, which
    halves long chains. The edge count never grows. Edges are partitioned by their larger endpoint,
    so the root of a huge component only skews one side of a join, which Spark can split.
    """
    while True:
        edges = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_edges, EDGES_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        grandparents = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("parent").alias("grandparent")
        )
        edges = edges.join(
            grandparents, F.col("parent") == F.col("via"), "left"
        ).select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in gather(batches, _EDGES_PER_BATCH):
        forest = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        )
        forest.link(*np.arange(2 * len(edges)).reshape(2, -1))
        yield forest.stars()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    is_unresolved = (F.sum("parents") > 0) & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .count()
    )
