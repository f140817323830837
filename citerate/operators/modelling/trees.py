"""Tree ensembles: conversion to and from a node table, and batch prediction."""

import functools
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citerate.operators.modelling.inputs import ModelInputs
from citerate.runtime import collect_at_most
from citerate.sources.tables import SCHEMAS

# Size is capped because the model is broadcast, and depth so that a leaf index fits in one byte.
MAX_NODES = 500_000
MAX_DEPTH = 8


class Split(NamedTuple):
    """Sends a row left if its numeric value is null or <= threshold, or its category is listed."""

    feature: str
    threshold: float = 0.0
    left_categories: tuple[str, ...] = ()


# Maps a split to a uint8 mask over a batch: 1 if the row goes left, otherwise 0.
Router = Callable[[Split], np.ndarray]


@dataclass
class Node:
    value: float = 0.0
    cover: int = 0
    split: Split | None = None
    left: "Node | None" = None
    right: "Node | None" = None

    def leaves(self) -> list["Node"]:
        """Return the leaves from left to right."""
        return self.left.leaves() + self.right.leaves() if self.split else [self]

    def splits(self) -> list[Split]:
        """Return the splits of all internal nodes in level order."""
        return [node.split for node in _traverse_level_order(self) if node.split]

    def route(self, goes_left: Router) -> np.ndarray | int:
        """Return each row's index into ``leaves``, or 0 if this node is itself a leaf."""
        return self._route(goes_left, itertools.count())

    def _route(self, goes_left: Router, leaf_ids: Iterator[int]) -> np.ndarray | int:
        if self.split is None:
            return next(leaf_ids)
        left = self.left._route(goes_left, leaf_ids)
        right = self.right._route(goes_left, leaf_ids)
        return right ^ (left ^ right) * goes_left(self.split)


class Tree(NamedTuple):
    root: Node
    weight: float
    outputs: np.ndarray

    @classmethod
    def of(cls, root: Node, weight: float) -> "Tree":
        return cls(
            root, weight, np.array([weight * leaf.value for leaf in root.leaves()])
        )

    def predict(self, goes_left: Router) -> np.ndarray:
        return self.outputs.take(self.root.route(goes_left))


@dataclass(frozen=True)
class Ensemble:
    """Regression trees in boosting order. The prediction is the sum of their weighted outputs."""

    inputs: ModelInputs
    trees: list[Tree]

    @classmethod
    def from_frame(cls, nodes_df: DataFrame, inputs: ModelInputs) -> "Ensemble":
        """Load a model from a DataFrame of nodes. Each tree's root is its lowest-id node."""
        table = collect_at_most(nodes_df, MAX_NODES)
        if table is None:
            raise ValueError(f"a model may have at most {MAX_NODES} nodes")
        nodes_by_tree: dict[int, dict[int, dict]] = {}
        for row in table.to_pylist():
            nodes_by_tree.setdefault(row["tree_id"], {})[row["node_id"]] = row
        trees = [
            Tree.of(_read_node(rows, min(rows), inputs), rows[min(rows)]["weight"])
            for _, rows in sorted(nodes_by_tree.items())
        ]
        return cls(inputs, trees)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of nodes, numbered from 0 in level order per tree."""
        schema = StructType.fromDDL(SCHEMAS["tree_nodes"])
        rows = [
            row
            for tree_id, tree in enumerate(self.trees)
            for row in _node_rows(tree_id, tree)
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )

    @functools.cached_property
    def by_feature(self) -> dict[str, "Ensemble"]:
        """Map each feature in use to the sub-ensemble of trees that split on it."""
        trees: dict[str, list[Tree]] = {}
        for tree in self.trees:
            for feature in {split.feature for split in tree.root.splits()}:
                trees.setdefault(feature, []).append(tree)
        return {
            feature: Ensemble(self.inputs, subset) for feature, subset in trees.items()
        }

    def router(self, batch: pa.RecordBatch | pa.Table) -> Router:
        """Build a router for a batch, caching the results of splits shared between trees."""

        @functools.cache
        def get_numeric_values(feature: str) -> np.ndarray:
            values = batch[feature].cast(pa.float64(), safe=False)
            return values.fill_null(-np.inf).to_numpy(zero_copy_only=False)

        @functools.lru_cache(maxsize=2048)
        def goes_left(split: Split) -> np.ndarray:
            if split.feature not in self.inputs.categorical:
                return (get_numeric_values(split.feature) <= split.threshold).view(
                    np.uint8
                )
            is_left = pc.is_in(
                batch[split.feature], pa.array(split.left_categories, pa.string())
            )
            return is_left.to_numpy(zero_copy_only=False).view(np.uint8)

        return goes_left

    def predict(self, goes_left: Router, shape: int | tuple[int, ...]) -> np.ndarray:
        total = np.zeros(shape)
        for tree in self.trees:
            total += tree.predict(goes_left)
        return total


def _read_node(
    rows: dict[int, dict], node_id: int, inputs: ModelInputs, depth: int = 0
) -> Node:
    row = rows[node_id]
    if not row["feature"]:
        return Node(row["value"], row["cover"])
    if row["feature"] not in inputs.features:
        raise ValueError(
            f"tree {row['tree_id']} splits on the unknown feature {row['feature']}"
        )
    if depth == MAX_DEPTH:
        raise ValueError(f"tree {row['tree_id']} is deeper than {MAX_DEPTH} levels")
    return Node(
        row["value"],
        row["cover"],
        Split(row["feature"], row["threshold"], tuple(row["left_categories"] or ())),
        _read_node(rows, row["left_id"], inputs, depth + 1),
        _read_node(rows, row["right_id"], inputs, depth + 1),
    )


def _traverse_level_order(root: Node) -> Iterator[Node]:
    level = [root]
    while level:
        yield from level
        level = [
            child for node in level if node.split for child in (node.left, node.right)
        ]


def _node_rows(tree_id: int, tree: Tree) -> Iterator[dict]:
    child_ids = itertools.count(1)
    for node_id, node in enumerate(_traverse_level_order(tree.root)):
        yield {
            "tree_id": tree_id,
            "node_id": node_id,
            "weight": tree.weight,
            **(node.split or Split(""))._asdict(),
            "left_id": next(child_ids) if node.split else -1,
            "right_id": next(child_ids) if node.split else -1,
            "value": node.value,
            "cover": node.cover,
        }
