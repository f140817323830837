"""Exact path-dependent SHAP values of a tree ensemble (Lundberg, Erion and Lee, 2018).

Each feature is included in the coalition with some probability, and a split on an excluded feature
weights its children by cover. A feature's Shapley value is the partial derivative of the expected
output with respect to its inclusion probability, integrated as all probabilities go from 0 to 1
together (Owen, 1972). The derivative is a polynomial of degree less than the tree depth, so
Gauss-Legendre quadrature is exact with a few points, and one traversal yields the derivatives for
all features (Yu et al., 2022). Cost is linear in the node count, and no state is kept between
batches.

A tree decomposes into a sum of subtrees, and so do its SHAP values. Rows with the same split
decisions in a subtree get the same values from it, so only one representative row is evaluated.
"""

import functools
import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from citerate.operators.modelling.trees import Ensemble, Node, Router

_MAX_SUBTREE_DEPTH = 4
# Small enough for the rows being accumulated to fit in the CPU cache.
_ROWS_PER_SUM = 2048


class _PathCondition(NamedTuple):
    """The combined split conditions on one feature along the path to a node.

    ``agrees`` flags the rows that satisfy them all; ``share`` is the product of their cover
    fractions.
    """

    agrees: np.ndarray | int = 1
    share: float = 1.0


class Explainer:
    """Decomposes predictions into a shared ``bias`` and one SHAP value per feature."""

    # Interaction order: the number of features in each contribution.
    order = 1

    def __init__(self, model: Ensemble):
        self.model = model
        self.columns = list(combinations(model.inputs.features, self.order))

    @property
    def bias(self) -> float:
        return math.fsum(
            tree.weight * _mean_value(tree.root) for tree in self.model.trees
        )

    def contributions(self, goes_left: Router, n_rows: int) -> np.ndarray:
        """Return the contributions as a matrix of shape ``(n_rows, len(self.columns))``."""
        phi = np.zeros((n_rows, len(self.columns)))
        for tree in (tree for tree in self.model.trees if tree.root.split):
            masks = {split: goes_left(split) for split in tree.root.splits()}
            for subtree in _decompose_tree(tree.root):
                splits = subtree.splits()
                unique_idx, group_ids = _group_by_split_pattern(
                    [masks[split] for split in splits], n_rows
                )
                group_masks = {split: masks[split].take(unique_idx) for split in splits}
                group_phi = self._walk(
                    subtree, tree.weight, group_masks.get, len(unique_idx)
                )
                for start in range(0, n_rows, _ROWS_PER_SUM):
                    chunk = slice(start, start + _ROWS_PER_SUM)
                    phi[chunk] += group_phi.take(group_ids[chunk], axis=0)
        return phi

    def _walk(
        self, root: Node, weight: float, goes_left: Router, n_rows: int
    ) -> np.ndarray:
        phi = np.zeros((len(self.columns), n_rows))
        totals = dict(zip(map(frozenset, self.columns), phi))
        points, weights = _quadrature(_max_path_features(root, frozenset()))
        traversal = _TreeTraversal(goes_left, points, totals, in_pairs=self.order == 2)
        traversal.expected_value(root, weight * weights, {})
        return phi.T.copy()


class InteractionExplainer(Explainer):
    """Computes pairwise Shapley interaction values from mixed partial derivatives."""

    order = 2


class _TreeTraversal(NamedTuple):
    """Tree traversal state for one batch. Arrays have shape (quadrature points, input rows)."""

    goes_left: Router
    chances: np.ndarray
    totals: dict[frozenset[str], np.ndarray]
    in_pairs: bool

    def expected_value(
        self, node: Node, path_weight: np.ndarray, path: dict[str, _PathCondition]
    ) -> np.ndarray | float:
        """Return a subtree's expected value and accumulate its splits' derivatives in ``totals``.

        ``path_weight`` is the probability of reaching the node, scaled by the quadrature and tree
        weights.
        """
        if node.split is None:
            return node.value
        feature = node.split.feature
        is_left = self.goes_left(node.split)
        cond = path.get(feature, _PathCondition())
        left_fraction = _left_cover_fraction(node)
        # Satisfying the earlier splits raises the posterior probability that the feature is included.
        pass_prob = cond.share + self.chances * (1 - cond.share)
        delta = is_left - left_fraction
        if feature in path:
            delta *= cond.agrees
        posterior = self.chances / pass_prob
        posterior_grad = cond.share / pass_prob**2

        if node.left.split is None and node.right.split is None:
            delta *= node.left.value - node.right.value
            self._add_slope(feature, posterior_grad, path_weight, delta, path)
            value = posterior * delta
            value += _mean_value(node)
            return value

        left_prob = posterior * delta
        left_prob += left_fraction
        left_weight = path_weight * left_prob
        left_cond = _PathCondition(cond.agrees & is_left, cond.share * left_fraction)
        right_cond = _PathCondition(
            cond.agrees & ~is_left, cond.share * (1 - left_fraction)
        )
        left = self.expected_value(node.left, left_weight, path | {feature: left_cond})
        right = self.expected_value(
            node.right, path_weight - left_weight, path | {feature: right_cond}
        )
        diff = left - right
        self._add_slope(feature, posterior_grad, path_weight * diff, delta, path)
        left_prob *= diff
        left_prob += right
        return left_prob

    def _add_slope(
        self,
        feature: str,
        point_factor: np.ndarray,
        joint_factor: np.ndarray,
        row_factor: np.ndarray,
        path: dict[str, _PathCondition],
    ) -> None:
        """Integrate one split's derivative, the product of the three factors, into ``totals``."""
        if not self.in_pairs:
            self.totals[frozenset([feature])] += (
                point_factor[:, 0] @ joint_factor * row_factor
            )
            return
        for other in path.keys() - {feature}:
            matches, fraction = path[other]
            # Log-derivative of the path weight w.r.t. ``other``, for matched and unmatched rows.
            log_grads = [
                1 / (self.chances + fraction / (1 - fraction)),
                1 / (self.chances - 1),
            ]
            matched, unmatched = (
                np.hstack(log_grads) * point_factor / 2
            ).T @ joint_factor
            interaction = np.where(matches, matched, unmatched) * row_factor
            self.totals[frozenset([feature, other])] += interaction


def _decompose_tree(node: Node) -> Iterator[Node]:
    """Yield trees that sum to this one: each is the path to a shallow subtree, and 0 elsewhere."""
    if _tree_depth(node) <= _MAX_SUBTREE_DEPTH:
        yield node
        return
    for left in _decompose_tree(node.left):
        yield Node(0.0, node.cover, node.split, left, Node(0.0, node.right.cover))
    for right in _decompose_tree(node.right):
        yield Node(0.0, node.cover, node.split, Node(0.0, node.left.cover), right)


def _tree_depth(node: Node) -> int:
    return 1 + max(_tree_depth(node.left), _tree_depth(node.right)) if node.split else 0


def _group_by_split_pattern(
    masks: list[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by split decisions. Return one row index per group and each row's group id."""
    bits = np.zeros((math.ceil(len(masks) / 8), n_rows), np.uint8)
    for index, mask in enumerate(masks):
        byte = bits[index // 8]
        byte += byte
        byte += mask
    patterns = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(len(bits)), n_rows, [None, pa.py_buffer(bits.T.copy())]
    ).dictionary_encode()
    group_ids = patterns.indices.to_numpy()
    unique_idx = np.empty(len(patterns.dictionary), np.intp)
    unique_idx[group_ids] = np.arange(n_rows)
    return unique_idx, group_ids


def _left_cover_fraction(node: Node) -> float:
    return node.left.cover / (node.left.cover + node.right.cover)


def _mean_value(node: Node) -> float:
    if node.split is None:
        return node.value
    left_fraction = _left_cover_fraction(node)
    return left_fraction * _mean_value(node.left) + (1 - left_fraction) * _mean_value(
        node.right
    )


def _max_path_features(node: Node, seen: frozenset[str]) -> int:
    """Return the maximum number of distinct features on any path through this node."""
    if node.split is None:
        return len(seen)
    seen |= {node.split.feature}
    return max(
        _max_path_features(node.left, seen), _max_path_features(node.right, seen)
    )


@functools.cache
def _quadrature(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1] as column vectors.

    The rule is exact for polynomials of degree less than ``n_features``.
    """
    points, weights = np.polynomial.legendre.leggauss(max(math.ceil(n_features / 2), 1))
    return (points[:, None] + 1) / 2, weights[:, None] / 2
