"""Prune distant vector pairs using low-dimensional sketches, with no loss of recall.

A sketch holds a vector's projection onto the top principal directions of the queries, plus the
norm of the residual. The distance between two sketches is a lower bound on the distance between
their vectors. Candidates are clustered, and each cluster is split into rings by distance to its
centre, so that a few outliers do not loosen the bounds for the rest. A query is compared with a
ring's full vectors only if one of the ring's sketches is within the query's limit; borderline
cases are rechecked with longer sketches. Vectors without dominant directions see no speedup, but
get the same neighbours.

Queries are clustered too, which avoids most sketch comparisons. For a query q with centre a and
a candidate p with centre c, the following bound needs only distances to centres:

    |q - p|^2 >= |q - c|^2 + |p - a|^2 - |a - c|^2 - 2 |q - a| |p - c|.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from citerate.functions.distances import (
    SINGLE_PRECISION_LIMIT,
    Block,
    iter_vector_chunks,
    squared_norms,
)

_FEWEST_QUERIES = 1024
_NARROWEST = 32
_FITTED_QUERIES = 8192
_HOME_ROWS = 96
_NEIGHBOURHOOD_ROWS = 256
_RING_ROWS = 192
_LLOYD_STEPS = 3
# Small enough for the bounds to stay in the CPU cache.
_PAIRS_PER_PRODUCT = 2**17
_CENTRES_PER_PRODUCT = 32


class _CoarseClusters(NamedTuple):
    """Coarse cluster centres, with each point's cluster label and distance to its centre."""

    centres: np.ndarray
    labels: np.ndarray
    distances: np.ndarray


class _Sketches(NamedTuple):
    """Each vector's short and long sketch, and the norm of the long sketch's extra components."""

    short: np.ndarray
    long: np.ndarray
    added: np.ndarray

    def terms(self, factor: int, last_column: np.ndarray) -> "_Sketches":
        """Scale the sketches and append a column, so that a single inner product gives a bound."""
        last_column = last_column.astype(np.float32)
        short, long = (
            np.column_stack([factor * sketch, last_column])
            for sketch in (self.short, self.long)
        )
        return _Sketches(short, long, self.added)


class SketchFilter:
    """Prunes the comparison blocks between a fixed query matrix and any set of candidates."""

    def __init__(self, queries: np.ndarray):
        self._queries = queries
        self._norms = squared_norms(queries)
        width = queries.shape[1]
        # Bounds the rounding error of two single-precision sketches, relative to the squared norms.
        self._error = math.sqrt(width) * (width + 8) * float(np.finfo(np.float32).eps)

    def narrow(
        self, candidates: np.ndarray, blocks: Iterable[Block], limits: np.ndarray
    ) -> Iterator[Block]:
        """Yield sub-blocks that cover every pair within its query's limit exactly once.

        ``limits`` is re-read for each sub-block, so the search may lower it while iterating.
        """
        norms = squared_norms(candidates)
        max_norm = max(self._norms.max(initial=0), norms.max(initial=0))
        can_sketch = (
            candidates.shape[1] >= _NARROWEST and max_norm < SINGLE_PRECISION_LIMIT
        )
        for query_rows, candidate_rows in blocks:
            if can_sketch and len(query_rows) >= _FEWEST_QUERIES:
                sketches = self._sketch(
                    candidates, candidate_rows, norms[candidate_rows]
                )
                for rows, indices in self._screen(
                    query_rows, sketches, norms[candidate_rows], limits
                ):
                    if len(rows):
                        yield rows, candidate_rows[indices]
            else:
                yield query_rows, candidate_rows

    def _screen(
        self,
        query_rows: np.ndarray,
        sketches: _Sketches,
        norms: np.ndarray,
        limits: np.ndarray,
    ) -> Iterator[Block]:
        norm_lower_bounds = (1 - self._error) * self._norms[query_rows]
        terms = sketches.terms(-2, (1 - self._error) * norms)
        centres, labels, distances = _fit_coarse_clusters(
            sketches.short, _NEIGHBOURHOOD_ROWS
        )
        order = np.lexsort((distances, labels))
        clusters = np.split(order, np.bincount(labels).cumsum()[:-1])
        # Queries without a limit search their nearest cluster first to initialise it.
        seed_labels = np.full(len(query_rows), -1)
        is_unbounded = np.isinf(limits[query_rows])
        seed_labels[is_unbounded] = _find_nearest_centroids(
            self._query_terms.short[query_rows[is_unbounded], :-1], centres
        )
        for label in np.unique(seed_labels[is_unbounded]):
            yield query_rows[seed_labels == label], clusters[label]
        rings = [
            ring
            for indices in clusters
            for ring in np.array_split(indices, math.ceil(len(indices) / _RING_ROWS))
        ]
        bounds = self._rough_bounds(
            query_rows, [terms.short[indices] for indices in rings]
        )
        for indices, bound in zip(rings, bounds):
            thresholds = limits.take(query_rows) - norm_lower_bounds
            active_indices = np.flatnonzero(
                (bound <= thresholds) & (seed_labels != labels[indices[0]])
            )
            ring = _Sketches(*(field[indices] for field in terms))
            yield self._within_reach(
                query_rows.take(active_indices), thresholds.take(active_indices), ring
            ), indices

    def _within_reach(
        self, query_rows: np.ndarray, thresholds: np.ndarray, ring: _Sketches
    ) -> np.ndarray:
        """Return the query rows for which neither sketch prunes the entire ring."""
        query_terms = self._query_terms
        slack = thresholds - _lowest_products(
            query_terms.short.take(query_rows, axis=0), ring.short
        )
        query_rows, thresholds, slack = (
            values[slack >= 0] for values in (query_rows, thresholds, slack)
        )
        # Long sketches raise a bound by roughly this much, so skip them where the slack is larger.
        borderline = np.flatnonzero(
            slack < 2 * ring.added.mean() * query_terms.added[query_rows]
        )
        min_products = _lowest_products(
            query_terms.long.take(query_rows[borderline], axis=0), ring.long
        )
        return np.delete(query_rows, borderline[min_products > thresholds[borderline]])

    def _rough_bounds(
        self, query_rows: np.ndarray, terms: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield, per ring, a lower bound on its short terms' inner products with each query's."""
        query_terms = self._query_terms.short[query_rows]
        query_clusters = self._homes
        labels = query_clusters.labels[query_rows]
        distances = query_clusters.distances[query_rows]
        norm_sums = (
            self._norms[query_rows]
            + squared_norms(query_clusters.centres[:, :-1])[labels]
        )
        rounding_error = (self._error * norm_sums).astype(np.float32)
        for start in range(0, len(terms), _CENTRES_PER_PRODUCT):
            chunk = terms[start : start + _CENTRES_PER_PRODUCT]
            means = np.stack([ring_terms.mean(axis=0) for ring_terms in chunk])
            for ring_terms, mean, bound in zip(chunk, means, means @ query_terms.T):
                offsets = ring_terms - mean
                radius = math.sqrt(squared_norms(offsets[:, :-1]).max())
                centre_bounds = _lowest_products(query_clusters.centres, offsets)
                centre_bounds -= self._error * ring_terms[:, -1].max()
                yield bound + centre_bounds.take(
                    labels
                ) - radius * distances - rounding_error

    @cached_property
    def _directions(self) -> tuple[np.ndarray, int]:
        """The top third of the principal directions, and how many a short sketch uses.

        Short sketches use those with above-average eigenvalues, up to a quarter of the dimensions.
        """
        step = math.ceil(len(self._queries) / _FITTED_QUERIES)
        lengths = np.sqrt(self._norms[::step, None])
        unit_vectors = self._queries[::step] / np.where(lengths > 0, lengths, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(unit_vectors.T @ unit_vectors)
        n_short = min(
            np.count_nonzero(eigenvalues > eigenvalues.mean()), len(eigenvalues) // 4
        )
        return (
            eigenvectors[:, ::-1][:, : len(eigenvalues) // 3].astype(np.float32),
            n_short,
        )

    @cached_property
    def _homes(self) -> _CoarseClusters:
        query_clusters = _fit_coarse_clusters(
            self._query_terms.short[:, :-1], _HOME_ROWS
        )
        return query_clusters._replace(
            centres=_append_ones_column(query_clusters.centres)
        )

    @cached_property
    def _query_terms(self) -> _Sketches:
        rows = np.arange(len(self._queries))
        return self._sketch(self._queries, rows, self._norms).terms(
            1, np.ones(len(rows))
        )

    def _sketch(
        self, vectors: np.ndarray, rows: np.ndarray, norms: np.ndarray
    ) -> _Sketches:
        def append_residual_norm(projected: np.ndarray) -> np.ndarray:
            residual_norms = np.sqrt(
                np.maximum((1 + self._error) * norms - squared_norms(projected), 0)
            )
            return np.column_stack([projected, residual_norms.astype(np.float32)])

        directions, n_short = self._directions
        chunks = (
            chunk.astype(np.float32, copy=False)
            for chunk in iter_vector_chunks(vectors, rows)
        )
        projected = np.concatenate([chunk @ directions for chunk in chunks])
        added_norms = np.sqrt(squared_norms(projected[:, n_short:]))
        return _Sketches(
            append_residual_norm(projected[:, :n_short]),
            append_residual_norm(projected),
            added_norms,
        )


def _append_ones_column(points: np.ndarray) -> np.ndarray:
    return np.column_stack([points, np.ones(len(points), np.float32)])


def _lowest_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return each row's minimum inner product with any row of ``others``."""
    min_products = np.empty(len(rows), np.float32)
    chunk_size = max(1, _PAIRS_PER_PRODUCT // len(others))
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        (others @ rows[chunk].T).min(axis=0, out=min_products[chunk])
    return min_products


def _fit_coarse_clusters(points: np.ndarray, n_rows: int) -> _CoarseClusters:
    """Fit k-means clusters of about ``n_rows`` points each. Cluster quality affects only speed."""
    centres = points[::n_rows]
    for _ in range(_LLOYD_STEPS):
        _, _, labels, sizes = np.unique_all(_find_nearest_centroids(points, centres))
        sums = np.add.reduceat(points[labels.argsort()], sizes.cumsum() - sizes)
        centres = (sums / sizes[:, None]).astype(np.float32)
    distances = np.sqrt(squared_norms(points - centres[labels])).astype(np.float32)
    return _CoarseClusters(centres, labels, distances)


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centres).sum(axis=1) / 2
    chunks = np.array_split(
        points, len(points) * len(centres) // _PAIRS_PER_PRODUCT + 1
    )
    return np.concatenate(
        [(chunk @ centres.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )
