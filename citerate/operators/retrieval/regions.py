"""A coarse index over the cells that limits how many centroids each vector is compared with.

The ``k`` centroids are partitioned into regions of similar size. A vector is compared with the
region centres, then with the centroids in its few nearest regions. This takes about
``4 * sqrt(k)`` distance computations instead of ``k``.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from citerate.functions.distances import Block, find_nearest_pairs

REGIONS_SEARCHED = 4

_POWER_ITERATIONS = 8
_LLOYD_ITERATIONS = 2


class Regions(NamedTuple):
    """Region centres and cell-to-region assignments. Every region has at least one cell."""

    centres: np.ndarray
    of_cell: np.ndarray

    @classmethod
    def around(cls, centroids: np.ndarray) -> "Regions":
        """Cluster the centroids, choosing the region count so both search levels cost the same.

        Regions start equal in size. A few iterations of Lloyd's algorithm then reassign cells left
        on the wrong side of a split; many more would let one region absorb the others.
        """
        cells = np.arange(len(centroids))
        n_regions = min(math.isqrt(REGIONS_SEARCHED * len(cells)), len(cells))
        clusters = list(_split_by_principal_axis(centroids, cells, n_regions))
        for _ in range(_LLOYD_ITERATIONS):
            centres = np.array(
                [centroids[members].mean(axis=0) for members in clusters]
            )
            regions = cls(centres, cells).after_moving(cells, centroids)
            clusters = _group_indices_by_label(regions.of_cell, len(regions.centres))
        return regions

    def blocks(self, vectors: np.ndarray) -> list[Block]:
        """Return a block per probed region: the indices of the vectors probing it and its cells."""
        nearest = find_nearest_pairs(vectors, self.centres, REGIONS_SEARCHED)
        probes = _group_indices_by_label(nearest.candidate, len(self.centres))
        members = _group_indices_by_label(self.of_cell, len(self.centres))
        return [
            (nearest.query[idx], cells)
            for idx, cells in zip(probes, members)
            if len(idx)
        ]

    def after_moving(self, cells: np.ndarray, centroids: np.ndarray) -> "Regions":
        """Reassign ``cells`` to the regions nearest to their new ``centroids``."""
        assignments = self.of_cell.copy()
        assignments[cells] = find_nearest_pairs(centroids, self.centres, 1).candidate
        non_empty, assignments = np.unique(assignments, return_inverse=True)
        return Regions(self.centres[non_empty], assignments.astype(np.int32))


def _split_by_principal_axis(
    points: np.ndarray, rows: np.ndarray, n_parts: int
) -> Iterator[np.ndarray]:
    """Recursively bisect rows along the axis of greatest variance into ``n_parts`` equal parts."""
    if n_parts == 1:
        yield rows
        return
    centred = points[rows] - points[rows].mean(axis=0)
    projections = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_POWER_ITERATIONS):
        projections = centred @ (
            projections / (np.abs(projections).max() or 1) @ centred
        )
    low, high = np.split(
        rows[np.argsort(projections)], [len(rows) * (n_parts // 2) // n_parts]
    )
    yield from _split_by_principal_axis(points, low, n_parts // 2)
    yield from _split_by_principal_axis(points, high, n_parts - n_parts // 2)


def _group_indices_by_label(labels: np.ndarray, n_labels: int) -> list[np.ndarray]:
    ends = np.bincount(labels, minlength=n_labels).cumsum()
    return np.split(np.argsort(labels, kind="stable"), ends[:-1])
