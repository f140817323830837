"""Group integer vectors into annuli around pivots, and search them by inner product per task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citerate.llm.arrays import lengths_to_segment_ids, ranges

ANNULI_SCHEMA = """pivot bigint, inner double, outer double, longest double, least_id bigint,
    ids array<bigint>, vectors binary"""
HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
NO_SCORE, NO_ID = -(2**63) + 1, 2**63 - 1

# Widen bounds by a margin well above any floating-point rounding error.
_TOLERANCE = 1e-6
_EXACT_FLOAT_LIMIT = 2.0**52


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[lengths_to_segment_ids(lengths), ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def cut_annuli(
    width: int, n_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack vectors sorted by pivot and distance into annulus rows of at most ``n_rows`` vectors."""
    for batch in filter(len, batches):
        matrix = to_padded_matrix(batch["vector"], width)
        ids = batch["vec_id"].to_numpy()
        pivots = batch["pivot"].to_numpy()
        distances = batch["distance"].to_numpy()
        indices = np.arange(len(batch))
        starts = np.flatnonzero(
            (indices - np.searchsorted(pivots, pivots)) % n_rows == 0
        )
        annuli = []
        for rows in np.split(indices, starts[1:]):
            rows = rows[np.argsort(ids[rows])]
            min_dtype = np.min_scalar_type(-np.abs(matrix[rows]).max() - 1)
            annuli.append(
                {
                    "pivot": pivots[rows[0]],
                    "inner": distances[rows].min(),
                    "outer": distances[rows].max(),
                    "longest": np.linalg.norm(matrix[rows], axis=1).max(),
                    "least_id": ids[rows[0]],
                    "ids": ids[rows],
                    "vectors": matrix[rows].astype(min_dtype).tobytes(),
                }
            )
        yield pa.RecordBatch.from_pylist(annuli)


class Annuli:
    """An unpacked subset of index rows. ``n_scored`` counts the pairs scored across searches."""

    def __init__(self, table: pa.Table, pivots: np.ndarray):
        self._pivot, self._inner, self._outer, self._longest, self._least_id = (
            table[name].to_numpy()
            for name in ("pivot", "inner", "outer", "longest", "least_id")
        )
        self._centres = pivots[self._pivot]
        self._width = pivots.shape[1]
        self._ids = [ids.values.to_numpy() for ids in table["ids"]]
        self._packed = [vectors.as_buffer() for vectors in table["vectors"]]
        self.n_scored = 0

    def search(
        self, queries: pa.Table, k: int, skip_own_id: bool, at_home: bool
    ) -> pa.RecordBatch:
        """Search each query's annuli best-first until none can improve its top ``k``.

        Queries advance together in rounds of doubling size, so that all queries probing the same
        annulus in a round share one matrix product.
        """
        vectors = to_padded_matrix(queries["vector"], self._width)
        query_ids = queries["query_id"].to_numpy()
        query_norms = np.linalg.norm(vectors, axis=1)
        bounds = self._bounds(vectors.astype(float), query_norms[:, None])
        bounds[(queries["pivot"].to_numpy()[:, None] == self._pivot) != at_home] = (
            -np.inf
        )
        order = np.argsort(-bounds, axis=1, kind="stable")
        top_k = _TopKBuffer(
            queries["bar_score"].to_numpy(), queries["bar_id"].to_numpy(), k
        )
        active_rows = np.arange(len(queries))
        n_visited = 0
        while len(active_rows) and n_visited < order.shape[1]:
            round_annuli = order[active_rows, n_visited : 2 * n_visited + 1]
            rows = np.repeat(active_rows, round_annuli.shape[1])
            annuli = round_annuli.ravel()
            should_probe = top_k.could_take(
                rows, bounds[rows, annuli], self._least_id[annuli]
            )
            for annulus, query_rows in _group_by_key(
                annuli[should_probe], rows[should_probe]
            ):
                scores = self._scores(
                    annulus, vectors[query_rows], query_norms[query_rows].max()
                )
                if skip_own_id:
                    scores[query_ids[query_rows, None] == self._ids[annulus]] = NO_SCORE
                top_k.offer(query_rows, scores, self._ids[annulus])
            active_rows = active_rows[
                bounds[active_rows, round_annuli[:, -1]]
                >= top_k.scores[active_rows, -1]
            ]
            n_visited += round_annuli.shape[1]
        rows, _ = np.nonzero(top_k.is_hit)
        hits = [query_ids[rows], top_k.ids[top_k.is_hit], top_k.scores[top_k.is_hit]]
        return pa.record_batch(hits, ["query_id", "vec_id", "score"])

    def _bounds(self, queries: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return an integer upper bound on the score for each query and annulus.

        By the triangle inequality a query is at least ``min_distances`` from every member, and
        ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. Also ``q.x <= q.p + |q| |x - p|`` for pivot ``p``.
        """
        centre_products = queries @ self._centres.T
        centre_norms = np.linalg.norm(self._centres, axis=1)
        centre_distances = np.sqrt(
            (query_norms**2 + centre_norms**2 - 2 * centre_products).clip(0)
        )
        min_distances = np.maximum(
            centre_distances - self._outer, self._inner - centre_distances
        ).clip(0)
        triangle_bounds = (query_norms**2 + self._longest**2 - min_distances**2) / 2
        bounds = np.minimum(
            triangle_bounds, centre_products + query_norms * self._outer
        )
        margin = _TOLERANCE * (query_norms + centre_norms + self._longest) ** 2
        return np.floor(bounds + margin).clip(NO_SCORE)

    def _scores(
        self, annulus: int, queries: np.ndarray, max_query_norm: float
    ) -> np.ndarray:
        n_rows = len(self._ids[annulus])
        packed = self._packed[annulus]
        candidates = np.frombuffer(packed, f"i{len(packed) // (n_rows * self._width)}")
        self.n_scored += len(queries) * n_rows
        dtype = (
            float
            if max_query_norm * self._longest[annulus] < _EXACT_FLOAT_LIMIT
            else object
        )
        scores = queries.astype(dtype) @ candidates.reshape(n_rows, -1).T.astype(dtype)
        if dtype is object and np.abs(scores).max() >= -NO_SCORE:
            raise OverflowError(
                "an inner product does not fit in 64 bits; scale the vectors down"
            )
        return scores.astype(np.int64)


class _TopKBuffer:
    """The running top ``k`` hits per query. Empty slots hold the threshold a hit must beat."""

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores, self.ids = (
            threshold[:, None].repeat(k, axis=1)
            for threshold in (threshold_scores, threshold_ids)
        )
        self.is_hit = np.zeros(self.ids.shape, bool)

    def could_take(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[rows, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[rows, -1])
        )

    def offer(
        self, rows: np.ndarray, scores: np.ndarray, sorted_ids: np.ndarray
    ) -> None:
        can_improve = self.could_take(
            rows, scores.max(axis=1), sorted_ids[scores.argmax(axis=1)]
        )
        rows, scores, k = rows[can_improve], scores[can_improve], self.ids.shape[1]
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores = np.take_along_axis(scores, top_indices, axis=1)
        current = self.scores, self.ids, self.is_hit
        incoming = scores, sorted_ids[top_indices], scores != NO_SCORE
        merged = [np.hstack([old[rows], new]) for old, new in zip(current, incoming)]
        merged_top_indices = np.lexsort((merged[1], -merged[0]), axis=1)[:, :k]
        for target, values in zip(current, merged):
            target[rows] = np.take_along_axis(values, merged_top_indices, axis=1)


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))
