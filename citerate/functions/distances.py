"""Exact k-nearest-neighbour search between two matrices that fit in one task.

A single-precision matrix product, with a bound on its rounding error, prunes nearly every pair.
The remaining pairs are rescored from their differences in double precision, so scores are zero
for equal vectors and do not depend on how rows are partitioned.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Block = tuple[np.ndarray, np.ndarray]

_PAIRS_PER_PRODUCT = 2**21
_PAIRS_PER_SCORING = 512
_ROWS_PER_FETCH = 512
SINGLE_PRECISION_LIMIT = 1e30
_UNDERFLOW = 1e-30


class Pairs(NamedTuple):
    """Row indices and squared distances, sorted by query, then score, then candidate."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


class _CandidatePairs(NamedTuple):
    """Pairs not yet pruned, with bounds on their score minus the query's squared norm."""

    query: np.ndarray
    candidate: np.ndarray
    lower: np.ndarray
    upper: np.ndarray


def find_nearest_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    blocks: Iterable[Block] | None = None,
    decimals: int | None = None,
    limits: np.ndarray | None = None,
) -> Pairs:
    """Return the ``k`` nearest candidates per query, breaking ties by lowest candidate index.

    ``blocks`` restricts the comparison to the given (query rows, candidate rows). If ``decimals``
    is set, scores are rounded before ranking. ``limits`` holds a score per query above which pairs
    may be pruned, and is lowered in place whenever a block has ``k`` closer candidates.
    """
    if blocks is None:
        blocks = [(np.arange(len(queries)), np.arange(len(candidates)))]
    if limits is None:
        limits = np.full(len(queries), np.inf)
    tolerance = tie_tolerance(decimals)
    top_k = Pairs(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
    for pairs in _merge_candidate_pairs(
        _generate_candidate_pairs(queries, candidates, k, blocks, tolerance, limits)
    ):
        query_rows, candidate_rows = _prune_candidate_pairs(pairs, k, len(queries))
        scores = _squared_distances(queries, candidates, query_rows, candidate_rows)
        scored_pairs = Pairs(
            query_rows,
            candidate_rows,
            scores if decimals is None else scores.round(decimals),
        )
        merged = Pairs(*map(np.concatenate, zip(top_k, scored_pairs)))
        top_indices = _top_k_per_query(k, merged.query, merged.score, merged.candidate)
        top_k = Pairs(*(column[top_indices] for column in merged))
    return top_k


def limit_duplicate_vectors(
    vectors: np.ndarray, rows: np.ndarray, k: int
) -> np.ndarray:
    """Filter the sorted ``rows`` to the first ``k`` occurrences of each distinct vector.

    Ties are broken by row index, so later duplicates cannot be in any query's top ``k``.
    """
    # Only vectors whose checksum occurs more than k times need a full comparison.
    weights = np.cos(np.arange(vectors.shape[1]))
    checksums = np.concatenate(
        [
            np.einsum("ij,j->i", chunk, weights)
            for chunk in iter_vector_chunks(vectors, rows)
        ]
    )
    _, inverse, counts = np.unique(checksums, return_inverse=True, return_counts=True)
    rare_rows = rows[counts[inverse] <= k]
    frequent_rows = rows[counts[inverse] > k]
    if not len(frequent_rows):
        return rows
    vector_bytes = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(vectors[0].nbytes),
        len(frequent_rows),
        [None, pa.py_buffer(vectors[frequent_rows])],
    )
    first_k_indices = _top_k_per_query(
        k, vector_bytes.dictionary_encode().indices.to_numpy()
    )
    return np.sort(np.concatenate([rare_rows, frequent_rows[first_k_indices]]))


def iter_vector_chunks(vectors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield copies of the vectors at ``rows`` in chunks that fit in the CPU cache."""
    for start in range(0, len(rows), _ROWS_PER_FETCH):
        yield vectors.take(rows[start : start + _ROWS_PER_FETCH], axis=0)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def tie_tolerance(decimals: int | None) -> float:
    """Return the maximum difference at which two scores can still tie."""
    return _UNDERFLOW if decimals is None else 10.0**-decimals


def _generate_candidate_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    blocks: Iterable[Block],
    tolerance: float,
    limits: np.ndarray,
) -> Iterator[_CandidatePairs]:
    query_norms = squared_norms(queries)
    candidate_norms = squared_norms(candidates)
    max_norm = max(query_norms.max(initial=0), candidate_norms.max(initial=0))
    dtype = np.float32 if max_norm < SINGLE_PRECISION_LIMIT else np.float64
    relative_error = (queries.shape[1] + 8) * float(np.finfo(dtype).eps)
    for query_rows, candidate_rows in blocks:
        scaled_candidates = -2 * candidates[candidate_rows].astype(dtype, copy=False)
        norms = candidate_norms[candidate_rows].astype(dtype)
        error = relative_error * norms
        chunk_size = max(1, _PAIRS_PER_PRODUCT // len(candidate_rows))
        for start in range(0, len(query_rows), chunk_size):
            rows = query_rows[start : start + chunk_size]
            margin = (relative_error * query_norms[rows] + tolerance).astype(dtype)
            thresholds = limits[rows] - query_norms[rows] + margin
            active_indices, estimates = _estimate_scores(
                iter_vector_chunks(queries, rows),
                scaled_candidates,
                norms + error,
                thresholds + 2 * error.max(),
            )
            if not len(active_indices):
                continue
            rows = rows[active_indices]
            margin = margin[active_indices]
            thresholds = thresholds[active_indices]
            cutoff = _kth_smallest_upper_bound(estimates, k) + 2 * margin
            if len(candidate_rows) >= k:
                limits[rows] = np.minimum(limits[rows], cutoff + query_norms[rows])
            cutoff = np.minimum(cutoff, thresholds).astype(dtype)
            estimates -= 2 * error
            i, j = np.divmod(
                np.flatnonzero(estimates <= cutoff[:, None]), len(candidate_rows)
            )
            lower = estimates[i, j].astype(np.float64) - margin[i]
            yield _CandidatePairs(
                rows[i], candidate_rows[j], lower, lower + 2 * (error[j] + margin[i])
            )


def _estimate_scores(
    query_chunks: Iterable[np.ndarray],
    candidates: np.ndarray,
    offsets: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and all estimates of queries with any estimate within their threshold.

    An estimate is the inner product with a candidate plus that candidate's offset. Most queries
    have none within the threshold, and are dropped while their estimates are in the CPU cache.
    """
    indices, active_estimates, start = [], [], 0
    for vectors in query_chunks:
        estimates = candidates @ vectors.astype(candidates.dtype, copy=False).T
        estimates += offsets[:, None]
        active_indices = np.flatnonzero(
            estimates.min(axis=0) <= thresholds[start : start + len(vectors)]
        )
        indices.append(start + active_indices)
        active_estimates.append(estimates.T[active_indices])
        start += len(vectors)
    return np.concatenate(indices), np.concatenate(active_estimates)


def _kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each row's k-th smallest value, using minima of strided groups."""
    n_groups = min(values.shape[1], 32 * k)
    aligned_width = values.shape[1] // n_groups * n_groups
    minima = values[:, :aligned_width].reshape(len(values), -1, n_groups).min(axis=1)
    kth = min(k, n_groups) - 1
    return np.partition(minima, kth, axis=1)[:, kth]


def _merge_candidate_pairs(
    batches: Iterable[_CandidatePairs],
) -> Iterator[_CandidatePairs]:
    """Concatenate small batches, flushing at a size limit to bound memory when many pairs tie."""
    buffer, n_pairs = [], 0
    for pairs in batches:
        buffer.append(pairs)
        n_pairs += len(pairs.query)
        if n_pairs >= _PAIRS_PER_PRODUCT:
            yield _CandidatePairs(*map(np.concatenate, zip(*buffer)))
            buffer, n_pairs = [], 0
    if buffer:
        yield _CandidatePairs(*map(np.concatenate, zip(*buffer)))


def _prune_candidate_pairs(
    pairs: _CandidatePairs, k: int, n_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs whose lower bound exceeds their query's k-th smallest upper bound."""
    top_indices = _top_k_per_query(k, pairs.query, pairs.upper)
    cutoff = np.full(n_queries, -np.inf)
    np.maximum.at(cutoff, pairs.query[top_indices], pairs.upper[top_indices])
    within_cutoff = pairs.lower <= cutoff[pairs.query]
    return pairs.query[within_cutoff], pairs.candidate[within_cutoff]


def _top_k_per_query(
    k: int, query_rows: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    order = np.lexsort((*reversed(sort_keys), query_rows))
    sorted_rows = query_rows[order]
    in_top_k = np.ones(len(order), bool)
    in_top_k[k:] = sorted_rows[k:] != sorted_rows[:-k]
    return order[in_top_k]


def _squared_distances(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_rows: np.ndarray,
    candidate_rows: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query_rows))
    for start in range(0, len(query_rows), _PAIRS_PER_SCORING):
        chunk = slice(start, start + _PAIRS_PER_SCORING)
        diffs = np.subtract(
            queries[query_rows[chunk]],
            candidates[candidate_rows[chunk]],
            dtype=np.float64,
        )
        scores[chunk] = np.square(diffs, out=diffs).sum(axis=1)
    return scores
