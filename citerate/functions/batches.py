"""Combine and split the Arrow batches that a task receives."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2**18


def gather(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of at least ``min_size``; the last may be smaller."""
    buffer, buffered_size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= min_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_text_slices(
    texts: pa.Array, n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a string array into slices that fit in ``n_bytes``, excluding their last element.

    Python strings and the objects derived from them use several times the memory of the batch.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts = np.unique((lengths.cumsum() - lengths) // n_bytes, return_index=True)
    return (texts[start:end] for start, end in pairwise([*starts.tolist(), len(texts)]))
