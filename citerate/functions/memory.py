"""Reduce the memory footprint of idle Python workers."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def with_memory_release(results: Iterable) -> Iterator:
    """Yield a task's results, then release unused Arrow pool memory to the OS.

    Spark reuses its Python workers in rotation. Without this, each would eventually retain the
    peak memory of the largest task, even while idle.
    """
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
