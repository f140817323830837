"""Bulk key lookups for corpus blocks, without shuffling the blocks themselves.

A join would shuffle one row per key, carrying the key and a reference to its source. Instead, a
block sends each shard one packet of its sorted, distinct, delta-encoded keys and receives one
packet of responses in the same order. This costs a few bytes per key and avoids hot keys, since a
block requests each key only once.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.llm import varints
from citerate.llm.arrays import lengths_to_offsets, slice_by_size
from citerate.llm.text import release_memory
from citerate.runtime import get_parallelism
from citerate.sources.task_files import TaskFiles

_PACKETS_SCHEMA = "block bigint, shard bigint, n_rows bigint, packet array<binary>"
_ROWS_PER_BATCH = 2**15
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The target shard of each of a block's requests, and the requests as columns of non-negative
# integers. The first column must be non-decreasing.
LookupRequests = tuple[np.ndarray, list[np.ndarray]]


def save_arrays(files: TaskFiles, name: str, *arrays: np.ndarray) -> None:
    """Save non-negative integers in the narrowest dtype, byte-shuffled for better compression."""
    dtypes = [np.min_scalar_type(-1 - int(values.max(initial=0))) for values in arrays]
    header = [len(arrays), *map(len, arrays), *(dtype.itemsize for dtype in dtypes)]
    byte_planes = (
        values.astype(dtype).view(np.uint8)[byte :: dtype.itemsize].tobytes()
        for values, dtype in zip(arrays, dtypes)
        for byte in range(dtype.itemsize)
    )
    parts = chain([np.array(header).tobytes()], byte_planes)
    files.write(name, b"".join(pa.compress(part, "zstd") for part in parts))


def load_arrays(files: TaskFiles, name: str) -> list[np.ndarray]:
    stream = pa.input_stream(pa.py_buffer(files.read(name)), "zstd")
    n_arrays = int.from_bytes(stream.read(8), sys.byteorder)
    lengths, widths = (
        np.frombuffer(stream.read(16 * n_arrays), np.int64).reshape(2, -1).tolist()
    )
    arrays = [np.empty(length, f"i{width}") for length, width in zip(lengths, widths)]
    for values, width in zip(arrays, widths):
        for byte in range(width):
            values.view(np.uint8)[byte::width] = np.frombuffer(
                stream.read(len(values)), np.uint8
            )
    return arrays


def map_blocks(
    blocks: DataFrame, n_blocks: int, func: Callable, schema: str
) -> DataFrame:
    """Call ``func`` with each row's fields as keyword arguments. ``block`` ids must start at 0."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (func(**row) for batch in batches for row in batch.to_pylist())
        release_memory()

    n_tasks = max(min(n_blocks, 4 * get_parallelism(blocks.sparkSession)), 1)
    return blocks.repartitionById(n_tasks, F.col("block").cast("int")).mapInArrow(
        map_partition, schema
    )


@dataclass(frozen=True)
class ShardedLookup:
    """Runs lookups against ``n_shards`` shards and stores the responses in ``files`` by prefix."""

    files: TaskFiles
    n_blocks: int
    n_shards: int

    def run(
        self,
        prefix: str,
        blocks: DataFrame,
        build_requests: Callable[..., LookupRequests],
        handle_requests: Callable[..., list[np.ndarray]],
        lookup_table: DataFrame | None = None,
    ) -> None:
        """Call ``build_requests`` for every block and ``handle_requests`` for every shard.

        ``handle_requests`` receives all of a shard's requests in a deterministic order and returns
        columns of non-negative integers. If ``lookup_table`` is given, it also receives that
        table's rows for its ``shard``.
        """

        def encode_requests(block: int, **fields) -> pa.RecordBatch:
            shards, requests = build_requests(block, **fields)
            sizes = np.bincount(shards)
            order = self._by_shard(shards)
            keys, *other_columns = (column.take(order) for column in requests)
            targets = np.flatnonzero(sizes)
            offsets = lengths_to_offsets(sizes[targets])
            deltas = np.diff(keys, prepend=0)
            deltas[offsets[:-1]] = keys[offsets[:-1]]
            return _build_packets(
                np.full(len(targets), block), targets, [deltas, *other_columns], offsets
            )

        def process_shard(packets: pa.Table, *shard_rows: pa.Table) -> pa.Table:
            packets = packets.sort_by("block")
            (deltas, *other_columns), n_rows = (
                _decode_packets(packets),
                packets["n_rows"].to_numpy(),
            )
            sums = lengths_to_offsets(deltas)
            offsets = lengths_to_offsets(n_rows)
            requests = [
                sums[1:] - np.repeat(sums[offsets[:-1]], n_rows),
                *other_columns,
            ]
            routing_ids = (packets[name].to_numpy() for name in ("block", "shard"))
            return pa.table(
                _build_packets(
                    *routing_ids, handle_requests(requests, *shard_rows), offsets
                )
            )

        def save_responses(packets: pa.Table) -> pa.Table:
            columns = _decode_packets(packets.sort_by("shard"))
            save_arrays(self.files, f"{prefix}-{packets['block'][0]}", *columns)
            return packets.select(["block"])[:1]

        request_packets = map_blocks(
            blocks, self.n_blocks, encode_requests, _PACKETS_SCHEMA
        )
        shards = request_packets.repartition(self.n_shards, "shard").groupBy("shard")
        if lookup_table is None:
            responses = shards.applyInArrow(
                lambda packets: process_shard(packets), _PACKETS_SCHEMA
            )
        else:
            cogrouped = shards.cogroup(
                lookup_table.repartition(self.n_shards, "shard").groupBy("shard")
            )
            responses = cogrouped.applyInArrow(
                lambda packets, rows: process_shard(packets, rows), _PACKETS_SCHEMA
            )
        saved_blocks = responses.groupBy("block").applyInArrow(
            save_responses, "block bigint"
        )
        saved_blocks.write.format("noop").mode("append").save()

    def answers(
        self, prefix: str, block: int, shards: np.ndarray, n_columns: int
    ) -> np.ndarray:
        """Load a block's response columns in request order. Call this from within a task."""
        columns = np.empty((n_columns, len(shards)), np.int64)
        order = self._by_shard(shards)
        if len(shards):
            for column, values in zip(
                columns, load_arrays(self.files, f"{prefix}-{block}")
            ):
                column[order] = values
        return columns

    def _by_shard(self, shards: np.ndarray) -> np.ndarray:
        return np.argsort(
            shards.astype(np.min_scalar_type(self.n_shards)), kind="stable"
        )


def _build_packets(
    blocks: np.ndarray,
    shards: np.ndarray,
    columns: list[np.ndarray],
    offsets: np.ndarray,
) -> pa.RecordBatch:
    """Build packets in a columnar layout, so that shuffle compression can exploit runs."""
    runs = [run for column in columns for run in _encode_runs(column, offsets)]
    parts = pa.chunked_array(runs, pa.binary()).combine_chunks()
    order = np.arange(len(parts)).reshape(len(columns), -1).T.ravel()
    packets = pa.ListArray.from_arrays(
        np.arange(len(offsets)) * len(columns), parts.take(order)
    )
    fields = [blocks, shards, np.diff(offsets), packets]
    return pa.record_batch(fields, ["block", "shard", "n_rows", "packet"])


def _encode_runs(values: np.ndarray, offsets: np.ndarray) -> Iterator[pa.Array]:
    for batch in slice_by_size(np.diff(offsets), _ROWS_PER_BATCH):
        bounds = offsets[batch.start : batch.stop + 1]
        data, byte_offsets = varints.encode(values[bounds[0] : bounds[-1]])
        buffers = map(
            pa.py_buffer, [byte_offsets[bounds - bounds[0]].astype(np.int32), data]
        )
        yield pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, *buffers])


def _decode_packets(packets: pa.Table) -> list[np.ndarray]:
    """Decode packets and concatenate their values into one array per column."""
    batches = list(slice_by_size(packets["n_rows"].to_numpy(), _ROWS_PER_BATCH))
    columns = zip(*packets["packet"].to_pylist())
    return [
        np.concatenate([varints.decode(b"".join(c[batch])) for batch in batches])
        for c in columns
    ]


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
