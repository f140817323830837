"""k-nearest-neighbour join using squared Euclidean distance.

The cross product is never materialized: each task holds a bounded block of queries, streams the
candidates in bounded blocks, and emits at most ``k`` rows per query for a window to rank.
Candidates are never shuffled. Queries are broadcast when small enough. Otherwise they are
partitioned across as many tasks as needed, and each task streams a split of the candidates from a
single copy in the shared directory. More comparisons therefore mean more tasks rather than longer
ones, and each vector is moved once, regardless of the number of probed cells or of cell skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructField, StructType

from citerate.functions.batches import gather
from citerate.functions.distances import (
    find_nearest_pairs,
    limit_duplicate_vectors,
    tie_tolerance,
)
from citerate.functions.memory import with_memory_release
from citerate.functions.sketches import SketchFilter
from citerate.functions.vectors import from_bytes, to_bytes, to_matrix, to_sorted_matrix
from citerate.runtime import BROADCAST_BYTES, broadcast_if_small, materialize
from citerate.sources.side_table import SideTable

Search = Callable[[DataFrame], DataFrame]

_GROUP = "_group"
_QUERY_ROW = "_query_row"
_BYTES_PER_VALUE = 8
_MAX_QUERY_VALUES = 2**24
_MAX_BLOCK_VALUES = 2**23
_ROWS_PER_READ = 1024
# Minimum and maximum number of queries per task when streaming the candidates.
_MIN_BLOCK_ROWS = 512
_STREAMED_QUERIES = 2**15
_CANDIDATES_PER_TASK = 2**18
# Task runtime is proportional to the number of query-candidate pairs.
_PAIRS_PER_TASK = 2**32
# Up to this many queries, comparing a candidate with all of them is cheaper than copying it.
_FEW_QUERIES = 2**13
# Many tasks read the candidates, so decompression speed matters most.
_CODEC = "lz4_raw"
# Small row groups let a task skip the cells that none of its queries probes.
_LAYOUT = {"parquet.block.size": 2**20, "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class NeighbourJoin:
    """Finds the ``k`` nearest candidates for each query. Both sides need a finite ``embedding``.

    ``query_id`` and ``candidate_id`` are the key columns of each side. Ties are broken by ascending
    ``candidate_id``, nulls last. If ``decimals`` is set, scores are rounded before ranking.
    Results contain both keys, a 1-based ``rank``, the ``score`` and the columns of ``payload``, a
    table keyed by ``candidate_id`` that is joined to the top-k hits only. Either side may be read
    twice, so materialize expensive inputs first.
    """

    k: int
    query_id: Sequence[str]
    candidate_id: Sequence[str]
    decimals: int | None = None
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(
                f"the number of neighbours must be at least 1, not {self.k}"
            )

    def exact(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        payload: DataFrame | None = None,
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Search all candidates with the same embedding dimension as the query.

        ``origin`` is the stored table that the candidates are filtered from. Its rows are cheap to
        count, and the counts are used to avoid broadcasting many queries to a very large partition.
        """
        return self._with_payload(self.prepare(queries, origin)(candidates), payload)

    def prepare(self, queries: DataFrame, origin: DataFrame | None = None) -> Search:
        """Distribute the queries once and return an exact search for any candidate table."""
        dim = F.size("embedding")
        left = queries.select(*self.query_id, "embedding", F.array(dim).alias(_GROUP))
        search = (
            self._by_broadcast(left)
            if self._fits(left, origin)
            else self._by_side_table(left)
        )
        return partial(self._rank, search, dim)

    def in_cells(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        payload: DataFrame | None = None,
    ) -> DataFrame:
        """Search the candidates whose ``cell_id`` is among the query's ``probes``."""
        left = queries.select(
            *self.query_id, "embedding", F.col("probes").alias(_GROUP)
        )
        search = (
            self._by_broadcast(left) if self._fits(left) else self._by_side_table(left)
        )
        return self._with_payload(
            self._rank(search, F.col("cell_id"), candidates), payload
        )

    def _fits(self, queries: DataFrame, origin: DataFrame | None = None) -> bool:
        """Check whether the queries share a dimension and fit the broadcast and per-task limits."""
        dim = F.size("embedding")
        id_bytes = F.octet_length(F.to_json(F.struct(*self.query_id)))
        row_bytes = (dim + F.size(_GROUP)) * _BYTES_PER_VALUE + id_bytes
        stats = queries.agg(F.sum(row_bytes), F.min(dim), F.max(dim), F.count("*"))
        n_bytes, min_dim, max_dim, n_queries = stats.first()
        if (n_bytes or 0) > self.broadcast_bytes or min_dim != max_dim:
            return False
        if origin is None or n_queries <= _FEW_QUERIES:
            return True
        return n_queries * _max_partition_rows(origin) <= _PAIRS_PER_TASK

    def _rank(self, search: Search, group: Column, candidates: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(*self.query_id).orderBy(
            "score", *map(F.asc_nulls_last, self.candidate_id)
        )
        return (
            search(
                candidates.select(*self.candidate_id, "embedding", group.alias(_GROUP))
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= self.k)
            .select(*self.query_id, "rank", *self.candidate_id, "score")
        )

    def _with_payload(self, hits: DataFrame, payload: DataFrame | None) -> DataFrame:
        if payload is None:
            return hits
        join_key = F.struct(*self.candidate_id).alias("_identity")
        keyed_hits = broadcast_if_small(materialize(hits)).select("*", join_key)
        keyed_payload = payload.select("*", join_key).drop(*self.candidate_id)
        return keyed_hits.join(keyed_payload, "_identity").drop("_identity")

    def _by_broadcast(self, queries: DataFrame) -> Search:
        table = queries.toArrow().combine_chunks()
        query_indices = _query_indices_by_group(table)
        broadcast = queries.sparkSession.sparkContext.broadcast(
            (table.drop_columns(_GROUP), query_indices)
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return with_memory_release(self._search(*broadcast.value, batches))

        return lambda candidates: candidates.where(
            build_in_filter(_GROUP, query_indices)
        ).mapInArrow(search_batches, self._schema(queries, candidates))

    def _by_side_table(self, queries: DataFrame) -> Search:
        # Queries with the same lowest cell id tend to probe the same other cells too.
        range_keys = F.array_min(_GROUP), F.xxhash64(*self.query_id)
        partitioned = materialize(
            queries.repartitionByRange(_task_count(queries), *range_keys)
        )
        by_partition = partitioned.groupBy(F.spark_partition_id())
        sizes = by_partition.agg(
            F.count("*").alias("rows"), F.max(F.size(_GROUP)).alias("groups")
        )
        stats = sizes.agg(F.sum("rows"), F.max("rows"), F.max("groups")).first()
        n_queries, max_partition_size, n_groups = (value or 0 for value in stats)

        def search_blocks(
            split: _StoredCandidates, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for block in gather(batches, _MAX_QUERY_VALUES, _count_embedding_values):
                dims = pc.list_value_length(block["embedding"])
                for dim in dims.unique().to_pylist():
                    dim_queries = block.filter(pc.equal(dims, dim)).combine_chunks()
                    query_indices = _query_indices_by_group(dim_queries)
                    yield from self._search(
                        dim_queries, query_indices, split.batches(query_indices)
                    )

        def search_batches(
            split: _StoredCandidates, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return with_memory_release(search_blocks(split, batches))

        def search(candidates: DataFrame) -> DataFrame:
            splits = _StoredCandidates.write(candidates, n_groups, max_partition_size)
            coalesced = _merge_query_partitions(partitioned, n_queries, splits)
            schema = self._schema(queries, candidates)
            results = (
                coalesced.mapInArrow(partial(search_batches, split), schema)
                for split in splits
            )
            return reduce(lambda acc, df: acc.union(df), results)

        return search

    def _search(
        self,
        queries: pa.Table,
        query_indices: dict[int, np.ndarray],
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top-k pairs; ``query_indices`` maps each group to its query rows.

        A query's k-th best score so far is the upper bound used to prune the next block.
        """
        matrix = to_matrix(queries["embedding"])
        bounds = np.full(len(queries), np.inf)
        sketch_filter = SketchFilter(matrix)
        group_ids = pa.array(list(query_indices), pa.int64())

        def search_block(candidates: pa.Table) -> pa.Table:
            order = pc.sort_indices(
                candidates, [(name, "ascending") for name in self.candidate_id]
            )
            vectors = to_sorted_matrix(candidates["embedding"], order.to_numpy())
            candidates = candidates.drop_columns("embedding").take(order)
            group_rows = _group_row_indices(
                candidates[_GROUP].to_numpy(), np.arange(len(vectors))
            )
            blocks = [
                (query_indices[g], limit_duplicate_vectors(vectors, idx, self.k))
                for g, idx in group_rows.items()
            ]
            pruned = sketch_filter.narrow(vectors, blocks, bounds)
            pairs = find_nearest_pairs(
                matrix, vectors, self.k, pruned, self.decimals, bounds
            )
            return pa.table(
                {name: queries[name].take(pairs.query) for name in self.query_id}
                | {
                    name: candidates[name].take(pairs.candidate)
                    for name in self.candidate_id
                }
                | {"score": pairs.score, _QUERY_ROW: pairs.query}
            )

        top_k: list[pa.Table] = []
        batches = (_filter_by_groups(batch, group_ids) for batch in batches)
        for block in gather(batches, _MAX_BLOCK_VALUES, _count_embedding_values):
            top_k = [self._keep_best(pa.concat_tables([*top_k, search_block(block)]))]
            rows = top_k[0][_QUERY_ROW].to_numpy()
            scores = top_k[0]["score"].to_numpy()
            is_kth = np.arange(len(rows)) - np.searchsorted(rows, rows) == self.k - 1
            bounds[rows[is_kth]] = scores[is_kth] + tie_tolerance(self.decimals)
        for pairs in top_k:
            yield from pairs.drop_columns(_QUERY_ROW).to_batches()

    def _keep_best(self, pairs: pa.Table) -> pa.Table:
        sort_keys = [_QUERY_ROW, "score", *self.candidate_id]
        sorted_pairs = pairs.sort_by([(name, "ascending") for name in sort_keys])
        rows = sorted_pairs[_QUERY_ROW].to_numpy()
        return sorted_pairs.filter(
            np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k
        )

    def _schema(self, queries: DataFrame, candidates: DataFrame) -> StructType:
        id_fields = [queries.schema[name] for name in self.query_id]
        id_fields += [candidates.schema[name] for name in self.candidate_id]
        return StructType([*id_fields, StructField("score", DoubleType())]).toNullable()


@dataclass(frozen=True)
class _StoredCandidates:
    """A split of the shared candidate table; a query is compared with up to about ``n_met`` rows."""

    table: SideTable
    value_type: pa.DataType
    rows: range
    n_met: int

    @classmethod
    def write(
        cls, candidates: DataFrame, n_groups: int, n_queries: int = 1
    ) -> list["_StoredCandidates"]:
        """Write the candidates to a side table and divide it into equal, task-sized splits.

        Each split adds ``k`` rows per query to the shuffle, so the split count is based on the
        maximum number of candidates in a query's ``n_groups`` groups rather than on table size.
        Splits are made smaller only if a task with ``n_queries`` would compare too many pairs.
        """

        @F.arrow_udf("binary")
        def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return with_memory_release(map(to_bytes, batches))

        packed = candidates.withColumn("embedding", pack("embedding"))
        value_type = to_arrow_type(candidates.schema["embedding"].dataType.elementType)
        table = SideTable.write(packed, "candidates", compression=_CODEC, **_LAYOUT)
        stored = table.read(candidates.sparkSession)
        largest_groups = (
            stored.groupBy(_GROUP).count().orderBy(F.desc("count")).limit(n_groups)
        )
        n_rows = stored.count()
        max_candidates = largest_groups.agg(F.sum("count")).first()[0] or 0
        n_pairs = max_candidates * n_queries
        n_splits = math.ceil(
            max(1, max_candidates / _CANDIDATES_PER_TASK, n_pairs / _PAIRS_PER_TASK)
        )
        offsets = (n_rows * i // n_splits for i in range(n_splits + 1))
        n_per_split = math.ceil(max_candidates / n_splits)
        return [
            cls(table, value_type, range(*bounds), n_per_split)
            for bounds in pairwise(offsets)
        ]

    def batches(self, groups: Iterable[int]) -> Iterator[pa.RecordBatch]:
        """Yield the candidates in ``groups``, possibly with adjacent rows from other groups."""
        for batch in self.table.stretch(
            self.rows, _ROWS_PER_READ, _GROUP, np.sort(list(groups))
        ):
            vectors = from_bytes(batch["embedding"], self.value_type)
            yield batch.drop_columns("embedding").append_column("embedding", vectors)


def build_in_filter(column: str, values: Iterable[int]) -> Column:
    """Build an IN filter for Parquet pushdown. One SQL string builds faster than many literals."""
    in_list = ", ".join(map(str, values))
    return F.expr(f"{column} IN ({in_list})") if in_list else F.lit(False)


def _max_partition_rows(rows: DataFrame) -> int:
    return (
        rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )


def _task_count(queries: DataFrame) -> int:
    """Return a task count that bounds the queries per task and fills the cores in whole waves."""
    n_queries = queries.count()
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_queries / (_STREAMED_QUERIES * n_cores))
    return max(1, min(n_waves * n_cores, n_queries // _MIN_BLOCK_ROWS))


def _merge_query_partitions(
    queries: DataFrame, n_queries: int, splits: list[_StoredCandidates]
) -> DataFrame:
    """Coalesce small query partitions, provided the tasks over all splits still form whole waves.

    Every partition reads and sketches all the candidates, however few queries it holds. Never
    coalesce below two, because Spark runs a union of single-partition inputs as one task.
    """
    n_partitions = queries.rdd.getNumPartitions()
    gcd = math.gcd(n_partitions, len(splits))
    max_queries = min(_STREAMED_QUERIES, _PAIRS_PER_TASK // max(splits[0].n_met, 1))
    max_factor = min(n_partitions // 2, n_partitions * max_queries // max(n_queries, 1))
    factor = max((n for n in range(2, max_factor + 1) if gcd % n == 0), default=1)
    return queries.coalesce(n_partitions // factor) if factor > 1 else queries


def _count_embedding_values(batch: pa.RecordBatch) -> int:
    return pc.sum(pc.list_value_length(batch["embedding"])).as_py()


def _filter_by_groups(rows: pa.RecordBatch, groups: pa.Array) -> pa.RecordBatch:
    mask = pc.is_in(rows[_GROUP], groups)
    return rows if pc.all(mask).as_py() else rows.filter(mask)


def _query_indices_by_group(queries: pa.Table) -> dict[int, np.ndarray]:
    groups = queries[_GROUP]
    return _group_row_indices(
        pc.list_flatten(groups).to_numpy(), pc.list_parent_indices(groups).to_numpy()
    )


def _group_row_indices(groups: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(groups, kind="stable")
    group_ids, starts = np.unique(groups[order], return_index=True)
    return dict(zip(group_ids.tolist(), np.split(rows[order], starts[1:])))
