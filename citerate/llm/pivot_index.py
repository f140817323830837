"""Exact top-k inner product search using a pivot distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish et al., 2005).
The vectors are sorted by this key and split into equal-sized annuli, so a pivot with more vectors
simply has more annuli. A query first searches the annuli of its nearest pivot. Its k-th score is
then used as a threshold to prune the other pivots' annuli with the triangle inequality.

A search never shuffles the index. The queries are written to shared storage, and each task
streams them in blocks against its own annuli.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citerate.functions.batches import gather
from citerate.llm.annuli import (
    ANNULI_SCHEMA,
    HITS_SCHEMA,
    NO_ID,
    NO_SCORE,
    Annuli,
    cut_annuli,
    to_padded_matrix,
)
from citerate.operators.sampling import SEED, random_fraction
from citerate.runtime import materialize, store, get_parallelism
from citerate.sources.side_table import SideTable

_SAMPLE_VALUES = 2**22
_SAMPLE_PER_PIVOT = 32
_LLOYD_STEPS = 8
_ANNULI_PER_BATCH = 512
_INDEX_BYTES = 64 * 2**20
_QUERIES_PER_BATCH = 2048


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if non-finite. Fail on int64 overflow."""

    def to_integer(value: Column) -> Column:
        scaled = value.cast("double") * scale
        overflow_error = F.raise_error(
            F.format_string("%s is too large to quantise", value)
        )
        quantized = F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))
        return quantized.when(F.abs(value) < math.inf, overflow_error)

    return F.transform(vector, to_integer)


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors (``vec_id``, ``vector``), grouped into annuli around pivots.

    Index and query rows with a null id, vector or component are ignored. Shorter vectors are
    zero-padded, so an empty vector scores 0. A score that overflows 64 bits raises an error.
    Other columns are not read.
    """

    pivots: Broadcast
    annuli: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, max_pivots: int = 2048, annulus_rows: int = 256
    ) -> "PivotIndex":
        """Build an index over all valid rows, including duplicates.

        The pivots are fitted on a sample of 32 rows per pivot, capped at ``2**22`` values. They
        affect how much a search can prune, but never its results.
        """
        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        n_rows, n_dims = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        n_pivots = min(math.isqrt(n_rows) // 4 + 1, max_pivots)
        pivots = spark.sparkContext.broadcast(
            _fit_pivots(valid_vectors, n_rows, n_dims or 1, n_pivots)
        )
        assigned = store(_with_pivots(valid_vectors, pivots), "keyed")
        sort_keys = ["pivot", "distance", "vec_id"]
        partitioned = assigned.repartitionByRange(get_parallelism(spark), *sort_keys)
        build_annuli = partial(cut_annuli, n_dims or 1, annulus_rows)
        return cls(
            pivots,
            materialize(
                partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                    build_annuli, ANNULI_SCHEMA
                )
            ),
        )

    def search(
        self, queries: DataFrame, k: int, skip_own_id: bool = False
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ranks start at 1 and ties go to the smaller id. If there are fewer than ``k`` rows, all are
        returned. Queries are deduplicated by id, keeping the lexicographically smallest vector.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        deduplicated = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        assigned = _with_pivots(deduplicated, self.pivots).withColumnRenamed(
            "vec_id", "query_id"
        )
        assigned = materialize(assigned.drop("distance"))
        threshold_defaults = {"bar_score": NO_SCORE, "bar_id": NO_ID}
        initial_queries = assigned.withColumns(
            {name: F.lit(value) for name, value in threshold_defaults.items()}
        )
        nearest_pivot_hits = materialize(
            _top_k_hits(self._scan(initial_queries, k, skip_own_id, at_home=True), k)
        )
        thresholds = nearest_pivot_hits.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS bar_score", "vec_id AS bar_id"
        )
        bounded_queries = assigned.join(thresholds, "query_id", "left").withColumns(
            {
                name: F.nvl(name, F.lit(value))
                for name, value in threshold_defaults.items()
            }
        )
        other_pivot_hits = self._scan(bounded_queries, k, skip_own_id, at_home=False)
        return _top_k_hits(
            nearest_pivot_hits.drop("rank").unionByName(other_pivot_hits), k
        )

    def _scan(
        self, queries: DataFrame, k: int, skip_own_id: bool, at_home: bool
    ) -> DataFrame:
        """Return each task's top hits above the per-query thresholds.

        Scans each query's nearest pivot if ``at_home`` is true, and the other pivots otherwise.
        """
        query_table = SideTable.write(queries, "queries")
        pivots = self.pivots

        def effective_bytes(batch: pa.RecordBatch) -> int:
            return max(batch.nbytes, _INDEX_BYTES // _ANNULI_PER_BATCH)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            single_rows = (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            )
            for table in gather(single_rows, _INDEX_BYTES, effective_bytes):
                annuli = Annuli(table, pivots.value)
                for block in query_table.blocks(_QUERIES_PER_BATCH):
                    if at_home:
                        block = block.filter(
                            pc.is_in(block["pivot"], table["pivot"].unique())
                        )
                    yield annuli.search(block, k, skip_own_id, at_home)

        return self.annuli.mapInArrow(scan_partition, HITS_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr("bigint(vec_id)", "CAST(vector AS array<bigint>)")
    return typed.filter(F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull))


def _fit_pivots(
    vectors: DataFrame, n_rows: int, n_dims: int, n_pivots: int
) -> np.ndarray:
    sample_size = min(n_pivots * _SAMPLE_PER_PIVOT, _SAMPLE_VALUES // n_dims + 1)
    sample_key = random_fraction("pivots", SEED, "vec_id")
    sampled_rows = (
        vectors.filter(sample_key * n_rows < 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    sample = to_padded_matrix(sampled_rows["vector"], n_dims).astype(float)
    pivots = sample[:n_pivots].copy() if len(sample) else np.zeros((1, n_dims))
    for _ in range(_LLOYD_STEPS):
        nearest = _find_nearest_pivots(sample, pivots)
        sums = np.zeros_like(pivots)
        counts = np.bincount(nearest, minlength=len(pivots))[:, None]
        np.add.at(sums, nearest, sample)
        np.divide(sums, counts, out=pivots, where=counts > 0)
    return pivots


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    half_sq_norms = (pivots**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // _QUERIES_PER_BATCH + 1)
    return np.concatenate(
        [(chunk @ pivots.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _with_pivots(vectors: DataFrame, pivots: Broadcast) -> DataFrame:
    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_padded_matrix(batch["vector"], pivots.value.shape[1]).astype(
                float
            )
            nearest = _find_nearest_pivots(points, pivots.value)
            distances = np.linalg.norm(points - pivots.value[nearest], axis=1)
            names = [*batch.schema.names, "pivot", "distance"]
            yield pa.record_batch([*batch.columns, nearest, distances], names)

    schema = "vec_id bigint, vector array<bigint>, pivot bigint, distance double"
    return vectors.mapInArrow(assign_pivots, schema)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
