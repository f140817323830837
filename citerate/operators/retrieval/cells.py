"""Cluster vectors with k-means to form the cells of an inverted file (IVF) index.

This is Lloyd's algorithm with two guarantees that search relies on and MLlib's ``KMeans`` does
not provide: it returns the requested number of cells, and none is empty. Each iteration
broadcasts the centroids and shuffles only per-cell sums.

Vectors are assigned to cells through ``Regions``, which occasionally misses the nearest centroid.
Search accounts for this because the probe count is tuned on the actual assignments.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.functions.distances import Pairs, find_nearest_pairs
from citerate.functions.memory import with_memory_release
from citerate.functions.vectors import from_matrix, to_matrix
from citerate.operators.retrieval.regions import Regions
from citerate.operators.sampling import SEED, random_bits
from citerate.runtime import materialize

# Fits sqrt(n) centroids for n = 100 billion vectors of dimension 384.
MAX_CENTROID_BYTES = 2**30
# A region's centre is stored only on the row of its first cell.
CELLS_SCHEMA = """cell_id int, centroid array<double>, n_passages bigint, cost double, n_probe int,
    region int, region_centre array<double>"""

_MAX_PASSES = 100
# Rebuild regions early on, while centroids move most, then freeze them so the cost cannot increase.
_REGROUPING_PASSES = 3
# In every iteration, each task shuffles one row of partial sums per cell, however small its input.
_VECTORS_PER_SUM = 256
_SUMS_SCHEMA = """cell_id int, n_passages bigint, cost double, total array<double>,
    farthest_score double, farthest array<double>"""


@dataclass(frozen=True)
class Cells:
    """Centroids ordered by cell id, with each cell's size and sum of squared distances.

    A search probes the ``n_probe`` cells nearest to each query. Without ``regions``, assignment is
    strict: each vector is compared with all centroids and assigned to the nearest one.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    n_probe: int = 1
    regions: Regions | None = None

    def __len__(self) -> int:
        return len(self.centroids)

    @classmethod
    def from_frame(cls, cells: DataFrame) -> "Cells":
        _check_broadcast_size(cells.agg(F.sum(F.size("centroid"))).first()[0] or 0)
        table = cells.toArrow().sort_by("cell_id")
        sizes = table["n_passages"].to_numpy()
        costs = table["cost"].to_numpy()
        n_probe = max(table["n_probe"].to_pylist(), default=1)
        centres = table.sort_by("region")["region_centre"].drop_null()
        regions = (
            Regions(to_matrix(centres), table["region"].to_numpy())
            if len(centres)
            else None
        )
        return cls(to_matrix(table["centroid"]), sizes, costs, n_probe, regions)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        columns = {
            "cell_id": np.arange(len(self), dtype=np.int32),
            "centroid": from_matrix(self.centroids),
            "n_passages": self.sizes,
            "cost": self.costs,
            "n_probe": np.full(len(self), self.n_probe, np.int32),
        }
        if self.regions:
            centres, region_ids = self.regions
            is_repeated_region = ~np.isin(
                columns["cell_id"], np.unique(region_ids, return_index=True)[1]
            )
            columns["region"] = region_ids
            columns["region_centre"] = from_matrix(centres).take(
                pa.array(region_ids, mask=is_repeated_region)
            )
        return spark.createDataFrame(pa.table(columns))

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's assigned ``cell_id``, breaking ties by the lowest id."""
        broadcast = vectors.sparkSession.sparkContext.broadcast(
            (self.centroids, self.regions)
        )

        @F.arrow_udf("int")
        def assign_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            assignments = (
                _homes(to_matrix(embeddings), *broadcast.value)
                for embeddings in batches
            )
            return with_memory_release(
                pa.array(pairs.candidate, pa.int32()) for pairs in assignments
            )

        return vectors.withColumn(
            "cell_id", assign_cell.asNondeterministic()("embedding")
        )

    def probe(self, queries: DataFrame, n_probe: int) -> DataFrame:
        """Add ``probes``, the ids of the ``n_probe`` nearest non-empty cells, nearest first.

        Each query is compared with all centroids, which costs about as much as probing one more cell.
        """
        non_empty_ids = np.flatnonzero(self.sizes).astype(np.int32)
        broadcast = queries.sparkSession.sparkContext.broadcast(
            (non_empty_ids, self.centroids[non_empty_ids])
        )

        @F.arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            cell_ids, centroids = broadcast.value
            pairs = find_nearest_pairs(to_matrix(vectors), centroids, n_probe)
            return from_matrix(cell_ids[pairs.candidate].reshape(len(vectors), -1))

        return queries.withColumn(
            "probes", find_nearest_cells.asNondeterministic()("embedding")
        )

    def resized(self, counts: DataFrame) -> "Cells":
        """Return a copy with sizes taken from a DataFrame of one ``count`` per ``cell_id``."""
        counts_table = counts.toArrow()
        sizes = np.zeros(len(self), np.int64)
        sizes[counts_table["cell_id"].to_numpy()] = counts_table["count"].to_numpy()
        return replace(self, sizes=sizes)


def compute_cell_growth(centroids: DataFrame, added: DataFrame) -> DataFrame:
    """Add each cell's count of new vectors (``n_added``) and their sum of squared distances."""
    squared_diffs = F.zip_with(
        "embedding", "centroid", lambda value, centre: (value - centre) ** 2
    )
    cost = F.aggregate(squared_diffs, F.lit(0.0), lambda total, x: total + x)
    # Safe to broadcast: training rejects centroids that exceed the broadcast size limit.
    sums = (
        added.join(F.broadcast(centroids), "cell_id")
        .groupBy("cell_id")
        .agg(F.count("*").alias("n_added"), F.sum(cost).alias("added_cost"))
    )
    return centroids.join(sums, "cell_id", "left").fillna(0, ["n_added", "added_cost"])


def train_and_assign_cells(
    rows: DataFrame, n_cells: int | None = None, strict: bool = False
) -> tuple[Cells, DataFrame]:
    """Train cells on rows with a valid ``embedding``, and add each row's ``cell_id``.

    The input is read twice. Only the vectors are materialized for training, and they are
    rebalanced only if there are fewer partitions than cores.
    """
    vectors = rows.select("embedding")
    if (
        vectors.rdd.getNumPartitions()
        < rows.sparkSession.sparkContext.defaultParallelism
    ):
        vectors = vectors.hint("rebalance")
    cells = train_cells(materialize(vectors), n_cells, strict)
    return cells, cells.assign(rows)


def train_cells(
    vectors: DataFrame,
    n_cells: int | None = None,
    strict: bool = False,
    tolerance: float = 0.01,
    seed: int = SEED,
) -> Cells:
    """Cluster an ``embedding`` column of valid vectors, scanning it once per iteration.

    ``n_cells`` defaults to the square root of the row count and is capped at the number of
    distinct vectors. Training converges when moving every centroid to the mean of its cell would
    reduce the total cost by a fraction of at most ``tolerance``. If ``strict`` is set, training
    then continues without regions, which usually takes one more iteration.
    """
    n_vectors, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if n_vectors == 0:
        return Cells(np.empty((0, 0)), np.empty(0, np.int64), np.empty(0))
    n_cells = n_cells or math.isqrt(n_vectors - 1) + 1
    _check_broadcast_size(n_cells * dimension)
    centroids = _distinct_seeds(vectors, n_cells, seed)
    regions = Regions.around(centroids)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    vectors = vectors.coalesce(
        max(n_cores, n_vectors // (len(centroids) * _VECTORS_PER_SUM))
    )
    for iteration in range(1, _MAX_PASSES + 1):
        sums = _sum_cells(vectors, centroids, regions)
        non_empty_ids = sums["cell_id"].to_numpy()
        sizes = sums["n_passages"].to_numpy()
        costs = sums["cost"].to_numpy()
        means = to_matrix(sums["total"]) / sizes[:, None]
        cost_reduction = sizes @ np.square(means - centroids[non_empty_ids]).sum(axis=1)
        if (
            len(non_empty_ids) == len(centroids)
            and cost_reduction <= tolerance * costs.sum()
        ):
            if regions is None or not strict:
                return Cells(centroids, sizes, costs, regions=regions)
            regions = None
        centroids[non_empty_ids] = means
        reinitialized_ids = _reinitialize_empty_cells(centroids, sums)
        if regions and iteration < _REGROUPING_PASSES:
            regions = Regions.around(centroids)
        elif regions:
            regions = regions.after_moving(
                reinitialized_ids, centroids[reinitialized_ids]
            )
    raise RuntimeError(f"the cells did not settle within {_MAX_PASSES} passes")


def _reinitialize_empty_cells(centroids: np.ndarray, sums: pa.Table) -> np.ndarray:
    """Reseed empty cells with the vectors farthest from their centroids and return the cell ids."""
    empty_ids = np.setdiff1d(np.arange(len(centroids)), sums["cell_id"])[: len(sums)]
    outliers = sums.sort_by([("farthest_score", "descending")])["farthest"][
        : len(empty_ids)
    ]
    centroids[empty_ids] = to_matrix(outliers).reshape(
        len(empty_ids), centroids.shape[1]
    )
    return empty_ids


def _homes(
    vectors: np.ndarray, centroids: np.ndarray, regions: Regions | None
) -> Pairs:
    return find_nearest_pairs(
        vectors, centroids, 1, regions.blocks(vectors) if regions else None
    )


def _check_broadcast_size(n_values: int) -> None:
    if 8 * n_values > MAX_CENTROID_BYTES:
        raise ValueError(
            "the centroids are too large to broadcast; ask for fewer cells"
        )


def _distinct_seeds(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """Sample up to ``count`` distinct vectors. Only their hashes are shuffled to select them."""
    hashed_vectors = vectors.withColumn(
        "ticket", random_bits("cells", seed, "embedding")
    )
    lowest_hashes = (
        hashed_vectors.select("ticket").distinct().orderBy("ticket").limit(count)
    )
    sample = hashed_vectors.filter(
        F.col("ticket") <= lowest_hashes.agg(F.max("ticket")).first()[0]
    )
    table = sample.dropDuplicates(["ticket"]).toArrow().sort_by("ticket")
    return to_matrix(table["embedding"]).astype(np.float64)


def _sum_cells(
    vectors: DataFrame, centroids: np.ndarray, regions: Regions | None
) -> pa.Table:
    """Return one row of sums per non-empty cell, ordered by cell id."""
    broadcast = vectors.sparkSession.sparkContext.broadcast((centroids, regions))

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = (
            _sum_batch(to_matrix(batch["embedding"]), *broadcast.value)
            for batch in batches
        )
        return with_memory_release(_merge_sums(sums))

    partial_sums = vectors.mapInArrow(sum_batches, _SUMS_SCHEMA)
    sums = (
        partial_sums.repartition("cell_id")
        .mapInArrow(_merge_sums, _SUMS_SCHEMA)
        .toArrow()
    )
    broadcast.unpersist()
    return sums.sort_by("cell_id")


def _sum_batch(
    vectors: np.ndarray, centroids: np.ndarray, regions: Regions | None
) -> pa.RecordBatch:
    _, cell, score = _homes(vectors, centroids, regions)
    return _sum_by_cell(
        cell, np.ones(len(cell), np.int64), score, vectors, score, vectors
    )


def _merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge batches of partial sums incrementally, keeping at most one row per cell as state."""

    def to_numpy_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            to_matrix(c) if pa.types.is_list(c.type) else c.to_numpy()
            for c in batch.columns
        ]

    merged: list[pa.RecordBatch] = []
    for batch in batches:
        columns = zip(*map(to_numpy_columns, [*merged, batch]))
        merged = [_sum_by_cell(*map(np.concatenate, columns))]
    yield from merged


def _sum_by_cell(
    cell: np.ndarray,
    size: np.ndarray,
    cost: np.ndarray,
    total: np.ndarray,
    farthest_score: np.ndarray,
    farthest: np.ndarray,
) -> pa.RecordBatch:
    order = np.lexsort((-farthest_score, cell))
    cells, starts = np.unique(cell[order], return_index=True)
    totals = [
        total[rows].sum(axis=0, dtype=np.float64)
        for rows in np.split(order, starts[1:])
    ]
    return pa.record_batch(
        {
            "cell_id": cells.astype(np.int32),
            "n_passages": np.add.reduceat(size[order], starts),
            "cost": np.add.reduceat(cost[order], starts),
            "total": from_matrix(np.stack(totals)),
            "farthest_score": farthest_score[order[starts]],
            "farthest": from_matrix(farthest[order[starts]].astype(np.float64)),
        }
    )
