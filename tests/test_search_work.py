"""Bounds on the input size, I/O, comparison count and memory usage of search tasks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citerate.functions import distances
from citerate.functions.sketches import SketchFilter
from citerate.functions.vectors import from_matrix, to_sorted_matrix
from citerate.operators.retrieval import neighbours
from citerate.operators.retrieval.neighbours import NeighbourJoin
from tests.support.building import make_dataframe
from tests.support.comparing import rows_of
from tests.test_neighbours import (
    brute_force_knn,
    search_with_sketches,
    generate_topic_vectors,
)


def test_candidates_per_task_are_capped(spark):
    candidates = spark.range(300_000).selectExpr(
        "id c", "array(float(id)) embedding", "1 _group"
    )
    query = make_dataframe(
        spark, "q int, _group array<int>, embedding array<float>", [(0, [1], [0.0])]
    )
    result_df = NeighbourJoin(1, ["q"], ["c"])._by_side_table(query)(candidates)
    assert rows_of(result_df, "c") == [(0,), (150_000,)]


def test_sketch_filter_yields_few_large_blocks_despite_outliers():
    queries, candidates = np.split(
        generate_topic_vectors(13100, 0.6).astype(np.float32), [1100]
    )
    candidates[::20] = (candidates[::20] + candidates[1::20]) / 2
    limits = distances.find_nearest_pairs(queries, candidates, 1).score
    unpruned_blocks = [(np.arange(len(queries)), np.arange(len(candidates)))]
    blocks = list(SketchFilter(queries).narrow(candidates, unpruned_blocks, limits))
    assert len(blocks) < len(candidates) / 120
    assert sum(len(left) * len(right) for left, right in blocks) < 0.11 * 1100 * len(
        candidates
    )
    assert np.array_equal(
        distances.find_nearest_pairs(queries, candidates, 1, blocks).score, limits
    )


def test_long_sketches_prune_borderline_candidates():
    queries, candidates = np.split(
        generate_topic_vectors(9000, 1.0).astype(np.float32), [1100]
    )
    actual, compared_fraction = search_with_sketches(queries, candidates, 5)
    assert actual == list(zip(*distances.find_nearest_pairs(queries, candidates, 5)))
    assert compared_fraction < 0.33


@pytest.mark.parametrize("offset", [0, 30])
def test_long_sketches_keep_all_neighbours_when_bounds_are_tight(offset):
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(48, 12)))[0].T
    grid = rng.integers(2, size=(1800, 12)) * [40, 40, *[1] * 10] @ axes
    queries, candidates = np.split((grid + offset).astype(np.float32), [1100])
    expected = [
        (q, c, score) for q, _, c, score in brute_force_knn(queries, candidates, 5)
    ]
    assert search_with_sketches(queries, candidates, 5)[0] == expected


def test_queries_probing_same_cells_are_colocated(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_task_count", lambda queries: 4)
    query_rows = [
        (q, [q % 8 + 8, q % 8] if q < 80 else [20], [0.0]) for q in range(160)
    ]
    candidate_rows = [(cell, cell, [float(cell)]) for cell in range(21)]
    search = NeighbourJoin(1, ["q"], ["c"])._by_side_table(
        make_dataframe(
            spark, "q int, _group array<int>, embedding array<float>", query_rows
        )
    )
    result_df = search(
        make_dataframe(
            spark, "c int, _group int, embedding array<float>", candidate_rows
        )
    )
    task_candidates = rows_of(
        result_df.select(F.spark_partition_id().alias("task"), "c")
    )
    assert len(set(task_candidates)) <= 9 + 3
    assert np.bincount([task for task, _ in task_candidates]).max() <= 45


def test_task_skips_unprobed_cells(spark):
    vectors = np.random.default_rng(3).random((12000, 256), np.float32)
    ids = np.arange(12000)
    candidates = pa.table(
        {"c": ids, "embedding": from_matrix(vectors), "_group": ids // 300}
    )
    [split] = neighbours._StoredCandidates.write(
        spark.createDataFrame(candidates).coalesce(1), 2
    )
    scanned_ids = pa.Table.from_batches(split.batches([39, 7]))["c"].to_numpy()
    assert np.isin(ids[np.isin(ids // 300, [7, 39])], scanned_ids).all()
    assert len(scanned_ids) < len(ids) / 3


@pytest.mark.parametrize(("most_queries", "n_tasks"), [(10, 16), (30, 8), (40, 8)])
def test_small_query_partitions_share_a_split_scan(
    spark, monkeypatch, most_queries, n_tasks
):
    monkeypatch.setattr(neighbours, "_task_count", lambda queries: 4)
    monkeypatch.setattr(neighbours, "_CANDIDATES_PER_TASK", 25)
    monkeypatch.setattr(neighbours, "_STREAMED_QUERIES", most_queries)
    candidates = spark.range(100).selectExpr(
        "id c", "array(float(id)) embedding", "1 _group"
    )
    queries = candidates.filter("c < 40").selectExpr(
        "c q", "embedding", "array(1) _group"
    )
    result_df = NeighbourJoin(1, ["q"], ["c"])._by_side_table(queries)(candidates)
    assert result_df.rdd.getNumPartitions() == n_tasks
    assert rows_of(result_df.filter("score = 0"), "q", "c") == [
        (q, q) for q in range(40)
    ]


@pytest.mark.parametrize("n_candidates", [50, 200])
def test_pairs_per_task_are_capped(spark, monkeypatch, n_candidates):
    monkeypatch.setattr(neighbours, "_task_count", lambda queries: 4)
    monkeypatch.setattr(neighbours, "_PAIRS_PER_TASK", 500, raising=False)
    candidates = spark.range(n_candidates).selectExpr(
        "id c", "array(float(id)) embedding", "1 _group"
    )
    queries = candidates.filter("c < 40").selectExpr(
        "c q", "embedding", "array(1) _group"
    )
    all_pairs_df = NeighbourJoin(n_candidates, ["q"], ["c"])._by_side_table(queries)(
        candidates
    )
    result_rows = rows_of(
        all_pairs_df.select("q", "c", F.spark_partition_id().alias("task"))
    )
    assert [(q, c) for q, c, _ in result_rows] == list(np.ndindex(40, n_candidates))
    assert np.bincount([task for *_, task in result_rows]).max() <= 500


def test_stored_candidates_use_lz4_compression(spark):
    df = (
        spark.range(8)
        .selectExpr("id c", "array(float(id)) embedding", "1 _group")
        .coalesce(1)
    )
    [split] = neighbours._StoredCandidates.write(df, 1)
    [codec] = (
        file.metadata.row_group(0).column(1).compression
        for file in split.table._files()
    )
    assert codec.startswith("LZ4")


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_distance_estimates_above_limit_are_not_kept_in_memory():
    vectors = np.random.default_rng(4).random((8200, 8), np.float32)
    limits = np.zeros(len(vectors))
    pairs, peak_bytes = measure_peak_memory(
        lambda: distances.find_nearest_pairs(vectors, vectors[::41], 1, limits=limits)
    )
    assert list(zip(*pairs)) == [(41 * c, c, 0) for c in range(200)]
    assert peak_bytes < 8200 * 200 * 4 / 3


def test_to_sorted_matrix_makes_a_single_copy():
    rng = np.random.default_rng(5)
    vectors = rng.random((3000, 128), np.float32)
    order = rng.permutation(3000)
    list_array = from_matrix(vectors)
    chunks = pa.chunked_array(
        [list_array[:0], list_array[:1], list_array[1:1200], list_array[1200:]]
    )
    matrix, peak_bytes = measure_peak_memory(lambda: to_sorted_matrix(chunks, order))
    assert matrix.dtype == np.float32 and np.array_equal(matrix, vectors[order])
    assert peak_bytes < 1.1 * vectors.nbytes


def test_limit_duplicate_vectors_does_not_copy_input():
    vectors = np.random.default_rng(6).random((8000, 128), np.float32)
    vectors[::1000] = 0.5
    retained_indices, peak_bytes = measure_peak_memory(
        lambda: distances.limit_duplicate_vectors(vectors, np.arange(8000), 2)
    )
    assert np.setdiff1d(np.arange(8000), retained_indices).tolist() == list(
        range(2000, 8000, 1000)
    )
    assert peak_bytes < vectors.nbytes / 3
