import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citerate.llm import queries, queries_sql
from citerate.llm.annuli import NO_ID, NO_SCORE, Annuli
from citerate.llm.pivot_index import PivotIndex, quantize
from tests.support.comparing import assert_same_rows, rows_of, run_sql


def vector_frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def brute_force_search(rows, query_rows, k, skip_own_id=True):
    for query_id, query in sorted(query_rows):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if not (skip_own_id and vec_id == query_id)
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 8))[rng.integers(12, size=n_rows)]
    points += rng.normal(0, 0.1, (n_rows, 8))
    return (256 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )


def test_query_matches_sql(spark, data_dir):
    expected = run_sql(queries_sql.TOP_INNER_PRODUCTS, data_dir)
    assert_same_rows(queries.top_inner_products(spark, data_dir), expected)


@pytest.mark.parametrize("shape", ["hot vector", "uneven lengths", "ties"])
def test_search_matches_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    matrix = generate_clustered_vectors(1500)
    if shape == "hot vector":
        matrix[::3] = matrix[0]
    elif shape == "uneven lengths":
        matrix *= rng.integers(0, 40, (1500, 1))
    else:
        matrix = rng.integers(-1, 2, (1500, 3))
    rows = list(zip(rng.permutation(1500).tolist(), matrix.tolist()))
    index = PivotIndex.build(vector_frame(spark, rows), annulus_rows=16)
    neighbors_df = index.search(vector_frame(spark, rows[:60]), 5, skip_own_id=True)
    assert rows_of(neighbors_df) == list(brute_force_search(rows, rows[:60], 5))


def test_bounds_prune_most_candidates_for_clustered_vectors(spark):
    matrix = generate_clustered_vectors(4000)
    index = PivotIndex.build(
        vector_frame(spark, list(enumerate(matrix.tolist()))), annulus_rows=32
    )
    annuli = Annuli(index.annuli.toArrow(), index.pivots.value)
    query_rows = [
        {
            "query_id": i,
            "vector": v,
            "pivot": -1,
            "bar_score": NO_SCORE,
            "bar_id": NO_ID,
        }
        for i, v in enumerate(matrix[:100].tolist())
    ]
    assert (
        len(annuli.search(pa.Table.from_pylist(query_rows), 5, False, at_home=False))
        == 500
    )
    assert annuli.n_scored < 0.25 * 100 * 4000


def test_handles_edge_case_vectors(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (1, [1, 2]),
        (2, [0, 0]),
        (3, []),
        (4, [3]),
        (5, [-1, -2, 9]),
        (6, [large_value, large_value - 2]),
    ]
    invalid_rows = [(7, None), (8, [1, None]), (None, [5, 5])]
    df = vector_frame(spark, [*valid_rows, valid_rows[0], *invalid_rows])
    df = df.withColumns(
        dict.fromkeys(["pivot", "score", "rank", "query_id"], F.lit("extra"))
    )
    neighbors_df = PivotIndex.build(df).search(df, 10)
    assert rows_of(neighbors_df) == list(
        brute_force_search([*valid_rows, valid_rows[0]], valid_rows, 10, False)
    )


def test_large_components_score_exactly_and_overflow_raises(spark):
    df = vector_frame(spark, [(1, [3, 1]), (2, [2**60 + 1, 1]), (3, [-(2**60), 0])])
    index = PivotIndex.build(df)
    rows = rows_of(index.search(df.filter("vec_id = 1"), 3))
    assert [row[2:] for row in rows] == [(2, 3 * 2**60 + 4), (1, 10), (3, -3 * 2**60)]
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        index.search(df.filter("vec_id = 2"), 3).collect()


def test_quantize_nulls_non_finite_values_and_raises_on_overflow(spark):
    def quantize_vectors(*vectors):
        df = spark.createDataFrame(list(zip(vectors)), "embedding array<float>")
        return [
            row[0] for row in df.select(quantize(F.col("embedding"), 256)).collect()
        ]

    values = [0.5, -0.001, math.nan, math.inf, -math.inf, None]
    assert quantize_vectors(values, None) == [[128, -1, None, None, None, None], None]
    with pytest.raises(Exception, match="too large to quantise"):
        quantize_vectors([3e38])


def test_handles_empty_inputs_and_single_vector(spark):
    single_vector_df = vector_frame(spark, [(1, [1, 2])])
    index = PivotIndex.build(single_vector_df)
    assert index.search(single_vector_df, 3, skip_own_id=True).count() == 0
    assert index.search(single_vector_df.limit(0), 3).count() == 0
    assert (
        PivotIndex.build(single_vector_df.limit(0)).search(single_vector_df, 3).count()
        == 0
    )
