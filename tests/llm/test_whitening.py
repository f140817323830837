import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citerate.llm import queries, queries_sql
from citerate.llm.eigenpairs import (
    compute_eigenpairs,
    refine_eigenvectors,
    single_precision_eigenvectors,
)
from citerate.llm.whitening import MAX_WIDTH, Whitening
from tests.support.building import make_dataframe
from tests.support.comparing import assert_same_rows, rows_of, run_sql

SPECTRA = {
    "apart": np.arange(1.0, 41),
    "pairs": np.repeat(np.arange(1.0, 21), 2) + np.tile([0, 1e-9], 20),
    "clusters within clusters": 1
    + np.add.outer([0, 1e-7, 1], np.arange(8) * 1e-12).ravel(),
    "every gap": np.cumsum(np.logspace(-15, 0, 40)),
    "graded": np.logspace(-14, 0, 40),
    "repeated": np.repeat([0.0, 2.0, 5.0], 10),
    "all equal": np.full(30, 3e-200),
    "huge": np.array([1e150]),
    "wide": np.random.default_rng(0).random(300),
}


def make_matrix_with_spectrum(eigenvalues):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)).Q
    matrix = axes * eigenvalues @ axes.T
    return (matrix + matrix.T) / 2, axes


def reference_whitening(vectors, n_components):
    distinct = np.unique(vectors, axis=0)
    eigenvalues, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    eigenvalues = eigenvalues[::-1]
    axes = axes[:, ::-1][:, :n_components]
    axes *= np.sign(axes[abs(axes).argmax(axis=0), np.arange(n_components)])
    whitened = (
        (vectors - distinct.mean(axis=0)) @ axes / np.sqrt(eigenvalues[:n_components])
    )
    return whitened, eigenvalues[:n_components] / eigenvalues.sum()


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    expected = np.sort(SPECTRA[name])[::-1]
    matrix, _ = make_matrix_with_spectrum(expected)
    values, vectors = compute_eigenpairs(matrix)
    assert abs(values - expected).max() < 1e-13 * expected[0]
    assert abs(matrix @ vectors - vectors * values).max() < 1e-13 * expected[0]
    assert abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_refinement_step_doubles_precision_and_defers_clustered_eigenvalues():
    matrix, axes = make_matrix_with_spectrum(np.array([1, 2, 3, 3 + 1e-9, 4, 5]) / 8)

    def compute_errors(vectors):
        return np.linalg.norm(abs(axes.T @ vectors) - np.eye(6), axis=0)

    initial = single_precision_eigenvectors(matrix)
    refined, clusters = refine_eigenvectors(matrix, initial)
    assert (
        compute_errors(initial).min() > 1e-9
        and compute_errors(refined)[[0, 1, 4, 5]].max() < 1e-13
    )
    assert [sorted(cluster) for cluster in clusters] == [[2, 3]] and compute_errors(
        refined
    )[2] > 1e-3
    assert compute_errors(compute_eigenpairs(matrix).vectors[:, ::-1]).max() < 1e-5


def test_query_matches_reference_whitening(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.floor(256 * np.array(table["embedding"].to_pylist()))
    whitened, explained = reference_whitening(vectors, 4)
    result = queries.whitened_components(spark, data_dir)
    actual = result.toPandas().sort_values(["vec_id", "component"])
    assert actual["component"].tolist() == [1, 2, 3, 4] * len(table)
    np.testing.assert_allclose(actual["whitened"], whitened.ravel(), atol=1e-10)
    np.testing.assert_allclose(
        actual["explained"], np.tile(explained, len(table)), rtol=1e-12
    )
    assert (
        actual["identity_error"].nunique() == 1
        and 0 < actual["identity_error"].max() < 1e-12
    )


def test_deviations_match_sql_with_invalid_and_duplicate_vectors(spark, tmp_path):
    valid = np.random.default_rng(0).normal(size=(40, 6)).tolist()
    invalid = [
        None,
        *([value] + [0.0] * 5 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    df = make_dataframe(spark, "embeddings", enumerate([*valid, *valid[:9], *invalid]))
    pq.write_table(df.toArrow(), tmp_path / "embeddings.parquet")
    last_component = queries.whitened_components(spark, str(tmp_path)).where(
        "component = 4"
    )
    expected = run_sql(queries_sql.CENTRED_DEVIATIONS, str(tmp_path))
    assert_same_rows(last_component.select("vec_id", "n", "deviation"), expected)
    assert (len(expected), expected["n"][0].as_py()) == (49, 40)


def test_whitening_is_invariant_to_duplicates_and_large_offset(spark):
    vectors = (
        np.random.default_rng(2).normal(size=(200, 5)) * [900, 90, 30, 9, 3]
    ).astype(int)
    vectors = np.vstack([vectors, vectors[[0] * 100]])
    df = make_dataframe(
        spark, "id int, vector array<bigint>", enumerate((vectors + 10**15).tolist())
    )
    model = Whitening.fit(df.repartition(5))
    whitened, explained = reference_whitening(vectors, 5)
    actual = [values for _, values in rows_of(model.apply(df), "id", "whitened")]
    np.testing.assert_allclose(actual, whitened, atol=1e-9)
    np.testing.assert_allclose(model.explained, explained)
    assert model.centre.sums == (vectors[:200].sum(axis=0) + 200 * 10**15).tolist()


def test_short_vectors_zero_variance_axes_ties_and_column_name_collisions(spark):
    vectors = [
        [1.0],
        [1.0, 0.0, -0.0],
        [-1.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [],
        None,
        [math.nan],
    ]
    df = make_dataframe(
        spark, "id int, vector array<float>", [*enumerate(vectors), (None, [1.0])]
    )
    df = df.withColumns(
        dict.fromkeys(["pos", "col", "row", "Whitened"], F.lit("extra"))
    )
    model = Whitening.fit(df)
    assert (model.centre.n, *model.variances) == pytest.approx((5, 0.4, 0.4))
    actual = rows_of(model.apply(df), "id", "whitened", "pos")
    squared_norms = [values and math.hypot(*values) ** 2 for _, values, _ in actual]
    assert squared_norms == pytest.approx([2.5] * 6 + [0, None, None])
    too_wide_df = make_dataframe(spark, "vector array<float>", [([1.0] * 4,)])
    assert model.apply(too_wide_df).first().whitened is None


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.5, 0.25]] * 2], ids=["none", "null", "one"]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    make_dataframe(spark, "embeddings", enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.whitened_components(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("kind", "offset"), [("bigint", 10**17), ("double", 0.1)])
def test_saved_model_round_trips_and_detects_drift(spark, tmp_path, kind, offset):
    vectors = np.random.default_rng(3).integers(-(10**6), 10**6, size=(300, 5))
    train_df, scaled_df = (
        make_dataframe(
            spark,
            f"id int, vector array<{kind}>",
            enumerate([*(v + offset).tolist(), None]),
        )
        for v in (vectors, 2 * vectors)
    )
    model = Whitening.fit(train_df, n_components=3)
    model.save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))
    assert loaded.centre == model.centre and (loaded.explained == model.explained).all()
    assert rows_of(loaded.apply(train_df)) == rows_of(model.apply(train_df))
    errors = [
        loaded.identity_error(df) for df in (train_df, scaled_df, train_df.limit(0))
    ]
    assert errors == pytest.approx([0, 3, 0], abs=1e-4)


def test_model_fitted_on_empty_input_round_trips(spark, tmp_path):
    Whitening.fit(make_dataframe(spark, "vector array<float>", [])).save(
        spark, str(tmp_path)
    )
    assert Whitening.load(spark, str(tmp_path)).axes.shape == (0, 0)


def test_fit_rejects_vectors_exceeding_max_width(spark):
    with pytest.raises(ValueError, match="at most 4096"):
        Whitening.fit(
            spark.range(1).select(F.array_repeat("id", MAX_WIDTH + 1).alias("vector"))
        )
