import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citerate.functions import distances, sketches
from citerate.functions.sketches import SketchFilter
from citerate.operators.retrieval import neighbours
from citerate.operators.retrieval.neighbours import NeighbourJoin
from citerate.runtime import BROADCAST_BYTES
from tests.support.building import make_dataframe
from tests.support.comparing import rows_of

BOTH_STRATEGIES = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 0], ids=["few", "many"]
)


def brute_force_knn(queries, candidates, k, pair_filter=lambda query, candidate: True):
    for query, vector in enumerate(queries):
        scores = np.square(candidates.astype(float) - vector.astype(float)).sum(axis=1)
        ranked = sorted(
            (score, c) for c, score in enumerate(scores) if pair_filter(query, c)
        )
        yield from (
            (query, rank, c, score) for rank, (score, c) in enumerate(ranked[:k], 1)
        )


def generate_vectors_with_duplicates(seed, n_rows, n_dims=6):
    """Generate random vectors in which every third row is identical."""
    vectors = (
        np.random.default_rng(seed).normal(size=(n_rows, n_dims)).astype(np.float32)
    )
    vectors[::3] = 0.5
    return vectors


@settings(max_examples=300, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    n_candidates=st.integers(1, 300),
    k=st.integers(1, 8),
    scale=st.sampled_from([1e-30, 1e-20, 1e-4, 1, 1e14, 1e30]),
    offset=st.sampled_from([0, 1, 1e4]),
    coarse=st.booleans(),
)
def test_prefiltering_preserves_exact_neighbours(
    seed, n_candidates, k, scale, offset, coarse
):
    vectors = np.random.default_rng(seed).normal(size=(n_candidates + 5, 9))
    vectors = (((vectors.round() if coarse else vectors) + offset) * scale).astype(
        np.float32
    )
    vectors[-1] *= 1000
    queries, candidates = vectors[:6], vectors[5:]
    expected = [
        (q, c, score) for q, _, c, score in brute_force_knn(queries, candidates, k)
    ]
    assert list(zip(*distances.find_nearest_pairs(queries, candidates, k))) == expected


def test_ties_are_broken_by_index_across_small_batches(monkeypatch):
    monkeypatch.setattr(distances, "_PAIRS_PER_PRODUCT", 16)
    queries = np.zeros((5, 40), np.float32)
    candidates = np.eye(40, dtype=np.float32)
    blocks = [(np.arange(5), np.arange(20, 40)), (np.arange(5), np.arange(20))]
    assert (
        distances.find_nearest_pairs(queries, candidates, 2, blocks).candidate.tolist()
        == [0, 1] * 5
    )


def test_duplicate_vectors_are_limited_to_first_k_occurrences():
    vectors = np.array([[1], [2], [1], [1], [2], [3], [2]], np.float32)
    assert distances.limit_duplicate_vectors(vectors, np.arange(7), 2).tolist() == [
        0,
        1,
        2,
        4,
        5,
    ]


@BOTH_STRATEGIES
def test_exact_join_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(neighbours, "_STREAMED_QUERIES", 20)
    queries = generate_vectors_with_duplicates(1, 70)
    candidates = generate_vectors_with_duplicates(2, 400)
    hits = NeighbourJoin(4, ["q"], ["c"], broadcast_bytes=limit).exact(
        make_dataframe(spark, "q int, embedding array<float>", enumerate(queries)),
        make_dataframe(
            spark, "c bigint, embedding array<float>", enumerate(candidates)
        ).repartition(5),
    )
    assert rows_of(hits) == list(brute_force_knn(queries, candidates, 4))


@BOTH_STRATEGIES
def test_cell_join_searches_only_probed_cells(spark, monkeypatch, limit):
    monkeypatch.setattr(neighbours, "_MIN_BLOCK_ROWS", 20)
    queries = generate_vectors_with_duplicates(3, 40)
    candidates = generate_vectors_with_duplicates(4, 300)
    probes = [[q % 5, 5, 99] for q in range(40)]
    cells = [min(c % 9, 5) for c in range(300)]
    left = zip(range(40), probes, queries)
    right = zip(range(300), cells, candidates)
    hits = NeighbourJoin(3, ["q"], ["c"], broadcast_bytes=limit).in_cells(
        make_dataframe(spark, "q int, probes array<int>, embedding array<float>", left),
        make_dataframe(spark, "c int, cell_id int, embedding array<float>", right),
    )
    expected = brute_force_knn(
        queries, candidates, 3, lambda q, c: cells[c] in probes[q]
    )
    assert rows_of(hits) == list(expected)


@BOTH_STRATEGIES
def test_ties_are_broken_by_id_columns_with_nulls_last(spark, limit):
    ids = [(None, "a"), (2, "\N{GRINNING FACE}"), (2, "\N{FULLWIDTH TILDE}"), (1, None)]
    rows = [(*key, f"text {index}", [1.0]) for index, key in enumerate(ids)]
    candidates = make_dataframe(
        spark, "a int, b string, text string, embedding array<float>", rows
    )
    hits = NeighbourJoin(9, ["q"], ["a", "b"], broadcast_bytes=limit).exact(
        make_dataframe(spark, "q int, embedding array<float>", [(0, [3.0])]),
        candidates,
        payload=candidates.drop("embedding"),
    )
    expected = [(rank, f"text {4 - rank}", 4.0) for rank in (1, 2, 3, 4)]
    assert rows_of(hits, "rank", "text", "score") == expected


@BOTH_STRATEGIES
def test_exact_join_plan_avoids_cross_join(spark, capsys, limit):
    vectors = make_dataframe(
        spark,
        "q int, embedding array<float>",
        enumerate(generate_vectors_with_duplicates(5, 9)),
    )
    join = NeighbourJoin(2, ["q"], ["c"], broadcast_bytes=limit)
    join.exact(vectors, vectors.withColumnRenamed("q", "c")).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert plan.count("Exchange") == 1


def test_task_emits_k_rows_per_query_regardless_of_batch_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    queries = generate_vectors_with_duplicates(6, 5)
    candidates = generate_vectors_with_duplicates(7, 200)
    left = make_dataframe(session, "q int, embedding array<float>", enumerate(queries))
    right = make_dataframe(
        session, "c int, embedding array<float>", enumerate(candidates)
    ).coalesce(1)
    search = NeighbourJoin(4, ["q"], ["c"])._by_broadcast(
        left.selectExpr("*", "array(6) _group")
    )
    emitted = search(right.selectExpr("*", "6 _group").sortWithinPartitions(-right.c))
    expected = brute_force_knn(queries, candidates, 4)
    assert rows_of(emitted) == sorted((q, c, score) for q, _, c, score in expected)


def test_probing_more_cells_does_not_shuffle_more_rows(spark, monkeypatch):
    def search_without_ranking(self, search, group, candidates):
        return search(candidates.select("c", "embedding", group.alias("_group")))

    monkeypatch.setattr(NeighbourJoin, "_rank", search_without_ranking)
    queries = generate_vectors_with_duplicates(8, 30)
    candidates = generate_vectors_with_duplicates(9, 200)
    left = [(q, list(range(40)), vector) for q, vector in enumerate(queries)]
    right = [(c, c % 40, vector) for c, vector in enumerate(candidates)]
    emitted = NeighbourJoin(3, ["q"], ["c"], broadcast_bytes=0).in_cells(
        make_dataframe(spark, "q int, probes array<int>, embedding array<float>", left),
        make_dataframe(spark, "c int, cell_id int, embedding array<float>", right),
    )
    expected = brute_force_knn(queries, candidates, 3)
    assert rows_of(emitted) == sorted((q, c, score) for q, _, c, score in expected)


def test_stored_candidates_preserve_dimension_and_precision(spark):
    rows = [(0, [0.1]), (1, [0.1, 0.2]), (2, [0.3]), (3, [0.1, 0.2, 0.3])]
    vectors = make_dataframe(spark, "q int, embedding array<double>", rows).coalesce(1)
    candidates = vectors.withColumnRenamed("q", "c")
    join = NeighbourJoin(2, ["q"], ["c"])
    hits = join.exact(vectors.filter("q != 2"), candidates.filter("c < 3"))
    assert rows_of(hits) == [
        (0, 1, 0, 0.0),
        (0, 2, 2, (0.3 - 0.1) ** 2),
        (1, 1, 1, 0.0),
    ]
    assert join.exact(vectors, candidates.limit(0)).isEmpty()


def generate_topic_vectors(n_rows, noise):
    rng = np.random.default_rng(0)
    topics = rng.normal(size=(12, 64))[rng.integers(12, size=n_rows)]
    return topics + noise * rng.normal(size=(n_rows, 64))


def search_with_sketches(queries, candidates, k, decimals=None):
    """Return the nearest pairs and the fraction of all pairs whose full vectors were compared."""
    upper_bounds = np.full(len(queries), np.inf)
    pair_counts = []

    def iter_blocks():
        unpruned_blocks = [(np.arange(len(queries)), np.arange(len(candidates)))]
        for query_ids, candidate_ids in SketchFilter(queries).narrow(
            candidates, unpruned_blocks, upper_bounds
        ):
            pair_counts.append(len(query_ids) * len(candidate_ids))
            yield query_ids, candidate_ids

    pairs = distances.find_nearest_pairs(
        queries, candidates, k, iter_blocks(), decimals, upper_bounds
    )
    return list(zip(*pairs)), sum(pair_counts) / len(queries) / len(candidates)


def test_sketches_prune_most_comparisons():
    queries, candidates = np.split(
        generate_topic_vectors(9000, 0.4).astype(np.float32), [1100]
    )
    actual, compared_fraction = search_with_sketches(queries, candidates, 3)
    assert actual == list(zip(*distances.find_nearest_pairs(queries, candidates, 3)))
    assert compared_fraction < 0.25


def test_distant_clusters_are_pruned_without_comparing_sketches(monkeypatch):
    pair_counts = []
    lowest_products = sketches._lowest_products

    def lowest_products_spy(left, right):
        pair_counts.append(len(left) * len(right))
        return lowest_products(left, right)

    monkeypatch.setattr(sketches, "_lowest_products", lowest_products_spy)
    queries, candidates = np.split(
        generate_topic_vectors(12000, 0.4).astype(np.float32), [4000]
    )
    actual, _ = search_with_sketches(queries, candidates, 3)
    assert actual == list(zip(*distances.find_nearest_pairs(queries, candidates, 3)))
    assert sum(pair_counts) < 0.2 * len(queries) * len(candidates)


@pytest.mark.parametrize(
    ("n_axes", "offset"), [(0, 0), (1, 0), (1, 300), (2, 0), (3, 30)]
)
def test_tight_bounds_preserve_exact_neighbours(n_axes, offset):
    rng = np.random.default_rng(n_axes)
    grid = rng.integers(-40, 40, (1800, n_axes)) @ rng.normal(size=(n_axes, 32))
    queries, candidates = np.split((grid + offset).astype(np.float32), [1100])
    expected = [
        (q, c, score) for q, _, c, score in brute_force_knn(queries, candidates, 4)
    ]
    assert search_with_sketches(queries, candidates, 4)[0] == expected


@pytest.mark.parametrize(
    ("noise", "scale", "offset"),
    [
        (0, 1, 0),
        (0.2, 1, 0),
        (9, 1, 0),
        (0.4, 1e-25, 0),
        (0.4, 1e9, 1e2),
        (0.4, 1e30, 0),
    ],
)
def test_sketches_preserve_exact_neighbours(noise, scale, offset):
    vectors = ((generate_topic_vectors(1900, noise).round() + offset) * scale).astype(
        np.float32
    )
    vectors[[0, -1]] *= 100
    vectors[[1, -2]] = 0
    queries = vectors[:1100]
    candidates = vectors[1000:]
    expected = [
        (q, c, score) for q, _, c, score in brute_force_knn(queries, candidates, 4)
    ]
    assert search_with_sketches(queries, candidates, 4)[0] == expected


def test_sketches_preserve_pairs_tied_after_rounding():
    queries, candidates = np.split(generate_topic_vectors(3000, 0.4) / 8, [1100])
    expected = distances.find_nearest_pairs(queries, candidates, 3, decimals=1)
    assert search_with_sketches(queries, candidates, 3, decimals=1)[0] == list(
        zip(*expected)
    )


@pytest.mark.parametrize("n_stretches", [1, 4])
def test_task_count_scales_with_candidate_count(spark, monkeypatch, n_stretches):
    monkeypatch.setattr(neighbours, "_CANDIDATES_PER_TASK", 50)
    monkeypatch.setattr(neighbours, "_MIN_BLOCK_ROWS", 10)
    monkeypatch.setattr(neighbours, "_STREAMED_QUERIES", 10)
    queries = generate_vectors_with_duplicates(10, 20)
    candidates = generate_vectors_with_duplicates(11, 50 * n_stretches - 1)
    left = make_dataframe(spark, "q int, embedding array<float>", enumerate(queries))
    right = make_dataframe(
        spark, "c int, embedding array<float>", enumerate(candidates)
    ).repartition(3)
    join = NeighbourJoin(4, ["q"], ["c"], broadcast_bytes=0)
    search = join._by_side_table(left.selectExpr("*", "array(6) _group"))
    assert (
        search(right.selectExpr("*", "6 _group")).rdd.getNumPartitions()
        == 2 * n_stretches
    )
    assert rows_of(join.exact(left, right)) == list(
        brute_force_knn(queries, candidates, 4)
    )
