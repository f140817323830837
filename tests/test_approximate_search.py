import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from citerate.functions.distances import find_nearest_pairs
from citerate.functions.vectors import is_valid_vector, to_matrix
from citerate.operators.retrieval import cells as cell_training
from citerate.operators.retrieval import neighbours
from citerate.operators.retrieval.approximate import choose_probe_count
from citerate.operators.retrieval.cells import train_and_assign_cells, train_cells
from citerate.operators.retrieval.neighbours import NeighbourJoin
from citerate.operators.retrieval.regions import Regions
from citerate.plans.search import build_approximate_index, open_retriever, search_index
from citerate.plugins.encoders import HashingEncoder
from citerate.queries import chat, chat_sql, indexing_sql, search, search_sql
from citerate.queries.workspace import Workspace
from tests.support.building import make_dataframe
from tests.support.comparing import rows_of, run_sql


def squared_distances(left, right):
    return np.array([np.square(right - vector).sum(axis=1) for vector in left])


def collect_embedding_matrix(df):
    return to_matrix(df.toArrow()["embedding"]).astype(float)


@pytest.fixture(scope="module")
def space(spark, data_dir):
    return Workspace(spark, data_dir)


@pytest.fixture(scope="module")
def passages(space):
    return collect_embedding_matrix(space.retriever().passages)


@pytest.fixture(scope="module")
def cells(spark, data_dir):
    return search.train_index_cells(spark, data_dir).toArrow().sort_by("cell_id")


def test_trained_cells_are_non_empty_and_converged(cells, passages):
    centroids = to_matrix(cells["centroid"])
    scores = squared_distances(passages, centroids)
    nearest = scores.argmin(axis=1)
    cost = scores.min(axis=1)
    assert cells["cell_id"].to_pylist() == list(
        range(math.ceil(math.sqrt(len(passages))))
    )
    assert cells["n_passages"].to_pylist() == np.bincount(nearest).tolist()
    assert min(cells["n_passages"].to_pylist()) > 0
    assert cells["cost"].to_pylist() == pytest.approx(np.bincount(nearest, cost))
    means = np.array(
        [passages[nearest == cell].mean(axis=0) for cell in range(len(centroids))]
    )
    assert np.square(passages - means[nearest]).sum() >= 0.99 * cost.sum()


def test_cell_count_is_capped_at_distinct_vector_count(spark):
    vectors = [([0.0, 1.0],), ([-0.0, 1.0],), ([0.1, 0.7],)] * 30
    trained = train_cells(make_dataframe(spark, "embedding array<float>", vectors))
    assert sorted(trained.sizes) == [30, 60]
    assert trained.costs.sum() == 0


def test_empty_cells_are_reseeded(spark, monkeypatch):
    distant_seeds = np.array([[0.0], [1e6], [2e6]])
    monkeypatch.setattr(cell_training, "_distinct_seeds", lambda *_: distant_seeds)
    vectors = make_dataframe(
        spark, "embedding array<float>", [([float(n)],) for n in range(9)]
    )
    assert len(train_cells(vectors).sizes.nonzero()[0]) == 3


def test_training_partitions_are_capped_at_default_parallelism(spark, monkeypatch):
    input_dfs = []
    sum_cells = cell_training._sum_cells
    monkeypatch.setattr(
        cell_training,
        "_sum_cells",
        lambda *args: input_dfs.append(args[0]) or sum_cells(*args),
    )
    n_cores = spark.sparkContext.defaultParallelism
    vectors = spark.range(0, 600, 1, 3 * n_cores).selectExpr(
        "array(float(id % 3)) embedding"
    )
    trained = train_cells(vectors)
    assert sorted(zip(trained.centroids[:, 0], trained.sizes)) == [
        (0, 200),
        (1, 200),
        (2, 200),
    ]
    assert {df.rdd.getNumPartitions() for df in input_dfs} == {n_cores}


def test_regions_reach_high_recall_with_few_distance_computations():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(50, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.5, (2500, 32)
    )
    vectors = centroids[rng.integers(2500, size=400)] + rng.normal(0, 0.2, (400, 32))
    regions = Regions.around(centroids)
    blocks = regions.blocks(vectors)
    n_distances = (
        len(regions.centres)
        + sum(len(row_ids) * len(cell_ids) for row_ids, cell_ids in blocks) / 400
    )
    assert n_distances == pytest.approx(4 * math.sqrt(len(centroids)), rel=0.1)
    nearest = find_nearest_pairs(vectors, centroids, 1, blocks).candidate
    assert (
        nearest == squared_distances(vectors, centroids).argmin(axis=1)
    ).mean() > 0.97


def test_empty_region_is_dropped_after_reassignment():
    regions = Regions(np.array([[0.0], [5.0], [9.0]]), np.array([0, 1, 2, 2]))
    centres, region_by_cell = regions.after_moving(np.array([1]), np.array([[8.0]]))
    assert (centres.tolist(), region_by_cell.tolist()) == ([[0.0], [9.0]], [0, 1, 1, 1])


@pytest.mark.parametrize(("strict", "n_full_passes"), [(False, 0), (True, 1)])
def test_exhaustive_pass_runs_only_in_strict_mode(
    space, monkeypatch, strict, n_full_passes
):
    regions_per_pass = []
    sum_cells = cell_training._sum_cells
    monkeypatch.setattr(
        cell_training,
        "_sum_cells",
        lambda *args: regions_per_pass.append(args[2]) or sum_cells(*args),
    )
    trained, assigned_df = train_and_assign_cells(
        space.retriever().passages, strict=strict
    )
    assert (
        sum(regions is None for regions in regions_per_pass)
        == n_full_passes
        < len(regions_per_pass)
    )
    assert rows_of(assigned_df.groupBy("cell_id").count()) == list(
        enumerate(trained.sizes)
    )


@pytest.mark.parametrize(
    ("query", "exact_sql", "key"),
    [
        (search.knn_join_approx, search_sql.KNN_JOIN, "probe_id"),
        (search.search_approx, search_sql.SEARCH_DOCUMENTS, "query_id"),
    ],
    ids=["vectors", "questions"],
)
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_recall_is_at_least_90_percent(spark, request, tables, query, exact_sql, key):
    input_dir = request.getfixturevalue(tables)
    approx = query(spark, input_dir).toPandas()
    exact = run_sql(exact_sql, input_dir).to_pandas()
    assert Counter(zip(approx[key], approx["rank"])) == Counter(
        zip(exact[key], exact["rank"])
    )
    assert not approx.duplicated([key, "passage_id"]).any()
    kth_score = approx[key].map(exact.groupby(key)["score"].max())
    assert (approx["score"] <= kth_score + 1e-9).mean() >= 0.9
    joined = approx.merge(exact, on=[key, "passage_id"])
    assert joined["score_x"].to_numpy() == pytest.approx(joined["score_y"].to_numpy())


def test_probe_count_is_higher_for_unclustered_vectors(spark):
    rng, probe_counts = np.random.default_rng(0), []
    for spacing in (30, 0):
        centres = spacing * rng.normal(size=(20, 48))
        vectors = centres.repeat(20, axis=0) + rng.normal(size=(400, 48))
        df = make_dataframe(spark, "c int, embedding array<double>", enumerate(vectors))
        trained, candidates = train_and_assign_cells(df)
        join = NeighbourJoin(5, ["q"], ["c"])
        queries = df.withColumnRenamed("c", "q")
        probe_counts.append(choose_probe_count(join, queries, candidates, trained))
    assert probe_counts[0] <= 4 < 10 <= probe_counts[1]


@pytest.mark.parametrize(
    ("n_cells", "size", "n_tasks"), [(4, 10, 1), (40, 10, 1), (4, 50, 2)]
)
def test_shuffle_size_scales_with_probed_cells_not_index_size(
    spark, monkeypatch, n_cells, size, n_tasks
):
    monkeypatch.setattr(neighbours, "_CANDIDATES_PER_TASK", 50)
    rows = [(c, c % n_cells, [float(c)]) for c in range(n_cells * size)]
    candidates = make_dataframe(
        spark, "c int, _group int, embedding array<float>", rows
    )
    query = make_dataframe(
        spark, "q int, _group array<int>, embedding array<float>", [(0, [0, 1], [0.0])]
    )
    emitted = rows_of(
        NeighbourJoin(3, ["q"], ["c"])._by_side_table(query)(candidates), "c"
    )
    assert len(emitted) == 3 * n_tasks
    assert emitted[:3] == [(0,), (1,), (n_cells,)]


def test_recall_report_matches_brute_force(spark, data_dir, space, cells, passages):
    queries = collect_embedding_matrix(
        space.table("query_vectors").where(is_valid_vector(F.col("embedding"), 384))
    )
    centroids = to_matrix(cells["centroid"])
    scores = squared_distances(queries, passages)
    cell_ids = squared_distances(passages, centroids).argmin(axis=1)
    probe_rank = (
        squared_distances(queries, centroids)
        .argsort(axis=1)
        .argsort(axis=1)[:, cell_ids]
    )
    is_true_neighbour = scores <= np.sort(scores, axis=1)[:, 4:5]
    report = sorted(search.search_recall_report(spark, data_dir).collect())
    assert [row[:2] for row in report] == [
        (n, len(queries)) for n in (1, 2, 4, 8, 16, 32)
    ]
    for row in report:
        is_probed = probe_rank < row.n_probe
        assert row.recall == pytest.approx(
            np.minimum((is_true_neighbour & is_probed).sum(axis=1), 5).mean() / 5
        )
        assert row.compared_share == pytest.approx(is_probed.mean())


def test_temporary_index_files_are_sorted_by_cell_id(spark, space):
    files = search._build_approximate_retriever(space).index.inputFiles()
    cell_ids = [
        spark.read.parquet(file).toArrow()["cell_id"].to_pylist() for file in files
    ]
    assert any(cell_ids) and cell_ids == list(map(sorted, cell_ids))


def test_stored_index_rejects_mismatched_encoder_or_dimension(spark, space, tmp_path):
    build_approximate_index(spark, space.settings(), str(tmp_path), n_cells=4)
    settings = space.settings(index_location=str(tmp_path), approximate=True)
    assert len(open_retriever(spark, settings).cells) == 4
    for encoder in (HashingEncoder(384, "other"), HashingEncoder(128, "base-384")):
        with pytest.raises(ValueError, match="holds base-384 vectors of width 384"):
            open_retriever(spark, replace(settings, encoder=encoder))
    with pytest.raises(ValueError, match="has no cells"):
        open_retriever(spark, space.settings(approximate=True))


def test_approximate_search_skips_exact_pass_and_is_batch_independent(
    space, monkeypatch, capsys
):
    settings = space.approximate_settings()
    questions = space.table("questions")
    monkeypatch.delattr(NeighbourJoin, "prepare")
    batch_hits = rows_of(search_index(questions, settings))
    single_query_hits = search_index(
        questions.where(F.col("query_id") == batch_hits[0][0]), settings
    )
    single_query_hits.explain("formatted")
    assert "PushedFilters: [In(cell_id" in capsys.readouterr().out
    assert rows_of(single_query_hits) == batch_hits[:3]


def test_appended_chunks_are_assigned_to_nearest_cells(spark, data_dir, space, cells):
    updated_cells = (
        search.grow_index_cells(spark, data_dir).toArrow().sort_by("cell_id")
    )
    updated_index = run_sql(indexing_sql.APPEND_INDEX, data_dir)
    new_chunks = updated_index.filter(updated_index["passage_id"].is_null()).select(
        ["text"]
    )
    vectors = collect_embedding_matrix(
        space.encoder.embed(spark.createDataFrame(new_chunks))
    )
    scores = squared_distances(vectors, to_matrix(cells["centroid"]))
    nearest = scores.argmin(axis=1)
    cost = scores.min(axis=1)
    assert updated_cells["n_passages"] == cells["n_passages"]
    assert (
        updated_cells["n_added"].to_pylist()
        == np.bincount(nearest, minlength=len(cells)).tolist()
    )
    assert updated_cells["added_cost"].to_pylist() == pytest.approx(
        np.bincount(nearest, cost, len(cells))
    )


def test_approximate_chat_mostly_matches_exact_chat(spark, data_dir):
    approx = chat.chat_from_approx_index(spark, data_dir).toArrow().to_pandas()
    exact = run_sql(chat_sql.CHAT, data_dir).to_pandas()
    joined = approx.merge(exact, on=["conv_id", "turn", "n_earlier"]).sort_values(
        ["conv_id", "turn"]
    )
    assert len(joined) == len(approx) == len(exact) and set(approx["n_hits"]) == {0, 3}
    first_turns = joined[joined["n_earlier"] == 0]
    assert (first_turns["answer_x"] == first_turns["answer_y"]).mean() >= 0.85

    statement = f"""WITH {search_sql.SEARCHABLE_CTE}, {search_sql.hits("SELECT text FROM chat_turns")}
        SELECT conv_id, turn, list(passage_id ORDER BY rank) AS ids, max(score) AS last_score
        FROM (SELECT DISTINCT * FROM chat_turns) AS said JOIN hits ON said.text = question
        GROUP BY ALL"""
    exact_hits_by_turn = {
        row[:2]: row
        for row in run_sql(statement, data_dir).to_pandas().itertuples(False)
    }
    is_true_neighbour = []
    diverged_conv_ids = set()
    n_follow_up_turns = 0
    for row in joined.itertuples():
        if expected := exact_hits_by_turn.get((row.conv_id, row.turn)):
            is_true_neighbour += [
                hit["score"] <= expected.last_score + 1e-9 for hit in row.hits
            ]
            if [hit["passage_id"] for hit in row.hits] != list(expected.ids):
                diverged_conv_ids.add(row.conv_id)
        assert (row.answer_x == row.answer_y) or row.conv_id in diverged_conv_ids
        n_follow_up_turns += row.n_earlier > 0 and row.conv_id not in diverged_conv_ids
    assert np.mean(is_true_neighbour) >= 0.9 and n_follow_up_turns > 20
