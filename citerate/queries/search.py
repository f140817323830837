"""Exact and approximate nearest-neighbour search."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.functions.vectors import is_finite, is_valid_vector
from citerate.operators.retrieval.approximate import (
    build_recall_report,
    tune_probe_count,
)
from citerate.operators.retrieval.cells import (
    compute_cell_growth,
    train_and_assign_cells,
)
from citerate.operators.retrieval.neighbours import NeighbourJoin
from citerate.operators.retrieval.search import PASSAGE_ORDER, Retriever
from citerate.plans import indexing, search
from citerate.plugins.encoders import HashingEncoder
from citerate.queries.workspace import Workspace
from citerate.runtime import store
from citerate.sources.index import VectorIndex
from citerate.streaming.retrieval import read_standing_hits, start_standing_search

_TEXT_HIT_COLUMNS = (
    "query_id",
    "rank",
    "passage_id",
    "score",
    "source",
    "page",
    "text",
)
_VECTOR_HIT_COLUMNS = ("probe_id", "rank", "passage_id", "score")
_CELL_COLUMNS = ("cell_id", "centroid", "n_passages", "cost")
_VECTOR_NEIGHBOURS = 5


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest indexed passages for each question."""
    workspace = Workspace(spark, data_dir)
    return search.search_index(
        workspace.table("questions"), workspace.settings()
    ).select(*_TEXT_HIT_COLUMNS)


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest indexed vectors for each query vector using exact search."""
    workspace = Workspace(spark, data_dir)
    retriever = workspace.retriever(top_k=_VECTOR_NEIGHBOURS)
    return retriever.search_vectors(
        workspace.table("query_vectors"), "probe_id"
    ).select(*_VECTOR_HIT_COLUMNS)


def knn_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's three nearest neighbours with a self-join; neither side is broadcast."""
    vectors = (
        Workspace(spark, data_dir)
        .table("embeddings")
        .filter(is_finite(F.col("embedding")))
    )
    join = NeighbourJoin(3, ["vec_id"], ["neighbour_id"], broadcast_bytes=0)
    return join.exact(vectors, vectors.withColumnRenamed("vec_id", "neighbour_id"))


def knn_join_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate neighbours for each query vector, probing only its nearest cells."""
    workspace = Workspace(spark, data_dir)
    retriever = _build_approximate_retriever(workspace)
    cells = tune_probe_count(retriever.cells, retriever.index, workspace.encoder)
    hits = replace(retriever, cells=cells).search_vectors(
        workspace.table("query_vectors"), "probe_id"
    )
    return hits.select(*_VECTOR_HIT_COLUMNS)


def train_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each passage under its exact nearest centroid and return each cell's size and cost."""
    return (
        _build_strict_index(Workspace(spark, data_dir))
        .centroids()
        .select(*_CELL_COLUMNS)
    )


def grow_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly loaded pages to trained cells and report each cell's growth and fit."""
    workspace = Workspace(spark, data_dir)
    _build_strict_index(workspace)
    settings = workspace.settings(index_location=workspace.output("index"))
    index = indexing.append_pages(workspace.table("doc_pages").distinct(), settings)
    new_passages = index.rows().filter(F.col("passage_id").isNull())
    return compute_cell_growth(index.centroids().select(*_CELL_COLUMNS), new_passages)


def search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and reload an approximate index, then retrieve three passages for each question."""
    workspace = Workspace(spark, data_dir)
    hits = search.search_index(
        workspace.table("questions"), workspace.approximate_settings()
    )
    return hits.select(*_TEXT_HIT_COLUMNS)


def search_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall versus search cost for 1 to 32 probed cells."""
    workspace = Workspace(spark, data_dir)
    retriever = _build_approximate_retriever(workspace, strict=True)
    queries = workspace.table("query_vectors").filter(
        is_valid_vector(F.col("embedding"), workspace.encoder.width)
    )
    join = NeighbourJoin(_VECTOR_NEIGHBOURS, ["probe_id"], ["passage_id"])
    return build_recall_report(join, queries, retriever.passages, retriever.cells)


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest chunks of an unindexed corpus for each benchmark text.

    Texts are embedded as hashed word counts.
    """
    workspace = Workspace(spark, data_dir)
    join = NeighbourJoin(3, ["item_id"], ["doc_id", "chunk_no", "source"], decimals=9)
    return search.search_unindexed(
        workspace.table("benchmark").distinct(),
        workspace.table("documents"),
        HashingEncoder(value_type="double"),
        join,
    )


def standing_search_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all passages and return the final top three hits for each question."""
    workspace = Workspace(spark, data_dir)
    questions = workspace.table("questions")
    output_path = workspace.output("hits")
    start_standing_search(
        workspace.stream("passages"),
        questions,
        workspace.encoder,
        output_path,
        workspace.run(),
    ).awaitTermination()
    return read_standing_hits(spark, questions, output_path)


def _build_strict_index(workspace: Workspace) -> VectorIndex:
    output_path = workspace.output("index")
    return search.build_approximate_index(
        workspace.spark, workspace.settings(), output_path, strict=True
    )


def _build_approximate_retriever(
    workspace: Workspace, strict: bool = False
) -> Retriever:
    exact_retriever = workspace.retriever(top_k=_VECTOR_NEIGHBOURS)
    vectors = exact_retriever.passages.select(
        *PASSAGE_ORDER, "text", "encoder", "embedding"
    )
    cells, assigned_vectors = train_and_assign_cells(vectors, strict=strict)
    # Sort by cell; otherwise every block a search reads would hold a few rows from each cell.
    sorted_vectors = store(assigned_vectors.sortWithinPartitions("cell_id"), "cells")
    return replace(exact_retriever, index=sorted_vectors, cells=cells)
