"""Jobs that run exact or approximate nearest-neighbour search over a stored index."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.functions.vectors import is_searchable
from citerate.operators.retrieval.approximate import tune_probe_count
from citerate.operators.retrieval.cells import train_and_assign_cells
from citerate.operators.retrieval.chunking import Splitter, split_pages
from citerate.operators.retrieval.neighbours import NeighbourJoin
from citerate.operators.retrieval.search import Retriever, deduplicate_questions
from citerate.plugins.encoders import Encoder
from citerate.runtime import materialize, store
from citerate.settings import Settings
from citerate.sources.index import VectorIndex


def open_retriever(spark: SparkSession, settings: Settings) -> Retriever:
    """Return a retriever over the stored vectors that match the configured encoder and dimension.

    Search is exact unless ``settings.approximate`` is set, in which case cells trained for a
    different encoder are rejected.
    """
    index = VectorIndex(spark, settings.index_location)
    cells = None
    if settings.approximate:
        cells = index.cells_to_search(settings.encoder)
        cells = replace(cells, n_probe=settings.n_probe or cells.n_probe)
    return Retriever(index.rows(), settings.encoder, settings.top_k, cells)


def search_index(questions: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``settings.top_k`` nearest passages for each question, one row per hit."""
    return open_retriever(questions.sparkSession, settings).search(
        deduplicate_questions(questions)
    )


def build_approximate_index(
    spark: SparkSession,
    settings: Settings,
    output_path: str | None = None,
    n_cells: int | None = None,
    strict: bool = False,
) -> VectorIndex:
    """Train cells on the searchable passages and write the index by cell, in place by default.

    The number of cells to probe is tuned and saved with the index. Later indexing jobs assign new
    passages to these cells without retraining. With ``strict``, all current and future passages
    are assigned to their exact nearest centroid, at the cost of comparing against every centroid.
    """
    source = VectorIndex(spark, settings.index_location)
    encoder = settings.encoder
    index_df = source.rows()
    searchable = is_searchable(encoder.name, encoder.width)
    cells, assigned_df = train_and_assign_cells(
        index_df.filter(searchable), n_cells, strict
    )
    assigned_df = store(assigned_df, "cells")
    cells = tune_probe_count(cells, assigned_df, encoder)
    unsearchable_df = index_df.filter(~searchable).withColumn("cell_id", F.lit(None))
    target = VectorIndex(spark, output_path or settings.index_location)
    target.replace_trained(
        assigned_df.unionByName(unsearchable_df), source.files(), cells, encoder
    )
    return target


def search_unindexed(
    questions: DataFrame,
    documents: DataFrame,
    encoder: Encoder,
    neighbour_join: NeighbourJoin,
    splitter: Splitter = Splitter(),
) -> DataFrame:
    """Chunk, embed and search a corpus without an index. Both inputs need a ``text`` column."""
    has_vector = F.col("embedding").isNotNull()
    queries = materialize(encoder.embed(questions).filter(has_vector))
    chunks = encoder.embed(split_pages(documents.hint("rebalance"), splitter)).filter(
        has_vector
    )
    return neighbour_join.exact(queries, chunks)
