"""Queries that build and maintain a vector index from documents."""

from pyspark.sql import DataFrame, SparkSession

from citerate.operators.retrieval import chunking, pages
from citerate.plans import indexing
from citerate.queries.workspace import Workspace
from citerate.sources.folders import FileFilter, PackedFolder
from citerate.sources.index import VectorIndex
from citerate.streaming.retrieval import start_indexing

_CHANGED_CHUNK_COLUMNS = (
    "source",
    "page",
    "chunk_no",
    "text",
    "embedding",
    "change_id",
)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document page, plus an error row for each unreadable file."""
    folder = PackedFolder(Workspace(spark, data_dir).table("doc_files"))
    return pages.extract_pages(folder.files(spark, FileFilter()))


def split_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page into overlapping chunks, preserving the page metadata."""
    chunks = chunking.split_pages(
        Workspace(spark, data_dir).table("doc_pages").distinct()
    )
    return chunks.select("page_id", "chunk_no", "source", "page", "title", "text")


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the full text of each page."""
    workspace = Workspace(spark, data_dir)
    texts = workspace.table("doc_pages").select("page_id", "text").distinct()
    return workspace.encoder.embed(texts).select("page_id", "embedding")


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the document folder and read the chunks back from the stored index."""
    index = indexing.index_folder(spark, Workspace(spark, data_dir).folder_settings())
    return index.rows().select(
        "source", "page", "chunk_no", "chunk_id", "text", "embedding"
    )


def append_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored passages to a new index and append the chunks of newly loaded pages."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.settings(index_location=workspace.output("index"))
    indexing.import_passages(workspace.table("passages"), settings)
    index = indexing.append_pages(workspace.table("doc_pages").distinct(), settings)
    return index.rows().select(
        "passage_id", "source", "page", "title", "text", "encoder"
    )


def read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passages compatible with the encoder and report why the others are rejected."""
    workspace = Workspace(spark, data_dir)
    return indexing.check_index(
        spark, workspace.settings(), workspace.output("rejected")
    )


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the folder, merge subsequent file upserts and deletes, and return the chunks."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.folder_settings()
    indexing.index_folder(spark, settings)
    index = indexing.merge_changes(workspace.table("file_changes"), settings)
    return indexing.rows_with_change(index).select(*_CHANGED_CHUNK_COLUMNS)


def quarantined_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unreadable file and its error after applying file upserts and deletes."""
    workspace = Workspace(spark, data_dir)
    return indexing.unreadable_files(
        workspace.table("file_changes"), workspace.folder_settings()
    )


def index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index from a stream of file changes and return its chunks."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.settings(index_location=workspace.output("index"))
    start_indexing(
        workspace.stream("file_changes"), settings, workspace.run()
    ).awaitTermination()
    index = VectorIndex(spark, settings.index_location)
    return indexing.rows_with_change(index).select(*_CHANGED_CHUNK_COLUMNS)


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored passages and return each with its original row count."""
    workspace = Workspace(spark, data_dir)
    compacted_df = indexing.compact_index(
        spark, workspace.settings(), workspace.output("index")
    )
    return compacted_df.select("passage_id", "source", "page", "n_copies")


def reembed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed passages whose vectors are not searchable and return the migrated index rows."""
    workspace = Workspace(spark, data_dir)
    migrated_df = indexing.migrate_index(
        spark,
        workspace.settings(),
        workspace.output("index"),
        workspace.output("quarantine"),
    )
    return migrated_df.select("passage_id", "encoder", "embedding", "reembedded")
