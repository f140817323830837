"""Persistent storage for the vector index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citerate.functions.vectors import is_searchable
from citerate.operators.retrieval.cells import CELLS_SCHEMA, Cells
from citerate.plugins.encoders import Encoder
from citerate.runtime import broadcast_if_small, materialize
from citerate.sources.keyed import BucketedSummary
from citerate.sources.stored import COMMIT, ROWS, Commit, Parts, StoredTable
from citerate.sources.tables import conform_to_schema, empty_frame

INDEX_SCHEMA = """passage_id bigint, chunk_id string, source string, page int, chunk_no int,
    title string, text string, encoder string, embedding array<float>, cell_id int"""

_FILES = "files"
_FILES_SCHEMA = """source string, changed_at timestamp, change_id bigint, fingerprint string,
    stamp string, error string, supersedes boolean"""
_CENTROIDS = "centroids"
_CENTROIDS_SCHEMA = f"{CELLS_SCHEMA}, encoder string"
_SIZES = "cell_sizes"
_SIZES_SCHEMA = "cell_id int, count bigint"
# Each entry holds either a source's file record for one commit, or its row count in one cell.
_LEDGER_SCHEMA = (
    f"source string, written string, record struct<{_FILES_SCHEMA}>, {_SIZES_SCHEMA}"
)


class VectorIndex:
    """A table of passages and their embeddings, with metadata about their source files.

    Imported passages have a ``passage_id``; chunks produced by this library have a ``chunk_id``.
    Updates are merge-on-read: when a file is modified or deleted, its record ``supersedes`` the
    rows from earlier commits, and readers filter those out. Write cost therefore scales with the
    change rather than the index. Small commits are compacted, and only ``replace`` rewrites the
    base commit. A plain Parquet table of passages can also be opened read-only.

    An update reads only the data for the affected files. It looks up their records and per-cell
    row counts in a ledger that is hash-bucketed by ``source``.

    Once cells are trained, the index also supports approximate search. Its data files are then
    sorted by cell, new rows are assigned to a cell, and every commit records the cell sizes.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._table = StoredTable(spark, location)
        self._ledger = BucketedSummary(
            self._table, "source", _LEDGER_SCHEMA, self._ledger_entries
        )

    def is_written(self) -> bool:
        return bool(self._table.commits())

    def rows(self, extra_columns: str = "") -> DataFrame:
        """Return all current rows, searchable or not. ``extra_columns`` extends the DDL schema."""
        schema = ", ".join(filter(None, [INDEX_SCHEMA, extra_columns]))
        if self._table.holds_other_files():
            return self.spark.read.schema(schema).parquet(self._table.location)
        return self._rows_of(self._table.commits(), schema)

    def searchable(self, encoder: Encoder) -> DataFrame:
        """Return the rows that have a valid embedding from ``encoder``."""
        return self.rows().filter(is_searchable(encoder.name, encoder.width))

    def files(self) -> DataFrame:
        """Return the latest record for each file. Deleted files have a null ``fingerprint``."""
        if not self.is_written():
            return empty_frame(self.spark, _FILES_SCHEMA)
        return self._table.latest(["source"], _FILES_SCHEMA, _FILES)

    def files_of(self, sources: DataFrame) -> DataFrame:
        """Look up the latest file records for ``sources``, for a job about to update them."""
        records = self._ledger.rows_of(sources).filter(F.col("record").isNotNull())
        latest_record = F.max_by("record", "written").alias("record")
        return records.groupBy("source").agg(latest_record).select("record.*")

    def quarantine(self) -> DataFrame:
        """Return the files whose current content is unreadable, with the error for each."""
        return (
            self.files()
            .filter(F.col("error").isNotNull())
            .select("source", "change_id", "error")
        )

    def centroids(self) -> DataFrame | None:
        """Return one row per cell with its size and cost at training time, or None if untrained."""
        base = self._table.commits()[:1]
        if not (base and self._table.has_part(_CENTROIDS, *base)):
            return None
        return self._table.read_commits(base, _CENTROIDS_SCHEMA, _CENTROIDS).drop(
            COMMIT
        )

    def cells(self, encoder: Encoder) -> Cells | None:
        """Load the trained cells, if any. Raise ValueError on an encoder or dimension mismatch."""
        centroids = self.centroids()
        if centroids is None:
            return None
        stored = centroids.select("encoder", F.size("centroid")).first()
        if stored and tuple(stored) != (encoder.name, encoder.width):
            raise ValueError(
                f"the index at {self._table.location} holds {stored[0]} vectors of width "
                f"{stored[1]}, not {encoder.name} vectors of width {encoder.width}"
            )
        return Cells.from_frame(centroids)

    def cells_to_search(self, encoder: Encoder) -> Cells:
        """Return the cells with their current sizes, since deletions may have emptied some."""
        cells = self.cells(encoder)
        if cells is None:
            raise ValueError(
                f"the index at {self._table.location} has no cells; train them first"
            )
        return cells.resized(self._sizes())

    def add(
        self, rows: DataFrame, encoder: Encoder, files: DataFrame | None = None
    ) -> None:
        """Commit rows embedded by ``encoder``, together with their file records."""
        cells = self.cells(encoder)
        stale_counts = empty_frame(self.spark, _SIZES_SCHEMA)
        if files is not None and self.is_written():
            files, stale_counts = self._supersede(files)
        if cells:
            rows = materialize(cells.assign(rows))
        parts = self._parts(rows, files)
        if cells is not None:
            size_deltas = stale_counts.select("cell_id", -F.col("count"))
            parts |= _build_cell_parts(parts[ROWS], self._sizes().union(size_deltas))
        self._table.write(parts)
        self._table.fold(self._merge)

    def replace(
        self,
        rows: DataFrame,
        files: DataFrame | None = None,
        centroids: DataFrame | None = None,
    ) -> None:
        """Overwrite the index. If ``centroids`` is given, ``rows`` must include ``cell_id``."""
        parts = self._parts(rows.drop("cell_id") if centroids is None else rows, files)
        if centroids is not None:
            parts |= _build_cell_parts(
                parts[ROWS], empty_frame(self.spark, _SIZES_SCHEMA)
            )
            parts[_CENTROIDS] = centroids
        self._table.write(parts, since=0)

    def replace_trained(
        self, rows: DataFrame, files: DataFrame, cells: Cells, encoder: Encoder
    ) -> None:
        """Overwrite the index with newly trained cells and their assigned rows."""
        centroids = cells.to_frame(self.spark).withColumn(
            "encoder", F.lit(encoder.name)
        )
        self.replace(rows, files, centroids)

    def _rows_of(self, commits: list[Commit], schema: str) -> DataFrame:
        """Read rows from ``commits``, excluding those superseded by a later commit in the list."""
        rows = self._table.read_commits(commits, schema)
        if len(commits) == 1:
            return rows.drop(COMMIT)
        superseded = (
            self._table.read_commits(commits[1:], _FILES_SCHEMA, _FILES)
            .filter("supersedes")
            .select(F.col("source").alias("_source"), F.col(COMMIT).alias("_since"))
        )
        is_stale = (F.col("source") == F.col("_source")) & (
            F.col(COMMIT) < F.col("_since")
        )
        return rows.join(broadcast_if_small(superseded), is_stale, "left_anti").drop(
            COMMIT
        )

    def _supersede(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the updated file records and per-cell counts of the rows they supersede.

        ``supersedes`` stays set only for files with existing rows, so new files do not grow the
        anti join that every reader performs.
        """
        entries = self._ledger.rows_of(files.filter("supersedes"))
        commit_name = F.col("written")
        cutoff = F.max(F.when(F.col("record.supersedes"), commit_name).otherwise(""))
        stale_counts = materialize(
            entries.withColumn("since", cutoff.over(Window.partitionBy("source")))
            .filter(F.col("count").isNotNull() & (commit_name >= F.col("since")))
            .select("source", "cell_id", "count")
        )
        stale_sources = stale_counts.select(
            "source", F.lit(True).alias("supersedes")
        ).distinct()
        records = files.drop("supersedes").join(stale_sources, "source", "left")
        return records.fillna(False, ["supersedes"]), stale_counts

    def _ledger_entries(self, commit: Commit) -> DataFrame:
        rows = self._table.read_commits([commit], INDEX_SCHEMA).dropna(subset="source")
        files = self._table.read_commits([commit], _FILES_SCHEMA, _FILES).drop(COMMIT)
        records = files.select("source", F.struct("*").alias("record"))
        counts = rows.groupBy("source", "cell_id").count()
        entries = records.unionByName(counts, allowMissingColumns=True)
        return entries.withColumn("written", F.lit(commit.name))

    def _merge(self, commits: list[Commit]) -> Parts:
        """Compact the latest commits into one that supersedes everything they superseded."""
        rows = self._rows_of(commits, INDEX_SCHEMA)
        records = self._table.read_commits(commits, _FILES_SCHEMA, _FILES)
        value_cols = records.drop("source", "supersedes", COMMIT).columns
        files = records.groupBy("source").agg(
            *(F.max_by(name, COMMIT).alias(name) for name in value_cols),
            F.max("supersedes").alias("supersedes"),
        )
        if not self._table.has_part(_SIZES, commits[-1]):
            return self._parts(rows.hint("rebalance"), files)
        return self._parts(_partition_by_cell(rows), files) | {_SIZES: self._sizes()}

    def _sizes(self) -> DataFrame:
        latest = self._table.commits()[-1:]
        return self._table.read_commits(latest, _SIZES_SCHEMA, _SIZES).drop(COMMIT)

    def _parts(self, rows: DataFrame, files: DataFrame | None) -> dict[str, DataFrame]:
        if files is None:
            files = empty_frame(self.spark, _FILES_SCHEMA)
        return {
            ROWS: conform_to_schema(rows, INDEX_SCHEMA),
            _FILES: conform_to_schema(files, _FILES_SCHEMA),
        }


def _build_cell_parts(rows: DataFrame, existing_counts: DataFrame) -> Parts:
    """Return the rows sorted by cell, and per-cell row counts that include ``existing_counts``."""
    counts = rows.select("cell_id", F.lit(1).alias("count")).union(existing_counts)
    sizes = (
        counts.filter(F.col("cell_id").isNotNull())
        .groupBy("cell_id")
        .agg(F.sum("count"))
    )
    return {ROWS: _partition_by_cell(rows), _SIZES: sizes.toDF("cell_id", "count")}


def _partition_by_cell(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "cell_id").sortWithinPartitions("cell_id")
