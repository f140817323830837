"""Document sources that expose a directory or a table of files as ``(path, content)`` rows."""

import os
import time
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Protocol
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.runtime import (
    broadcast_if_small,
    materialize,
    scratch_folder,
    repartition_evenly,
)
from citerate.sources.filesystem import FileEntry, SharedPath, open_filesystem

_BATCH_BYTES = 16 * 2**20
_NAMES_PER_PAGE = 10_000
_SECOND_NS = 10**9
_LISTING_SCHEMA = "path string, stamp string"
_READ_TYPE = pa.struct([("content", pa.binary()), ("read_error", pa.string())])


@dataclass(frozen=True)
class FileFilter:
    """A filter for files directly under ``directory`` whose names end with ``suffix``.

    Matching is case-sensitive. Hidden and empty files are included.
    """

    directory: str = "data"
    suffix: str = ".pdf"

    @property
    def prefix(self) -> str:
        directory = self.directory.strip("/")
        return f"{directory}/" if directory else ""

    def matches(self, path: Column) -> Column:
        in_subfolder = F.locate("/", path, len(self.prefix) + 1) > 0
        return path.startswith(self.prefix) & path.endswith(self.suffix) & ~in_subfolder


class DocumentSource(Protocol):
    def listing(self, spark: SparkSession, wanted: FileFilter) -> DataFrame:
        """Return a materialized listing with the ``path`` and ``stamp`` of each matching file.

        An unchanged stamp means the file is unchanged. A null stamp means it may have changed.
        """

    def read(self, listing: DataFrame) -> DataFrame:
        """Add file ``content`` to materialized listing rows, which may have extra columns.

        Implementations may add a ``read_error`` column explaining why a file has no content.
        """

    def files(self, spark: SparkSession, wanted: FileFilter) -> DataFrame:
        """List all matching files and read their contents."""
        return self.read(self.listing(spark, wanted))


@dataclass(frozen=True)
class PackedFolder(DocumentSource):
    """A source backed by a table with one row per file, a common layout for many small files.

    ``stamp_column`` optionally names a column that changes whenever a file does, such as its
    modification time. Without it, changes are detected by hashing the content.
    """

    table: DataFrame
    stamp_column: str | None = None

    def listing(self, spark: SparkSession, wanted: FileFilter) -> DataFrame:
        return materialize(self.files(spark, wanted).drop("content"))

    def read(self, listing: DataFrame) -> DataFrame:
        return self._all_files().drop("stamp").join(broadcast_if_small(listing), "path")

    def files(self, spark: SparkSession, wanted: FileFilter) -> DataFrame:
        return self._all_files().filter(wanted.matches(F.col("path")))

    def _all_files(self) -> DataFrame:
        content = F.coalesce("content", F.lit(b""))
        stamp = F.col(self.stamp_column) if self.stamp_column else F.sha2(content, 256)
        columns = "path", stamp.cast("string").alias("stamp"), content.alias("content")
        return self.table.select(*columns)


@dataclass(frozen=True)
class Folder(DocumentSource):
    """A directory at a URI or mounted on every node. Paths are relative to ``root``.

    Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, so
    those would be neither indexed nor reported. This source does its own paginated listing
    instead, then reads only the matching files on the executors. A file that cannot be opened
    gets a ``read_error``.

    A file's stamp combines its size and last change time. Disable ``trust_times`` for storage
    where a file can change without affecting either; every file is then read on every run.
    """

    root: str
    trust_times: bool = True

    def listing(self, spark: SparkSession, wanted: FileFilter) -> DataFrame:
        folder = f"{self._absolute_root().rstrip('/')}/{wanted.prefix}"
        if self._is_mounted():
            listing = spark.range(1, numPartitions=1).mapInArrow(
                lambda _: self._pages(_mounted_files(folder), wanted), _LISTING_SCHEMA
            )
            return materialize(listing)
        # Arrow loads object store listings in full. Hadoop paginates, but only runs on the driver.
        location = scratch_folder(spark, "listing")
        SharedPath(spark, location).make_folder()
        for page_no, page in enumerate(
            self._pages(SharedPath(spark, folder).files(), wanted)
        ):
            buffer = pa.BufferOutputStream()
            pq.write_table(pa.table(page), buffer)
            SharedPath(spark, f"{location}/{page_no}.parquet").create_file(
                bytes(buffer.getvalue())
            )
        return spark.read.schema(_LISTING_SCHEMA).parquet(location)

    def read(self, listing: DataFrame) -> DataFrame:
        root = self._absolute_root()
        if not self._is_mounted():
            root = SharedPath(listing.sparkSession, root).resolved()

        @F.arrow_udf("content binary, read_error string")
        def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            filesystem, base_path = open_filesystem(root)
            for batch in batches:
                files, n_bytes = [], 0
                for n_read, path in enumerate(batch.to_pylist(), 1):
                    files.append(_read_file(filesystem, f"{base_path}/{path}"))
                    n_bytes += len(files[-1].get("content", b""))
                    if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                        yield pa.array(files, _READ_TYPE)
                        files, n_bytes = [], 0

        file = read_files.asNondeterministic()("path")
        return (
            repartition_evenly(listing)
            .withColumn("file", file)
            .select(*listing.columns, "file.*")
        )

    def _pages(
        self, entries: Iterator[FileEntry], wanted: FileFilter
    ) -> Iterator[pa.RecordBatch]:
        start_ns = time.time_ns()
        documents = (entry for entry in entries if entry.name.endswith(wanted.suffix))
        for page in batched(documents, _NAMES_PER_PAGE):
            paths = [wanted.prefix + entry.name for entry in page]
            stamps = [
                _get_change_stamp(entry, start_ns) if self.trust_times else None
                for entry in page
            ]
            yield pa.record_batch(
                {"path": paths, "stamp": pa.array(stamps, pa.string())}
            )

    def _is_mounted(self) -> bool:
        return urlsplit(self.root).scheme in ("", "file")

    def _absolute_root(self) -> str:
        return self.root if urlsplit(self.root).scheme else os.path.abspath(self.root)


def _mounted_files(location: str) -> Iterator[FileEntry]:
    """Yield the files in a mounted directory, using ctime because copy tools can backdate mtime."""
    with os.scandir(open_filesystem(location)[1]) as entries:
        for entry in filter(os.DirEntry.is_file, entries):
            try:
                file_stat = entry.stat()
            except FileNotFoundError:
                continue
            yield FileEntry(entry.name, file_stat.st_size, file_stat.st_ctime_ns)


def _get_change_stamp(entry: FileEntry, listed_ns: int) -> str | None:
    """Return ``size:time``, or None if a recent whole-second timestamp could mask a new change."""
    is_racy = (
        entry.changed_ns % _SECOND_NS == 0
        and entry.changed_ns > listed_ns - 2 * _SECOND_NS
    )
    return None if is_racy else f"{entry.n_bytes}:{entry.changed_ns}"


def _read_file(filesystem: fs.FileSystem, path: str) -> dict:
    try:
        with filesystem.open_input_file(path) as file:
            return {"content": file.read()}
    except OSError as exc:
        return {"read_error": f"the file cannot be opened: {exc}"}
