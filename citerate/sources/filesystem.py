"""Basic file operations on any file system Spark is configured for."""

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


class FileEntry(NamedTuple):
    name: str
    n_bytes: int
    changed_ns: int


class SharedPath:
    """A Hadoop path on shared storage, resolved exactly as Spark's readers resolve it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._filesystem.makeQualified(self._path).toString()

    def resolved(self) -> str:
        """Resolve an existing path through any mount table so that tasks can open it directly."""
        return self._filesystem.resolvePath(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._filesystem.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def files(self) -> Iterator[FileEntry]:
        """Yield the files in this directory, fetching pages of the listing lazily."""
        entries = self._filesystem.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            if entry.isFile():
                name = entry.getPath().getName()
                yield FileEntry(
                    name, entry.getLen(), entry.getModificationTime() * 10**6
                )

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def create_file(self, content: bytes = b"") -> None:
        """Create a new file, failing if it already exists."""
        stream = self._filesystem.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def open_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark location, for use on executors."""
    scheme = urlsplit(location).scheme
    if not scheme:
        return fs.LocalFileSystem(), location.rstrip("/")
    uri_suffix = quote(location.removeprefix(scheme).rstrip("/"), safe=":/@")
    return fs.FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + uri_suffix)


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each file name from the JVM."""
    return len(rows._jdf.inputFiles())
