"""Small files on shared storage that pass data between running tasks and across retries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import count, takewhile

from pyarrow import fs
from pyspark.sql import SparkSession

from citerate.sources.filesystem import SharedPath, open_filesystem

# Object stores expose a file only once it is complete, and have no cheap rename.
_OBJECT_STORES = ("s3", "gcs")


@dataclass(frozen=True)
class TaskFiles:
    """A job-scoped folder in which every file is written atomically."""

    location: str

    @classmethod
    def create(cls, spark: SparkSession, parent: str, prefix: str = "") -> "TaskFiles":
        """Create a folder under ``parent`` with a unique name that starts with ``prefix``."""
        folder = SharedPath(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        folder.make_folder()
        return cls(folder.resolved())

    @classmethod
    @contextmanager
    def until_success(
        cls, spark: SparkSession, parent: str, prefix: str = ""
    ) -> Iterator["TaskFiles"]:
        """Create a folder that is deleted on success and retained if the block raises."""
        task_files = cls.create(spark, parent, prefix)
        yield task_files
        filesystem, folder = task_files._opened
        # A zombie task may still be writing to the folder.
        with suppress(OSError):
            filesystem.delete_dir(folder)

    def __reduce__(self) -> tuple:
        return TaskFiles, (self.location,)

    def write(self, name: str, content: bytes) -> None:
        filesystem, folder = self._opened
        staging_name = (
            name if filesystem.type_name in _OBJECT_STORES else f"_{uuid.uuid4().hex}"
        )
        with filesystem.open_output_stream(
            f"{folder}/{staging_name}", compression=None
        ) as file:
            file.write(content)
        if staging_name != name:
            filesystem.move(f"{folder}/{staging_name}", f"{folder}/{name}")

    def read(self, name: str) -> bytes | None:
        """Return a file's content, or None if it does not exist yet."""
        filesystem, folder = self._opened
        if not filesystem.get_file_info(f"{folder}/{name}").is_file:
            return None
        with filesystem.open_input_file(f"{folder}/{name}") as file:
            return file.read()

    def read_series(self, pattern: str) -> Iterator[bytes]:
        """Read files named by formatting ``pattern`` with 0, 1, ... until one is missing or empty."""
        return takewhile(bool, (self.read(pattern.format(index)) for index in count()))

    def discard(self, name: str) -> None:
        """Delete a file written by the calling task."""
        filesystem, folder = self._opened
        filesystem.delete_file(f"{folder}/{name}")

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return open_filesystem(self.location)
