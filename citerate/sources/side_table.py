"""A table that every task reads block by block, for sides too large to broadcast."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from citerate.functions.batches import gather
from citerate.runtime import scratch_folder
from citerate.sources.filesystem import open_filesystem

_READ_BYTES = 4 * 2**20


@dataclass(frozen=True)
class SideTable:
    """A Parquet table in the shared directory that tasks read without a shuffle or collect."""

    location: str

    @classmethod
    def write(cls, rows: DataFrame, purpose: str, **options: str | int) -> "SideTable":
        location = scratch_folder(rows.sparkSession, purpose)
        rows.write.options(**options).parquet(location)
        return cls(location)

    def blocks(
        self, batch_size: int, columns: list[str] | None = None
    ) -> Iterator[pa.Table]:
        """Yield all rows in tables of fewer than ``2 * batch_size`` rows. Call inside a task."""
        return gather(self._batches(batch_size, columns), batch_size)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.location)

    def stretch(
        self, rows: range, batch_size: int, key: str, key_values: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the row range ``rows`` in batches. Row offsets are the same in every task.

        Row groups whose ``key`` column contains none of ``key_values`` may be skipped.
        ``key_values`` must be sorted.
        """
        end = 0
        for file in self._files(buffer_size=_READ_BYTES, pre_buffer=False):
            key_idx = file.schema.names.index(key)
            for row_group in range(file.num_row_groups):
                metadata = file.metadata.row_group(row_group)
                offset, end = end, end + metadata.num_rows
                if end <= rows.start or not _may_contain(
                    metadata.column(key_idx).statistics, key_values
                ):
                    continue
                for batch in file.iter_batches(
                    batch_size, [row_group], use_threads=False
                ):
                    if offset >= rows.stop:
                        return
                    if offset + len(batch) > rows.start:
                        yield batch[max(rows.start - offset, 0) : rows.stop - offset]
                    offset += len(batch)

    def _batches(
        self, batch_size: int, columns: list[str] | None
    ) -> Iterator[pa.RecordBatch]:
        for file in self._files():
            yield from file.iter_batches(batch_size, columns=columns, use_threads=False)

    def _files(self, **options) -> Iterator[pq.ParquetFile]:
        filesystem, folder = open_filesystem(self.location)
        entries = filesystem.get_file_info(fs.FileSelector(folder))
        for path in sorted(
            entry.path for entry in entries if entry.extension == "parquet"
        ):
            with pq.ParquetFile(path, filesystem=filesystem, **options) as file:
                yield file


def _may_contain(statistics: pq.Statistics | None, key_values: np.ndarray) -> bool:
    if statistics is None or not statistics.has_min_max:
        return True
    return key_values.searchsorted(statistics.min) < key_values.searchsorted(
        statistics.max, "right"
    )
