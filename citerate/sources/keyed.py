"""Hash-bucketed tables that support key lookups without a full scan."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.runtime import broadcast_if_small, get_shared_dir
from citerate.sources.filesystem import SharedPath
from citerate.sources.stored import BUCKET, BUCKET_COUNT, ROWS, Commit, StoredTable
from citerate.sources.tables import empty_frame
from citerate.sources.task_files import TaskFiles

BUCKET_BYTES = 4 * 2**20


class BucketedTable(StoredTable):
    """A stored table whose commits are hash-bucketed by ``key``.

    Buckets hold roughly 50-100% of ``BUCKET_BYTES``, so a key lookup reads one small file from
    each of the few active commits, regardless of table size. Full scans work as they do for any
    stored table.
    """

    def __init__(self, spark: SparkSession, location: str, key: str):
        super().__init__(spark, location)
        self.key = key

    def rows_of(self, keys: DataFrame, schema: str) -> DataFrame:
        """Return the rows whose key is in ``keys``, listing and reading only their buckets."""
        return _read_buckets(self.layouts(), keys.select(self.key), schema)

    def layouts(self) -> dict[str, int]:
        """Map each active commit's bucket root directory to its bucket count."""
        folders = (self._folder_of(ROWS, commit) for commit in self.commits())
        return {
            f"{folder}/{name}": int(name.removeprefix(f"{BUCKET_COUNT}="))
            for folder in folders
            for name in SharedPath(self.spark, folder).names()
        }

    def _save(self, rows: DataFrame, folder: str) -> int:
        """Write bucketed rows, staging them first since their size determines the bucket count."""
        with TaskFiles.until_success(self.spark, get_shared_dir(self.spark)) as scratch:
            n_bytes = super()._save(rows, staging_path := f"{scratch.location}/rows")
            staged_rows = self.spark.read.schema(rows.schema).parquet(staging_path)
            self._deal(staged_rows, 2 ** (n_bytes // BUCKET_BYTES).bit_length(), folder)
        return SharedPath(self.spark, folder).size()

    def _deal(self, rows: DataFrame, n_buckets: int, folder: str) -> None:
        folder = f"{folder}/{BUCKET_COUNT}={n_buckets}"
        if n_buckets == 1:
            # Unlike a partitioned write, this produces a file with the schema even for empty input.
            rows.coalesce(1).write.parquet(f"{folder}/{BUCKET}=0")
            return
        bucketed_rows = rows.withColumn(
            BUCKET, _bucket_id(self.key, n_buckets)
        ).repartition(BUCKET)
        bucketed_rows.write.partitionBy(BUCKET).parquet(folder)
        # Create directories for empty buckets too, so lookups can skip per-bucket existence checks.
        bucket_dirs = {f"{BUCKET}={bucket}" for bucket in range(n_buckets)}
        for name in bucket_dirs.difference(SharedPath(self.spark, folder).names()):
            SharedPath(self.spark, f"{folder}/{name}").make_folder()


@dataclass(frozen=True)
class BucketedSummary:
    """Per-commit summaries built by ``summarise``, stored with the table and bucketed by ``key``.

    Commits are immutable, so each summary is built once, on the first lookup that needs it. Since
    lookups can write, only the table's single writer should run them. An interrupted summary is
    rebuilt on the next lookup.
    """

    table: StoredTable
    key: str
    schema: str
    summarise: Callable[[Commit], DataFrame]

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the summary rows whose key is in ``keys``, across all active commits."""
        layouts = {}
        for commit in self.table.commits():
            location = f"{self.table.location}/_by_{self.key}/{commit.name}"
            summary = BucketedTable(self.table.spark, location, self.key)
            if not (layout := summary.layouts()):
                summary.write({ROWS: self.summarise(commit)})
            layouts |= layout or summary.layouts()
        return _read_buckets(layouts, keys.select(self.key), self.schema)


def _read_buckets(layouts: dict[str, int], keys: DataFrame, schema: str) -> DataFrame:
    spark, (key,) = keys.sparkSession, keys.columns
    if not layouts:
        return empty_frame(spark, schema)
    # Bucket counts are powers of two, so IDs for the largest count map to any other by modulo.
    bucket_ids = (
        keys.select(_bucket_id(key, max(layouts.values()))).distinct().toArrow()[0]
    )
    bucket_dirs = {
        f"{folder}/{BUCKET}={bucket % n_buckets}"
        for folder, n_buckets in layouts.items()
        for bucket in bucket_ids.to_pylist()
    }
    rows = spark.read.schema(schema).parquet(*sorted(bucket_dirs))
    return rows.join(broadcast_if_small(keys), key, "left_semi")


def _bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))
