"""Rerun-safe Parquet output that does not require a table format.

Each write goes to its own folder, ``<part>/commit=<name>``, and is committed only once an empty
marker exists under ``_commits``. As a result, partial writes are never visible, a job can replace
a table that it is reading, and no file is ever overwritten or deleted. Concurrent writers to the
same table are not supported.

The oldest active commit is the base. Later commits are compacted by size, so reads touch few
folders, each row is rewritten a logarithmic number of times, and the base is never rewritten.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citerate.sources.filesystem import SharedPath

COMMIT = "commit"
ROWS = "rows"
# Optional partition columns within a commit; they are dropped on read.
BUCKET_COUNT = "hash_buckets"
BUCKET = "hash_bucket"

_FEWEST_FOLDED = 8
_LEAST_GROWTH = 3
_LABELS_REMEMBERED = 100

Parts = Mapping[str, DataFrame]


class Commit(NamedTuple):
    """A completed write. It supersedes earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    n_bytes: int
    attempt: str
    label: str

    @property
    def name(self) -> str:
        """The commit name, which sorts in write order."""
        return f"{self.number:010d}_{self.attempt}"


def select_commits_to_compact(commits: list[Commit]) -> list[Commit]:
    """Return the longest suffix of commits whose total size far exceeds that of its first commit.

    The base is never selected. The remaining commits decrease geometrically in size from oldest
    to newest, regardless of the sizes of incoming writes.
    """
    for start in range(1, len(commits) - _FEWEST_FOLDED + 1):
        sizes = [commit.n_bytes for commit in commits[start:]]
        if _LEAST_GROWTH * sizes[0] <= sum(sizes):
            return commits[start:]
    return []


class StoredTable:
    """An output table, or several parts committed atomically, stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._markers = f"{self.location}/_commits"

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        load_shard = cache(
            lambda folder: {c.number: c for c in self._newest_first(folder)}
        )
        active = list(islice(self._newest_first(self._markers), 1))
        while active and (number := active[0].since - 1) >= 0:
            active.insert(0, load_shard(self._shelf_of(number))[number])
        return active

    def has_label(self, label: str) -> bool:
        """Check the last 100 commits for this label; a stream only replays one batch."""
        recent_commits = islice(self._newest_first(self._markers), _LABELS_REMEMBERED)
        return any(commit.label == label for commit in recent_commits)

    def holds_other_files(self) -> bool:
        """Return whether the location contains data that was not written by this class."""
        names = SharedPath(self.spark, self.location).names()
        return "_commits" not in names and any(name[0] not in "_." for name in names)

    def has_part(self, part: str, commit: Commit) -> bool:
        return SharedPath(self.spark, self._folder_of(part, commit)).exists()

    def read(
        self, schema: StructType | str | None = None, part: str = ROWS
    ) -> DataFrame:
        """Read the current snapshot of a part."""
        return self.read_commits(self.commits(), schema, part).drop(COMMIT)

    def read_commits(
        self, commits: list[Commit], schema: StructType | str | None, part: str = ROWS
    ) -> DataFrame:
        """Read the given commits, with each row's commit name in the ``commit`` column."""
        if not commits:
            raise FileNotFoundError(f"nothing has been stored at {self.location}")
        reader = self.spark.read.option("basePath", f"{self.location}/{part}")
        folders = (self._folder_of(part, commit) for commit in commits)
        rows = (reader.schema(schema) if schema else reader).parquet(*folders)
        return rows.drop(BUCKET_COUNT, BUCKET)

    def latest(
        self,
        key: Sequence[str],
        schema: StructType | str | None = None,
        part: str = ROWS,
    ) -> DataFrame:
        """Return the latest record for each key. Use this to read upserted tables.

        The base is usually by far the largest commit, so it is anti-joined rather than ranked.
        """
        commits = self.commits()
        base_df = self.read_commits(commits[:1], schema, part).drop(COMMIT)
        if len(commits) == 1:
            return base_df
        updates_df = self.read_commits(commits[1:], base_df.schema, part)
        updated_keys_df = updates_df.select(F.struct(*key).alias("_key"))
        unchanged_df = base_df.join(
            updated_keys_df, F.struct(*key) == F.col("_key"), "left_anti"
        )
        return unchanged_df.unionByName(_get_latest_records(updates_df, key))

    def write(
        self, parts: Parts, *, since: int | None = None, label: str = "job"
    ) -> None:
        """Write all parts and commit them atomically, superseding commits from ``since`` on."""
        if self.holds_other_files():
            raise FileExistsError(
                f"{self.location} holds other files; choose a new location"
            )
        SharedPath(self.spark, self._markers).make_folder()
        number = next(
            (last.number + 1 for last in self._newest_first(self._markers)), 0
        )
        commit = Commit(
            number, number if since is None else since, 0, uuid.uuid4().hex[:12], label
        )
        n_bytes = sum(
            self._save(rows, self._folder_of(p, commit)) for p, rows in parts.items()
        )
        marker = f"{number:010d}_{commit.since}_{n_bytes}_{commit.attempt}_{label}"
        SharedPath(self.spark, f"{self._shelf_of(number)}/{marker}").create_file()

    def fold(self, merge: Callable[[list[Commit]], Parts]) -> None:
        """Compact small commits using ``merge`` once enough have accumulated."""
        if to_compact := select_commits_to_compact(self.commits()):
            self.write(merge(to_compact), since=to_compact[0].since)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with ``rows`` and read them back."""
        self.write({ROWS: rows}, since=0)
        return self.read(rows.schema)

    def append(self, rows: DataFrame, label: str = "job") -> None:
        self.write({ROWS: rows}, label=label)
        self.fold(
            lambda commits: {ROWS: _packed(self.read_commits(commits, rows.schema))}
        )

    def append_once(self, rows: DataFrame, label: str) -> None:
        """Append idempotently, skipping the write if this label is already committed."""
        if not self.has_label(label):
            self.append(rows, label)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert or update rows by their unique key."""
        self.write({ROWS: rows})
        self.fold(
            lambda commits: {
                ROWS: _get_latest_records(self.read_commits(commits, rows.schema), key)
            }
        )

    def _save(self, rows: DataFrame, folder: str) -> int:
        """Write rows to a new folder and return its size in bytes."""
        rows.write.parquet(folder)
        return SharedPath(self.spark, folder).size()

    def _folder_of(self, part: str, commit: Commit) -> str:
        return f"{self.location}/{part}/{COMMIT}={commit.name}"

    def _shelf_of(self, number: int) -> str:
        """Return a marker's shard folder. Shards of 100 avoid listing the full commit history."""
        return f"{self._markers}/{number // 10**5:05d}/{number // 100 % 1000:03d}"

    def _newest_first(self, folder: str) -> Iterator[Commit]:
        for name in reversed(SharedPath(self.spark, folder).names()):
            if name.isdigit():
                yield from self._newest_first(f"{folder}/{name}")
            else:
                *numeric_fields, attempt, label = name.split("_", 4)
                yield Commit(*map(int, numeric_fields), attempt, label)


def read_parquet_or_stored_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a location that contains either plain Parquet or a ``StoredTable``."""
    table = StoredTable(spark, location)
    return spark.read.parquet(location) if table.holds_other_files() else table.read()


def write_report(rows: DataFrame, location: str, *sort_cols: Column | str) -> DataFrame:
    """Write a small table as a single sorted file and read it back."""
    sorted_df = rows.repartition(1).sortWithinPartitions(*sort_cols)
    return StoredTable(rows.sparkSession, location).replace(sorted_df)


def _packed(rows: DataFrame) -> DataFrame:
    return rows.drop(COMMIT).hint("rebalance")


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(COMMIT)))
    return (
        df.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age", COMMIT)
    )
