"""Tests for folder sources, stored tables and the shared scratch directory."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from citerate import runtime
from citerate.sources import folders, keyed, stored
from citerate.sources.filesystem import FileEntry, SharedPath
from citerate.sources.folders import FileFilter, Folder
from citerate.sources.keyed import BucketedTable
from citerate.sources.stored import (
    Commit,
    StoredTable,
    select_commits_to_compact,
    read_parquet_or_stored_table,
    write_report,
)
from citerate.sources.tables import require_schema
from tests.support.building import make_dataframe, mount_federated_folder
from tests.support.comparing import rows_of
from tests.support.stopping import stopping


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


def pairs(spark, *rows):
    return make_dataframe(spark, "key int, value string", rows).coalesce(1)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_folder_lists_hidden_and_empty_files_but_no_subfolders(spark, tmp_path, scheme):
    root = tmp_path / "my %20 files"
    included = ["data/.b.pdf", "data/_a.pdf", "data/c%20d.pdf", "data/é: [x]*.pdf"]
    excluded = [
        "data/e.PDF",
        "data/f.pdf.bak",
        "data/sub/g.pdf",
        "data/h.pdf/i.pdf",
        "j.pdf",
    ]
    for path in included + excluded:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(path)
    (root / "data/empty.pdf").touch()
    files_df = Folder(f"{scheme}{root}").files(spark, FileFilter())
    expected = {path: path.encode() for path in included} | {"data/empty.pdf": b""}
    assert dict(rows_of(files_df, "path", "content")) == expected


def test_remote_folder_listing_is_paginated(spark, tmp_path, monkeypatch):
    (tmp_path / "data/sub.pdf").mkdir(parents=True)
    names = [
        "_a.pdf",
        ".b.pdf",
        "c%20 é.pdf",
        *(f"{number}.pdf" for number in range(22)),
    ]
    for name in names:
        (tmp_path / "data" / name).write_text(name)
    events = []
    list_files = SharedPath.files
    create_file = SharedPath.create_file
    monkeypatch.setattr(folders, "_NAMES_PER_PAGE", 10)
    monkeypatch.setattr(
        SharedPath, "files", lambda p: (events.append(".") or e for e in list_files(p))
    )
    monkeypatch.setattr(
        SharedPath, "create_file", lambda *a: events.append("|") or create_file(*a)
    )
    files_df = Folder(mount_federated_folder(spark, tmp_path)).files(
        spark, FileFilter()
    )
    assert "".join(events) == "..........|..........|.....|"
    assert dict(rows_of(files_df, "path", "content")) == {
        f"data/{n}": n.encode() for n in names
    }
    assert (
        Folder(mount_federated_folder(spark, tmp_path))
        .files(spark, FileFilter(suffix=".txt"))
        .count()
        == 0
    )


def test_change_stamp_is_none_for_recent_second_precision_mtime():
    mtimes_ns = [100 * 10**9, 100 * 10**9 + 5, 97 * 10**9]
    stamps = [
        folders._get_change_stamp(FileEntry("a", 3, ns), listed_ns=101 * 10**9)
        for ns in mtimes_ns
    ]
    assert stamps == [None, "3:100000000005", "3:97000000000"]


def test_table_can_be_overwritten_from_its_own_snapshot(spark, table):
    table.append(pairs(spark, (1, "a")))
    table.append(pairs(spark, (2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 2"))
    assert rows_of(table.read()) == [(2, "b")]
    assert rows_of(snapshot_df) == [(1, "a"), (2, "b")]


def test_uncommitted_write_is_not_visible(spark, table):
    with stopping(SharedPath, "create_file"):
        table.append(pairs(spark, (1, "lost")))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(FileNotFoundError):
        read_parquet_or_stored_table(spark, table.location)
    table.append(pairs(spark, (1, "kept")))
    assert rows_of(read_parquet_or_stored_table(spark, table.location)) == [(1, "kept")]


def test_append_once_is_idempotent_per_label(spark, table):
    for label in ("batch-1", "batch-2", "batch-1"):
        table.append_once(pairs(spark, (0, label)), label)
    assert rows_of(table.read(), "value") == [("batch-1",), ("batch-2",)]


def test_small_batches_are_compacted(spark, table):
    for batch_id in [*range(40), 3]:
        table.append_once(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
    assert rows_of(table.read()) == [(batch_id,) for batch_id in range(40)]
    assert len(table.commits()) <= 8


def test_small_appends_do_not_rewrite_base_files(spark, table):
    base_files = set(table.replace(spark.range(100, 100_000)).inputFiles())
    for i in range(100):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert base_files < set(table.read().inputFiles()) and len(table.commits()) <= 8
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        100_000,
        100_000,
    )
    assert (
        spark.read.parquet(f"{table.location}/rows").filter("id >= 100").count()
        == 99_900
    )


@pytest.mark.parametrize("sizes", ["equal", "rising", "falling", "wild"])
def test_compaction_keeps_commit_count_and_write_amplification_logarithmic(sizes):
    n_writes = 5000
    commits = []
    max_commits = 0
    bytes_rewritten = 0
    sizes = {
        "equal": [1] * n_writes,
        "rising": range(1, n_writes),
        "falling": range(n_writes, 0, -1),
        "wild": np.random.default_rng(0).lognormal(10, 3, n_writes).astype(int) + 1,
    }[sizes]
    for commit_number, size in enumerate(sizes):
        commits.append(Commit(commit_number, commit_number, size, "", ""))
        if to_compact := select_commits_to_compact(commits):
            commits[-len(to_compact) :] = [
                to_compact[-1]._replace(n_bytes=sum(c.n_bytes for c in to_compact))
            ]
            bytes_rewritten += commits[-1].n_bytes
        max_commits = max(max_commits, len(commits))
    assert commits[0].number == 0
    assert max_commits <= 4 * math.log2(n_writes)
    assert bytes_rewritten <= math.log(n_writes, 3) * sum(sizes)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored, "_FEWEST_FOLDED", 2)
    monkeypatch.setattr(stored, "_LEAST_GROWTH", 1)
    with stopping(SharedPath, "create_file", on_call=4):
        for batch_id in range(3):
            table.append_once(pairs(spark, (batch_id, "a")), f"batch-{batch_id}")
    for batch_id in (2, 3):
        table.append_once(pairs(spark, (batch_id, "a")), f"batch-{batch_id}")
    assert (rows_of(table.read(), "key"), len(table.commits())) == (
        [(0,), (1,), (2,), (3,)],
        2,
    )


def test_read_does_not_list_superseded_commit_markers(spark, table, monkeypatch):
    table.replace(pairs(spark, (1, "first")))
    SharedPath(
        spark, f"{table.location}/_commits/00000/041/0000004199_4199_0_0_job"
    ).create_file()
    table.write({"rows": pairs(spark, (2, "folded"))}, since=1)
    listed, list_names = [], SharedPath.names
    monkeypatch.setattr(
        SharedPath,
        "names",
        lambda path: listed.extend(list_names(path)) or list_names(path),
    )
    assert rows_of(table.read()) == [(1, "first"), (2, "folded")]
    assert [name[:10] for name in listed if not name.isdigit()] == [
        "0000004200",
        "0000000000",
    ]


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "_FEWEST_FOLDED", 4)
    expected = {}
    for step, keys in enumerate([(None, 1, 2), (None, 3), (1, 3), (4,), (2,)]):
        expected |= dict.fromkeys(keys, str(step))
        table.upsert(pairs(spark, *((key, str(step)) for key in keys)), ["key"])
        latest = rows_of(table.latest(["key"]))
        assert (dict(latest), len(latest)) == (expected, len(expected))
    assert len(table.commits()) == 2


def test_bucketed_lookup_finds_rows_across_write_sizes_and_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 2**14)
    monkeypatch.setattr(stored, "_FEWEST_FOLDED", 3)
    monkeypatch.setattr(stored, "_LEAST_GROWTH", 1)
    bucketed = BucketedTable(spark, table.location, "key")
    schema = "key bigint, value string"
    keys_df = make_dataframe(
        spark, "key bigint", [(0,), (7,), (7,), (299,), (-1,), (None,)]
    )
    assert rows_of(bucketed.rows_of(keys_df, schema)) == []
    for n_rows in (0, 3000, 1, 700, 9):
        bucketed.append(
            spark.range(n_rows).selectExpr(
                "id % 300 AS key", "md5(string(id)) AS value"
            )
        )
        expected = rows_of(table.read().filter("key IN (0, 7, 299)"))
        assert rows_of(bucketed.rows_of(keys_df, schema)) == expected
    assert (table.read().count(), len(table.commits()), len(expected)) == (3710, 3, 41)
    assert rows_of(bucketed.rows_of(keys_df.limit(0), schema)) == []


def test_empty_buckets_from_key_skew_are_readable(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 2**13)
    bucketed = BucketedTable(spark, table.location, "id")
    schema = "id bigint, value string"
    bucketed.append(
        spark.range(2000).selectExpr("0L AS id", "md5(string(id)) AS value")
    )
    counts = [
        bucketed.rows_of(spark.range(start, 20), schema).count() for start in (0, 1)
    ]
    assert [*counts, table.read().count()] == [2000, 0, 2000] and max(
        bucketed.layouts().values()
    ) > 4


def test_replace_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path)).replace(pairs(spark, (1, "a")))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_write_report_produces_single_sorted_file(spark, table):
    report = write_report(spark.range(20, 0, -1, 4), table.location, "id")
    assert [row.id for row in report.collect()] == list(range(1, 21))
    assert len(report.inputFiles()) == 1


def test_require_schema_rejects_wrong_types_and_missing_columns(spark):
    with pytest.raises(
        ValueError, match="path should be string but is int; content .* missing"
    ):
        require_schema(make_dataframe(spark, "path int", []), "doc_files")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_dir_is_read_from_session_config():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert [runtime.get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///work"]


def test_collect_and_broadcast_respect_size_limits(spark):
    df = pairs(spark, (1, "x" * 1000), (2, None))
    assert runtime.collect_at_most(df, 2).num_rows == 2
    assert runtime.collect_at_most(df, 1) is None
    assert runtime.broadcast_if_small(df, max_bytes=1000) is df
    assert runtime.broadcast_if_small(df, max_bytes=2000) is not df


def test_scans_are_repartitioned_only_when_cores_would_be_idle(
    spark, tmp_path, monkeypatch
):
    pairs(spark, (1, "a")).write.parquet(f"{tmp_path}/100% full")
    df = spark.read.parquet(f"{tmp_path}/100% full")
    n_cores = spark.sparkContext.defaultParallelism
    assert runtime.ensure_parallelism(df).rdd.getNumPartitions() >= n_cores
    monkeypatch.setattr(runtime, "_SMALLEST_SPLIT_BYTES", 1)
    assert runtime.ensure_parallelism(df) is df
