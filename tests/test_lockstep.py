"""Tests for lockstep execution and all-reduce sums across concurrent tasks."""

import math
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from citerate.operators import lockstep
from citerate.operators.lockstep import PeerGroup, run_in_lockstep
from citerate.sources.task_files import TaskFiles
from tests.support.building import CallLog


@pytest.mark.parametrize("n_tasks", [1, 2, 3, 4, 10, 29])
def test_all_reduce_returns_identical_sums_with_bounded_reads(
    tmp_path, monkeypatch, n_tasks
):
    monkeypatch.setattr(lockstep, "FAN_IN", 3)
    values = np.random.default_rng(0).normal(size=(n_tasks, 4, 2, 5))
    reads = []
    original_await = PeerGroup._await
    monkeypatch.setattr(
        PeerGroup,
        "_await",
        lambda self, name: reads.append(self.rank) or original_await(self, name),
    )

    def run_task(rank):
        peers = PeerGroup(TaskFiles(str(tmp_path)), rank, n_tasks)
        return [peers.add_up(local_values) for local_values in values[rank]]

    with ThreadPoolExecutor(n_tasks) as pool:
        sums = np.array(list(pool.map(run_task, range(n_tasks))))
    np.testing.assert_allclose(sums[0], values.sum(axis=0))
    assert (sums == sums[0]).all()
    n_hops = math.ceil(math.log(n_tasks, 3))
    assert max(Counter(reads).values(), default=0) <= 4 * 2 * n_hops
    assert len(list(tmp_path.iterdir())) == n_tasks * n_hops


def test_task_times_out_on_unresponsive_peer(tmp_path, monkeypatch):
    monkeypatch.setattr(lockstep, "_MAX_WAIT_SECONDS", 0.01)
    with pytest.raises(TimeoutError):
        PeerGroup(TaskFiles(str(tmp_path)), 0, 2).add_up(np.ones(1))


def test_files_from_previous_attempt_are_ignored(tmp_path, monkeypatch):
    monkeypatch.setattr(lockstep, "_MAX_WAIT_SECONDS", 0.01)
    for rank, attempt in [(0, "first"), (1, "second")]:
        with pytest.raises(TimeoutError):
            PeerGroup(TaskFiles(str(tmp_path)), rank, 2, attempt).add_up(np.ones(1))


@pytest.fixture(params=["barrier", "plain"])
def either_stage(request, monkeypatch):
    monkeypatch.setattr(
        lockstep, "_allows_barrier", lambda _: request.param == "barrier"
    )


def test_steps_resume_from_checkpoint_after_worker_crash(spark, either_stage, tmp_path):
    start_log = CallLog(tmp_path / "starts")
    crash_marker = tmp_path / "lost"

    def compute_multiples(batches, peers, completed_steps):
        n_rows = sum(map(len, batches))
        if peers.rank == 0:
            start_log.note([len(completed_steps)])
        for factor in range(len(completed_steps), 8):
            total = peers.add_up(np.array([factor * n_rows])).item()
            if (peers.rank, factor) == (1, 4) and not crash_marker.exists():
                crash_marker.touch()
                os._exit(1)
            yield total

    steps = run_in_lockstep(
        spark.range(100), compute_multiples, max_tasks=2, steps_per_save=2
    )
    assert steps == list(range(0, 800, 100)) and start_log.entries() == [0, 4]


def test_steps_aggregate_rows_across_all_tasks(spark, either_stage):
    def compute_power_sums(batches, peers, completed_steps):
        ids = np.concatenate([np.zeros(0, int), *(batch["id"] for batch in batches)])
        for power in range(len(completed_steps), 5):
            yield peers.n_tasks, peers.add_up(np.array([(ids**power).sum()])).item()

    steps = run_in_lockstep(
        spark.range(100), compute_power_sums, max_tasks=10**6, steps_per_save=2
    )
    n_slots = lockstep.count_task_slots(spark)
    assert steps == [(n_slots, sum(n**power for n in range(100))) for power in range(5)]


def test_persistent_failure_raises_after_max_retries(spark, either_stage, tmp_path):
    attempts = CallLog(tmp_path)

    def fail(batches, peers, completed_steps):
        attempts.note(["attempt"])
        raise RuntimeError("failed on purpose")

    with pytest.raises(Exception, match="on purpose"):
        run_in_lockstep(spark.range(4), fail, max_tasks=1, steps_per_save=1)
    assert len(attempts.entries()) == 4
