"""Run iterative algorithms in one barrier stage, keeping rows local and all-reducing arrays.

Training makes thousands of short passes over the same rows, and launching a Spark job per pass
would cost far more than the pass itself. The built-in ``allGather`` is also too slow: it polls once
a second and routes every message through one machine. Tasks therefore all-reduce their arrays
through the shared directory, each reading from only a few peers.

Spark does not support barrier stages with dynamic allocation. In that case the tasks run as a
regular stage, capped at the live executors' task slots, and an individual task retry fails the
stage.
"""

import logging
import pickle
import time
import traceback
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, count

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import BarrierTaskContext, TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from citerate.runtime import get_shared_dir
from citerate.sources.filesystem import SharedPath
from citerate.sources.task_files import TaskFiles

FAN_IN = 8

_SAVED_STEPS = "steps-{}"
_TAKEN_OVER = "taken-over"
_MAX_IDLE_ATTEMPTS = 4
_MIN_PAUSE_SECONDS = 2e-5
_MAX_PAUSE_SECONDS = 0.25
_MAX_WAIT_SECONDS = 6 * 3600

log = logging.getLogger(__name__)


class PeerGroup:
    """A task's all-reduce communicator. Every task must call ``add_up`` the same number of times.

    Spark reruns a stage if its input is lost, so file names are scoped by ``attempt``.
    """

    def __init__(self, files: TaskFiles, rank: int, n_tasks: int, attempt: str = "0"):
        self.rank, self.n_tasks = rank, n_tasks
        self._files, self._written = files, []
        self._hops = (f"{attempt}-{index}" for index in count())

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Sum an array across all tasks (all-reduce), with a bitwise identical result in each.

        Tasks reduce within groups of ``FAN_IN``, then across ``FAN_IN`` groups, and so on, so each
        task reads O(log n_tasks) arrays.
        """
        previous_files, self._written, group_size = self._written, [], 1
        while group_size < self.n_tasks:
            values = self._add_teams(values, group_size)
            group_size *= FAN_IN
        # Every task has joined this reduction, so the previous one's files are safe to delete.
        for name in previous_files:
            self._files.discard(name)
        return values

    def _add_teams(self, own: np.ndarray, group_size: int) -> np.ndarray:
        round_id = next(self._hops)
        span = group_size * FAN_IN
        self._written.append(f"{round_id}-{self.rank}")
        self._files.write(self._written[-1], own.tobytes())
        first_rank = self.rank - self.rank % span
        total = np.zeros_like(own)
        for start in range(
            first_rank, min(first_rank + span, self.n_tasks), group_size
        ):
            peer = start + self.rank % group_size % min(
                group_size, self.n_tasks - start
            )
            if peer == self.rank:
                total += own
            else:
                total += np.frombuffer(
                    self._await(f"{round_id}-{peer}"), own.dtype
                ).reshape(own.shape)
        return total

    def _await(self, name: str) -> bytes:
        start = time.monotonic()
        while (content := self._files.read(name)) is None:
            elapsed = time.monotonic() - start
            if elapsed > _MAX_WAIT_SECONDS:
                raise TimeoutError(f"no task has written {self._files.location}/{name}")
            time.sleep(min(_MIN_PAUSE_SECONDS + elapsed / 8, _MAX_PAUSE_SECONDS))
        return content


def run_in_lockstep[Step](
    rows: DataFrame,
    task_fn: Callable[
        [Iterator[pa.RecordBatch], PeerGroup, list[Step]], Iterator[Step]
    ],
    max_tasks: int,
    steps_per_save: int,
    fingerprint: str = "",
) -> list[Step]:
    """Repartition the rows evenly, run ``task_fn`` in concurrent tasks and return its steps.

    ``task_fn`` receives a partition's batches, the peer group and the completed steps, and yields
    the remaining steps, which must be small and identical in every task. Steps are checkpointed
    as they are produced. If an executor is lost, the stage resumes from the checkpoints on the
    remaining cores.

    Given a ``fingerprint`` of the data and computation, a run also resumes from an interrupted run
    with the same fingerprint, even one from another application.
    """
    spark, idle_attempts = rows.sparkSession, 0
    runs = f"{get_shared_dir(spark)}/citerate/lockstep"
    prior_runs = _find_resumable_runs(spark, runs, fingerprint) if fingerprint else []
    with TaskFiles.until_success(spark, runs, fingerprint) as checkpoint_dir:
        checkpoints = _claim_checkpoints(prior_runs, checkpoint_dir)
        while True:
            try:
                n_tasks = min(max_tasks, count_task_slots(spark))
                _run_stage(
                    rows, task_fn, n_tasks, checkpoint_dir, checkpoints, steps_per_save
                )
                return _deserialize_steps(checkpoint_dir.read_series(_SAVED_STEPS))
            except (Py4JJavaError, PySparkException) as exc:
                previous, checkpoints = checkpoints, list(
                    checkpoint_dir.read_series(_SAVED_STEPS)
                )
                idle_attempts = (
                    idle_attempts + 1 if len(checkpoints) == len(previous) else 0
                )
                if idle_attempts == _MAX_IDLE_ATTEMPTS or "SPARK_JOB_CANCELLED" in str(
                    exc
                ):
                    raise
                log.warning(
                    "the stage failed; resuming from its save number %d",
                    len(checkpoints),
                )


def count_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the live executors can run concurrently, at least one."""
    context = spark.sparkContext._jsc.sc()
    profile = context.resourceProfileManager().defaultResourceProfile()
    return max(context.maxNumConcurrentTasks(profile), 1)


def _find_resumable_runs(
    spark: SparkSession, runs: str, fingerprint: str
) -> list[TaskFiles]:
    names = (
        name for name in SharedPath(spark, runs).names() if name.startswith(fingerprint)
    )
    run_dirs = (
        TaskFiles(SharedPath(spark, f"{runs}/{name}").resolved()) for name in names
    )
    return [run_dir for run_dir in run_dirs if run_dir.read(_TAKEN_OVER) is None]


def _claim_checkpoints(
    prior_runs: list[TaskFiles], checkpoint_dir: TaskFiles
) -> list[bytes]:
    """Copy the longest checkpoint series and mark all prior runs as claimed to prevent reuse."""
    longest = max(
        (list(run.read_series(_SAVED_STEPS)) for run in prior_runs), key=len, default=[]
    )
    for index, checkpoint in enumerate(longest):
        checkpoint_dir.write(_SAVED_STEPS.format(index), checkpoint)
    for run in prior_runs:
        run.write(_TAKEN_OVER, checkpoint_dir.location.encode())
    return longest


def _run_stage(
    rows: DataFrame,
    task_fn: Callable,
    n_tasks: int,
    checkpoint_dir: TaskFiles,
    checkpoints: list[bytes],
    steps_per_save: int,
) -> None:
    sums = TaskFiles.create(rows.sparkSession, checkpoint_dir.location)
    use_barrier = _allows_barrier(rows.sparkSession)
    join_peers = _join_at_barrier if use_barrier else _join_without_retry

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with join_peers(sums, n_tasks) as peers:
            steps = task_fn(batches, peers, _deserialize_steps(checkpoints))
            for index, step_batch in enumerate(
                batched(steps, steps_per_save), len(checkpoints)
            ):
                if peers.rank == 0:
                    checkpoint_dir.write(
                        _SAVED_STEPS.format(index), pickle.dumps(step_batch)
                    )
        yield pa.record_batch({"rank": [peers.rank]})

    rows.repartition(n_tasks).mapInArrow(run_task, "rank bigint", use_barrier).collect()


def _allows_barrier(spark: SparkSession) -> bool:
    return spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true"


@contextmanager
def _join_at_barrier(sums: TaskFiles, n_tasks: int) -> Iterator[PeerGroup]:
    context = BarrierTaskContext.get()
    attempt = min(context.allGather(str(context.taskAttemptId())))
    yield PeerGroup(sums, context.partitionId(), n_tasks, attempt)


@contextmanager
def _join_without_retry(sums: TaskFiles, n_tasks: int) -> Iterator[PeerGroup]:
    """Join the peer group. A retried task cannot catch up, so it reports the original failure."""
    rank = TaskContext.get().partitionId()
    if failure := sums.read(name := f"fate-{rank}"):
        raise RuntimeError(
            f"task {rank} cannot rejoin its peers after this:\n{failure.decode()}"
        )
    sums.write(name, b"its worker was lost")
    try:
        yield PeerGroup(sums, rank, n_tasks)
    except Exception:
        sums.write(name, traceback.format_exc().encode())
        raise


def _deserialize_steps(checkpoints: Iterable[bytes]) -> list:
    return [step for checkpoint in checkpoints for step in pickle.loads(checkpoint)]
