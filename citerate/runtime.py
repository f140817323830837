"""Spark session setup, shared scratch storage, and size guards for collects and broadcasts."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.sources.filesystem import SharedPath, count_input_files

BROADCAST_BYTES = 128 * 2**20

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming jobs checkpoint every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BYTES_PER_FIELD = 16
_SMALLEST_SPLIT_BYTES = 4 * 2**20
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def get_session(
    name: str = "citerate", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession whose workers can import this package."""
    builder = SparkSession.builder.appName(name).config(
        map=_SESSION_DEFAULTS | (options or {})
    )
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    location = f"{scratch_folder(spark, package.name)}.zip"
    SharedPath(spark, location).create_file(buffer.getvalue())
    spark.sparkContext.addPyFile(location)
    _contexts_with_package.add(spark.sparkContext)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="citerate-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    location = f"{get_shared_dir(spark)}/citerate/{purpose}-{uuid.uuid4().hex}"
    return SharedPath(spark, location).qualified()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet so that reads of wide rows benefit from column pruning."""
    location = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(location, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin across all cores, before work that is expensive per input byte."""
    return rows.repartition(get_parallelism(rows.sparkSession))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition if the input files are too few and too small to be split across all cores."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < count_input_files(rows) < n_cores:
        return rows
    n_bytes = sum(SharedPath(spark, unquote(uri)).size() for uri in rows.inputFiles())
    return (
        repartition_evenly(rows) if n_bytes < n_cores * _SMALLEST_SPLIT_BYTES else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently, as none saturates the cluster; return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_at_most(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if there are more than ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``max_bytes``. Assumes a flat schema."""
    var_length_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in var_length_cols),
        F.lit(_BYTES_PER_FIELD * len(rows.columns)),
    )
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(rows) if total_bytes <= max_bytes else rows
