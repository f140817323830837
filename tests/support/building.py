"""Builders for small test DataFrames, and plugin test doubles that record their calls."""

import json
import os
import time
import uuid
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citerate.plugins.encoders import HashingEncoder
from citerate.plugins.language_models import LanguageModel
from citerate.sources.tables import SCHEMAS, conform_to_schema


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or an input table name."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def contracts(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a contracts DataFrame, filling columns missing from ``schema`` with nulls."""
    return conform_to_schema(
        make_dataframe(spark, schema, rows), SCHEMAS["motor_contracts"]
    )


def make_two_tree_model(spark: SparkSession) -> DataFrame:
    """Create a two-tree ensemble small enough to verify by hand."""
    nodes = [
        (0, 0, 1.0, "age_conducteur", 79.5, [], 1, 2, 1.18, 100),
        (0, 1, 1.0, "anciennete", 5.5, [], 3, 4, 1.15, 80),
        (0, 2, 1.0, "", 0.0, [], -1, -1, 1.30, 20),
        (0, 3, 1.0, "", 0.0, [], -1, -1, 1.20, 40),
        (0, 4, 1.0, "", 0.0, [], -1, -1, 1.10, 40),
        (1, 0, 0.5, "majoration", 4.5, [], 1, 2, 0.0, 100),
        (1, 1, 0.5, "", 0.0, [], -1, -1, -0.02, 50),
        (1, 2, 0.5, "", 0.0, [], -1, -1, 0.02, 50),
    ]
    return make_dataframe(spark, "tree_nodes", nodes)


def mount_federated_folder(spark: SparkSession, local_dir: Path) -> str:
    """Mount a local directory in ViewFs and return its URI, which only Hadoop can open."""
    cluster = uuid.uuid4().hex
    mount_key = f"fs.viewfs.mounttable.{cluster}.link./documents"
    spark._jsc.hadoopConfiguration().set(mount_key, local_dir.as_uri())
    return f"viewfs://{cluster}/documents"


@dataclass(frozen=True)
class CallLog:
    """File-backed log where Spark tasks record their inputs for tests to inspect."""

    folder: Path

    def note(self, entries: list[str]) -> None:
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(entries))

    def entries(self) -> list[str]:
        return sorted(
            e for file in self.folder.glob("*") for e in json.loads(file.read_text())
        )


@dataclass(frozen=True)
class RecordingEncoder(HashingEncoder):
    journal: CallLog | None = None

    def load(self):
        encode = super().load()

        def record_and_encode(texts):
            self.journal.note(texts)
            return encode(texts)

        return record_and_encode


@dataclass(frozen=True)
class EchoModel(LanguageModel):
    """Echo the prompt in brackets, or raise ``TimeoutError`` if it ends with ``fail_on``."""

    journal: CallLog | None = None
    fail_on: str | None = None
    concurrency: int = 1
    name: str = "echo"

    def connect(self, temperature):
        def complete(prompt):
            if self.journal:
                self.journal.note([prompt])
            if self.fail_on and prompt.endswith(self.fail_on):
                raise TimeoutError("no reply")
            return f"[{prompt}]"

        return complete


@dataclass(frozen=True)
class FlakyModel(EchoModel):
    """Crash the worker on prompts ending with ``fatal`` in a task's first ``n_losses`` attempts."""

    fatal: str | tuple[str, ...] = ()
    n_losses: int = 2

    def connect(self, temperature):
        complete = super().connect(temperature)
        attempt = TaskContext.get().attemptNumber()

        def complete_or_crash(prompt):
            if prompt.endswith(self.fatal) and attempt < self.n_losses:
                # Give the other tasks time to finish so that none is interrupted mid-call.
                time.sleep(0.5 * attempt)
                os._exit(1)
            return complete(prompt)

        return complete_or_crash
