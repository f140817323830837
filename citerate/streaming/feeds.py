"""Helpers for reading Parquet file streams and starting streaming queries."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citerate.runtime import scratch_folder
from citerate.sources.filesystem import count_input_files
from citerate.sources.tables import SCHEMAS, read_table


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval`` such as ``"30 seconds"``, it processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "Run":
        """Return a run with its own checkpoint subfolder, for one query of a multi-query job."""
        return Run(f"{self.checkpoint}/{name}", self.interval)

    def to_files(self, df: DataFrame, output: str) -> StreamingQuery:
        """Append to a Parquet table using Spark's exactly-once file sink."""
        return self._writer(df).format("parquet").start(output)

    def each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and a label that is stable across replays."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            stream_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch, f"{stream_id}-{batch_id}")

        return self._writer(df).outputMode(mode).foreachBatch(process_batch).start()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder; ``schema`` is a DDL string or an input table name."""
    reader = spark.readStream.schema(SCHEMAS.get(schema, schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession, location: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Stream an existing table in about ``n_batches`` micro-batches to backfill a streaming job.

    A table with enough files is read in place; otherwise it is first repartitioned into a copy.
    """
    df = read_table(spark, location, table_name)
    n_files = count_input_files(df)
    if n_files < n_batches:
        n_files = n_batches * math.ceil(max(df.rdd.getNumPartitions(), 1) / n_batches)
        location = scratch_folder(spark, table_name)
        df.repartition(n_files).write.parquet(location)
    return read_feed(spark, location, table_name, math.ceil(n_files / n_batches))
