"""Skew-resistant DataFrame helpers shared by several operators."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citerate.llm.arrays import lengths_to_offsets
from citerate.operators.sampling import SEED, random_fraction
from citerate.runtime import collect_at_most, materialize

MAX_LABELS = 512

_MAX_HOT_KEYS = 10_000
# monotonically_increasing_id() stores the partition id above a 33-bit row number.
_ROW_BITS = 33


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def content_hash(df: DataFrame) -> Column:
    """Hash the whole row, regardless of column types, as a tiebreaker for rows that share an id."""
    columns = (F.col(f"`{name.replace('`', '``')}`") for name in df.columns)
    return F.xxhash64(F.to_json(F.struct(*columns)))


def is_unique_key(df: DataFrame, column: str) -> bool:
    """Return whether a column has no nulls and no duplicates."""
    n_rows, n_distinct = df.agg(F.count("*"), F.count_distinct(column)).first()
    return n_rows == n_distinct


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], name: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in the given order, and return the result with its row count.

    Each sorted range partition is numbered independently, then offset by the sizes of the earlier
    partitions. Tied rows are numbered in arbitrary order and may span partitions.
    """
    row_id = F.col(name)
    # Materialize first, so that a retried task sends tied rows to the same partitions.
    with_ids = materialize(df.withColumn(name, F.monotonically_increasing_id()))
    partitioned = materialize(
        with_ids.repartitionByRange(*order_by, row_id)
        .sortWithinPartitions(*order_by)
        .withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(row_id, _ROW_BITS).cast("int")
    counts = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [counts.get(i, 0) for i in range(max(counts, default=0) + 1)]
    )
    row_number = F.lit(offsets)[partition_id] + row_id.bitwiseAND(2**_ROW_BITS - 1)
    return partitioned.withColumn(name, row_number), int(offsets[-1])


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, count_column: str, n_rows: int
) -> DataFrame:
    """Join ``df``, which has ``n_rows`` rows, to a lookup table with one narrow row per key.

    The lookup's ``count_column`` holds each key's frequency in ``df``. Fewer than 10,000 keys can
    each account for over 1/10,000 of the rows. Those keys use a broadcast join, so no hot key is
    shuffled.
    """
    hot_keys = F.broadcast(
        lookup.filter(F.col(count_column) > max(n_rows / _MAX_HOT_KEYS, 1))
    )
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "left_anti").join(lookup, key)
    )


def top_by_count(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` rows with the highest ``count``.

    N tokens have fewer than sqrt(2N) distinct counts, so the histogram of the counts is small.
    """
    order = [("count", "descending")]
    histogram = (
        df.groupBy("count").agg(F.count("*").alias("rows")).toArrow().sort_by(order)
    )
    excluded = histogram["count"].to_numpy()[
        histogram["rows"].to_numpy().cumsum() > max_rows
    ]
    return (
        df.filter(F.col("count") > int(excluded.max(initial=0)))
        .toArrow()
        .sort_by(order)
    )


def sum_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum sparse integer vectors, given as rows of ``cell`` and ``amount``, into a dense vector."""
    table = entries.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(size, np.int64)
    total[table["cell"].to_numpy()] = table["amount"].to_numpy()
    return total


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_per_label: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a reproducible sample of up to ``max_per_label`` ids each.

    Null ids, labels and texts are dropped. An id with several labels gets the largest one
    sampled, and an id with several rows contributes one of its texts. Raises ``ValueError`` if
    there are more than ``MAX_LABELS`` distinct labels.
    """
    sample_key = random_fraction("training", SEED, "doc_id")
    labelled = labels.select("doc_id", F.col(label_column).alias("label")).dropna()
    sampled = (
        labelled.filter(sample_key < _oversampling_fraction(labelled, max_per_label))
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("label").orderBy(sample_key)),
        )
        .filter(F.col("place") <= max_per_label)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(sampled), "doc_id")
    return (
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).drop("doc_id")
    )


def _oversampling_fraction(labelled: DataFrame, max_per_label: int) -> Column:
    """Return a small sampling fraction per label that fills its sample with high probability."""
    counts = collect_at_most(labelled.groupBy("label").count(), MAX_LABELS)
    if counts is None:
        raise ValueError(
            f"a classifier can learn at most {MAX_LABELS} different labels"
        )
    if not counts.num_rows:
        return F.lit(0.0)
    fractions = (2 * max_per_label + 100) / counts["count"].to_numpy()
    return F.map_from_arrays(F.lit(counts["label"].to_pylist()), F.lit(fractions))[
        F.col("label")
    ]
