"""Longest prefix matching as a sort-merge range join, in pure Spark SQL.

In byte order, the keys that start with a prefix form one interval, and any two such intervals are
either nested or disjoint. A sweep over the sorted keys and interval endpoints can therefore use a
stack: a prefix is pushed at the start of its interval and popped at the end. The stack depth is a
running sum, and the top of the stack is the last prefix pushed at the current depth.

The sweep runs over equal-sized range partitions, and the few intervals that cross a boundary are
replicated to each partition they overlap. Partitions are therefore independent, and only their
bounds are broadcast, regardless of the number of prefixes or the number of keys per prefix.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citerate.operators.sampling import SEED, random_fraction
from citerate.runtime import get_parallelism

_PUSH, _LOOK, _POP = 1, 0, -1
_SAMPLE_PER_RANGE = 32
# Any byte string is a valid partition bound, so long keys can be truncated before collecting.
_BOUND_BYTES = 512
# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
_MAX_KEY_SENTINEL = b"\xff"


def match_longest_prefix(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add each probe's matching prefix count (``depth``) and the longest one's ``match``, if any.

    Both inputs must have unique strings in ``key`` and be cheap to read more than once. ``match``
    is the only other column of ``prefixes``.
    """
    key = F.col("key")
    n_partitions = get_parallelism(probes.sparkSession)
    probes, prefixes = (
        df.withColumn("key", key.cast("binary")) for df in (probes, prefixes)
    )
    get_partition = _build_range_partitioner(
        probes.select(key).union(prefixes.select(key)), n_partitions
    )

    end_key = F.concat(key, F.lit(_MAX_KEY_SENTINEL))
    endpoints = F.array(
        F.struct(key, F.lit(_PUSH).alias("move")),
        F.struct(end_key.alias("key"), F.lit(_POP).alias("move")),
    )
    intervals = prefixes.withColumn(
        "range", F.explode(F.sequence(get_partition(key), get_partition(end_key)))
    )
    events = probes.withColumns(
        {"range": get_partition(key), "move": F.lit(_LOOK)}
    ).unionByName(
        intervals.select("range", "match", F.inline(endpoints)),
        allowMissingColumns=True,
    )

    running_window = Window.orderBy(key, F.desc("move")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_pushed = F.last(
        F.when(F.col("move") == _PUSH, F.col("match")), ignorenulls=True
    )
    return (
        events.repartitionById(n_partitions, "range")
        .withColumn("depth", F.sum("move").over(running_window.partitionBy("range")))
        .withColumn(
            "match", last_pushed.over(running_window.partitionBy("range", "depth"))
        )
        .filter(F.col("move") == _LOOK)
        .drop("key", "range", "move")
    )


def _build_range_partitioner(
    keys: DataFrame, n_partitions: int
) -> Callable[[Column], Column]:
    """Return a function that maps a key to its range partition id.

    The bounds are quantiles of a key sample. They affect only load balance, not the result.
    """
    sample_key = random_fraction("ranges", SEED, "key") * keys.count()
    sampled_rows = keys.filter(sample_key < _SAMPLE_PER_RANGE * n_partitions)
    sample = sorted(
        sampled_rows.select(F.hex(F.substring("key", 1, _BOUND_BYTES))).collect()
    )
    bounds = [
        sample[len(sample) * i // n_partitions][0]
        for i in range(1, n_partitions)
        if sample
    ]
    lower_bounds = F.expr(
        "array({})".format(", ".join(f"X'{bound}'" for bound in ["", *bounds]))
    )
    strides = F.lit([2**power for power in reversed(range(n_partitions.bit_length()))])

    def get_partition(key: Column) -> Column:
        def binary_search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(lower_bounds, index + stride) <= key, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), binary_search_step)

    return get_partition
