"""Deterministically shuffle rows into equal-sized shards using a Feistel permutation.

A row's position depends only on its row number, the row count and the seed, and the inverse
permutation gives the row at any position. Readers can therefore resume or audit an epoch without
storing the shuffle order. Everything is implemented with native Spark expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citerate.llm.frames import content_hash, is_unique_key, add_row_numbers
from citerate.operators.sampling import SEED

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed bijection of ``range(size)`` (Black and Rogaway, 2002).

    A Feistel network permutes the smallest perfect-square domain that covers the range. Outputs
    outside the range are cycle-walked: the network is reapplied until the value is in range.
    """

    size: int
    seed: int = SEED

    def forward(self, index: Column) -> Column:
        def apply_round(pair: Column, round_key: Column) -> Column:
            return _pair(
                pair.low,
                F.pmod(pair.high + self._noise(round_key, pair.low), self._side),
            )

        return self._walk(
            index, F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), apply_round
        )

    def backward(self, position: Column) -> Column:
        def invert_round(pair: Column, round_key: Column) -> Column:
            return _pair(
                F.pmod(pair.low - self._noise(round_key, pair.high), self._side),
                pair.high,
            )

        return self._walk(
            position, F.sequence(F.lit(_FEISTEL_ROUNDS), F.lit(1)), invert_round
        )

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _noise(self, round_key: Column, half: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_key, half), self._side
        )

    def _walk(self, start: Column, round_keys: Column, round_fn: Callable) -> Column:
        radix = F.lit(self._side).cast("bigint")

        def permute(value: Column) -> Column:
            halves = _pair(F.call_function("div", value, radix), value % radix)
            return F.aggregate(
                round_keys, halves, round_fn, lambda pair: pair.high * radix + pair.low
            )

        def cycle_walk_step(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(permute(value))

        # Cycle walking never revisits an out-of-range value, so their count (< 2 * sqrt(size)) bounds it.
        walk_steps = F.sequence(F.lit(0), F.lit(self._side**2 - self.size))
        permuted = permute(start.cast("bigint"))
        return F.when(permuted < self.size, permuted).otherwise(
            F.aggregate(walk_steps, permuted, cycle_walk_step)
        )


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = SEED, key: str = "doc_id"
) -> DataFrame:
    """Add a zero-based ``row_no`` ordered by ``key``, plus the shuffled ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and slots are contiguous from 0. Every row gets its own
    slot regardless of its text, so duplicate texts are distributed like any others. Null keys sort
    first, and ties on the key are broken by a content hash, so the result never depends on the
    partitioning.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    df = df.drop("row_no", "shard", "slot")
    if not is_unique_key(df, key):
        return _deal(df, [F.col(key), content_hash(df)], n_shards, seed)
    # Unique keys can be sorted on their own, so the full rows are shuffled only once.
    assignments = _deal(df.select(key), [F.col(key)], n_shards, seed)
    return df.join(assignments.hint("shuffle_hash"), key)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def row_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = SEED
) -> Column:
    """Return the ``row_no`` that ``assign_shards`` maps to the given shard and slot."""
    return FeistelPermutation(n_rows, seed).backward(slot * n_shards + shard)


def _deal(df: DataFrame, order_by: list[Column], n_shards: int, seed: int) -> DataFrame:
    numbered, n_rows = add_row_numbers(df, order_by, "row_no")
    shuffled = numbered.withColumn(
        "shard", FeistelPermutation(n_rows, seed).forward(F.col("row_no"))
    )
    return shuffled.withColumns(
        {
            "shard": F.expr(f"int(shard % {n_shards})"),
            "slot": F.expr(f"shard DIV {n_shards}"),
        }
    )


def _pair(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))
