"""Deterministic sampling that depends only on a seed and the row ids, not on the data layout."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citerate.operators.small_tables import with_row_number

SEED = 42

_BITS_PER_PASS = 12


class ExactSample(NamedTuple):
    """The total row count, the sample size and the predicate that selects the sampled rows."""

    n_rows: int
    n_drawn: int
    is_drawn: Column


def random_bits(salt: str, seed: int, *id_cols: str) -> Column:
    """Return a pseudorandom 64-bit integer per row; different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *id_cols)


def random_fraction(salt: str, seed: int, *id_cols: str) -> Column:
    """Return a pseudorandom number in [0, 1) per row."""
    return F.shiftrightunsigned(random_bits(salt, seed, *id_cols), 11) / float(2**53)


def sample_exact(
    df: DataFrame, sort_key: Column, size_fn: Callable[[int], int]
) -> ExactSample:
    """Select the ``size_fn(n)`` of ``n`` rows with the lowest keys, without sorting or shuffling them.

    Keys must be distinct 64-bit integers. Each pass builds a histogram of the next 12 bits within
    the bucket that contains the cutoff (radix select), so a trillion rows take about four narrow
    scans.
    """
    shift = 64 - _BITS_PER_PASS
    buckets, counts = _count_buckets(df, sort_key, shift)
    n_rows = int(counts.sum())
    remaining = sample_size = size_fn(n_rows)
    if sample_size in (0, n_rows):
        return ExactSample(n_rows, sample_size, F.lit(sample_size > 0))
    while True:
        cumulative = counts.cumsum()
        cutoff_idx = int(np.searchsorted(cumulative, remaining))
        prefix = F.shiftright(sort_key, shift)
        cutoff = int(buckets[cutoff_idx])
        if cumulative[cutoff_idx] == remaining:
            return ExactSample(n_rows, sample_size, prefix <= cutoff)
        if shift == 0:
            raise ValueError("an exact draw needs unique row ids")
        remaining -= cumulative[cutoff_idx] - counts[cutoff_idx]
        shift = max(shift - _BITS_PER_PASS, 0)
        buckets, counts = _count_buckets(df.filter(prefix == cutoff), sort_key, shift)


def split_train_test(
    df: DataFrame, id_col: str, test_fraction: float = 0.25, seed: int = SEED
) -> DataFrame:
    """Flag exactly ``test_fraction`` of the rows (rounded up) as ``is_test`` and add split sizes."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    sample = sample_exact(
        df,
        random_bits("split", seed, id_col),
        lambda n_rows: math.ceil(n_rows * test_fraction),
    )
    return df.withColumns(
        {
            "is_test": sample.is_drawn,
            "n_train": F.lit(sample.n_rows - sample.n_drawn).cast("bigint"),
            "n_test": F.lit(sample.n_drawn).cast("bigint"),
        }
    )


def draw_sample(
    df: DataFrame, id_col: str, size: int = 3000, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows (all if fewer) and add a 1-based ``sample_no`` in id order."""
    sample = sample_exact(
        df, random_bits("sample", seed, id_col), lambda n_rows: min(size, n_rows)
    )
    return with_row_number(df.filter(sample.is_drawn), "sample_no", id_col)


def _count_buckets(
    df: DataFrame, sort_key: Column, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    bucket_counts = df.groupBy(F.shiftright(sort_key, shift).alias("bucket")).count()
    table = bucket_counts.toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), table["count"].to_numpy()
