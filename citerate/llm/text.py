"""Vectorised operations on text batches: slicing, word splitting and substring hashing."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from citerate.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_size,
)

SPACE, SYMBOL, DIGIT, MARK, LETTER = range(5)
SLICE_BYTES = 2**19

_CHAR_CATEGORIES = {"L": LETTER, "M": MARK, "N": DIGIT}
_PLANES_WITH_LETTERS = 4
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_DEFAULT_POWERS_SIZE = 2**20


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of text each, or a single oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for row_slice in slice_by_size(sizes, max_bytes):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused memory from Arrow's default and system pools.

    Workers are reused across tasks, so both allocators would otherwise retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
    text_expr: str = "string(text)",
) -> Column:
    """Apply ``func`` to a SQL expression as an Arrow UDF. It must return one result per text."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = iter_text_slices([pa.record_batch({"text": texts})], max_bytes)
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    # Mark as nondeterministic so the optimizer does not rerun the UDF for each filter or field access.
    return F.arrow_udf(apply, result_type).asNondeterministic()(F.expr(text_expr))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), np.diff(
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    )


def mix_hash(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Mix unsigned 64-bit values so that any of their bits can be used as a bucket index."""
    values = (values + np.uint64(salt * _HASH_BASE % 2**64)) * _MIX_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    return values


def hash_to_bucket(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


class Spans(NamedTuple):
    """Ordered spans of a ``Characters`` array, each with the index of its source text."""

    starts: np.ndarray
    ends: np.ndarray
    text_no: np.ndarray


class Characters:
    """Texts concatenated into one code point array, each followed by a newline.

    Null texts are treated as empty. Case folding is per character, so offsets always match the
    original texts.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = True):
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        decoded = [text.decode(errors="replace") + "\n" for text in encoded]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        categories, lower_case = _character_tables()
        self.bounds = lengths_to_offsets(np.fromiter(map(len, decoded), np.int64))
        self.codes = lower_case.take(code_points) if fold_case else code_points
        self.kinds = categories.take(code_points)

    def runs(self, classes: np.ndarray) -> Spans:
        """Return the maximal runs of each non-zero class. Whitespace must have class zero."""
        boundaries = np.flatnonzero(
            np.concatenate([[True], classes[1:] != classes[:-1]])
        )
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        runs_per_text = np.diff(np.searchsorted(starts, self.bounds))
        return Spans(
            starts, boundaries[nonzero_runs + 1], lengths_to_segment_ids(runs_per_text)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each substring in constant time using polynomial prefix sums."""
        sums, inverse_powers = self._prefix_sums
        return mix_hash(
            (sums[ends] - sums[starts]) * inverse_powers[starts], salt << 32
        )

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.codes)
        powers, inverse_powers = (
            _default_hash_powers()
            if size <= _DEFAULT_POWERS_SIZE
            else _hash_powers(size)
        )
        sums = np.zeros(size + 1, np.uint64)
        np.multiply(self.codes, powers[:size], out=sums[1:])
        return np.cumsum(sums, out=sums), inverse_powers


def _hash_powers(size: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


@cache
def _default_hash_powers() -> list[np.ndarray]:
    return _hash_powers(_DEFAULT_POWERS_SIZE)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    categories = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    lower_case = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points = range(_PLANES_WITH_LETTERS << 16)
    categories[: len(code_points)] = [
        (
            SPACE
            if char.isspace()
            else _CHAR_CATEGORIES.get(unicodedata.category(char)[0], SYMBOL)
        )
        for char in map(chr, code_points)
    ]
    lower_case[: len(code_points)] = [
        ord(char.lower()[0]) for char in map(chr, code_points)
    ]
    return categories, lower_case
