"""Align the tokens of two tokenizers for cross-tokenizer model distillation.

Token boundaries shared by both tokenizers split a text into groups, and every A token in a group is
linked to every B token in it. Counting links over a corpus gives the best B id for each A id.

Texts are encoded once and never shuffled. Links are never materialized individually, because two
tokenizers can stay misaligned for an entire text. Instead, each group emits its distinct id pairs
with counts.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citerate.functions.batches import gather
from citerate.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    slice_by_size,
    to_struct_array,
)
from citerate.llm.frames import top_by_count, unique_column_name, with_struct_fields
from citerate.llm.text import map_texts, release_memory
from citerate.llm.token_spans import TokenizerPair
from citerate.runtime import store

MAX_BROADCAST_PAIRS = 1_000_000

_TOKEN_COLUMNS = ("a_tokens", "b_tokens")
_TEXT_BYTES = 4 * 2**20
_TOKEN_BYTES = 2**18
_MAX_BUFFERED_PAIRS = 2**20
# Bit width of a token id or a text's index within its slice; three such values fit in a long.
_ID_BITS = 21
_ID_MASK = 2**_ID_BITS - 1
_GROUPS_TYPE = (
    "array<struct<start bigint, end bigint, a_ids array<int>, b_ids array<int>>>"
)
_TOTALS_SCHEMA = """n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,
    count_sum bigint, groups_sha256 string, rare_links array<struct<pair bigint, n_links bigint>>"""


class _Side(NamedTuple):
    """One tokenizer's tokens for a batch of texts, with the offset of each text's first token."""

    ids: np.ndarray
    closes_group: np.ndarray
    edges: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> "_Side":
        tokens = np.frombuffer(b"".join(packed.to_pylist()), "<i4")
        counts = pc.binary_length(packed).to_numpy() // tokens.itemsize
        return cls(tokens >> 1, (tokens & 1).astype(bool), lengths_to_offsets(counts))

    def group_edges(self) -> np.ndarray:
        return np.append(0, np.flatnonzero(self.closes_group) + 1)

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count each distinct id per group and return (groups, ids, counts), sorted by group."""
        groups = lengths_to_offsets(self.closes_group)[:-1]
        keys, counts = np.unique(groups << _ID_BITS | self.ids, return_counts=True)
        return keys >> _ID_BITS, keys & _ID_MASK, counts


class _Links(NamedTuple):
    """The id pairs of each group in a batch of texts, in group order, with their link counts."""

    pairs: np.ndarray
    counts: np.ndarray
    edges: np.ndarray

    @classmethod
    def between(cls, a: _Side, b: _Side) -> "_Links":
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = a.tally(), b.tally()
        b_sizes = np.bincount(b_groups)
        fanout = b_sizes[a_groups]
        a_indices = lengths_to_segment_ids(fanout)
        b_indices = ranges(lengths_to_offsets(b_sizes)[a_groups], fanout)
        text_offsets = np.searchsorted(
            a_groups, np.searchsorted(a.group_edges(), a.edges)
        )
        pairs = a_ids[a_indices] << _ID_BITS | b_ids[b_indices]
        return cls(
            pairs,
            a_counts[a_indices] * b_counts[b_indices],
            lengths_to_offsets(fanout)[text_offsets],
        )

    def per_text(self, weights: np.ndarray | int) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.counts * weights)[self.edges])


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add ``a_tokens`` and ``b_tokens``. Store the result before using the other functions here.

    Each token is packed as a little-endian 32-bit integer, ``id << 1 | ends_group``. Both columns
    are empty if the text is null, empty, invalid UTF-8, or fails to round-trip on either side.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **dict(zip(_TOKEN_COLUMNS, map(_pack, tokenizers_bc.value.align(texts))))
        )

    schema = "a_tokens binary, b_tokens binary"
    text_expr = "try_validate_utf8(string(text))"
    return with_struct_fields(docs, map_texts(align, schema, _TEXT_BYTES, text_expr))


def with_groups(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add ``groups``: token ids and ``start``/``end`` byte offsets into the space-prefixed text."""
    token_lengths = pc.binary_length(tokenizers.entries[0]).to_numpy()

    def build_groups(a: _Side, b: _Side) -> pa.Array:
        byte_offsets = lengths_to_offsets(token_lengths[a.ids])
        group_offsets = a.group_edges()
        text_indices = lengths_to_segment_ids(
            np.diff(np.searchsorted(group_offsets, a.edges))
        )
        text_starts = byte_offsets[a.edges[text_indices]]
        groups = to_struct_array(
            start=byte_offsets[group_offsets[:-1]] - text_starts,
            end=byte_offsets[group_offsets[1:]] - text_starts,
            a_ids=pa.ListArray.from_arrays(group_offsets, a.ids),
            b_ids=pa.ListArray.from_arrays(b.group_edges(), b.ids),
        )
        return to_list_array(groups, text_indices, len(a.edges) - 1)

    return aligned.withColumn("groups", _map_sides(build_groups, _GROUPS_TYPE))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return a stored table with the ``count`` of rows linking each ``a_id`` and ``b_id``.

    ``is_best`` flags the highest count per A id, including ties. Duplicate rows count separately.
    """
    partial_counts = aligned.select(*_TOKEN_COLUMNS).mapInArrow(
        _count_partition_pairs, "pair bigint, count bigint"
    )
    pair, count = F.col("pair"), F.col("count")
    pair_counts = partial_counts.groupBy(
        F.shiftright(pair, _ID_BITS).cast("int").alias("a_id"),
        pair.bitwiseAND(_ID_MASK).cast("int").alias("b_id"),
    ).agg(F.sum(count).alias("count"))
    # Each window partition is bounded by the size of B's vocabulary.
    max_count = F.max(count).over(Window.partitionBy("a_id"))
    return store(pair_counts.withColumn("is_best", count == max_count), "pairs")


def score_links(
    aligned: DataFrame, pairs: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the token columns with per-row alignment statistics.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count the tokens, groups and links. ``n_best``
    counts the links whose pair is flagged best in ``pairs``, and ``count_sum`` sums the pair counts
    over all links. ``groups_sha256`` is the hash of the groups, serialized like ``1,2|7;3|8,9``.
    Rows without tokens get an empty hash and 0 for all six counts.

    The most frequent pairs are broadcast and the rest are joined, so the join has no hot keys.
    This split does not affect the result.
    """
    pair_key = (
        F.shiftleft(F.col("a_id").cast("bigint"), _ID_BITS) + F.col("b_id")
    ).alias("pair")
    pairs = pairs.select(pair_key, "count", F.col("is_best").cast("bigint"))
    top_pairs = top_by_count(pairs, broadcast_pairs)
    pair_index = pd.Index(top_pairs["pair"].to_numpy())
    weights = [
        np.append(top_pairs[name].to_numpy(), 0) for name in ("is_best", "count")
    ]
    lookup_bc = aligned.sparkSession.sparkContext.broadcast((pair_index, *weights))

    row_id_col = unique_column_name(aligned, "row")
    partial_totals = _map_sides(
        lambda a, b: _aggregate_links(a, b, *lookup_bc.value), _TOTALS_SCHEMA
    )
    scored = with_struct_fields(aligned, partial_totals).drop(*_TOKEN_COLUMNS)
    scored = store(
        scored.withColumn(row_id_col, F.monotonically_increasing_id()), "links"
    )
    rare_col = unique_column_name(scored, "rest")
    sums = (
        F.sum(F.col("n_links") * F.col(name)).alias(name)
        for name in ("is_best", "count")
    )
    rare_totals = (
        scored.select(row_id_col, F.inline("rare_links"))
        .join(pairs, "pair")
        .groupBy(row_id_col)
        .agg(F.struct(*sums).alias(rare_col))
    )
    totals = {
        "n_best": F.expr(f"n_best + nvl({rare_col}.is_best, 0)"),
        "count_sum": F.expr(f"count_sum + nvl({rare_col}.count, 0)"),
    }
    return (
        scored.join(rare_totals, row_id_col, "left")
        .withColumns(totals)
        .drop(row_id_col, rare_col, "rare_links")
    )


def _pack(tokens: pa.ListArray) -> pa.Array:
    values = tokens.values.to_numpy().astype("<u4", copy=False)
    spans = pairwise(tokens.offsets.to_pylist())
    return pa.array([values[start:end].tobytes() for start, end in spans], pa.binary())


def _iter_token_slices(
    a_tokens: pa.Array, b_tokens: pa.Array
) -> Iterator[tuple[_Side, _Side]]:
    for row_slice in slice_by_size(
        pc.binary_length(a_tokens).to_numpy() + 1, _TOKEN_BYTES
    ):
        yield _Side.unpack(a_tokens[row_slice]), _Side.unpack(b_tokens[row_slice])
    release_memory()


def _map_sides(func: Callable[[_Side, _Side], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to both sides' tokens as an Arrow UDF. It must return one result per text."""

    def apply(a_tokens: pa.Array, b_tokens: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(a, b) for a, b in _iter_token_slices(a_tokens, b_tokens)]
        )

    return F.arrow_udf(apply, result_type).asNondeterministic()(*_TOKEN_COLUMNS)


def _count_partition_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_texts_per_pair(a: _Side, b: _Side) -> pa.RecordBatch:
        links = _Links.between(a, b)
        keys = np.sort(
            links.pairs << _ID_BITS | lengths_to_segment_ids(np.diff(links.edges))
        )
        pairs, counts = np.unique(
            keys[np.diff(keys, prepend=-1) > 0] >> _ID_BITS, return_counts=True
        )
        return pa.record_batch({"pair": pairs, "count": counts})

    partial_counts = (
        count_texts_per_pair(a, b)
        for batch in batches
        for a, b in _iter_token_slices(*batch.columns)
    )
    for counts in gather(partial_counts, _MAX_BUFFERED_PAIRS):
        summed = counts.group_by("pair", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from summed.rename_columns(["pair", "count"]).to_batches()


def _aggregate_links(
    a: _Side, b: _Side, pair_index: pd.Index, is_best: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Return each text's totals over the broadcast pairs, with unmatched pairs in ``rare_links``."""
    links = _Links.between(a, b)
    indices = pair_index.get_indexer(links.pairs)
    unmatched = np.flatnonzero(indices < 0)
    rare_links = to_struct_array(
        pair=links.pairs[unmatched], n_links=links.counts[unmatched]
    )
    return to_struct_array(
        n_a=np.diff(a.edges),
        n_b=np.diff(b.edges),
        n_groups=np.diff(np.searchsorted(a.group_edges(), a.edges)),
        n_links=links.per_text(1),
        n_best=links.per_text(is_best[indices]),
        count_sum=links.per_text(counts[indices]),
        groups_sha256=_checksums(a, b),
        rare_links=pa.ListArray.from_arrays(
            np.searchsorted(unmatched, links.edges), rare_links
        ),
    )


def _checksums(a: _Side, b: _Side) -> pa.Array:
    a_offsets = a.group_edges()
    b_offsets = b.group_edges()
    is_b = np.zeros(len(a.ids) + len(b.ids), bool)
    is_b[np.arange(len(b.ids)) + np.repeat(a_offsets[1:], np.diff(b_offsets))] = True
    codes = np.empty(len(is_b), np.int32)
    codes[~is_b], codes[is_b] = (
        3 * a.ids + a.closes_group,
        3 * b.ids + 2 * b.closes_group,
    )
    id_strings = _build_id_strings(int(codes.max(initial=0)).bit_length()).take(codes)
    serialized = pc.binary_join(
        pa.ListArray.from_arrays(a.edges + b.edges, id_strings), b""
    ).to_pylist()
    return pa.array(
        [
            hashlib.sha256(value[:-1]).hexdigest() if value else ""
            for value in serialized
        ]
    )


@cache
def _build_id_strings(n_bits: int) -> pa.Array:
    """Build a lookup of each id followed by ``,`` (mid-group), ``|`` (last A) or ``;`` (last B)."""
    return pa.array(
        [f"{code // 3}{',|;'[code % 3]}".encode() for code in range(2**n_bits)]
    )
