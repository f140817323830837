"""Compute exact corpus-wide counts of words and frequent n-grams, and look them up for each text.

Texts are stored in blocks. For each n-gram length in turn, every block sends its distinct n-grams
with their local counts and receives the global totals. An n-gram can only be frequent if its prefix
and suffix are, so all other candidates are pruned. Each n-gram is keyed by its prefix and suffix
ids, which stay small because the most frequent n-grams get the lowest ids.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.functions.batches import gather
from citerate.llm.arrays import lengths_to_offsets
from citerate.llm.block_lookup import (
    ShardedLookup,
    LookupRequests,
    load_arrays,
    map_blocks,
    save_arrays,
)
from citerate.llm.frames import add_row_numbers
from citerate.llm.text import split_words, iter_text_slices
from citerate.runtime import store, get_parallelism
from citerate.sources.task_files import TaskFiles

# Reserved symbol ids for words below the minimum count and for text boundaries.
RARE, BOUNDARY = 0, 1
# Pseudocount added to every word at the root (unigram) level.
PRIOR = 0.5

# Larger blocks deduplicate more before each lookup; a token takes 90 bytes of task memory.
_TOKENS_PER_BLOCK = 5 * 2**19
_TOKENS_PER_SHARD = 2**21
# Words are keyed by a 77-bit hash: with ten billion words, the odds of any collision are 1 in 3,000.
_HASH_BITS = np.array([42, 35], np.uint64)
_WRITTEN_BLOCKS_SCHEMA = "name string, size bigint, doc_ids array<bigint>"
_UNIGRAM_STATS_SCHEMA = """block bigint, doc_ids array<bigint>, n_known array<bigint>, log_counts array<double>,
    n_tokens bigint, n_distinct bigint, n_rare_tokens bigint, n_rare_distinct bigint"""


class BlockLayout(NamedTuple):
    """The layout of a block, where each text is stored as its words between two boundary markers.

    The leading marker is context only, not a token. The trailing marker is the end-of-text token.
    """

    sizes: np.ndarray
    is_training: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)[:-1]

    def tokens(self, training_only: bool = False) -> np.ndarray:
        """Return a boolean mask of the positions that hold a token."""
        mask = np.repeat((self.is_training > 0) | (not training_only), self.sizes)
        mask[self.starts] = False
        return mask

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's tokens, zeroing the leading boundaries in place."""
        values[self.starts] = 0
        return np.add.reduceat(values, self.starts)


class SequenceTotals(NamedTuple):
    """The id and global count of each n-gram, and whether this block owns it.

    Each counted n-gram is owned by exactly one block, so summing owned counts gives corpus totals.
    """

    ids: np.ndarray
    counts: np.ndarray
    is_owned: np.ndarray | None = None


class NgramLevel(NamedTuple):
    """A block's distinct n-grams of one length, and their occurrences.

    The n-gram in row ``rows[i]`` ends at position ``ends[i]``. ``prefixes`` and ``suffixes`` index
    the previous level. Once ``totals`` is set, a level holds only frequent n-grams, sorted by id.
    """

    ends: np.ndarray
    rows: np.ndarray
    prefixes: np.ndarray | None = None
    suffixes: np.ndarray | None = None
    totals: SequenceTotals | None = None


@dataclass(frozen=True)
class SequenceCounts:
    """Per-block lookup of the training counts of frequent n-grams."""

    lookups: ShardedLookup
    min_count: int

    @classmethod
    def gather(
        cls, texts: DataFrame, files: TaskFiles, max_length: int, min_count: int
    ) -> tuple["SequenceCounts", DataFrame]:
        """Count the n-grams in rows of ``doc_id``, ``text`` and ``is_training``.

        Returns the counts and a DataFrame with one row per block. For each text, the row lists its
        id, its number of known tokens and the sum of ``log10(count + PRIOR)`` over its tokens. It
        also holds the block's contribution to the vocabulary totals.
        """
        spark = texts.sparkSession
        with TaskFiles.until_success(spark, files.location) as word_files:
            word_blocks = store(
                texts.mapInArrow(
                    partial(_write_word_blocks, word_files), _WRITTEN_BLOCKS_SCHEMA
                ),
                "blocks",
            )
            block_names, n_blocks = add_row_numbers(
                word_blocks.select("name"), [F.col("name")], "block"
            )
            total_size = word_blocks.agg(F.sum("size")).first()[0] or 0
            lookups = ShardedLookup(
                word_files,
                n_blocks,
                max(get_parallelism(spark), total_size // _TOKENS_PER_SHARD),
            )
            counts = cls(lookups, min_count)
            lookups.run(
                "length1", block_names, counts._ask_words, partial(counts._add_up, 1)
            )
            numbered_blocks = block_names.join(word_blocks.drop("size"), "name")
            encode_block = partial(counts._spell, files)
            blocks = store(
                map_blocks(
                    numbered_blocks, n_blocks, encode_block, _UNIGRAM_STATS_SCHEMA
                ),
                "blocks",
            )
        counts = cls(replace(lookups, files=files), min_count)
        for length in range(2, max_length + 1):
            build_requests = partial(counts._ask, length)
            aggregate_counts = partial(counts._add_up, length)
            counts.lookups.run(
                f"length{length}",
                blocks.select("block"),
                build_requests,
                aggregate_counts,
            )
        return counts, blocks

    def read(self, block: int, n_levels: int) -> tuple[BlockLayout, list[NgramLevel]]:
        """Load a block's layout and its first ``n_levels`` n-gram levels. Runs inside a task."""
        *layout_arrays, id_deltas, counts, rows = load_arrays(
            self.lookups.files, f"symbols-{block}"
        )
        totals = SequenceTotals(
            id_deltas.cumsum(dtype=np.int64), counts.astype(np.int64)
        )
        layout = BlockLayout(*layout_arrays)
        positions = np.arange(len(rows), dtype=np.int32)
        levels = [NgramLevel(positions, rows, totals=totals)]
        for length in range(2, n_levels + 1):
            candidates = _build_next_level(levels[-1], layout)
            ids = levels[-1].totals.ids
            shards = self._shards(ids[candidates.prefixes], ids[candidates.suffixes])
            frequent_idx, totals, _ = self._frequent(length, block, shards)
            rows = _build_index_map(frequent_idx, len(shards)).take(candidates.rows)
            occurrences = (column[rows >= 0] for column in (candidates.ends, rows))
            levels.append(
                NgramLevel(
                    *occurrences,
                    candidates.prefixes[frequent_idx],
                    candidates.suffixes[frequent_idx],
                    totals,
                )
            )
        return layout, levels

    def _ask_words(self, block: int, name: str) -> LookupRequests:
        *layout_arrays, high_deltas, low_bits, codes = load_arrays(
            self.lookups.files, name
        )
        training_rows = codes[BlockLayout(*layout_arrays).tokens(training_only=True)]
        return self._questions(
            high_deltas.cumsum(dtype=np.int64), low_bits.astype(np.int64), training_rows
        )

    def _spell(
        self, files: TaskFiles, block: int, name: str, doc_ids: list
    ) -> pa.RecordBatch:
        """Rewrite a block's word hashes as much smaller symbol ids and return its unigram stats."""
        *layout_arrays, high_deltas, low_bits, codes = load_arrays(
            self.lookups.files, name
        )
        shards = self._shards(high_deltas.cumsum(dtype=np.int64), low_bits)
        frequent_idx, word_totals, packed_counts = self._frequent(1, block, shards)
        frequent_idx, ids, counts = (
            np.append(0, frequent_idx[frequent_idx > 0]),
            word_totals.ids[frequent_idx > 0],
            packed_counts >> 1,
        )
        rows = _build_index_map(frequent_idx, len(counts)) + 1
        symbols = np.diff(np.append([RARE, BOUNDARY], ids), prepend=0), np.append(
            0, counts[frequent_idx]
        )
        save_arrays(
            files, f"symbols-{block}", *layout_arrays, *symbols, rows.take(codes)
        )

        layout = BlockLayout(*layout_arrays)
        owned_counts = counts * (packed_counts & 1)
        stats = {
            "block": block,
            "doc_ids": pa.scalar(doc_ids, pa.list_(pa.int64())),
            "n_known": layout.add_up(np.sign(counts).take(codes)),
            "log_counts": layout.add_up(np.log10(counts + PRIOR).take(codes)),
            "n_tokens": owned_counts.sum(),
            "n_distinct": np.count_nonzero(owned_counts),
            "n_rare_tokens": owned_counts[rows == 0].sum(),
            "n_rare_distinct": np.count_nonzero(owned_counts[rows == 0]),
        }
        return pa.RecordBatch.from_pylist([stats])

    def _ask(self, length: int, block: int) -> LookupRequests:
        layout, levels = self.read(block, length - 1)
        candidates = _build_next_level(levels[-1], layout)
        ids = levels[-1].totals.ids
        training_rows = candidates.rows[
            layout.tokens(training_only=True).take(candidates.ends)
        ]
        return self._questions(
            ids[candidates.prefixes], ids[candidates.suffixes], training_rows
        )

    def _shards(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left + right) % self.lookups.n_shards

    def _questions(
        self, left: np.ndarray, right: np.ndarray, training_rows: np.ndarray
    ) -> LookupRequests:
        """Build lookup requests, omitting ``right % n_shards`` as the shard and ``left`` imply it."""
        counts = np.bincount(training_rows, minlength=len(left))
        return self._shards(left, right), [left, right // self.lookups.n_shards, counts]

    def _add_up(self, length: int, requests: list[np.ndarray]) -> list[np.ndarray]:
        """Aggregate a shard's counts and return a frequency rank and packed count per request.

        Frequent n-grams are ranked from 2. Counts are packed as ``2 * count + is_owned``, where the
        first requesting block is the owner. Counts below ``min_count`` are only returned for words.
        """
        (left, _), (right, unique_right) = map(pd.factorize, requests[:2])
        group_ids, _ = pd.factorize(
            left * len(unique_right) + right, size_hint=len(left)
        )
        totals = np.bincount(group_ids, requests[2]).astype(np.int64)
        frequent_idx = np.flatnonzero(totals >= self.min_count)
        ranks = np.zeros(len(totals), np.int64)
        ranks[frequent_idx[np.argsort(-totals[frequent_idx], kind="stable")]] = (
            np.arange(len(frequent_idx)) + 2
        )
        counts = (totals if length == 1 else totals * (ranks > 0))[group_ids]
        is_first = np.diff(np.maximum.accumulate(group_ids), prepend=-1) > 0
        return [ranks[group_ids], 2 * counts + (is_first & (counts > 0))]

    def _frequent(
        self, length: int, block: int, shards: np.ndarray
    ) -> tuple[np.ndarray, SequenceTotals, np.ndarray]:
        """Return the frequent rows sorted by id, their totals, and every row's packed count."""
        ranks, packed_counts = self.lookups.answers(f"length{length}", block, shards, 2)
        frequent_idx = np.flatnonzero(ranks > 0)
        ids = ranks[frequent_idx] * self.lookups.n_shards + shards[frequent_idx]
        order = fast_argsort(ids)
        frequent_idx = frequent_idx[order]
        return (
            frequent_idx,
            SequenceTotals(
                ids[order],
                packed_counts[frequent_idx] >> 1,
                packed_counts[frequent_idx] & 1 > 0,
            ),
            packed_counts,
        )


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative int64 keys, several times faster if key and index pack into 63 bits."""
    n_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + n_bits > 63:
        return np.argsort(keys)
    order = keys << n_bits
    order |= np.arange(len(keys), dtype=np.int32)
    order.sort()
    order &= 2**n_bits - 1
    return order


def _write_word_blocks(
    files: TaskFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write dictionary-encoded blocks: sorted word hashes, and an index into them per position.

    Index 0 is the boundary marker. File names are unique per task attempt, so retries never
    overwrite a file.
    """

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, n_words = split_words(pc.ascii_lower(batch["text"]))
        word_lists = pa.ListArray.from_arrays(lengths_to_offsets(n_words), words)
        # Copy the rows, since a slice would keep the whole parent batch's texts in memory.
        return (
            batch.drop_columns("text")
            .take(np.arange(len(batch)))
            .append_column("words", word_lists)
        )

    def count_positions(batch: pa.RecordBatch) -> int:
        return len(batch["words"].values) + 2 * len(batch)

    for table in gather(
        map(tokenize, iter_text_slices(batches)), _TOKENS_PER_BLOCK, count_positions
    ):
        words = pc.list_flatten(table["words"]).dictionary_encode().combine_chunks()
        digests = map(
            xxhash.xxh3_128_digest, np.asarray(words.dictionary.cast(pa.binary()))
        )
        hashes = (
            np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2) >> 64 - _HASH_BITS
        )
        high_bits, low_bits = np.vstack([[0, 0], hashes.view(np.int64)]).T
        order = np.append(0, fast_argsort(high_bits[1:]) + 1)

        sizes = pc.list_value_length(table["words"]).to_numpy() + 2
        layout = BlockLayout(sizes, table["is_training"].to_numpy())
        name = uuid.uuid4().hex
        is_token = layout.tokens()
        codes = np.zeros(len(is_token), np.int32)
        word_to_code = _build_index_map(order, len(order))[1:]
        codes[is_token & np.roll(is_token, -1)] = word_to_code.take(words.indices)
        save_arrays(
            files,
            name,
            *layout,
            np.diff(high_bits[order], prepend=0),
            low_bits[order],
            codes,
        )
        doc_ids = pa.ListArray.from_arrays(
            [0, len(table)], table["doc_id"].combine_chunks()
        )
        yield pa.record_batch(
            {"name": [name], "size": [len(codes)], "doc_ids": doc_ids}
        )


def _build_index_map(selected_rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Map each row index to its position in ``selected_rows``, or -1 if absent."""
    index_map = np.full(n_rows, -1, np.int32)
    index_map[selected_rows] = np.arange(len(selected_rows), dtype=np.int32)
    return index_map


def _build_next_level(prev_level: NgramLevel, layout: BlockLayout) -> NgramLevel:
    """Build candidate n-grams from pairs of overlapping (n-1)-grams in the same text."""
    ends = prev_level.ends[1:]
    overlaps = (np.diff(prev_level.ends) == 1) & layout.tokens().take(ends)
    n_bits = len(prev_level.totals.ids).bit_length()
    keys = prev_level.rows[:-1][overlaps].astype(np.int64)
    keys <<= n_bits
    keys |= prev_level.rows[1:][overlaps]
    order = fast_argsort(keys)
    keys, is_first = keys.take(order), np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
    rows = np.empty(len(keys), np.int32)
    keys = keys[is_first]
    rows[order] = is_first.cumsum(dtype=np.int32) - 1
    return NgramLevel(ends[overlaps], rows, keys >> n_bits, keys & 2**n_bits - 1)
