"""Find benchmark items in documents by approximate string matching.

By the pigeonhole principle, if an item occurs with at most ``k`` edits and is split into ``k + 1``
pieces, at least one piece matches exactly. One Aho-Corasick automaton searches for all the pieces,
and only the windows around its hits are verified. Verification has two levels (Navarro and
Baeza-Yates, 1999): by the same argument, some group of ``g`` adjacent pieces has fewer than ``g``
edits, and a group fits in a machine word.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citerate.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    slice_by_size,
    to_struct_array,
)
from citerate.llm.edit_distance import WORD_BITS, find_best_match, min_edit_distances
from citerate.llm.text import DIGIT, Characters, map_texts, iter_text_slices
from citerate.runtime import materialize, scratch_folder
from citerate.sources.task_files import TaskFiles

_MATCHES = """array<struct<
    item_id bigint, distance bigint, start bigint, end bigint, set_aside boolean>>"""
_TEXT_BYTES_PER_SWEEP = 64 * 2**20
_FEWEST_COMMON = 10
_GROUP_PIECES = 3
# Characters in the same class compare equal in the first level, which only adds false positives.
_CLASSES = 61
_HITS_AT_ONCE = 2**14
# Ideographs, kana and South East Asian scripts, which do not separate words with spaces.
_UNSPACED = regex.compile(
    r"[\p{scx=Han}\p{scx=Hiragana}\p{scx=Katakana}\p{Line_Break=SA}]"
)
# Used to count words in the JVM. Two characters of an unspaced script count as one word.
_WORD = (
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{1,2}"
    r"|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]+"
)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching benchmark items.

    The maximum edit distance is ``error_percent`` of an item's length, rounded down. Items shorter
    than ``min_chars`` must match exactly and on word boundaries. Both lengths are in characters
    after normalisation. A task loads about ``block_bytes`` of the benchmark at a time.

    Trivial items can plausibly occur in clean text. An item is trivial if it has fewer than
    ``min_words`` words, or if it has fewer than ``sure_words`` and the number of distinct texts
    containing it is at least ten and more than ``common_share`` of the row count.
    """

    error_percent: int = 10
    min_chars: int = 20
    block_bytes: int = 4 * 2**20
    min_words: int = 3
    sure_words: int = 8
    common_share: float = 0.001

    def __post_init__(self):
        if (
            not 0 <= self.error_percent < 100
            or min(self.min_chars, self.block_bytes) < 1
        ):
            raise ValueError(f"unusable settings: {self}")


def flag_trivial_items(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the distinct items with ``n_words`` and a ``set_aside`` flag marking trivial ones.

    ``n_texts`` counts the distinct texts containing an item. It is only computed for items whose
    flag depends on it, so the extra pass over the documents is skipped if there are none.
    """
    items = (
        benchmark.selectExpr("bigint(item_id)", "string(text)")
        .dropna(subset="text")
        .distinct()
    )
    n_words = F.regexp_count("text", F.lit(_WORD))
    items = items.withColumns({"n_words": n_words, "key": F.xxhash64("text")})
    borderline = items.where(
        n_words.between(settings.min_words, settings.sure_words - 1)
    )
    candidates = borderline.selectExpr(
        "key AS item_id", "text", "false AS set_aside"
    ).distinct()
    if candidates.isEmpty():
        with_counts = items.withColumn("n_texts", F.lit(None).cast("bigint"))
        threshold = 0
    else:
        matches = docs.select(
            F.xxhash64("text").alias("holder"), _find_matches(candidates, settings)
        )
        text_item_pairs = matches.select(
            "holder", F.explode("matches.item_id").alias("key")
        ).distinct()
        counts = text_item_pairs.groupBy("key").agg(F.count("*").alias("n_texts"))
        with_counts = items.join(counts, "key", "left")
        threshold = settings.common_share * docs.count()
    is_common = F.nvl("n_texts", F.lit(0)) > max(threshold, _FEWEST_COMMON - 1)
    is_trivial = (F.col("n_words") < settings.min_words) | is_common
    return materialize(with_counts.withColumn("set_aside", is_trivial).drop("key"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``matches``, each item's best match in the row's text, and a ``contaminated`` flag.

    Both sides are lowercased, with word separators collapsed to a single space. A match has the
    ``item_id``, the edit ``distance``, and ``start`` and ``end`` character offsets in the original
    text; ties go to the first occurrence. Matches of items flagged by ``flag_trivial_items`` are
    reported as ``set_aside`` but do not count as contamination. Null or empty texts and items
    without a letter or digit never match, and repeated items are deduplicated. Documents are
    neither shuffled nor copied.
    """
    docs = docs.withColumn(
        "matches",
        _find_matches(flag_trivial_items(docs, benchmark, settings), settings),
    )
    return docs.withColumn("contaminated", _has_nontrivial_match(F.col("matches")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    return docs.where(
        ~_has_nontrivial_match(
            _find_matches(flag_trivial_items(docs, benchmark, settings), settings)
        )
    )


def _has_nontrivial_match(matches: Column) -> Column:
    return F.array_contains(matches["set_aside"], False)


def _find_matches(items: DataFrame, settings: MatchSettings) -> Column:
    spark = items.sparkSession
    n_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    files = TaskFiles.create(spark, scratch_folder(spark, "benchmark"))
    for number in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == number)
        files.write(str(number), pickle.dumps(block.toArrow().combine_chunks()))
    store = spark.sparkContext.broadcast(_BenchmarkStore(files, n_blocks, settings))
    matches = map_texts(
        lambda texts: store.value.match(texts), _MATCHES, _TEXT_BYTES_PER_SWEEP
    )
    return F.array_sort(matches).alias("matches")


class _BenchmarkStore:
    """Blocks of items in shared storage, which a worker loads and matches one at a time."""

    def __init__(self, files: TaskFiles, n_blocks: int, settings: MatchSettings):
        self._files = files
        self._order = list(range(n_blocks))
        self._settings = settings
        self._number = self._items = self._matcher = None

    def match(self, texts: pa.Array) -> pa.Array:
        block_matches = [self._match_block(number, texts) for number in self._order]
        # Start the next pass with the block that is already cached.
        self._order.reverse()
        text_idx = np.concatenate(
            [lists.value_parent_indices() for lists in block_matches]
        )
        order = np.argsort(text_idx, kind="stable")
        matches = pa.concat_arrays([lists.values for lists in block_matches]).take(
            order
        )
        return to_list_array(matches, text_idx[order], len(texts))

    def _match_block(self, number: int, texts: pa.Array) -> pa.ListArray:
        if number != self._number:
            items = pickle.loads(self._files.read(str(number)))
            indexed_items = pa.table(
                {"item_id": np.arange(len(items)), "text": items["text"]}
            )
            self._number, self._items = number, items
            self._matcher = ItemMatcher(indexed_items, self._settings)
        batches = iter_text_slices([pa.record_batch({"text": texts})])
        lists = pa.concat_arrays(
            [self._matcher.match(batch["text"]) for batch in batches]
        )
        fields = dict(
            zip(["item_id", "distance", "start", "end"], lists.values.flatten())
        )
        matched = self._items.select(["item_id", "set_aside"]).take(fields["item_id"])
        fields |= {
            name: matched[name].combine_chunks() for name in matched.column_names
        }
        return pa.ListArray.from_arrays(lists.offsets, to_struct_array(**fields))


class _NormalisedTexts:
    """Texts concatenated into one string of lowercase words, each followed by a space."""

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        in_word = characters.kinds >= DIGIT
        self.origins = np.flatnonzero(in_word | np.roll(in_word, 1))
        self.codes = np.where(in_word, characters.codes, ord(" "))[self.origins]
        self.string = self.codes.tobytes().decode("utf-32-le")
        self.text_origins = characters.bounds
        bounds = np.searchsorted(self.origins, characters.bounds)
        self.starts = bounds[:-1]
        self.ends = np.maximum(bounds[1:] - 1, bounds[:-1])

    def may_part_words(self, positions: np.ndarray) -> np.ndarray:
        """Flag possible word boundaries: positions at or just after a space or unspaced script."""
        codes, inverse = np.unique(
            self.codes[np.append(positions - 1, positions)], return_inverse=True
        )
        is_boundary = [
            char == " " or bool(_UNSPACED.match(char)) for char in map(chr, codes)
        ]
        return np.array(is_boundary, bool)[inverse].reshape(2, -1).any(axis=0)


class _PatternIndex:
    """An Aho-Corasick automaton over the items' pieces, with bit masks for each group of pieces."""

    def __init__(self, items: _NormalisedTexts, settings: MatchSettings):
        self.items = items
        self.lengths = items.ends - items.starts
        self.is_short = self.lengths < settings.min_chars
        self.budgets = np.where(
            self.is_short, 0, self.lengths * settings.error_percent // 100
        )
        piece_counts = np.where(self.lengths > 0, self.budgets + 1, 0)
        self.item = lengths_to_segment_ids(piece_counts)
        piece_idx = ranges(0, piece_counts)
        length = self.lengths[self.item]
        n_pieces = piece_counts[self.item]
        start = piece_idx * length // n_pieces
        self.end = (piece_idx + 1) * length // n_pieces

        is_group_start = (
            piece_idx % (WORD_BITS // -(-length // n_pieces)).clip(1, _GROUP_PIECES)
            == 0
        )
        self.group = is_group_start.cumsum() - 1
        self.group_start, self.group_budget = (
            start[is_group_start],
            np.bincount(self.group) - 1,
        )
        group_span = (
            self.end[np.flatnonzero(is_group_start) + self.group_budget]
            - self.group_start
        )
        # Only a single-piece group can exceed a machine word, and its hits are already exact.
        self.group_length = np.minimum(group_span, WORD_BITS)
        rows = ranges(0, self.group_length)
        groups = lengths_to_segment_ids(self.group_length)
        item_offset = items.starts[self.item]
        classes = (
            items.codes[(item_offset + start)[is_group_start][groups] + rows] % _CLASSES
        )
        self.masks = np.zeros(len(self.group_start) * _CLASSES, np.uint64)
        np.bitwise_or.at(
            self.masks, groups * _CLASSES + classes, 1 << rows.astype(np.uint64)
        )

        spans = zip((item_offset + start).tolist(), (item_offset + self.end).tolist())
        pattern_ids, patterns = pd.factorize(
            np.array([items.string[a:b] for a, b in spans], object)
        )
        self.by_spelling = np.argsort(pattern_ids)
        self.n_alike = np.bincount(pattern_ids)
        self.first_alike = lengths_to_offsets(self.n_alike)
        self.automaton = ahocorasick.Automaton()
        for pattern_id, pattern in enumerate(patterns):
            self.automaton.add_word(pattern, pattern_id)
        self.automaton.make_automaton()


class ItemMatcher:
    """Matches a table of ``item_id`` and ``text`` against batches of texts."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        self._items, self._settings = items, settings

    def match(self, texts: pa.Array) -> pa.Array:
        docs = _NormalisedTexts(texts)
        index = self._pieces
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_idx, item, low, high in self._windows(docs):
            pattern = index.items.string[
                index.items.starts[item] : index.items.ends[item]
            ]
            cutoff = best.get((text_idx, item), [index.budgets[item] + 1])[0]
            distance, end = (
                find_best_match(pattern, docs.string[low:high]) if cutoff else (0, 0)
            )
            if distance < cutoff:
                _, length = find_best_match(
                    pattern[::-1], docs.string[low : low + end][::-1]
                )
                best[text_idx, item] = distance, low + end - length, low + end - 1
        match_rows = np.array(
            sorted(key + value for key, value in best.items()), np.int64
        )
        text_idx, item, distance, first, last = match_rows.reshape(-1, 5).T
        matches = to_struct_array(
            item_id=self._items["item_id"].combine_chunks().take(item),
            distance=distance,
            start=docs.origins[first] - docs.text_origins[text_idx],
            end=docs.origins[last] + 1 - docs.text_origins[text_idx],
        )
        return to_list_array(matches, text_idx, len(texts))

    @cached_property
    def _pieces(self) -> _PatternIndex:
        return _PatternIndex(
            _NormalisedTexts(self._items["text"].combine_chunks()), self._settings
        )

    def _windows(self, docs: _NormalisedTexts) -> list[list[int]]:
        """Return the text, item and bounds of each candidate window, merging overlapping ones."""
        index, windows = self._pieces, []
        for item, text_idx, start in sorted(
            set(chain.from_iterable(self._alignments(docs)))
        ):
            max_edits = index.budgets[item]
            low = max(start - max_edits, docs.starts[text_idx])
            high = min(start + index.lengths[item] + max_edits, docs.ends[text_idx])
            if windows and windows[-1][:2] == [text_idx, item] and low < windows[-1][3]:
                windows[-1][3] = high
            else:
                windows.append([text_idx, item, low, high])
        return windows

    def _alignments(
        self, docs: _NormalisedTexts
    ) -> Iterator[Iterator[tuple[int, int, int]]]:
        """Yield batches of (item, text, implied start) for hits that pass group verification."""
        index = self._pieces
        if not len(index.item):
            return
        hits = np.fromiter(
            chain.from_iterable(index.automaton.iter(docs.string)), np.int64
        )
        hit_ends, pattern_ids = hits[::2], hits[1::2]
        classes = (docs.codes % _CLASSES).astype(np.uint8)
        for batch in slice_by_size(index.n_alike[pattern_ids], _HITS_AT_ONCE):
            n_pieces = index.n_alike[pattern_ids[batch]]
            piece = index.by_spelling[
                ranges(index.first_alike[pattern_ids[batch]], n_pieces)
            ]
            last = np.repeat(hit_ends[batch], n_pieces)
            group = index.group[piece]
            start, max_edits = last + 1 - index.end[piece], index.group_budget[group]
            low, length = (
                start + index.group_start[group] - max_edits,
                index.group_length[group],
            )
            mask_offset = group * _CLASSES
            match_masks = (
                index.masks.take(mask_offset + classes.take(low + step, mode="clip"))
                for step in range((length + 2 * max_edits).max())
            )
            passed = min_edit_distances(match_masks, length) <= max_edits
            short_hits = np.flatnonzero(index.is_short[index.item[piece]])
            for bounds in (start, last + 1):
                passed[short_hits] &= docs.may_part_words(bounds[short_hits])
            text_idx = np.searchsorted(docs.starts, last[passed], "right") - 1
            yield zip(
                index.item[piece[passed]].tolist(),
                text_idx.tolist(),
                start[passed].tolist(),
            )
