"""Score texts with a variable-order, word-level language model (a probabilistic suffix tree).

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.
Contexts are extended one word at a time from all n-grams that meet a fixed minimum count. Rarer
words share one symbol in contexts and are distinguished by their unigram counts at the root.

The vocabulary and the tree grow with the corpus, so no part of them is collected or broadcast.
Training and scoring texts are counted together, and each block of texts looks up only the words,
n-grams and contexts that it contains.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citerate.llm.arrays import lengths_to_offsets
from citerate.llm.block_lookup import (
    LookupRequests,
    dropping_shuffle_files,
    load_arrays,
    map_blocks,
    save_arrays,
)
from citerate.llm.sequence_counts import NgramLevel, SequenceCounts, fast_argsort
from citerate.llm.suffix_tree import CONTEXT_SUMS_SCHEMA, Smoothing, select_states
from citerate.runtime import scratch_folder, store
from citerate.sources.task_files import TaskFiles

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree settings, including the maximum context length and minimum n-gram count.

    See ``select_states`` for ``smoothing`` and ``divergence``.
    """

    max_context: int = 3
    min_count: int = 4
    smoothing: float = 20.0
    divergence: float = 1.0

    def __post_init__(self):
        if min(self.max_context, self.min_count) < 1 or self.smoothing <= 0:
            raise ValueError(f"unusable settings: {self}")


class ScoringResult(NamedTuple):
    """The stored ``scores`` and ``states``, and the number of training tokens.

    ``scores`` has ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every
    input row. ``base_score`` and ``score`` are log10 probabilities of the whole text under the
    unigram model and the full tree respectively. ``n_known`` counts the tokens seen in training.
    """

    scores: DataFrame
    states: DataFrame
    n_tokens: int


def score_corpus(
    docs: DataFrame, is_training: Column, settings: TreeSettings = TreeSettings()
) -> ScoringResult:
    """Train on the rows where ``is_training`` is true, then score all rows.

    A null or empty text has only the end-of-text token, and rows are not deduplicated. Each row is
    scored independently, regardless of its id; other columns are not read. Without training rows
    every score is 0.
    """
    training_flag = is_training.eqNullSafe(True).alias("is_training")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), training_flag
    )
    spark = docs.sparkSession
    depth = settings.max_context
    scratch_dir = scratch_folder(spark, "sequences")
    with TaskFiles.until_success(spark, scratch_dir) as files, dropping_shuffle_files(
        spark
    ):
        counts, blocks = SequenceCounts.gather(
            texts, files, depth + 1, settings.min_count
        )
        block_ids = blocks.select("block")
        lookups = counts.lookups
        totals = blocks.groupBy().sum(
            "n_tokens", "n_distinct", "n_rare_tokens", "n_rare_distinct"
        )
        smoothing = Smoothing(
            *(total or 0 for total in totals.first()), settings.smoothing
        )
        tasks = _SuffixTreeTasks(counts, smoothing, depth)

        context_sums = map_blocks(
            block_ids, lookups.n_blocks, tasks.sum_by_context, CONTEXT_SUMS_SCHEMA
        )
        states = select_states(
            context_sums, depth, settings.smoothing, settings.divergence
        )
        sharded_states = states.withColumn("shard", F.col("context") % lookups.n_shards)
        lookups.run("states", block_ids, tasks.ask, tasks.answer, sharded_states)
        text_stats = blocks.select("block", "doc_ids", "n_known", "log_counts")
        scores = store(
            map_blocks(text_stats, lookups.n_blocks, tasks.score, _SCORES_SCHEMA),
            "scores",
        )
    return ScoringResult(scores, states, smoothing.n_tokens)


@dataclass(frozen=True)
class _SuffixTreeTasks:
    """Per-block and per-shard task functions that run after all n-grams are counted."""

    counts: SequenceCounts
    smoothing: Smoothing
    depth: int

    def sum_by_context(self, block: int) -> pa.RecordBatch:
        """Aggregate the block by context and save its context keys for the later state lookup."""
        _, levels = self.counts.read(block, self.depth + 1)
        key_deltas = np.diff(np.sort(self._context_keys(levels[:-1])), prepend=0)
        save_arrays(self.counts.lookups.files, f"contexts-{block}", key_deltas)
        return self.smoothing.sum_by_context(levels)

    def ask(self, block: int) -> LookupRequests:
        keys = load_arrays(self.counts.lookups.files, f"contexts-{block}")[0].cumsum(
            dtype=np.int64
        )
        return self._shards(keys), [keys]

    def answer(self, requests: list[np.ndarray], states: pa.Table) -> list[np.ndarray]:
        """Return each context's float32 backoff factor as int32 bits, or 0 if it is not a state."""
        keys = (
            states["context"].to_numpy() * self.depth + states["depth"].to_numpy() - 1
        )
        factors = np.append(10 ** states["backoff"].to_numpy(), 0).astype(np.float32)
        return [factors.view(np.int32)[pd.Index(keys).get_indexer(requests[0])]]

    def score(
        self, block: int, doc_ids: list, n_known: list, log_counts: list
    ) -> pa.RecordBatch:
        texts, levels = self.counts.read(block, self.depth + 1)
        n_tokens = texts.sizes.astype(np.int64) - 1
        base_scores = log_counts - n_tokens * np.log10(self.smoothing.mass)
        lifts = self.smoothing.lifts(levels, self._backoffs(block, levels[:-1]))
        scores = np.minimum([base_scores, base_scores + texts.add_up(lifts)], 0) * bool(
            self.smoothing.n_tokens
        )
        columns = [pa.array(doc_ids, pa.int64()), n_tokens, n_known, *scores]
        return pa.record_batch(
            columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        )

    def _context_keys(self, levels: list[NgramLevel]) -> np.ndarray:
        return np.concatenate(
            [level.totals.ids * self.depth + i for i, level in enumerate(levels)]
        )

    def _shards(self, keys: np.ndarray) -> np.ndarray:
        return keys // self.depth % self.counts.lookups.n_shards

    def _backoffs(self, block: int, levels: list[NgramLevel]) -> list[np.ndarray]:
        keys = self._context_keys(levels)
        order = fast_argsort(keys)
        backoffs = np.full(len(keys), np.nan)
        (factor_bits,) = self.counts.lookups.answers(
            "states", block, self._shards(keys[order]), 1
        )
        factors = factor_bits[factor_bits > 0].astype(np.int32).view(np.float32)
        backoffs[order[factor_bits > 0]] = np.log10(factors, dtype=np.float64)
        return np.split(
            backoffs,
            lengths_to_offsets([len(level.totals.ids) for level in levels])[1:-1],
        )
