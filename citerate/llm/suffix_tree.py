"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996) built from n-gram counts.

The root is the smoothed unigram distribution of the training data. Every other context's
distribution is its counts plus ``smoothing`` pseudocounts distributed according to its suffix,
which is its parent in the tree. Continuations too rare to be counted individually share the
remaining count in proportion to their parent probabilities.

Each block can compute the probabilities of its counted n-grams independently. Only state selection
and the backoff weights for rare continuations require aggregating over the whole corpus.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.llm.sequence_counts import PRIOR, NgramLevel
from citerate.runtime import store

CONTEXT_SUMS_SCHEMA = """depth bigint, context bigint, parent bigint, total bigint, n_kept bigint,
    count double, inherited double, gain double"""


class _LevelProbabilities(NamedTuple):
    """The count of each n-gram in a level and the conditional probability of its last symbol."""

    counts: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Smoothing strength, with total and distinct training token counts overall and for rare words."""

    n_tokens: int
    n_distinct: int
    n_rare_tokens: int
    n_rare_distinct: int
    strength: float

    @property
    def mass(self) -> float:
        """The normalizing constant of the root distribution."""
        return self.n_tokens + PRIOR * (self.n_distinct + 1)

    def sum_by_context(self, levels: list[NgramLevel]) -> pa.RecordBatch:
        """Sum the divergence test statistics per context over the continuations a block owns."""
        batches, level_probs = [], self._chances(levels)
        for depth, (context_level, level) in enumerate(pairwise(levels), 1):
            totals, probs = level_probs[depth - 1]
            owned = np.flatnonzero(level.totals.is_owned)
            counts = level.totals.counts[owned]
            prefixes = level.prefixes[owned]
            parent_probs = probs[level.suffixes[owned]]
            contexts, inverse, n_kept = np.unique(
                prefixes, return_inverse=True, return_counts=True
            )
            parents = (
                levels[depth - 2].totals.ids[context_level.suffixes[contexts]]
                if depth > 1
                else 0
            )
            keys = {
                "depth": depth,
                "context": context_level.totals.ids[contexts],
                "parent": parents,
            }
            gains = counts * np.log(counts / totals[prefixes] / parent_probs)
            stats = {"count": counts, "inherited": parent_probs, "gain": gains}
            columns = {name: np.full(len(contexts), key) for name, key in keys.items()}
            columns |= {"total": totals[contexts], "n_kept": n_kept}
            columns |= {
                name: np.bincount(inverse, values).astype(float)
                for name, values in stats.items()
            }
            batches.append(pa.record_batch(columns))
        return pa.concat_batches(batches)

    def lifts(self, levels: list[NgramLevel], backoffs: list[np.ndarray]) -> np.ndarray:
        """Return log10(P(symbol | longest matching state) / P(symbol | root)) for each symbol.

        ``backoffs`` has one value per context per level, with NaN for contexts that are not states.
        Every suffix of a state is also a state, so the per-level log ratios sum to the total lift.
        """
        lifts = np.zeros(len(levels[0].ends) + 1)
        level_probs = self._chances(levels)
        for depth, (context_level, level) in enumerate(pairwise(levels)):
            increments = np.zeros(len(lifts))
            increments[context_level.ends + 1] = np.nan_to_num(backoffs[depth])[
                context_level.rows
            ]
            prefixes = level.prefixes
            suffixes = level.suffixes
            ratios = (
                level_probs[depth + 1].probabilities
                / level_probs[depth].probabilities[suffixes]
            )
            is_state = ~np.isnan(backoffs[depth][prefixes])
            increments[level.ends] = (np.log10(ratios) * is_state)[level.rows]
            lifts += increments
        return lifts[:-1]

    def _chances(self, levels: list[NgramLevel]) -> list[_LevelProbabilities]:
        """Return the counts and smoothed probabilities for each level.

        The rare symbol pools the counts and priors of all rare words with the unseen-word prior.
        """
        counts = np.append(self.n_rare_tokens, levels[0].totals.counts[1:])
        probs = (counts + PRIOR) / self.mass
        probs[0] += PRIOR * self.n_rare_distinct / self.mass
        level_probs = [_LevelProbabilities(counts, probs)]
        for level in levels[1:]:
            totals, parent_probs = level_probs[-1]
            smoothed_counts = (
                level.totals.counts + self.strength * parent_probs[level.suffixes]
            )
            probs = smoothed_counts / (totals[level.prefixes] + self.strength)
            level_probs.append(_LevelProbabilities(level.totals.counts, probs))
        return level_probs


def select_states(
    partial_sums: DataFrame, max_depth: int, smoothing: float, min_divergence: float
) -> DataFrame:
    """Aggregate per-block partial sums into each state's ``depth``, ``context`` and ``backoff``.

    States are the contexts that pass a divergence test, plus all their suffixes. A context passes
    if its count times its Kullback-Leibler divergence from its parent exceeds ``min_divergence``
    nats per stored continuation. ``backoff`` is the log10 weight applied to the parent's
    probability for any continuation that is not stored.
    """
    total = F.col("total")
    rare_count = total - F.sum("count")
    rare_mass = F.greatest(1 - F.sum("inherited"), F.lit(1e-15))
    gain = F.sum("gain") + rare_count * F.log(
        F.greatest(rare_count, F.lit(1)) / total / rare_mass
    )
    scored = partial_sums.groupBy("depth", "context", "parent", "total").agg(
        (gain > min_divergence * F.sum("n_kept")).alias("passes"),
        F.log10((rare_count / rare_mass + smoothing) / (total + smoothing)).alias(
            "backoff"
        ),
    )
    contexts = store(scored, "contexts")
    states = [contexts.filter(f"depth = {max_depth} AND passes")]
    for depth in reversed(range(1, max_depth)):
        parents = (
            states[-1].selectExpr("parent AS context", "true AS needed").distinct()
        )
        level = contexts.filter(f"depth = {depth}").join(parents, "context", "left")
        states.append(level.filter("passes OR needed").drop("needed"))
    all_states = reduce(DataFrame.unionByName, states)
    return store(all_states.select("depth", "context", "backoff"), "states")
