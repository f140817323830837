"""Detect toxic sentences using multiple-instance learning on document-level labels.

A document is a bag of sentences and is toxic if any sentence is: its probability is the noisy-OR of
the sentence probabilities (Viola, Platt and Zhang, 2005). Sentences are scored by logistic
regression on cues (word and stem features). Spark counts all candidate features in the labelled
texts and reduces each text to its cues. The bags stay in the tasks of a single stage, which
all-reduce their gradients. Near-duplicates share the sample weight of one document.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from citerate.llm.arrays import to_list_array, lengths_to_segment_ids, to_struct_array
from citerate.llm.frames import sample_labelled_texts, with_struct_fields
from citerate.llm.simhash import group_near_duplicates
from citerate.llm.text import (
    DIGIT,
    Characters,
    Spans,
    map_texts,
    mix_hash,
    iter_text_slices,
)
from citerate.operators.lockstep import PeerGroup, run_in_lockstep
from citerate.runtime import BROADCAST_BYTES, collect_at_most, materialize

# Each cue takes 16 bytes to broadcast: its hash and one double.
MAX_CUES = BROADCAST_BYTES // 16

_VERDICT = (
    "score double, offending array<struct<start bigint, end bigint, score double>>"
)
_BAG = "array<struct<opens boolean, cue bigint>>"
_STEM_SIZES = range(3, 8)
_SENTENCE_ENDS = np.array([ord(char) for char in ".!?\n。！？؟।"])
_STEPS = 200
_BIAS = -3.0
_LEAST_LOG_LEAK = -12.0
_HITS_PER_TASK = 2**16
_MIN_TASKS = 2
# Sample weights and gradients are fixed-point integers, so sums do not depend on partitioning.
_VOTE = 2**32
_FIXED_POINT = 2**26


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. ``max_per_label`` caps the training documents per class (toxic or clean).

    Every feature at least ``min_lift`` times as frequent in toxic documents as in clean ones is a
    candidate cue. Each weight's L1 penalty is ``sparsity`` divided by its cue's squared z-score,
    and the L2 penalty ``ridge`` spreads weight across co-occurring cues. Cues whose mean sentence
    score is below ``min_strength`` are pruned, because weak cues accumulate in long texts.
    """

    max_per_label: int = 10_000
    min_lift: float = 3.0
    sparsity: float = 4.0
    ridge: float = 0.1
    min_strength: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level toxicity classifier defined by cue hashes, their weights and a bias term."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float = _BIAS

    def __post_init__(self):
        if len(self.cues) > MAX_CUES:
            raise ValueError(
                f"a model of over {MAX_CUES} cues is too large to broadcast"
            )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "ToxicityModel":
        """Fit a model on ``labels.toxic``, ignoring rows with a null ID, text or label.

        Exact and SimHash near-duplicates with the same label count as one example. Each text is one
        bag, read in full by one task regardless of length. With no toxic examples, the model flags
        nothing. Over ``MAX_CUES`` candidate cues raises ``ValueError`` instead of truncating.
        """
        return _fit_candidates(
            _sample_examples(docs, labels, settings.max_per_label), [settings]
        )[0]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` between 0 and 1 and the ``offending`` sentences to each row.

        ``offending`` lists sentences scoring at least 0.5, with their scores and zero-based
        ``start`` and ``end`` character offsets. Null texts, empty texts and texts without cues score 0.
        """
        return with_struct_fields(docs, self._verdict(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.where(self._verdict(docs)["score"] < threshold)

    def _verdict(self, docs: DataFrame) -> Column:
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(lambda texts: model_bc.value._judge(texts), _VERDICT)

    @cached_property
    def _cue_index(self) -> pd.Index:
        return pd.Index(self.cues)

    def _judge(self, texts: pa.Array) -> pa.Array:
        sentences = _Sentences.of(texts)
        starts, ends, text_ids = sentences.spans
        sentence_ids, cue_ids = sentences.hits(self._cue_index)
        hazards = _hazards(
            np.bincount(sentence_ids, self.weights[cue_ids], len(starts)), self.bias
        )
        is_toxic = hazards >= np.log(2)
        spans = to_struct_array(
            start=starts[is_toxic],
            end=ends[is_toxic],
            score=-np.expm1(-hazards[is_toxic]),
        )
        return to_struct_array(
            score=np.abs(np.expm1(-np.bincount(text_ids, hazards, len(texts)))),
            offending=to_list_array(spans, text_ids[is_toxic], len(texts)),
        )


def cross_validate(
    docs: DataFrame,
    labels: DataFrame,
    candidates: Sequence[TrainingSettings],
    n_folds: int = 3,
) -> dict[TrainingSettings, float]:
    """Return each candidate's out-of-fold mean squared error from k-fold cross-validation.

    Only the given labels are used, so penalties can be tuned without touching a test set.
    Near-duplicates go in the same fold. All candidates must have the same ``max_per_label`` and
    ``min_lift``. If there are no examples, every error is 0.
    """
    if (
        len({(settings.max_per_label, settings.min_lift) for settings in candidates})
        != 1
    ):
        raise ValueError("the candidates must share one max_per_label and one min_lift")
    examples = _sample_examples(docs, labels, candidates[0].max_per_label)
    fold = F.pmod(F.xxhash64("root"), n_folds)
    errors = np.zeros(len(candidates))
    for fold_index in range(n_folds):
        holdout = examples.where(fold == fold_index)
        residuals = [
            model._verdict(holdout)["score"] - F.col("label").cast("int")
            for model in _fit_candidates(examples.where(fold != fold_index), candidates)
        ]
        by_model = holdout.select(
            "share", F.posexplode(F.array(*residuals)).alias("place", "miss")
        )
        totals = by_model.groupBy("place").agg(F.expr("sum(share * miss * miss)"))
        for model_index, error in totals.collect():
            errors[model_index] += error
    total_weight = examples.agg(F.sum("share")).first()[0] or 1
    return dict(zip(candidates, (errors / total_weight).tolist()))


class _Sentences(NamedTuple):
    """Sentence spans for a batch of texts, with each candidate cue's hash and sentence index."""

    spans: Spans
    features: np.ndarray
    sentence_no: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        characters = Characters(texts)
        starts, ends, text_ids = characters.runs(characters.kinds >= DIGIT)
        terminators = np.flatnonzero(
            np.isin(characters.codes, _SENTENCE_ENDS, kind="sort")
        )
        # Every text ends in a line feed, so the last offset equals the word count.
        offsets = np.union1d([0], np.searchsorted(starts, terminators))
        spans = Spans(
            starts[offsets[:-1]], ends[offsets[1:] - 1], text_ids[offsets[:-1]]
        )
        features = [characters.hashes(starts, ends)]
        sentence_ids = [lengths_to_segment_ids(np.diff(offsets))]
        for size in _STEM_SIZES:
            long_enough = np.flatnonzero(ends - starts >= size)
            starts = starts[long_enough]
            ends = ends[long_enough]
            features.append(characters.hashes(starts, starts + size, salt=1))
            sentence_ids.append(sentence_ids[-1][long_enough])
        return cls(spans, np.concatenate(features), np.concatenate(sentence_ids))

    def hits(self, cues: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, cue) matches as two index arrays, sorted by pair."""
        cue_ids = cues.get_indexer(self.features)
        matches = np.flatnonzero(cue_ids >= 0)
        n_cues = max(len(cues), 1)
        return np.divmod(
            np.unique(self.sentence_no[matches] * n_cues + cue_ids[matches]), n_cues
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample labelled texts, adding a near-duplicate group (``root``) and weight (``share``)."""
    toxic_flags = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    sample = sample_labelled_texts(docs, toxic_flags, "toxic", max_per_label)
    examples = materialize(sample.withColumn("doc_id", F.monotonically_increasing_id()))
    members = group_near_duplicates(examples).join(
        F.broadcast(examples.drop("text")), "doc_id"
    )
    members = materialize(members.select("doc_id", "root", "label"))
    groups = members.groupBy("root", "label").agg(
        F.floor(_VOTE / F.count("*")).alias("share")
    )
    sample_weights = members.join(F.broadcast(groups), ["root", "label"]).drop("label")
    return examples.join(F.broadcast(materialize(sample_weights)), "doc_id")


def _fit_candidates(
    examples: DataFrame, candidates: Sequence[TrainingSettings]
) -> list[ToxicityModel]:
    """Fit one model per candidate on the same bags. Completed models survive task failures."""
    cues, z_scores = _screen_cues(examples, candidates[0])
    if not len(cues):
        return [ToxicityModel(cues, np.zeros(0))] * len(candidates)
    broadcast = examples.sparkSession.sparkContext.broadcast
    cues_bc = broadcast(pd.Index(cues))
    z_scores_bc = broadcast(z_scores)
    bag = map_texts(lambda texts: _to_bags(cues_bc.value, texts), _BAG)
    bags = materialize(examples.select("label", "share", bag.alias("bag")))
    empty_table = to_arrow_schema(bags.schema).empty_table()

    def fit_remaining(
        batches: Iterator[pa.RecordBatch], peers: PeerGroup, completed: list
    ) -> Iterator:
        local_bags = (
            pa.Table.from_batches(buffered)
            if (buffered := list(batches))
            else empty_table
        )
        for settings in candidates[len(completed) :]:
            yield _NoisyOr(local_bags, z_scores_bc.value, settings, peers.add_up).fit()

    n_hits = bags.agg(F.sum(F.size("bag"))).first()[0]
    n_tasks = max(n_hits // _HITS_PER_TASK, _MIN_TASKS)
    fitted = run_in_lockstep(bags, fit_remaining, n_tasks, steps_per_save=1)
    return [
        ToxicityModel(cues[weights > 0], weights[weights > 0]) for weights in fitted
    ]


def _screen_cues(
    examples: DataFrame, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return all features overrepresented in toxic documents and their two-proportion z-scores."""
    class_sizes = dict(examples.groupBy("label").agg(F.sum("share") / _VOTE).collect())
    n_toxic = class_sizes.get(True, 0) + 1
    n_clean = class_sizes.get(False, 0) + 1
    toxic = F.sum("toxic") / _VOTE
    clean = F.sum("clean") / _VOTE
    pooled = (toxic + clean) / (n_toxic + n_clean)
    variance = pooled * (1 - pooled) * (1 / n_toxic + 1 / n_clean)
    z_score = (toxic / n_toxic - clean / n_clean) / F.sqrt(variance)
    is_predictive = (toxic > 1) & (
        toxic / n_toxic >= settings.min_lift * clean / n_clean
    )
    selected_features = (
        examples.mapInArrow(
            _count_features, "feature bigint, toxic bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(z_score.alias("z_score"), is_predictive.alias("telling"))
        .where("telling AND z_score > 0")
    )
    cues = collect_at_most(selected_features, MAX_CUES)
    if cues is None:
        raise ValueError(
            f"over {MAX_CUES} cues pass; lower max_per_label or raise min_lift"
        )
    cues = cues.sort_by([("z_score", "descending"), ("feature", "ascending")])
    return cues["feature"].to_numpy().view(np.uint64), cues["z_score"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's weighted toxic and clean document frequencies per batch slice."""
    for batch in iter_text_slices(batches):
        sentences = _Sentences.of(batch["text"])
        text_ids = sentences.spans.text_no[sentences.sentence_no]
        is_first = ~pd.Index(
            sentences.features + mix_hash(text_ids.view(np.uint64))
        ).duplicated()
        feature_ids, features = pd.factorize(
            sentences.features[is_first].view(np.int64)
        )
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[text_ids[is_first]]
        sample_weights = batch["share"].to_numpy()[text_ids[is_first]]
        counts = np.bincount(
            2 * feature_ids + is_toxic, sample_weights, 2 * len(features)
        ).astype(np.int64)
        yield pa.record_batch(
            {"feature": features, "toxic": counts[1::2], "clean": counts[::2]}
        )


def _to_bags(cues: pd.Index, texts: pa.Array) -> pa.Array:
    """Convert each text to a list of its cues, flagging the first cue of each sentence."""
    sentences = _Sentences.of(texts)
    sentence_ids, cue_ids = sentences.hits(cues)
    hits = to_struct_array(opens=np.diff(sentence_ids, prepend=-1) > 0, cue=cue_ids)
    return to_list_array(hits, sentences.spans.text_no[sentence_ids], len(texts))


def _hazards(evidence: np.ndarray, bias: float) -> np.ndarray:
    """Return ``-log(1 - p)`` for each sentence, which is additive under a noisy-OR.

    The baseline for a sentence without cues is subtracted, so length alone cannot make a text toxic.
    """
    return np.logaddexp(0, bias + evidence) - np.logaddexp(0, bias)


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _FIXED_POINT).astype(np.int64)


class _NoisyOr:
    """Noisy-OR likelihood of the bag labels as a function of the cue weights.

    Every bag also gets a learned leak term, which accounts for toxic labels that no cue explains.
    Each ``params`` vector holds the weights followed by the log of the leak. ``table`` holds one
    task's bags, and ``add_up`` all-reduces the local sums so every task applies the same updates.
    """

    def __init__(
        self,
        table: pa.Table,
        z_scores: np.ndarray,
        settings: TrainingSettings,
        add_up: Callable[[np.ndarray], np.ndarray],
    ):
        bags = table["bag"].combine_chunks()
        starts_sentence, self._cue = map(np.asarray, bags.flatten().flatten())
        self._sentence = starts_sentence.cumsum() - 1
        self._bag = bags.value_parent_indices().to_numpy()[starts_sentence]
        self._is_toxic = table["label"].to_numpy()
        self._n_cues = len(z_scores)
        self._votes = table["share"].to_numpy() / _VOTE
        self._add_up = add_up
        self._sparsity = settings.sparsity / z_scores**2
        self._settings = settings

    def fit(self) -> np.ndarray:
        """Fit weights for all cues, prune the weak cues, and refit the rest."""
        params = self._minimise(np.append(np.ones(self._n_cues), -4.0))
        params[:-1] *= self._strengths(params) >= self._settings.min_strength
        return self._minimise(params)[:-1]

    def _minimise(self, params: np.ndarray) -> np.ndarray:
        """Minimise the loss with Rprop. Weights stay non-negative; those starting at 0 are frozen."""
        lower_bounds = np.append(np.zeros(self._n_cues), _LEAST_LOG_LEAK)
        step_sizes = np.full(len(params), 0.1)
        prev_signs = np.zeros(len(params))
        trainable = params != 0
        for _ in range(_STEPS):
            signs = np.sign(self._gradient(params)) * trainable
            agreement = signs * prev_signs
            step_sizes = (
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1)
            ).clip(1e-4, 0.5)
            prev_signs = np.where(agreement < 0, 0, signs)
            params = np.maximum(params - step_sizes * prev_signs, lower_bounds)
        return params

    def _gradient(self, params: np.ndarray) -> np.ndarray:
        evidence, hazards = self._forward(params)
        bag_grads = self._votes * np.where(
            self._is_toxic, -1 / np.expm1(hazards.clip(max=100)), 1
        )
        sentence_grads = bag_grads[self._bag] / (1 + np.exp(-_BIAS - evidence))
        local_grads = np.append(
            self._sum_by_cue(sentence_grads), _to_fixed_point(bag_grads).sum()
        )
        penalty_grads = self._sparsity + self._settings.ridge * params[:-1]
        return self._add_up(local_grads) / _FIXED_POINT + np.append(penalty_grads, 0)

    def _strengths(self, params: np.ndarray) -> np.ndarray:
        """Return the weighted mean score of the sentences containing each cue."""
        scores = -np.expm1(-_hazards(self._forward(params)[0], _BIAS))
        sample_weights = self._votes[self._bag]
        totals = self._add_up(self._sum_by_cue(sample_weights * scores))
        return totals / self._add_up(self._sum_by_cue(sample_weights))

    def _sum_by_cue(self, sentence_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._n_cues, np.int64)
        np.add.at(sums, self._cue, _to_fixed_point(sentence_values)[self._sentence])
        return sums

    def _forward(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        evidence = np.bincount(self._sentence, params[self._cue], len(self._bag))
        hazards = np.bincount(self._bag, _hazards(evidence, _BIAS), len(self._is_toxic))
        return evidence, hazards + np.exp(params[-1])
