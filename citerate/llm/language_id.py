"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams, the full word, and the languages
whose lexicons contain it. Each line is one chain. Documents only have one label each, so training
chains are built by concatenating spans from different documents; this lets the transition scores
learn the cost of a language switch. Shards are trained in parallel and their parameters are
averaged after each epoch (iterative parameter mixing; McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citerate.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    to_struct_array,
)
from citerate.llm.crf import forward_backward
from citerate.llm.frames import sample_labelled_texts, sum_vectors, with_struct_fields
from citerate.llm.text import (
    LETTER,
    MARK,
    Characters,
    hash_to_bucket,
    map_texts,
    mix_hash,
    iter_text_slices,
)
from citerate.operators.sampling import SEED
from citerate.runtime import materialize

UNDETERMINED = "und"

_RESULT_SCHEMA = """lang_pred string, score double,
    lang_spans array<struct<start bigint, end bigint, lang string>>"""
_NGRAM_SIZES = (1, 2, 3)
_SLICE_BYTES = 2**20
_TRAINING_BYTES = 2**21
_MEAN_SPAN_WORDS = 24
_CHAIN_WORDS = 32
_STEP_WORDS = 1024
_MIN_STEPS = 24
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``max_per_language`` caps the training documents per language."""

    max_per_language: int = 1000
    lexicon_words: int = 1000
    feature_bits: int = 16
    n_shards: int = 16
    passes: int = 2
    learning_rate: float = 0.2


@dataclass(frozen=True)
class LanguageTagger:
    """CRF tagger with one row of feature weights per language and a matrix of transition scores.

    ``lexicon`` maps the hash of a frequent word to a hash of the languages it is frequent in.
    """

    languages: list[str]
    lexicon: pd.Series
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> "LanguageTagger":
        """Train on ``text`` and ``lang``, skipping rows where either column or the id is null."""
        examples = materialize(
            sample_labelled_texts(docs, docs, "lang", settings.max_per_language)
        )
        languages = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        model = cls(
            languages,
            _build_lexicon(examples, settings.lexicon_words),
            np.zeros((len(languages), 2**settings.feature_bits), np.float32),
            np.zeros((len(languages), len(languages))),
        )
        shards = _assign_stratified_shards(examples, settings.n_shards)
        for epoch in range(settings.passes if languages else 0):
            model = model._after_pass(shards, settings, epoch)
        return model

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``score``, and the ``lang_spans`` of each row's text.

        The prediction is the language with the highest expected fraction of words, with ties
        broken by sort order, and the score is that fraction. A span is a maximal run of words with
        the same most likely language; ``start`` and ``end`` are 0-based character offsets. The
        result is ``und`` with score 0 if the text is null or has no letters, or if the model had
        no training data. Each line is one chain and uses exact inference, regardless of length.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        predictions = map_texts(
            lambda texts: broadcast_model.value._label(texts),
            _RESULT_SCHEMA,
            _SLICE_BYTES,
        )
        return with_struct_fields(docs, predictions)

    def _label(self, texts: pa.Array) -> pa.Array:
        words = _Words(
            texts if self.languages else pa.nulls(len(texts), pa.string()), self
        )
        marginals = np.zeros((1, 0))
        if len(words.forms):
            scores = _sum_weights(self.weights, words.features, words.n_features)
            crf_inputs = (
                scores.take(words.forms, axis=1),
                self.transitions,
                words.line_lengths,
            )
            marginals = forward_backward(*crf_inputs).marginals
        label_names = pa.array([*self.languages, UNDETERMINED])
        n_words = np.bincount(words.text_no, minlength=len(texts))
        expected_counts = np.array(
            [np.bincount(words.text_no, row, len(texts)) for row in marginals]
        )
        word_labels = marginals.argmax(axis=0)
        boundaries = np.flatnonzero(
            np.diff(
                words.text_no * len(label_names) + word_labels, prepend=-1, append=-1
            )
        )
        first, last = boundaries[:-1], boundaries[1:] - 1
        spans = to_struct_array(
            start=words.starts[first],
            end=words.ends[last],
            lang=label_names.take(word_labels[first]),
        )
        return to_struct_array(
            lang_pred=label_names.take(
                np.where(
                    n_words > 0, expected_counts.argmax(axis=0), len(label_names) - 1
                )
            ),
            score=np.minimum(expected_counts.max(axis=0) / np.maximum(n_words, 1), 1.0),
            lang_spans=to_list_array(spans, words.text_no[first], len(texts)),
        )

    def _after_pass(
        self, shards: DataFrame, settings: TrainingSettings, epoch: int
    ) -> "LanguageTagger":
        broadcast_model = shards.sparkSession.sparkContext.broadcast(self)

        def train(rows: pa.Table) -> pa.Table:
            return _train_shard(
                broadcast_model.value, rows, settings.learning_rate, epoch
            )

        deltas = shards.groupBy("shard").applyInArrow(
            train, "cell bigint, amount bigint"
        )
        total_delta = sum_vectors(deltas, self.weights.size + self.transitions.size)
        mean_delta = total_delta.reshape(len(self.languages), -1) / (
            _FIXED_POINT_SCALE * settings.n_shards
        )
        weight_delta, transition_delta = np.hsplit(mean_delta, [self.weights.shape[1]])
        return replace(
            self,
            weights=self.weights + weight_delta.astype(np.float32),
            transitions=self.transitions + transition_delta,
        )


class _Words:
    """Words in a batch of texts. Features are stored contiguously, once per distinct word form."""

    def __init__(self, texts: pa.Array, model: LanguageTagger):
        characters = Characters(texts)
        self.starts, self.ends, self.text_no = _find_words(characters)
        line_ends = np.searchsorted(
            self.starts, np.flatnonzero(characters.codes == ord("\n"))
        )
        self.line_lengths = np.diff(line_ends, prepend=0)
        self.forms, form_hashes = pd.factorize(
            characters.hashes(self.starts, self.ends)
        )

        form_to_word = np.empty(len(form_hashes), np.int64)
        form_to_word[self.forms] = np.arange(len(self.forms))
        starts = self.starts[form_to_word]
        ends = self.ends[form_to_word]
        lexicon_hashes = model.lexicon.reindex(form_hashes, fill_value=0).to_numpy(
            np.uint64
        )
        word_features = [form_hashes, mix_hash(lexicon_hashes, salt=1)]
        char_features = []
        char_positions = ranges(starts, ends - starts)
        word_ends = np.repeat(ends, ends - starts)
        for n in _NGRAM_SIZES:
            word_features.append(
                characters.hashes(starts, np.minimum(starts + n, ends), salt=10 + n)
            )
            word_features.append(
                characters.hashes(np.maximum(ends - n, starts), ends, salt=20 + n)
            )
            ngram_ends = np.minimum(char_positions + n, word_ends)
            char_features.append(characters.hashes(char_positions, ngram_ends, salt=n))

        self.n_features = len(word_features) + len(char_features) * (ends - starts)
        offsets = lengths_to_offsets(self.n_features)
        is_word_feature = np.zeros(offsets[-1], bool)
        is_word_feature[offsets[:-1, None] + np.arange(len(word_features))] = True
        hashes = np.empty(offsets[-1], np.uint64)
        hashes[is_word_feature] = np.column_stack(word_features).ravel()
        hashes[~is_word_feature] = np.column_stack(char_features).ravel()
        self.features = hash_to_bucket(hashes, model.weights.shape[1].bit_length() - 1)


def _find_words(characters: Characters) -> list[np.ndarray]:
    """Return the runs of letters and combining marks that contain at least one letter."""
    spans = characters.runs(characters.kinds >= MARK)
    letters_before = lengths_to_offsets(characters.kinds == LETTER)
    has_letter = letters_before[spans.ends] > letters_before[spans.starts]
    return [field[has_letter] for field in spans]


def _sum_weights(
    weights: np.ndarray, features: np.ndarray, n_features: np.ndarray
) -> np.ndarray:
    starts = lengths_to_offsets(n_features)[:-1]
    return np.array([np.add.reduceat(row.take(features), starts) for row in weights])


def _build_lexicon(examples: DataFrame, words_per_language: int) -> pd.Series:
    frequency_window = Window.partitionBy("label").orderBy(F.desc("uses"), "word")
    table = (
        examples.mapInArrow(_count_words, "label string, word bigint, uses bigint")
        .groupBy("label", "word")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") <= words_per_language)
        .groupBy("word")
        .agg(F.xxhash64(F.sort_array(F.collect_set("label"))).alias("listed"))
        .toArrow()
    )
    return pd.Series(
        *(table[name].to_numpy().view(np.uint64) for name in ("listed", "word"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        characters = Characters(batch["text"])
        starts, ends, text_indices = _find_words(characters)
        word_hashes = characters.hashes(starts, ends).view(np.int64)
        table = pa.table(
            {"label": batch["label"].take(text_indices), "word": word_hashes}
        )
        groups = table.group_by(["label", "word"], use_threads=False)
        word_counts = groups.aggregate([([], "count_all")])
        yield from word_counts.rename_columns(["label", "word", "uses"]).to_batches()


def _assign_stratified_shards(examples: DataFrame, n_shards: int) -> DataFrame:
    """Stratify shards by language, replicating examples if a language has too few to cover them."""
    language_window = Window.partitionBy("label")
    assignments = (
        examples.select("label", F.xxhash64("text").alias("ticket"))
        .distinct()
        .withColumn("place", F.row_number().over(language_window.orderBy("ticket")) - 1)
        .withColumn("size", F.count("*").over(language_window))
        .selectExpr(
            "label",
            "ticket",
            f"explode(sequence(place % {n_shards}, {n_shards - 1}, size)) AS shard",
        )
    )
    texts = examples.distinct().withColumn("ticket", F.xxhash64("text"))
    return materialize(texts.join(assignments, ["label", "ticket"])).repartition(
        n_shards, "shard"
    )


def _train_shard(
    model: LanguageTagger, rows: pa.Table, learning_rate: float, epoch: int
) -> pa.Table:
    """Run one AdaGrad epoch on a shard. Return deltas in fixed point so that they sum exactly."""
    rng = np.random.default_rng([SEED, epoch, rows["shard"][0].as_py()])
    initial_params = np.hstack([model.weights, model.transitions])
    params = initial_params.copy()
    squared_grad_sum = np.ones(initial_params.shape)
    n_weights = model.weights.shape[1]
    transition_columns = np.arange(n_weights, initial_params.shape[1])
    sorted_rows = rows.sort_by(
        [("ticket", "ascending"), ("label", "ascending")]
    ).combine_chunks()
    for batch in iter_text_slices(sorted_rows.to_batches(), _TRAINING_BYTES):
        words = _Words(batch["text"], model)
        labels = np.array(
            [model.languages.index(name) for name in batch["label"].to_pylist()]
        )
        feature_starts = lengths_to_offsets(words.n_features)
        for word_indices in _iter_minibatches(words.text_no, rng):
            forms = words.forms[word_indices]
            features = words.features[
                ranges(feature_starts[forms], words.n_features[forms])
            ]
            features, columns = pd.factorize(features)
            columns = np.concatenate([columns, transition_columns])
            targets = labels[words.text_no[word_indices]]
            gradient = compute_gradient(
                params[:, columns], features, words.n_features[forms], targets
            )
            squared_grad_sum[:, columns] += gradient**2
            params[:, columns] -= (
                learning_rate * gradient / np.sqrt(squared_grad_sum[:, columns])
            )
    delta = np.rint((params - initial_params).ravel() * _FIXED_POINT_SCALE).astype(
        np.int64
    )
    return pa.table({"cell": np.flatnonzero(delta), "amount": delta[delta != 0]})


def _iter_minibatches(
    text_indices: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield minibatches of word indices from shuffled spans, repeating to reach ``_MIN_STEPS``."""
    n_steps = 0
    while len(text_indices) and n_steps < _MIN_STEPS:
        is_span_start = (np.diff(text_indices, prepend=-1) > 0) | (
            rng.random(len(text_indices)) < 1 / _MEAN_SPAN_WORDS
        )
        starts = np.flatnonzero(is_span_start)
        order = rng.permutation(len(starts))
        word_indices = ranges(
            starts[order], np.diff(starts, append=len(text_indices))[order]
        )
        for offset in range(0, len(word_indices), _STEP_WORDS):
            n_steps += 1
            yield word_indices[offset : offset + _STEP_WORDS]


def compute_gradient(
    params: np.ndarray,
    features: np.ndarray,
    n_features: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood of ``targets`` over fixed-length chains.

    ``params`` has one row per label: its feature weights followed by its transition scores.
    """
    weights, transitions = np.hsplit(params, [-len(params)])
    positions = np.arange(len(targets))
    scores = _sum_weights(weights, features, n_features)
    score_grad, transition_grad = forward_backward(
        scores, transitions, np.bincount(positions // _CHAIN_WORDS)
    )
    score_grad[targets, positions] -= 1
    transition_positions = positions[positions % _CHAIN_WORDS > 0]
    np.subtract.at(
        transition_grad,
        (targets[transition_positions - 1], targets[transition_positions]),
        1,
    )
    word_indices = lengths_to_segment_ids(n_features)
    weight_grad = [
        np.bincount(features, row[word_indices], weights.shape[1]) for row in score_grad
    ]
    return np.hstack([weight_grad, transition_grad])
