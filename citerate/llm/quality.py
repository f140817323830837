"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed word unigrams, word bigrams and
character bigrams. A document's weight is its likelihood ratio under the two models. Taking the top
``k`` log weights after adding Gumbel noise gives a weighted sample without replacement (Xie,
Santurkar, Ma and Liang, 2023). Unknown words collide with known ones in the hash buckets, so the
character bigrams are needed to detect gibberish.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.llm.arrays import lengths_to_segment_ids
from citerate.llm.frames import sample_labelled_texts, add_row_numbers, sum_vectors
from citerate.llm.text import (
    DIGIT,
    MARK,
    Characters,
    hash_to_bucket,
    map_texts,
    mix_hash,
    iter_text_slices,
)
from citerate.operators.sampling import SEED, random_fraction
from citerate.runtime import materialize

_REPEAT_MARKER = 1
_STRATUM_WIDTH = 4.0


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for the two n-gram models and for sampling.

    ``prior_count`` is added to every word bucket in both models, smoothing rare buckets towards a
    ratio of 1; ``letter_prior_count`` does the same for character bigrams. To avoid length bias, a
    document's log weight is its mean n-gram log ratio times ``passage_grams``. The mean includes
    ``neutral_grams`` extra n-grams of ratio 1, which regularise very short texts. ``max_target``
    caps the number of labelled documents that ``select_by_labels`` uses as its target.
    """

    bucket_bits: int = 14
    prior_count: float = 16.0
    letter_prior_count: float = 0.25
    passage_grams: int = 128
    neutral_grams: int = 8
    max_target: int = 50_000
    seed: int = SEED


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios between the target and raw corpora.

    Word buckets come first, followed by character bigram buckets.
    """

    log_ratios: np.ndarray
    settings: ResamplingSettings

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        settings: ResamplingSettings = ResamplingSettings(),
    ) -> "ImportanceModel":
        """Fit on the n-gram counts of both corpora. If either has no n-grams, every ratio is 1."""
        target_counts, raw_counts = (
            _count_ngrams(docs, settings.bucket_bits) for docs in (target, raw)
        )
        n_target, n_raw = (
            counts.sum(axis=1, keepdims=True) for counts in (target_counts, raw_counts)
        )
        expected = np.where(
            n_raw, raw_counts * (n_target / n_raw.clip(1)), target_counts
        )
        prior = [[settings.prior_count], [settings.letter_prior_count]]
        return cls(
            np.log((target_counts + prior) / (expected + prior)).ravel(), settings
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``log_weight`` and the noisy ``sample_key``; both are null for null or blank text.

        The noise depends only on the seed and ``doc_id``, so task retries are deterministic.
        """
        uniform = F.greatest(
            random_fraction("gumbel", self.settings.seed, "doc_id"), F.lit(1e-17)
        )
        weighted = docs.withColumn("log_weight", map_texts(self._log_weights, "double"))
        return weighted.withColumn(
            "sample_key", F.col("log_weight") - F.log(-F.log(uniform))
        )

    def _log_weights(self, texts: pa.Array) -> pa.Array:
        buckets, text_idx = hash_ngrams(texts, self.settings.bucket_bits)
        totals = np.bincount(text_idx, self.log_ratios[buckets], len(texts))
        ngram_counts = np.bincount(text_idx, minlength=len(texts))
        means = totals / np.maximum(ngram_counts + self.settings.neutral_grams, 1)
        return pa.array(self.settings.passage_grams * means, mask=ngram_counts == 0)


@dataclass(frozen=True)
class Selection:
    """A resampling result: the materialised sample keys of all rows and the minimum selected key.

    Rows with null or blank text are never selected.
    """

    model: ImportanceModel
    keys: DataFrame
    least_key: float

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``sample_key`` and ``selected`` for every row."""
        is_selected = F.col("sample_key") >= self.least_key
        return self.keys.withColumn("selected", is_selected.eqNullSafe(True))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows unchanged. Recomputing weights is cheaper than a shuffle."""
        weighted = self.model.weigh(
            docs.select("doc_id", "text", F.struct("*").alias("row"))
        )
        return weighted.filter(F.col("sample_key") >= self.least_key).select("row.*")


def resample(docs: DataFrame, model: ImportanceModel, k: int) -> Selection:
    """Sample ``k`` rows, or all if there are fewer. Duplicates of the k-th row are also kept."""
    return _select_top_k(model, _materialize_sample_keys(model, docs), k)


def select_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> Selection:
    """Sample the estimated number of good rows, using those with ``quality`` 1 as the target.

    The estimate is stratified by weight and uses all labels. Null labels are ignored; if there are
    no labels, every row with non-blank text is selected.
    """
    target = sample_labelled_texts(
        docs, labels.filter("quality = 1"), "quality", settings.max_target
    )
    model = ImportanceModel.fit(target, docs, settings)
    sample_keys = _materialize_sample_keys(model, docs)
    return _select_top_k(model, sample_keys, _estimate_good_rows(sample_keys, labels))


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every token, token bigram and character bigram.

    Tokens are runs of word characters or of punctuation. Case is preserved as a quality signal.
    A word that repeats the previous word is replaced with a shared repeat marker.
    """
    characters = Characters(texts, fold_case=False)
    starts, ends, text_idx = characters.runs(np.minimum(characters.kinds, DIGIT))
    tokens = characters.hashes(starts, ends)
    word_idx = np.flatnonzero(characters.kinds[starts] >= DIGIT)
    tokens[
        word_idx[1:][
            (np.diff(tokens[word_idx]) == 0) & (np.diff(text_idx[word_idx]) == 0)
        ]
    ] = _REPEAT_MARKER
    is_same_text = text_idx[1:] == text_idx[:-1]
    token_bigrams = mix_hash(mix_hash(tokens[:-1]) + tokens[1:])[is_same_text]

    is_letter = characters.kinds >= MARK
    codes = characters.codes
    bigram_starts = np.flatnonzero(is_letter[:-1] & is_letter[1:])
    char_bigrams = mix_hash(
        codes[bigram_starts].astype(np.uint64) << np.uint64(32)
        | codes[bigram_starts + 1]
    )
    char_text_idx = lengths_to_segment_ids(
        np.diff(np.searchsorted(bigram_starts, characters.bounds))
    )

    buckets = [
        hash_to_bucket(hashes, bucket_bits)
        for hashes in (tokens, token_bigrams, char_bigrams)
    ]
    buckets[-1] += 2**bucket_bits
    return np.concatenate(buckets), np.concatenate(
        [text_idx, text_idx[1:][is_same_text], char_text_idx]
    )


def _count_ngrams(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    count_partition = partial(_count_partition_ngrams, bucket_bits)
    partial_counts = docs.selectExpr("string(text)").mapInArrow(
        count_partition, "cell bigint, amount bigint"
    )
    return sum_vectors(partial_counts, 2 << bucket_bits).reshape(2, -1)


def _count_partition_ngrams(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 << bucket_bits, np.int64)
    for batch in iter_text_slices(batches):
        counts += np.bincount(
            hash_ngrams(batch["text"], bucket_bits)[0], minlength=len(counts)
        )
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_buckets, "amount": counts[nonzero_buckets]})


def _materialize_sample_keys(model: ImportanceModel, docs: DataFrame) -> DataFrame:
    return materialize(model.weigh(docs).select("doc_id", "log_weight", "sample_key"))


def _select_top_k(model: ImportanceModel, sample_keys: DataFrame, k: int) -> Selection:
    ranked, n_rows = add_row_numbers(
        sample_keys.select("sample_key").dropna(), [F.desc("sample_key")], "rank"
    )
    cutoff_rows = ranked.filter(F.col("rank") == min(k, n_rows) - 1).collect()
    return Selection(
        model, sample_keys, cutoff_rows[0].sample_key if cutoff_rows else math.inf
    )


def _estimate_good_rows(sample_keys: DataFrame, labels: DataFrame) -> int:
    """Estimate the good row count as the sum of each stratum's size times its positive label rate.

    An unlabelled stratum uses the rate of the nearest labelled one. The passage size bounds the
    weights, and therefore the number of strata.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).cast("int").alias("good")
    )
    strata = (
        sample_keys.dropna(subset="log_weight")
        .join(doc_labels, "doc_id", "left")
        .groupBy(F.floor(F.col("log_weight") / _STRATUM_WIDTH).alias("level"))
        .agg(F.count("*").alias("size"), F.avg("good").alias("share"))
        .toArrow()
        .sort_by("level")
    )
    labelled = strata.drop_null()
    levels = labelled["level"].to_numpy()
    positive_rates = labelled["share"].to_numpy()
    nearest = np.searchsorted((levels[:-1] + levels[1:]) / 2, strata["level"], "right")
    return round(
        np.sum(
            strata["size"].to_numpy()
            * (positive_rates[nearest] if len(labelled) else 1)
        )
    )
