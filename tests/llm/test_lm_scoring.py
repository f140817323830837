import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citerate.llm import queries, sequence_counts, varints
from citerate.llm.lm_scoring import TreeSettings, score_corpus
from tests.llm.corpora import EDGE_CASE_ROWS, split_ascii_words, docs_frame, sort_rows
from tests.support.comparing import rows_of

END, RARE = b"", b" "


class ReferenceModel:
    """Pure-Python reference implementation of the suffix tree language model."""

    def __init__(self, texts, settings=TreeSettings()):
        self.settings = settings
        self.words = Counter(
            word for text in texts for word in [*split_ascii_words(text), END]
        )
        self.mass = self.words.total() + 0.5 * (len(self.words) + 1)
        self.grams = Counter(
            tuple(symbols[start : end + 1])
            for symbols in map(self.symbols, texts)
            for end in range(1, len(symbols))
            for start in range(max(end - settings.max_context, 0), end + 1)
        )
        self.alphabet = {END, RARE, *(ngram[0] for ngram in self.grams)}
        self.predict, self.is_state = cache(self.predict), cache(self.is_state)

    def symbols(self, text):
        min_count = self.settings.min_count
        return [
            END,
            *(
                w if self.words[w] >= min_count else RARE
                for w in split_ascii_words(text)
            ),
            END,
        ]

    def base(self, text):
        counts = [self.words[word] for word in [*split_ascii_words(text), END]]
        log_prob = sum(math.log10((count + 0.5) / self.mass) for count in counts)
        return len(counts), sum(map(bool, counts)), log_prob

    def followers(self, context):
        counts = {symbol: self.grams[*context, symbol] for symbol in self.alphabet}
        return {
            symbol: n for symbol, n in counts.items() if n >= self.settings.min_count
        }

    def observed(self, context):
        parent_probs = self.predict(context[1:])
        counts = self.followers(context)
        total = self.grams[context]
        backoff_weight = (total - sum(counts.values())) / (
            1 - sum(parent_probs[symbol] for symbol in counts)
        )
        return {
            symbol: counts.get(symbol, backoff_weight * parent_probs[symbol])
            for symbol in self.alphabet
        }

    def predict(self, context):
        if not context:
            unigram_probs = {
                w: (self.words[w] + 0.5) / self.mass for w in self.alphabet - {RARE}
            }
            return unigram_probs | {RARE: 1 - sum(unigram_probs.values())}
        parent_probs = self.predict(context[1:])
        prior = self.settings.smoothing
        total = self.grams[context] + prior
        return {
            s: (n + prior * parent_probs[s]) / total
            for s, n in self.observed(context).items()
        }

    def is_state(self, context):
        if (
            not context
            or len(context) > self.settings.max_context
            or not self.followers(context)
        ):
            return not context
        parent_probs = self.predict(context[1:])
        total = self.grams[context]
        observed = self.observed(context)
        gain = sum(
            n * math.log(n / total / parent_probs[s]) for s, n in observed.items() if n
        )
        exceeds_threshold = gain > self.settings.divergence * len(
            self.followers(context)
        )
        return exceeds_threshold or any(
            self.is_state((symbol, *context)) for symbol in self.alphabet
        )

    def score(self, text):
        symbols = self.symbols(text)
        log_prob = self.base(text)[2]
        for end in range(1, len(symbols)):
            contexts = (tuple(symbols[start:end]) for start in range(end + 1))
            state = next(filter(self.is_state, contexts))
            log_prob += math.log10(
                self.predict(state)[symbols[end]] / self.predict(())[symbols[end]]
            )
        return log_prob


def generate_phrases(rng: random.Random) -> str:
    """Generate text where only "b c" needs its preceding word to predict the next one."""
    parts = ["a b c x", "d b c y", "p", "q", "r", f"rare{rng.randrange(400)}"]
    return " ".join(rng.choices(parts, k=rng.randint(0, 12)))


def score_texts(spark, train_texts, test_texts, settings=TreeSettings()):
    """Train on `train_texts` and return the full scoring result and the rows for `test_texts`."""
    docs = docs_frame(spark, [*train_texts, *test_texts])
    scoring = score_corpus(docs, F.col("doc_id") < len(train_texts), settings)
    return scoring, rows_of(scoring.scores)[len(train_texts) :]


def test_scores_match_reference_suffix_tree(spark):
    rng = random.Random(0)
    train_texts = [generate_phrases(rng) for _ in range(300)]
    test_texts = [
        *(generate_phrases(rng) for _ in range(40)),
        "x y never seen b b",
        "a b c x",
        "a b c y",
    ]
    (scoring, rows), reference = score_texts(
        spark, train_texts, test_texts
    ), ReferenceModel(train_texts)
    for row, text in zip(rows, test_texts, strict=True):
        assert row[1:] == pytest.approx((*reference.base(text), reference.score(text)))
    assert rows[-2][-1] > rows[-1][-1] + 1
    assert sum(reference.predict((b"a", b"b", b"c")).values()) == pytest.approx(1)
    n_deepest = scoring.states.filter("depth = 3").count()
    assert 2 <= n_deepest < sum(len(ngram) == 3 for ngram in reference.grams) / 4
    assert scoring.states.count() == sum(map(reference.is_state, reference.grams))


def test_large_corpus_retains_ngrams_at_min_count(spark):
    train_texts = ["filler " * 13_000] * 100 + ["a b c x", "d b c y"] * 4
    _, (seen_row, reversed_row) = score_texts(
        spark, train_texts, ["a b c x", "x c b a"]
    )
    assert seen_row[-1] > reversed_row[-1] + 10


def test_scores_match_reference_with_many_partitions(spark):
    rng = random.Random(1)
    settings = TreeSettings(max_context=4, min_count=3)
    texts = [generate_phrases(rng).replace("x", "x" * 60) for _ in range(240)]
    docs = docs_frame(spark, texts).repartition(13)
    scores = score_corpus(docs, F.col("doc_id") < 200, settings).scores
    reference = ReferenceModel(texts[:200], settings)
    assert [row[-1] for row in rows_of(scores)] == pytest.approx(
        list(map(reference.score, texts))
    )


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varint_round_trip(values):
    data, offsets = varints.encode(np.array(values, np.int64))
    assert varints.decode(data.tobytes()).tolist() == values
    assert np.diff(offsets).tolist() == [
        max(math.ceil(n.bit_length() / 7), 1) for n in values
    ]


@pytest.mark.parametrize("n_bits", [10, 62])
def test_fast_argsort_sorts_narrow_and_wide_keys(n_bits):
    keys = np.random.default_rng(0).integers(2**n_bits, size=100)
    assert keys[sequence_counts.fast_argsort(keys)].tolist() == sorted(keys)


def test_query_matches_base_scores_and_beats_baseline_on_held_out_texts(
    spark, data_dir, documents
):
    texts = {row["doc_id"]: row["text"] for row in documents}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    reference = ReferenceModel(train_texts, TreeSettings(max_context=1))
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.train_tokens for row in rows} == {reference.words.total()}
    for row in rows:
        assert row.held_out == (row.doc_id in held_out_ids)
        expected = reference.base(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-11
        )
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.97 * sum(
        row.base_score for row in held_out_rows
    )


@pytest.mark.parametrize("n_training", [2, len(EDGE_CASE_ROWS)])
def test_handles_edge_case_rows(odd_docs, n_training):
    is_training = F.col("doc_id").isin(-(2**63), 2**63 - 1) | F.lit(n_training > 2)
    reference = ReferenceModel([text for _, text in EDGE_CASE_ROWS[-n_training:]])
    expected = sort_rows(
        (doc_id, *reference.base(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    actual = rows_of(score_corpus(odd_docs, is_training).scores)
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:4] == pytest.approx(expected_row)
        assert -math.inf < row[4] < 0


def test_empty_table_has_no_scores(odd_docs):
    assert score_corpus(odd_docs.limit(0), F.lit(True)).scores.collect() == []


def test_empty_training_set_yields_zero_scores(odd_docs):
    scores = score_corpus(odd_docs, F.lit(False)).scores
    assert rows_of(scores, "n_known", "base_score", "score") == [(0, 0, 0)] * len(
        EDGE_CASE_ROWS
    )
