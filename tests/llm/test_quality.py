import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from citerate.llm import queries
from citerate.llm.quality import (
    ImportanceModel,
    ResamplingSettings,
    hash_ngrams,
    resample,
    select_by_labels,
)
from tests.llm.corpora import EDGE_CASE_ROWS, docs_frame, sort_rows, generate_prose
from tests.support.building import make_dataframe
from tests.support.comparing import rows_of


def get_ngram_buckets(text: str) -> np.ndarray:
    return hash_ngrams(pa.array([text]), ResamplingSettings().bucket_bits)[0]


def plain_grams(text: str) -> tuple[list, list]:
    """Return the unhashed word n-grams and character bigrams of `text`."""
    tokens, last_word = [], None
    for token in re.findall(r"[a-z]+|[^a-z\s]+", text):
        tokens.append("〃" if token == last_word else token)
        last_word = token if token.isalpha() else last_word
    return [*tokens, *pairwise(tokens)], re.findall("(?=([a-z]{2}))", text)


def test_weights_and_sample_match_reference(spark):
    rng = random.Random(0)
    settings = ResamplingSettings(bucket_bits=22)
    texts = [generate_prose(rng, rng.randint(1, 150), "ka lo") for _ in range(30)] + [
        "ka ka",
        "zu zu !!",
    ] * 3
    ngrams = list(map(plain_grams, texts))
    log_ratio_sums = np.zeros(len(texts))
    for kind, prior in enumerate([settings.prior_count, settings.letter_prior_count]):
        target_counts, corpus_counts = (
            Counter(g for doc in ngrams[:n] for g in doc[kind]) for n in (10, None)
        )
        scale = target_counts.total() / corpus_counts.total()
        ratios = {
            g: (target_counts[g] + prior) / (n * scale + prior)
            for g, n in corpus_counts.items()
        }
        log_ratio_sums += [
            sum(math.log(ratios[g]) for g in doc[kind]) for doc in ngrams
        ]
    weights = (
        128
        * log_ratio_sums
        / [
            len(word_ngrams) + len(char_ngrams) + 8
            for word_ngrams, char_ngrams in ngrams
        ]
    )

    seed = xxhash.xxh64_intdigest(b"gumbel:42", 42)
    hashes = [
        xxhash.xxh64_intdigest(n.to_bytes(8, "little"), seed) for n in range(len(texts))
    ]
    gumbel_keys = weights - np.log(-np.log([(value >> 11) / 2**53 for value in hashes]))
    labels = {n: int(n < 10) for n in [*range(12), 30, 31]}
    strata = weights // 4

    def estimate_positive_rate(stratum):
        nearest = min(
            strata[list(labels)], key=lambda other: (abs(other - stratum), -other)
        )
        return np.mean([label for n, label in labels.items() if strata[n] == nearest])

    k = round(sum(map(estimate_positive_rate, strata)))
    labels_df = make_dataframe(spark, "doc_id bigint, quality int", labels.items())
    actual = rows_of(
        select_by_labels(docs_frame(spark, texts), labels_df, settings).verdicts()
    )
    assert 10 < k < 33
    expected = zip(
        range(len(texts)), weights, gumbel_keys, gumbel_keys >= np.sort(gumbel_keys)[-k]
    )
    np.testing.assert_allclose(actual, list(expected))


def test_resample_returns_exactly_k_rows_proportional_to_weight(spark):
    log_ratios = np.zeros(2 * 2**14)
    log_ratios[get_ngram_buckets("heavy")] = math.log(3)
    model = ImportanceModel(
        log_ratios, ResamplingSettings(passage_grams=1, neutral_grams=0)
    )
    docs = docs_frame(spark, ["heavy", "light"] * 20_000)
    sampled_rows = rows_of(resample(docs, model, 1000).apply(docs))
    assert len(sampled_rows) == 1000
    assert 700 < sum(text == "heavy" for _, text in sampled_rows) < 790
    assert sampled_rows == rows_of(
        resample(docs.repartition(7), model, 1000).apply(docs)
    )
    assert resample(docs, model, 0).apply(docs).count() == 0
    assert resample(docs, model, 10**6).apply(docs).count() == 40_000


def test_selection_is_accurate_on_held_out_documents(spark, data_dir, labels):
    docs, labels_df = (
        queries.load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    selection_df = select_by_labels(docs, labels_df.filter("doc_id % 3 > 0")).verdicts()
    selected = dict(rows_of(selection_df, "doc_id", "selected"))
    for quality, min_rate, max_rate in [(1, 0.97, 1), (0, 0, 0.1)]:
        held_out_ids = [
            i for i, row in labels.items() if i % 3 == 0 and row["quality"] == quality
        ]
        assert min_rate <= np.mean([selected[i] for i in held_out_ids]) <= max_rate


def test_rejects_blank_texts_and_short_junk(spark, data_dir, labels):
    docs, labels_df = (
        queries.load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    # Synthetic null, blank and gibberish texts.
    junk_texts = [None, "", " \n"] * 20 + ["xq zzk vvw"] * 20 + ["qwrt kjhg"]
    junk_df = docs_frame(
        spark, [(-index, text) for index, text in enumerate(junk_texts, 1)]
    )
    selection_df = select_by_labels(
        docs.select("doc_id", "text").union(junk_df), labels_df
    ).verdicts()
    selected = dict(rows_of(selection_df, "doc_id", "selected"))
    assert not any(
        is_selected for doc_id, is_selected in selected.items() if doc_id < 0
    )
    assert np.mean([selected[i] for i, row in labels.items() if row["quality"]]) > 0.98


def test_query_classifies_every_document(spark, data_dir, documents, labels):
    selected = dict(
        rows_of(queries.quality_selection(spark, data_dir), "doc_id", "selected")
    )
    assert len(selected) == len(documents)
    assert np.mean([selected[i] == row["quality"] for i, row in labels.items()]) > 0.98


@pytest.mark.parametrize(
    "known", [[], [(5, 1), (5, 1), (5, 0), (1, 1), (4, None), (None, 0)]]
)
def test_retains_non_blank_edge_case_rows_without_usable_negative_labels(
    spark, odd_docs, known
):
    selection = select_by_labels(
        odd_docs, spark.createDataFrame(known, "doc_id long, quality int")
    )
    selected_df = selection.apply(odd_docs)
    assert selected_df.columns == odd_docs.columns
    expected = sort_rows((*row, "extra") for row in EDGE_CASE_ROWS[3:])
    assert rows_of(selected_df, "doc_id", "text", "log_weight") == expected
    blank_df = selection.verdicts().filter("doc_id IN (1, 2, 3)")
    assert rows_of(blank_df, "log_weight", "selected") == [(None, False)] * 3


def test_empty_table(spark, odd_docs):
    labels_df = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert select_by_labels(odd_docs.limit(0), labels_df).verdicts().count() == 0
