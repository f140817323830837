import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from citerate.llm import queries, toxicity
from citerate.llm.frames import sample_labelled_texts
from citerate.llm.text import Characters
from citerate.llm.toxicity import (
    ToxicityModel,
    TrainingSettings,
    _NoisyOr,
    cross_validate,
)
from citerate.operators.lockstep import run_in_lockstep
from tests.llm.corpora import EDGE_CASE_ROWS, docs_frame, generate_prose
from tests.support.comparing import rows_of

# Synthetic words that stand in for real insults.
INSULTS = ["grobnak", "grobnaks", "grobnaked", "zwirf"]


def labels_frame(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents (25% with one toxic sentence) and their labels (three incorrect)."""
    rng = random.Random(0)
    texts = [
        f"{generate_prose(rng, 24)} ka {rng.choice(INSULTS) if n % 4 == 0 else 'lo'} mi. {generate_prose(rng, 16)}"
        for n in range(400)
    ]
    label_rows = ((n, int(n % 4 == 0 or n in (1, 2, 3))) for n in range(400))
    return docs_frame(spark, texts), labels_frame(spark, label_rows)


@pytest.fixture(scope="module")
def model(corpus):
    return ToxicityModel.fit(*corpus)


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    clean_text = generate_prose(random.Random(1), 40_000)
    docs = docs_frame(spark, [clean_text, f"😀 {clean_text} Nu GROBNAKISH pe! Ra si."])
    clean_row, toxic_row = model.score(docs).orderBy("doc_id").collect()
    assert clean_row.score < 0.5 and clean_row.offending == []
    assert toxic_row.score > 0.9
    assert [toxic_row.text[s.start : s.end] for s in toxic_row.offending] == [
        "Nu GROBNAKISH pe"
    ]
    assert rows_of(model.drop_toxic(docs), "doc_id") == [(0,)]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    low_confidence_model = ToxicityModel(
        model.cues, model.weights / model.weights.sum(), -1.0
    )
    sentences = ["ka zwirf.", "lo mi!", "grobnak nu\n"]
    scored_df = low_confidence_model.score(
        docs_frame(spark, [*sentences, " ".join(sentences)])
    )
    *sentence_scores, doc_score = (
        score for _, score in rows_of(scored_df, "doc_id", "score")
    )
    assert doc_score == pytest.approx(
        1 - math.prod(1 - score for score in sentence_scores)
    )


def reference_noisy_or(evidence_by_sentence, bias=-3.0):
    """Return the noisy-OR of logistic sentence scores, normalized so zero evidence scores 0."""
    clean_probs = (
        (1 + math.exp(bias)) / (1 + math.exp(bias + e)) for e in evidence_by_sentence
    )
    return 1 - math.prod(clean_probs)


def test_scores_match_reference_noisy_or_over_words_and_stems(spark):
    words = {"zwirf": 2.0, "ka": 0.25}
    stems = {"grob": 1.5, "grobnak": 1.0, "kal": 0.5}

    def hash_cue(text, salt):
        return Characters(pa.array([text])).hashes(
            np.array([0]), np.array([len(text)]), salt
        )[0]

    def compute_evidence(sentence):
        tokens = sentence.lower().split()
        weights = [weight for word, weight in words.items() if word in tokens]
        return sum(weights) + sum(
            stems[s] for s in stems if any(w.startswith(s) for w in tokens)
        )

    cues = [
        hash_cue(text, salt)
        for salt, texts in enumerate([words, stems])
        for text in texts
    ]
    model = ToxicityModel(np.array(cues), np.array([*words.values(), *stems.values()]))
    rng = random.Random(2)
    texts = [
        generate_prose(rng, rng.randint(1, 40), "ka lo GROB nak zwirf")
        for _ in range(50)
    ]
    expected = [
        reference_noisy_or(map(compute_evidence, text.split("."))) for text in texts
    ]
    actual = rows_of(model.score(docs_frame(spark, texts)), "doc_id", "score")
    assert [score for _, score in actual] == pytest.approx(expected)


def test_gradient_matches_finite_differences_of_reference_loss():
    bags = [[[0, 1], [2]], [[1]], [], [[0], [0, 2]]]
    labels = [True, False, True, False]
    hits = [
        [{"opens": c == sentence[0], "cue": c} for sentence in bag for c in sentence]
        for bag in bags
    ]
    bag_type = pa.list_(pa.struct({"opens": pa.bool_(), "cue": pa.int64()}))
    table = pa.table(
        {"bag": pa.array(hits, bag_type), "label": labels, "share": [2**32] * 4}
    )
    settings = TrainingSettings()
    z_scores = np.array([2.0, 3.0, 4.0])

    def compute_loss(params):
        *weights, log_leak = params
        total = np.dot(
            weights, settings.sparsity / z_scores**2 + settings.ridge * params[:-1] / 2
        )
        for bag, is_toxic in zip(bags, labels):
            clean_prob = 1 - reference_noisy_or(
                sum(weights[c] for c in sentence) for sentence in bag
            )
            clean_prob *= math.exp(-math.exp(log_leak))
            total -= math.log(1 - clean_prob if is_toxic else clean_prob)
        return total

    params = np.array([0.5, 1.5, 2.5, -3.0])
    expected = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    # The last derivative is with respect to the leak, not its log; training uses only its sign.
    expected[-1] /= math.exp(params[-1])
    local_model = _NoisyOr(table, z_scores, settings, add_up=lambda sums: sums)
    assert local_model._gradient(params) == pytest.approx(expected)


def test_sample_is_bounded_and_fit_is_independent_of_partitioning(corpus, model):
    sample = sample_labelled_texts(*corpus, "toxic", 20)
    assert rows_of(sample.groupBy("label").count()) == [(0, 20), (1, 20)]
    refit_model = ToxicityModel.fit(*(table.repartition(5) for table in corpus))
    assert np.array_equal(refit_model.weights, model.weights)


def test_fit_is_unaffected_by_task_count_and_task_failure(
    corpus, model, monkeypatch, tmp_path
):
    def run_with_task_failure(bags, work, n_tasks, steps_per_save):
        def run_flaky_task(batches, peers, done):
            batches = list(batches)
            (tmp_path / f"bags-{peers.rank}").write_text(str(sum(map(len, batches))))
            if peers.rank == 1 and not (tmp_path / "lost").exists():
                (tmp_path / "lost").touch()
                os._exit(1)
            return work(batches, peers, done)

        assert n_tasks == 2
        return run_in_lockstep(bags, run_flaky_task, 4, steps_per_save)

    monkeypatch.setattr(toxicity, "run_in_lockstep", run_with_task_failure)
    assert np.array_equal(ToxicityModel.fit(*corpus).weights, model.weights)
    rows_per_task = [int(path.read_text()) for path in tmp_path.glob("bags-*")]
    assert (
        (tmp_path / "lost").exists()
        and sum(rows_per_task) == 400
        and max(rows_per_task) < 120
    )


def test_exceeding_max_cues_raises(corpus, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_CUES", 2)
    with pytest.raises(ValueError, match="lower max_per_label"):
        ToxicityModel.fit(*corpus)
    with pytest.raises(ValueError, match="too large to broadcast"):
        ToxicityModel(np.arange(3, dtype=np.uint64), np.ones(3))


def test_learns_insult_at_end_of_long_texts(spark, corpus):
    # The insult is synthetic. Most long texts are clean, so length does not predict the label.
    rng = random.Random(3)
    endings = dict(enumerate(["vuxxel"] * 12 + ["lo"] * 36, 1000))
    texts = [
        (n, f"{generate_prose(rng, 50_000)} Ka {word} mi.")
        for n, word in endings.items()
    ]
    docs = corpus[0].union(docs_frame(spark, texts))
    labels_df = corpus[1].union(
        labels_frame(spark, ((n, int(endings[n] != "lo")) for n in endings))
    )
    test_df = docs_frame(spark, [generate_prose(random.Random(99), 200), "Lo vuxxel."])
    assert rows_of(
        ToxicityModel.fit(docs, labels_df).drop_toxic(test_df), "doc_id"
    ) == [(0,)]


def test_cross_validation_detects_over_regularization(spark, corpus):
    over_regularized = TrainingSettings(sparsity=1e9)
    errors = cross_validate(*corpus, [over_regularized, TrainingSettings()], n_folds=2)
    assert errors[over_regularized] == pytest.approx(103 / 400)
    assert errors[TrainingSettings()] == pytest.approx(3 / 400, abs=0.002)
    assert cross_validate(
        corpus[0], labels_frame(spark, []), [over_regularized], 2
    ) == {over_regularized: 0}
    with pytest.raises(ValueError, match="must share"):
        cross_validate(*corpus, [TrainingSettings(), TrainingSettings(min_lift=2)])


def test_learns_thousands_of_distinct_insults(spark):
    # Each synthetic insult is one CJK ideograph, so it produces a single cue.
    insults = [chr(0x4E00 + n) for n in range(4200)]
    texts = [f"{insult} {n}" for insult in insults for n in range(2)]
    texts += [f"{n} {n % 2}" for n in range(8400)]
    labels_df = labels_frame(spark, ((n, int(n < 8400)) for n in range(len(texts))))
    model = ToxicityModel.fit(
        docs_frame(spark, texts), labels_df, TrainingSettings(sparsity=0.1)
    )
    assert model.drop_toxic(docs_frame(spark, insults)).count() == 0


def test_near_duplicates_of_long_toxic_text_count_once(spark, corpus):
    rng = random.Random(2)
    words = ["".join(rng.choices("bcdfhjqvxy", k=8)) for _ in range(3000)]
    near_duplicates = [
        (1000 + n, f"{' '.join(words)} copy{n}. Ka zwirf.") for n in range(150)
    ]
    docs = corpus[0].union(docs_frame(spark, near_duplicates))
    labels_df = corpus[1].union(
        labels_frame(spark, ((doc_id, 1) for doc_id, _ in near_duplicates))
    )
    test_df = docs_frame(
        spark, [" ".join(words), *(f"Ka {insult} mi." for insult in INSULTS)]
    )
    assert rows_of(
        ToxicityModel.fit(docs, labels_df).drop_toxic(test_df), "doc_id"
    ) == [(0,)]


def test_query_is_accurate_on_held_out_documents(spark, data_dir, documents, labels):
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    for toxic, min_rate, max_rate in [(1, 0.75, 1), (0, 0, 0.03)]:
        predictions = [
            row.predicted
            for row in held_out_rows
            if labels[row.doc_id]["toxic"] == toxic
        ]
        assert min_rate <= np.mean(predictions) <= max_rate


@pytest.mark.parametrize(
    "known",
    [
        [],
        [(4, 0), (5, 0)],
        [(5, 1), (5, 1), (5, 0), (1, 1), (2, 1), (4, None), (None, 1)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, odd_docs, known):
    model = ToxicityModel.fit(odd_docs, labels_frame(spark, known))
    rows = model.score(odd_docs).select("doc_id", "score", "fields").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.fields == "extra" for row in rows)
    assert [row.score for row in rows if row.doc_id in (1, 2, 3)] == [0] * 3
    if (5, 1) not in known:
        assert model.drop_toxic(odd_docs).count() == len(EDGE_CASE_ROWS)


def test_empty_table(spark, odd_docs):
    empty_df = odd_docs.limit(0)
    assert (
        ToxicityModel.fit(empty_df, labels_frame(spark, [(1, 1)]))
        .score(empty_df)
        .collect()
        == []
    )
