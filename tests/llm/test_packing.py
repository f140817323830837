import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citerate.llm import queries, tokens
from citerate.llm.packing import assemble_sequences, pack_documents, plan_best_fit
from tests.llm.corpora import EDGE_CASE_ROWS, docs_frame, sort_rows
from tests.support.comparing import rows_of


@pytest.fixture(scope="module")
def definition() -> str:
    return tokens.read_tokenizer(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def encoder(definition) -> tokens.TokenEncoder:
    return tokens.TokenEncoder(definition)


def reference_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            piece = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, start // capacity, start, len(piece), piece.tobytes()


def reference_best_fit(lengths, capacity) -> list[int]:
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, fill in enumerate(fill_levels) if fill + length <= capacity
        ]
        if candidate_bins:
            fill_levels[max(candidate_bins, key=fill_levels.__getitem__)] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def get_contiguous_fills(slots) -> list[int]:
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    assert list(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_reference_best_fit(histogram):
    runs = plan_best_fit(histogram, 24)
    slots = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + slot_index * run.length,
            run.length,
        )
        for run in runs
        for piece_index in range(run.end_rank - run.first_rank)
        for sequence_index, slot_index in [divmod(piece_index, run.per_sequence)]
    ]
    assert get_contiguous_fills(slots) == reference_best_fit(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 2048).tolist()
    assert len(plan_best_fit(dict(enumerate(counts, 1)), 2048)) < 2048 * 12


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("aB's ΣİÉ́ \x1c\n\t.,1<|>😀")), min_size=1))
def test_cached_encoding_matches_full_text_tokenization(encoder, tokenizer, texts):
    ids, n_ids = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, n_ids.cumsum()[:-1])] == expected


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_each_tokenizer_when_cache_is_full(
    monkeypatch, name, documents
):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    definition = tokens.read_tokenizer(name)
    encoder = tokens.TokenEncoder(definition)
    reference = Tokenizer.from_str(definition)
    for text in [
        "a <|endoftext|> b<|endoftext|>",
        *(row["text"] for row in documents[:20]),
    ]:
        expected = reference.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text, None]))[0].tolist() == expected


def test_query_matches_brute_force(spark, data_dir, documents, tokenizer):
    rows = queries.packed_pieces(spark, data_dir).collect()
    pieces = list(
        reference_pieces(tokenizer, ((r["doc_id"], r["text"]) for r in documents), 2048)
    )
    assert sort_rows(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    fill_levels = get_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fill_levels == reference_best_fit([piece[3] for piece in pieces], 2048)


def test_edge_case_rows_round_trip_through_packed_sequences(
    odd_docs, definition, tokenizer
):
    packed_df = pack_documents(odd_docs, definition, capacity=512)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    recovered = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(recovered) == sort_rows(
        reference_pieces(tokenizer, EDGE_CASE_ROWS, 512)
    )
    assert max(map(len, sequences.values())) == 4 * 512


def test_equal_length_packing_is_independent_of_partitioning(spark, definition):
    docs = docs_frame(spark, ["a a"] * 300 + ["a " * 7, "a " * 8])
    columns = "sequence_id", "offset", "length", "doc_id"
    packed_rows = rows_of(pack_documents(docs, definition, capacity=8), *columns)
    assert packed_rows == rows_of(
        pack_documents(docs.repartition(5), definition, capacity=8), *columns
    )
    assert get_contiguous_fills(row[:3] for row in packed_rows) == [6] * 149 + [7, 8, 8]


def test_empty_table(odd_docs, definition):
    assert pack_documents(odd_docs.limit(0), definition).count() == 0
