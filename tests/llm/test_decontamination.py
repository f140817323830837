import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citerate.llm import decontamination, queries
from citerate.llm.decontamination import (
    ItemMatcher,
    MatchSettings,
    drop_contaminated,
    find_contamination,
    flag_trivial_items,
)
from citerate.llm.edit_distance import find_best_match, min_edit_distances
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    docs_frame,
    sort_rows,
    generate_prose,
)
from tests.support.comparing import rows_of


def substring_edit_distances(pattern: str, text: str) -> np.ndarray:
    """Return the minimum edit distance to a substring ending at each position, using full DP."""
    chars = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != ord(char)))
        )
        row = np.minimum.accumulate(costs - positions) + positions
    return row


def normalised(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


def benchmark_frame(spark, rows):
    return docs_frame(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distances_match_dp_reference(pattern, text):
    distances = substring_edit_distances(pattern, text)
    assert find_best_match(pattern, text) == (distances.min(), distances.argmin())
    short_pattern = (pattern * 64)[: 64 if len(text) % 2 else min(len(pattern), 64)]
    masks = [
        [sum(1 << i for i, c in enumerate(short_pattern) if c == char)] for char in text
    ]
    actual = min_edit_distances(
        np.array(masks, np.uint64), np.array([len(short_pattern)])
    )
    assert actual.tolist() == [substring_edit_distances(short_pattern, text).min()]


@pytest.mark.parametrize("error_percent", [0, 1, 4, 10, 30])
def test_finds_exactly_the_matches_within_max_edit_distance(error_percent):
    rng = random.Random(error_percent)
    items = [generate_prose(rng, rng.randint(8, 30)) for _ in range(8)]
    texts = [
        " ".join(
            [
                generate_prose(rng, rng.choice([0, 9])),
                leak,
                generate_prose(rng, rng.choice([0, 9])),
            ]
        )
        for item in items * 12
        for leak in [
            apply_random_edits(
                rng, item, rng.randint(0, len(item) * error_percent // 60 + 1)
            )
        ]
    ]
    texts += [
        items[0][:30],
        items[0][30:],
        apply_random_edits(rng, items[1], 1) + f" {items[1]}" * 3,
    ]
    expected = [
        [
            (item_id, distance)
            for item_id, item in enumerate(map(normalised, items))
            for distance in [substring_edit_distances(item, normalised(text)).min()]
            if distance <= len(item) * error_percent // 100
        ]
        for text in texts
    ]
    matcher = ItemMatcher(
        pa.table({"item_id": range(8), "text": items}), MatchSettings(error_percent)
    )
    actual = matcher.match(pa.array(texts)).to_pylist()
    assert [
        [(m["item_id"], m["distance"]) for m in matches] for matches in actual
    ] == expected
    assert 0 < sum(map(bool, expected)) < len(texts)


def test_match_offsets_refer_to_original_text_in_every_block(spark):
    items = [
        "Which planet is known as the red planet?",
        "Name the longest river of all Africa",
    ]
    leaks = [
        "WHICH planet -- is\nknwn as the red planet",
        "name the longest river of all Africa",
    ]
    docs = docs_frame(
        spark, [f"😀 Quiz:   {leaks[0]}? Then {leaks[1]}.", "Which planet?"]
    )
    benchmark = benchmark_frame(spark, items)
    match_settings = MatchSettings(block_bytes=30)
    row = (
        find_contamination(docs, benchmark, match_settings).filter("doc_id = 0").first()
    )
    actual = [(m.item_id, m.distance, row.text[m.start : m.end]) for m in row.matches]
    assert actual == [(0, 1, leaks[0]), (1, 0, leaks[1])]
    assert rows_of(drop_contaminated(docs, benchmark, match_settings), "doc_id") == [
        (1,)
    ]


def test_short_items_require_exact_whole_word_match():
    # Synthetic questions and deliberately corrupted copies of them.
    items = pa.table(
        {"item_id": range(3), "text": ["Who wrote Emma?", "日本の首都は？", "art"]}
    )
    cases = {
        "Quiz: WHO wrote -- Emma": [(0, "WHO wrote -- Emma")],
        "Who wrote Emmanuel? Who wrte Emma?": [],
        "では日本の首都はどこ": [(1, "日本の首都は")],
        "start artful ART, art": [(2, "ART")],
        "Art": [(2, "Art")],
        "smart": [],
    }
    actual = (
        ItemMatcher(items, MatchSettings()).match(pa.array(list(cases))).to_pylist()
    )
    for (text, expected), matches in zip(cases.items(), actual, strict=True):
        assert [
            (m["item_id"], text[m["start"] : m["end"]]) for m in matches
        ] == expected
        assert all(m["distance"] == 0 for m in matches)


def test_trivial_items_are_reported_without_dropping_documents(spark, monkeypatch):
    # The benchmark items and the texts that contain them are synthetic.
    items = [
        "A",
        "None of the above",
        "Who wrote Emma?",
        "日本の首都は？",
        "Name the red planet",
    ]
    clean = [f"A poll, number {number}: none of the above" for number in range(12)]
    leaks = [
        "Quiz: who wrote Emma?",
        "では日本の首都はどこ",
        *["Name the red planet."] * 30,
    ]
    docs = docs_frame(spark, clean + leaks)
    benchmark = benchmark_frame(spark, items)
    materialized = []
    original = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized.append(df) or original(df),
    )
    five_block_settings = MatchSettings(block_bytes=32)
    item_flags = rows_of(
        flag_trivial_items(docs, benchmark, five_block_settings),
        "item_id",
        "n_texts",
        "set_aside",
    )
    assert item_flags == [
        (0, None, True),
        (1, 12, True),
        (2, 1, False),
        (3, 1, False),
        (4, 1, False),
    ]
    first_doc = (
        find_contamination(docs, benchmark, five_block_settings)
        .filter("doc_id = 0")
        .first()
    )
    assert [(m.item_id, m.set_aside) for m in first_doc.matches] == [
        (0, True),
        (1, True),
    ]
    assert not first_doc.contaminated
    assert rows_of(drop_contaminated(docs, benchmark, five_block_settings)) == list(
        enumerate(clean)
    )
    assert not any("doc_id" in df.columns for df in materialized)


def test_query_flags_documents_containing_benchmark_items(spark, data_dir, documents):
    table = pq.read_table(f"{data_dir}/benchmark.parquet")
    items = [normalised(text) for text in table["text"].to_pylist()]
    texts = {row["doc_id"]: normalised(row["text"]) for row in documents}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = rows_of(queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
    assert dict(actual) == expected and any(expected.values())


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    dup_item = (1, "A row that is stored twice")
    items = [
        dup_item,
        dup_item,
        (None, LONG_TEXT[-300:]),
        (2, None),
        (3, ""),
        (4, "One"),
        (5, "?!" * 30),
    ]
    benchmark = benchmark_frame(spark, items)
    matches_df = find_contamination(odd_docs, benchmark).selectExpr(
        "doc_id", "matches.distance"
    )
    contaminated = [row for row in EDGE_CASE_ROWS if row[0] in (5, 2**63 - 1)]
    matched = [*contaminated, (4, "One"), (6, "the first of two texts under one id")]
    assert rows_of(matches_df) == sort_rows(
        (row[0], [0] * (row in matched)) for row in EDGE_CASE_ROWS
    )
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns
    assert rows_of(clean_df, "doc_id", "text") == sort_rows(
        r for r in EDGE_CASE_ROWS if r not in contaminated
    )
    assert find_contamination(odd_docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
