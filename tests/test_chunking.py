import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citerate.operators.retrieval.chunking import Splitter, split_pages
from tests.support.building import make_dataframe
from tests.support.comparing import rows_of


def reference_chunks(text, size, overlap, separators=("\n\n", "\n", " ", "")):
    """Yield chunks using a naive, buffer-based implementation of recursive text splitting."""
    separator_index, separator = next(
        (i, s) for i, s in enumerate(separators) if s in text
    )
    first, *rest = text.split(separator) if separator else ["", *text]
    buffer = []
    for segment in filter(None, [first, *(separator + part for part in rest)]):
        if len(segment) >= size:
            yield "".join(buffer)
            yield from reference_chunks(
                segment, size, overlap, separators[separator_index + 1 :]
            )
            buffer = []
            continue
        if len("".join(buffer) + segment) > size:
            yield "".join(buffer)
            while (
                len("".join(buffer)) > overlap or len("".join(buffer) + segment) > size
            ):
                buffer.pop(0)
        buffer.append(segment)
    yield "".join(buffer)


@pytest.mark.parametrize(
    ("text", "chunks"),
    [
        ("aaa bbb ccc ddd eee", ["aaa bbb", "bbb ccc", "ccc ddd", "ddd eee"]),
        ("aaaaaa\n\nbbbbbb", ["aaaaaa", "bbbbbb"]),
        ("aa\nbbb ccc ddd\nee", ["aa", "bbb ccc", "ccc ddd", "ee"]),
        ("abcdefghijklmnop", ["abcdefghij", "ghijklmnop"]),
        ("\N{NO-BREAK SPACE}a\x1f\N{EM SPACE}", ["a\x1f"]),
        (" \n\n ", []),
        ("", []),
    ],
)
def test_splits_text_into_expected_chunks(text, chunks):
    assert Splitter(10, 4).chunks(text) == chunks


def test_chunk_size_is_measured_in_code_points():
    assert [len(c) for c in Splitter().chunks("\N{GRINNING FACE}" * 1200)] == [
        500,
        500,
        400,
    ]


@settings(max_examples=1000, deadline=None)
@given(st.text("abcdeé  \n\n\t", max_size=120), st.integers(2, 20), st.floats(0, 0.99))
def test_splitter_matches_reference_implementation(text, size, overlap_ratio):
    overlap = int(size * overlap_ratio)
    expected = [
        chunk.strip()
        for chunk in reference_chunks(text, size, overlap)
        if chunk.strip()
    ]
    assert Splitter(size, overlap).chunks(text) == expected
    assert all(len(chunk) <= size for chunk in expected)


def test_overlap_must_be_below_size():
    with pytest.raises(ValueError, match="overlap"):
        Splitter(100, 100)


def test_chunks_inherit_page_columns(spark):
    pages = make_dataframe(
        spark, "page int, text string", [(1, "aaa bbb ccc"), (2, None), (None, "x")]
    )
    chunks = split_pages(pages, Splitter(10, 4))
    assert rows_of(chunks) == [(None, 0, "x"), (1, 0, "aaa bbb"), (1, 1, "bbb ccc")]


def test_splitting_long_pages_uses_bounded_memory(spark):
    class MemoryTracingSplitter(Splitter):
        """Replace the ``end`` page's text with the peak memory usage since the ``start`` page."""

        def chunks(self, text):
            if text == "start":
                tracemalloc.start()
            elif text == "end":
                text = str(tracemalloc.get_traced_memory()[1])
                tracemalloc.stop()
            return super().chunks(text)

    texts = ["start", *[("x" * 399 + "\n") * 250] * 100, None, "end"]
    pages = make_dataframe(spark, "page int, text string", enumerate(texts)).coalesce(1)
    *chunks, (_, _, peak_bytes) = split_pages(pages, MemoryTracingSplitter()).collect()
    assert [chunk.page for chunk in chunks] == [0, *sorted([*range(1, 101)] * 250)]
    assert 0 < int(peak_bytes) < 3 * 2**20
