"""Split text into overlapping chunks, using the coarsest separator that fits the chunk size."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.functions.batches import iter_text_slices

# Separators from coarse to fine: paragraph, line, word. The fallback is to split by character.
SEPARATORS = ("\n\n", "\n", " ")

# Unicode whitespace, including no-break spaces. A bare strip() would also remove control codes.
WHITE_SPACE = "".join(
    regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x4000))))
)


@dataclass(frozen=True)
class Splitter:
    """Splits text into chunks of up to ``size`` characters that overlap by up to ``overlap``."""

    size: int = 500
    overlap: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError("the overlap must be at least 0 and below the chunk size")

    def chunks(self, text: str) -> list[str]:
        """Return the non-blank chunks in order, stripped of leading and trailing whitespace."""
        stripped = (chunk.strip(WHITE_SPACE) for chunk in self._split(text, SEPARATORS))
        return [chunk for chunk in stripped if chunk]

    def _split(self, text: str, separators: Sequence[str]) -> Iterator[str]:
        if len(text) <= self.size:
            yield text
        elif not separators:
            yield from self._pack(text, range(len(text) + 1))
        else:
            offsets = _find_split_offsets(text, separators[0])
            run_start = 0
            for end in range(1, len(offsets)):
                if offsets[end] - offsets[end - 1] >= self.size:
                    yield from self._pack(text, offsets[run_start:end])
                    yield from self._split(
                        text[offsets[end - 1] : offsets[end]], separators[1:]
                    )
                    run_start = end
            yield from self._pack(text, offsets[run_start:])

    def _pack(self, text: str, offsets: Sequence[int]) -> Iterator[str]:
        """Merge consecutive short segments into overlapping chunks aligned to ``offsets``."""
        start = offsets[0]
        while offsets[-1] - start > self.size:
            next_idx = bisect_right(offsets, start + self.size)
            end = offsets[next_idx - 1]
            yield text[start:end]
            start = offsets[
                bisect_left(
                    offsets, max(end - self.overlap, offsets[next_idx] - self.size)
                )
            ]
        yield text[start : offsets[-1]]


def split_pages(pages: DataFrame, splitter: Splitter = Splitter()) -> DataFrame:
    """Explode ``text`` into one row per chunk with a 0-based ``chunk_no``, keeping other columns."""

    @F.arrow_udf("array<string>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                chunks = [splitter.chunks(text or "") for text in texts.to_pylist()]
                yield pa.array(chunks, pa.list_(pa.string()))

    other_cols = [name for name in pages.columns if name != "text"]
    return pages.select(
        *other_cols, F.posexplode(split_texts("text")).alias("chunk_no", "text")
    )


def _find_split_offsets(text: str, separator: str) -> list[int]:
    """Return the offsets of the start of the text, each separator and the end of the text."""
    first, *rest = map(len, text.split(separator))
    return [0, *accumulate((length + len(separator) for length in rest), initial=first)]
