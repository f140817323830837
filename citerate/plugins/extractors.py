"""Extractors that convert binary file content to per-page text.

An extractor maps a binary column to a struct of ``pages`` and ``error``. Exactly one of the two
is set, so an unreadable file produces a row-level error instead of failing the job.
"""

import importlib.util
import io
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Parser = Callable[[bytes], Iterable[str]]

_EMPTY_FILE_ERROR = "the file is empty"
_RESULT_TYPE = pa.struct([("pages", pa.list_(pa.string())), ("error", pa.string())])


@dataclass(frozen=True)
class Extractor:
    """A page extractor. The index records ``name`` per file and re-extracts when it changes."""

    name: str
    extract: Callable[[Column], Column]


def _split_at_form_feeds(content: Column) -> Column:
    text = content.cast("string")
    is_empty = content.isNull() | (F.octet_length(content) == 0)
    error = F.when(is_empty, _EMPTY_FILE_ERROR).when(
        ~F.is_valid_utf8(text), "the file is not UTF-8"
    )
    pages = F.when(error.isNull(), F.split(text, "\f"))
    return F.struct(pages.alias("pages"), error.alias("error"))


# Reads strict UTF-8 with pages delimited by form feeds, as written by PDF-to-text converters.
form_feed_extractor = Extractor("form-feeds", _split_at_form_feeds)


def make_parser_extractor(parse: Parser, name: str | None = None) -> Extractor:
    """Wrap a parser in a UDF-based extractor. ``name`` defaults to the parser's qualified name."""
    name_source = parse if hasattr(parse, "__qualname__") else type(parse)
    name = name or f"{name_source.__module__}.{name_source.__qualname__}"

    def try_parse(content: bytes | None) -> dict:
        if not content:
            return {"error": _EMPTY_FILE_ERROR}
        try:
            # Parsing a corrupt file can produce lone surrogates, which are invalid in UTF-8.
            pages = [page.encode(errors="replace").decode() for page in parse(content)]
        except Exception as exc:
            return {"error": repr(exc)}
        return {"pages": pages} if pages else {"error": "the file has no pages"}

    @F.arrow_udf("pages array<string>, error string")
    def parse_files(contents: pa.Array) -> pa.Array:
        return pa.array(
            [try_parse(content.as_py()) for content in contents], _RESULT_TYPE
        )

    return Extractor(name, parse_files.asNondeterministic())


def pdf_extractor() -> Extractor:
    """Return an extractor for PDF files. Requires the optional ``pypdf`` package."""
    if importlib.util.find_spec("pypdf") is None:
        raise ImportError(
            "reading PDF files needs pypdf on every node: install citerate[pdf]"
        )
    return make_parser_extractor(_pdf_pages)


def _pdf_pages(content: bytes) -> list[str]:
    from pypdf import PdfReader

    return [page.extract_text() for page in PdfReader(io.BytesIO(content)).pages]
