"""Format search hits as citations, prompt context and human-readable listings.

``hits`` is an array of structs in rank order, as returned by ``Retriever.with_hits``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from citerate.functions.text import fill_template, format_fixed_point

# The wording and layout of citations, context blocks and listings.
UNKNOWN_SOURCE = "Inconnue"
CONTEXT_HEADER = "--- Document {rank} (score: {score}) ---"
BRACKETED_HEADER = "{rank}. (Score: {score})"
PLAIN_HEADER = "{rank}. Score: {score}"
SEPARATOR_LINE = "-" * 50
SCORE_DECIMALS = 4

_REFERENCE_FIELDS = ("passage_id", "source", "page", "chunk_no", "score")


def source_label(source: Column, page: Column, title: Column) -> Column:
    """Return a passage's citation line, or an empty string if all its metadata is null."""
    label = F.concat_ws(
        ", ",
        F.concat(F.lit("Source: "), F.coalesce(source, F.lit(UNKNOWN_SOURCE))),
        F.concat(F.lit("Page: "), page.cast("string")),
    )
    return F.when(source.isNull() & page.isNull() & title.isNull(), "").otherwise(label)


def citations(hits: Column | str) -> Column:
    """Return the citation line for each hit."""
    return F.transform(hits, _label)


def distinct_sources(hits: Column | str) -> Column:
    """Return the distinct non-null sources of the hits, ordered by their best rank."""
    return F.array_distinct(
        F.array_compact(F.transform(hits, lambda hit: hit["source"]))
    )


def extract_references(
    hits: Column | str, fields: Sequence[str] = _REFERENCE_FIELDS
) -> Column:
    """Select ``fields`` from each hit to record an answer's provenance."""
    return F.transform(
        hits, lambda hit: F.struct(*(hit[name].alias(name) for name in fields))
    )


def context(hits: Column | str) -> Column:
    """Format the hits as numbered, labelled context blocks separated by blank lines."""

    def format_block(hit: Column) -> Column:
        return F.concat_ws(
            "\n", _format_header(CONTEXT_HEADER, hit), _label(hit), _text(hit)
        )

    return F.array_join(F.transform(hits, format_block), "\n\n")


def listing(hits: Column | str, header: str = BRACKETED_HEADER) -> Column:
    """Format each hit as a header, its text and a separator line."""

    def format_entry(hit: Column) -> Column:
        return F.concat_ws(
            "\n", _format_header(header, hit), _text(hit), F.lit(SEPARATOR_LINE)
        )

    return F.array_join(F.transform(hits, format_entry), "\n")


def _format_header(template: str, hit: Column) -> Column:
    return fill_template(
        template,
        rank=hit["rank"].cast("string"),
        score=format_fixed_point(hit["score"], SCORE_DECIMALS),
    )


def _label(hit: Column) -> Column:
    return source_label(hit["source"], hit["page"], hit["title"])


def _text(hit: Column) -> Column:
    return F.coalesce(hit["text"], F.lit(""))
