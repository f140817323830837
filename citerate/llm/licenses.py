"""Detect licences in text with prioritised signature rules, using native Spark SQL expressions.

Each text is tokenised once. A rule's regex is evaluated only on the words starting at one of its
keywords, so hundreds of rules cost little more than tokenisation. There is no shuffle, and the
cost is linear in the length of the text.
"""

from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.llm.frames import unique_column_name
from citerate.llm.license_rules import RULES, Rule

SIGNATURE_WORDS = 40

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections``, the resolved ``licenses``, and a ``license_score``.

    Words are runs of ASCII alphanumerics and non-ASCII characters; a signature spans at most
    ``SIGNATURE_WORDS`` words. Each detection has ``start`` and ``stop`` (0-based word offsets),
    ``rule`` (an index into ``rules``), ``label``, ``confidence`` and a ``kept`` flag. A detection
    nested in a longer one is suppressed, e.g. "general public license" within "lesser general
    public license". Remaining overlaps and ties are resolved in favour of the earlier rule.

    ``licenses`` lists the kept labels, sorted, and the score is their highest confidence. A null
    or empty text has no words, no detections and score 0. Each row is scanned independently.
    """
    words_col = unique_column_name(docs, "words")
    matches_col = unique_column_name(docs, "found")
    kept_detections = "filter(detections, detection -> detection.kept)"
    return (
        docs.withColumn(
            words_col,
            F.regexp_extract_all(F.nvl("text", F.lit("")), F.lit(_WORD_PATTERN), 0),
        )
        .withColumn("n_words", F.size(words_col).cast("bigint"))
        .withColumn(matches_col, F.expr(_match_rules(words_col, rules)))
        .withColumn(matches_col, F.expr(_mark_outermost(matches_col)))
        .withColumn("detections", F.expr(_resolve_overlaps(matches_col, rules)))
        .withColumn(
            "licenses", F.expr(f"array_sort(array_distinct({kept_detections}.label))")
        )
        .withColumn(
            "license_score", F.expr(f"nvl(array_max({kept_detections}.confidence), 0D)")
        )
        .drop(words_col, matches_col)
    )


def _match_rules(words_col: str, rules: Sequence[Rule]) -> str:
    """Build SQL for rule matches grouped by start word, sorted longest first, then by priority."""
    exprs_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        match_expr = f"regexp_extract(site.passage, {_quote_sql_string(f'^(?:{rule.pattern}) ')}, 0)"
        for keyword in rule.keywords:
            exprs_by_keyword[keyword].append(
                f"struct({rule_index} AS rule, {match_expr} AS matched)"
            )
    cases = " ".join(
        f"WHEN '{word}' THEN array({', '.join(exprs_by_keyword[word])})"
        for word in exprs_by_keyword
    )
    keywords = ", ".join(map(_quote_sql_string, exprs_by_keyword))
    passage = f"concat(array_join(slice({words_col}, place + 1, {SIGNATURE_WORDS}), ' '), ' ')"
    keyword_positions = f"transform({words_col}, (word, place) -> IF(lower(word) IN ({keywords}), place, NULL))"
    candidates = f"""transform(array_compact({keyword_positions}), place -> struct(
        place AS start,
        translate({passage}, '{ascii_uppercase}', '{ascii_lowercase}') AS passage))"""
    rule_results = f"CASE substring_index(site.passage, ' ', 1) {cases} END"
    matches = f"""array_sort(
        transform(
            filter({rule_results}, hit -> hit.matched != ''),
            hit -> struct(
                site.start AS start,
                site.start + regexp_count(hit.matched, ' ') AS stop,
                hit.rule AS rule)),
        (one, other) -> IF(one.stop = other.stop, one.rule - other.rule, other.stop - one.stop))"""
    return f"filter(transform({candidates}, site -> {matches}), matches -> size(matches) > 0)"


def _mark_outermost(matches_col: str) -> str:
    """Build SQL marking each group's first match as outermost unless an earlier one contains it."""
    is_contained = (
        "other[0].start < matches[0].start AND other[0].stop >= matches[0].stop"
    )
    return f"""transform({matches_col}, (matches, place) -> struct(
        matches AS matches,
        IF(exists({_neighbours(matches_col)}, other -> {is_contained}), NULL, matches[0]) AS outermost))"""


def _resolve_overlaps(matches_col: str, rules: Sequence[Rule]) -> str:
    labels = ", ".join(_quote_sql_string(rule.label) for rule in rules)
    confidences = ", ".join(f"{rule.confidence}D" for rule in rules)
    overlaps_higher_priority = f"""exists({_neighbours(matches_col)}, other -> other.outermost IS NOT NULL
        AND other.outermost.rule < hit.rule
        AND other.outermost.start < hit.stop AND other.outermost.stop > hit.start)"""
    return f"""flatten(transform({matches_col}, (site, place) -> transform(site.matches, hit -> struct(
        bigint(hit.start) AS start,
        bigint(hit.stop) AS stop,
        hit.rule AS rule,
        array({labels})[hit.rule] AS label,
        array({confidences})[hit.rule] AS confidence,
        hit.rule <=> site.outermost.rule AND NOT {overlaps_higher_priority} AS kept))))"""


def _neighbours(matches_col: str) -> str:
    """Build SQL for the entries that may overlap entry ``place``, assuming distinct start words."""
    return f"slice({matches_col}, greatest(place + 1 - {SIGNATURE_WORDS}, 1), {2 * SIGNATURE_WORDS})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
