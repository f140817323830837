import random
import re

import pytest

from citerate.llm import queries, queries_sql
from citerate.llm.license_rules import RULES, Rule
from citerate.llm.licenses import SIGNATURE_WORDS, scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, docs_frame, sort_rows
from tests.support.comparing import assert_same_rows, rows_of, run_sql

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "Dual: GPLv3+ or the 3-clause BSD license": ["bsd-3-clause", "gpl-3.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
        "cc-by-nc-sa"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee": ["isc"],
    "© 2020. Tous droits réservés.": ["rights-reserved"],
    "Please submit license plates; mit licenses; émit license; MİT license": [],
    "The general public was all right; the apache helicopter was not": [],
}


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_detections(text: str, rules) -> list[tuple]:
    """Match every rule at every word with no keyword prefilter, then resolve overlaps pairwise."""
    words = reference_tokenize(text)
    patterns = [re.compile(f"(?:{rule.pattern}) ") for rule in rules]
    hits = [
        (start, start + match[0].count(" "), rule_index)
        for start in range(len(words))
        for window in [" ".join(words[start : start + SIGNATURE_WORDS]) + " "]
        for rule_index, pattern in enumerate(patterns)
        if (match := pattern.match(window))
    ]
    outermost = [
        hit
        for hit in hits
        if not any(o[0] <= hit[0] and o[1] >= hit[1] and o[:2] != hit[:2] for o in hits)
    ]
    selected = [
        h
        for h in outermost
        if not any(o[2] < h[2] and o[0] < h[1] and o[1] > h[0] for o in outermost)
    ]
    return sorted((*hit, hit in selected) for hit in hits)


def extract_detections(row) -> list[tuple]:
    return sorted((hit.start, hit.stop, hit.rule, hit.kept) for hit in row.detections)


def test_rules_are_unique_and_require_keywords():
    assert len({rule.pattern for rule in RULES if rule.keywords}) == len(RULES) > 200
    with pytest.raises(ValueError, match="keyword"):
        assert Rule("mit", "m.t license", 1.0).keywords


def test_assigns_most_specific_license_labels(spark):
    rows = scan_licenses(docs_frame(spark, NOTICES)).collect()
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert all((row.license_score > 0.5) == bool(row.licenses) for row in rows)


def test_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(0)
    parts = [
        *NOTICES,
        "gnu",
        "lesser",
        "version 3",
        "license",
        "2.0",
        "licence",
        "attribution",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(80)]
    for row in scan_licenses(
        docs_frame(spark, [*texts, " ".join(texts[:30])])
    ).collect():
        assert extract_detections(row) == reference_detections(row.text, RULES)


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {"inner": "b", "right": "c d", "tie": "c d", "left": "a b c"}
    rules = [Rule(label, pattern, 0.5) for label, pattern in patterns.items()]
    scanned_df = scan_licenses(
        docs_frame(spark, ["b", "a b c", "a b c d", "a b c c d"]), rules
    )
    assert [labels for _, labels in rows_of(scanned_df, "doc_id", "licenses")] == [
        ["inner"],
        ["left"],
        ["right"],
        ["left", "right"],
    ]


def test_query_matches_sql_and_scan_has_no_shuffle_or_python_udf(spark, data_dir):
    expected = run_sql(queries_sql.PLAIN_LICENSE_NAMES, data_dir)
    actual = queries.license_findings(spark, data_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(filter(None, row["base_labels"].split(","))) <= set(
            row["labels"].split(",")
        )
    scanned_df = scan_licenses(queries.load_table(spark, data_dir, "documents"))
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_detects_all_repeated_notices_in_long_text(spark):
    scanned_df = scan_licenses(docs_frame(spark, ["MIT License " * 20_000]))
    summary_df = scanned_df.selectExpr(
        "size(detections)", "element_at(detections, -1).start", "licenses"
    )
    assert tuple(summary_df.first()) == (20_000, 39_998, ["mit"])


def test_handles_edge_case_rows_and_empty_table(odd_docs):
    actual = rows_of(
        scan_licenses(odd_docs), "doc_id", "n_words", "license_score", "words", "found"
    )
    assert actual == sort_rows(
        (i, len(reference_tokenize(t)), 0, "extra", "extra") for i, t in EDGE_CASE_ROWS
    )
    assert scan_licenses(odd_docs.limit(0)).collect() == []
