"""Tests for URL filtering. All hosts, credentials and rules are synthetic."""

import random
import re
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from citerate.llm import prefix_sweep, queries, queries_sql, url_filters
from citerate.llm.url_filters import (
    ALLOW,
    BLOCK,
    drop_blocked,
    apply_url_rules,
    create_rule_table,
)
from citerate.llm.url_forms import canonical_path
from tests.llm.corpora import sort_rows
from tests.support.building import make_dataframe
from tests.support.comparing import assert_same_rows, rows_of, run_sql

VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "n_rules", "verdict")
RULES_SCHEMA = "host string, path string, action string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "x://net",
        "://net/",
        "http://example.net?/en/",
    ),
    *("HTTP://Blog.EXAMPLE.Net/en/", "http://example.net/EN/", "http://example.net/en"),
    *("http://myexample.net/en/", "http://a.internet/", "http://net.example.org/fr/#x"),
    *(
        "http://ÉK.example.com/de/é?u=http://net/",
        "http://.net/",
        "http://a..example.net/en/\n",
    ),
    *(
        "http://net./",
        "http://example.net:80/",
        "http://net@example.org/",
        "http://a.net\n/",
    ),
    "http://" + "a." * 50_000 + "example.net/en/" + "x" * 500_000,
]


def pages_frame(spark, urls):
    return make_dataframe(spark, "page_id bigint, url string", enumerate(urls))


def reference_verdict(url, rules, default=ALLOW):
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, action)
        for domain, prefix, action in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, rule, verdict = max(matches, default=(None, default))
    return host, path, rule, len({match[2] for match in matches}), verdict


def test_nested_rules_match_brute_force_reference(spark):
    rng = random.Random(0)

    def random_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("a/.é😀\U0010ffff", k=4)))[: rng.randint(0, 5)],
        )

    rules = [(*random_host_and_path(3), rng.choice([ALLOW, BLOCK])) for _ in range(400)]
    urls = [
        "https://{}{}".format(*random_host_and_path(5)) + rng.choice(["", "?a/", "#a"])
        for _ in range(3000)
    ]
    urls += ["https://a.aa/", "https://a-/a"]
    verdicts = apply_url_rules(
        pages_frame(spark, urls), make_dataframe(spark, RULES_SCHEMA, rules), BLOCK
    )
    expected = [
        (page_id, *reference_verdict(url, rules, BLOCK))
        for page_id, url in enumerate(urls)
    ]
    assert rows_of(verdicts, *VERDICT_COLUMNS) == expected
    assert {0, 1, 2, 3, 4} < {row[4] for row in expected}


def test_query_matches_sql_and_uses_no_python_udfs(
    spark, data_dir, monkeypatch, capsys
):
    materialize = url_filters.materialize
    monkeypatch.setattr(
        url_filters, "materialize", lambda df: df.explain() or materialize(df)
    )
    verdicts = queries.url_verdicts(spark, data_dir)
    assert_same_rows(verdicts, run_sql(queries_sql.URL_VERDICTS, data_dir))
    plans = capsys.readouterr().out
    assert "Window" in plans and not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", plans
    )


def test_edge_case_urls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (7, EDGE_CASE_URLS[7]),
        (None, "http://example.com/de/"),
    ]
    extra_columns = dict.fromkeys(
        "address uses count key match depth range Host rule odd.name".split()
    )
    pages = make_dataframe(spark, "page_id bigint, url string", rows)
    pages = pages.withColumns({name: F.lit("extra") for name in extra_columns})
    verdicts = apply_url_rules(pages, create_rule_table(spark, queries.URL_RULES))
    expected = sort_rows(
        (page_id, *reference_verdict(url, queries.URL_RULES)) for page_id, url in rows
    )
    assert rows_of(verdicts, *VERDICT_COLUMNS) == expected
    assert set(rows_of(verdicts, "address", "uses", "count", "`odd.name`")) == {
        ("extra",) * 4
    }


def test_ties_conflicts_and_incomplete_rules(spark):
    rules = [("a.org", "/x", ALLOW), ("org", "/xyz", BLOCK), ("B.org", None, BLOCK)]
    rules += [("c.org", "/", ALLOW), ("c.org", "/", BLOCK), ("c.org", "/", ALLOW)]
    rules += [
        (None, "/", BLOCK),
        ("", "", BLOCK),
        ("d.org", "#d", BLOCK),
        ("?.d.org", "", BLOCK),
    ]
    urls = ["http://a.org/xyz", "http://b.org", "http://c.org/", "http://d.org", None]
    verdicts = apply_url_rules(
        pages_frame(spark, urls), make_dataframe(spark, RULES_SCHEMA, rules)
    )
    assert [
        row[1:] for row in rows_of(verdicts, "page_id", "rule", "n_rules", "verdict")
    ] == [
        *[("a.org/x", 2, ALLOW), ("b.org", 1, BLOCK), ("c.org/", 1, BLOCK)],
        *[(None, 0, ALLOW)] * 2,
    ]


def test_rejects_unknown_action(spark):
    with pytest.raises(Exception, match="must allow or block, not deny"):
        apply_url_rules(
            pages_frame(spark, []), create_rule_table(spark, [("net", "/", "deny")])
        )


def test_empty_pages_and_empty_rules(spark):
    pages = pages_frame(spark, ["http://a.net/"])
    empty_rules = create_rule_table(spark, [])
    assert rows_of(apply_url_rules(pages, empty_rules), "rule", "verdict") == [
        (None, ALLOW)
    ]
    assert apply_url_rules(pages.limit(0), empty_rules).collect() == []


def test_port_or_credentials_do_not_bypass_block_rules(spark):
    urls = [
        "http://a.net:80/",
        "http://me:pw@a.net/",
        "http://a.net./",
        "http://a.net@b.org/",
    ]
    pages = pages_frame(spark, [*urls, None]).withColumn("verdict", F.lit("extra"))
    filtered_df = drop_blocked(pages, create_rule_table(spark, queries.URL_RULES))
    assert rows_of(filtered_df) == rows_of(pages)[3:]


def test_non_canonical_urls_do_not_bypass_block_rules(spark):
    obfuscated_paths = [
        "/%64e/",
        "/en/../de/x",
        "/./de/",
        "//de//x",
        "/x/%2E%2e/de/.",
        "\\de\\",
        "/d\te/",
    ]
    blocked = [
        f"http://example.com{path}"
        for path in [*obfuscated_paths, "/caf%c3%a9", "/café", "/.git"]
    ]
    blocked += [
        " http://a.net ",
        "http://A.%4Eet..?x",
        "http://a.net\\@b.org/",
        "http://É.org/",
    ]
    allowed_paths = [
        "/de/../en/",
        "/de%2Fx",
        "/%2564e/",
        "/de",
        "/.../../x",
        "/%",
        "/%ff",
        "/a+b",
        "",
    ]
    allowed = (
        [f"http://example.com{path}" for path in allowed_paths]
        + EDGE_CASE_URLS[:4]
        + EDGE_CASE_URLS[-1:]
    )
    rules = [("example.com", path, BLOCK) for path in ("/caf%C3%A9", "/.", "/a b")]
    rules = create_rule_table(spark, [*queries.URL_RULES, *rules, ("é.org", "", BLOCK)])
    filtered_df = drop_blocked(pages_frame(spark, allowed + blocked), rules)
    assert rows_of(filtered_df) == list(enumerate(allowed))


def plain_canonical_path(path):
    parts = re.split("(%2[35Ff]|%3[Ff])", re.sub("%(?![0-9A-Fa-f]{2})", "%25", path))
    decoded = "".join(
        part.upper() if i % 2 else unquote(part) for i, part in enumerate(parts)
    )
    segments, resolved = decoded.split("/")[1:], []
    for segment in segments:
        resolved = {".": resolved, "..": resolved[:-1]}.get(
            segment, [*resolved, segment]
        )
    return re.sub(
        "/+", "/", "/" + "/".join(resolved) + "/" * (segments[-1] in (".", ".."))
    )


def test_canonical_path_matches_python_reference(spark):
    rng = random.Random(1)
    tokens = "/ / / . .. a é 😀 + % %2e %2f %25 %3F %41 %C3%A9 f".split()
    paths = [
        "/" + "".join(rng.choices(tokens, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    actual = pages_frame(spark, paths).select(
        "page_id", canonical_path(F.col("url")).alias("path")
    )
    assert rows_of(actual) == list(enumerate(map(plain_canonical_path, paths)))


def test_parses_blocklist_formats_into_rules(spark):
    lines = [
        "# a.org",
        "! b.org",
        "",
        None,
        "0.0.0.0 Ads.example.com\tx.example.com # two",
    ]
    lines += ["*.example.net.", "https://example.org/bad/", "||example.edu^"]
    lines += [
        "@@||ok.example.edu^",
        "example.org/?id=1",
        "example.org/*/x",
        "example.org##.banner",
    ]
    rules = url_filters.parse_rule_lines(
        make_dataframe(spark, "value string", zip(lines))
    )
    assert rows_of(rules.where("host IS NULL"), "entry") == sorted(zip(lines[-3:]))
    blocked = [
        "ads.example.com",
        "x.example.com/",
        "a.example.net",
        "example.org/bad/1",
    ]
    allowed = [
        "a.org",
        "b.org",
        "example.com",
        "example.org/?id=1",
        "ok.example.edu",
        "0.0.0.0",
    ]
    urls = [f"http://{address}" for address in [*allowed, *blocked, "example.edu"]]
    assert rows_of(drop_blocked(pages_frame(spark, urls), rules)) == list(
        enumerate(urls[:6])
    )


def test_range_partitioner_balances_skewed_host(spark):
    key = F.expr("binary(if(id % 3 = 0, 'net.hot.?/', string(id % 1000)) || id)").alias(
        "key"
    )
    keys = spark.range(30_000).select(key)
    partitioner = prefix_sweep._build_range_partitioner(keys, 12)
    sizes = rows_of(keys.groupBy(partitioner(F.col("key")).alias("no")).count())
    assert [range_id for range_id, _ in sizes] == list(range(12)) and max(
        n for _, n in sizes
    ) < 30_000 / 8
