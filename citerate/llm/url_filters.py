"""Allow or block web pages using a table of host and path rules, without Python UDFs.

Reversing the labels turns ``blog.example.net`` into ``net.example.blog.``, so matching a host and
its subdomains becomes a prefix match, as it already is for paths. Rules are matched with two range
joins. The first finds the most specific host with rules for each address. The second looks up the
path under that host and each of its parent domains, and the longest match wins.

Each distinct address is evaluated once, and the rule table can be as large as the page table.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.llm.frames import skew_join, unique_column_name
from citerate.llm.prefix_sweep import match_longest_prefix
from citerate.llm.url_forms import (
    clean_url,
    canonical_host,
    canonical_path,
    percent_decode,
)
from citerate.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_TYPE = "struct<host: string, path: string, action: string>"
# Filter list syntax: comments, the sinkhole IP that starts a hosts file line, and rule entries.
_COMMENT = r"(?s)\A\s*!.*|(\A|\s)#.*"
_SINK_ADDRESS = r"\A\s*(0\.0\.0\.0|127\.0\.0\.1|::1?)\s"
_ENTRY = r"(?U)\A(?:(?:@@)?\|\||\w+://)?(?:\*?\.)?(\w[\w.-]*)(/[^?#*^$|]*)?\^?\z"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rule table for ``apply_url_rules`` from (host, path, action) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)).cast(_RULE_TYPE) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(rows.cast(f"array<{_RULE_TYPE}>"))
    )


def parse_rule_lines(lines: DataFrame, action: str = BLOCK) -> DataFrame:
    """Parse a filter list read by ``spark.read.text`` into rules, keeping each raw ``entry``.

    An entry is a host with an optional scheme and path. Hosts file lines and ``||host^`` are also
    supported, and ``@@||host^`` is an allow rule regardless of ``action``. Comments, null lines and
    blank lines are skipped. Unsupported entries, such as those with a query or a path wildcard,
    get a null host, so they match no URL and can be reported.
    """
    content = F.regexp_replace(
        F.regexp_replace("value", _COMMENT, ""), _SINK_ADDRESS, ""
    )
    entry = F.explode(F.regexp_extract_all(content, F.lit(r"\S+"), 0)).alias("entry")
    host, path = (F.regexp_extract("entry", _ENTRY, group) for group in (1, 2))
    return lines.select(entry).select(
        F.nullif(canonical_host(host), F.lit("")).alias("host"),
        path.alias("path"),
        F.when(F.col("entry").startswith("@@"), ALLOW)
        .otherwise(action)
        .alias("action"),
        "entry",
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, canonical: bool = False
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``n_rules`` and ``verdict`` columns for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or lacks
    ``://``. With ``canonical``, ``url_forms`` normalizes both and percent-decodes the rule paths.

    ``rules`` has ``host``, ``path`` and ``action`` columns; actions other than allow or block raise
    an error. A rule matches URLs on its host or any subdomain whose path starts with the rule's
    path. A null path matches every path, and a null or empty host matches nothing. Of the
    ``n_rules`` matches, the longest as written wins, with ties going to the longer host. Rules are
    deduplicated, and block takes precedence on conflict. If no rule matches, the verdict is
    ``default``. All input rows are preserved, including duplicates.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}, not {default}")
    url, join_key = F.nvl(F.col("url").cast("string"), F.lit("")), unique_column_name(
        pages, "address"
    )
    url = clean_url(url) if canonical else url
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    if canonical:
        host = canonical_host(host)
        path = canonical_path(path)
        # Only decode rule paths: they are prefixes, so a trailing "/." matches hidden files.
        rules = rules.withColumns(
            {"host": F.lower("host"), "path": percent_decode(F.col("path"))}
        )
    pages = (
        pages.drop("rule", "n_rules", "verdict")
        .withColumns({"host": _ascii_lower(host), "path": path})
        .withColumn(join_key, F.unhex(F.sha2(F.concat("host", "path"), 256)))
    )
    addresses = materialize(
        pages.groupBy(F.col(join_key).alias("address"), "host", "path").count()
    )
    count_col = unique_column_name(pages, "uses")
    verdicts = _find_best_rules(addresses, _deduplicate_rules(rules)).select(
        F.col("address").alias(join_key),
        F.col("count").alias(count_col),
        "match.rule",
        "n_rules",
        F.nvl("match.action", F.lit(default)).alias("verdict"),
    )
    n_pages = addresses.agg(F.sum("count")).first()[0] or 0
    return skew_join(pages, materialize(verdicts), join_key, count_col, n_pages).drop(
        join_key, count_col
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows whose canonical URL is allowed by ``apply_url_rules``, unchanged."""
    packed = pages.select("url", F.struct("*").alias("row"))
    evaluated = apply_url_rules(packed, rules, default, canonical=True)
    return evaluated.filter(F.col("verdict") == ALLOW).select("row.*")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Drop unmatchable rules and deduplicate by host and path, keeping the strictest action."""
    action = F.col("action")
    action_error = F.raise_error(
        F.format_string(f"a rule must {ALLOW} or {BLOCK}, not %s", action)
    )
    normalized = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.nvl("path", F.lit("")).alias("path"),
        F.when(action.isin(ALLOW, BLOCK), action)
        .otherwise(action_error)
        .alias("action"),
    )
    valid_rules = normalized.filter(
        F.col("host").rlike(r"\A[^/?#]+\z") & ~F.col("path").rlike("[?#]")
    )
    return materialize(
        valid_rules.groupBy("host", "path").agg(F.max("action").alias("action"))
    )


def _find_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``address`` and ``count`` with its match count (``n_rules``) and best ``match``."""
    host, path = F.col("host"), F.col("path")
    hosts = rules.select(
        _reversed_host_key(host).alias("key"), host.alias("match")
    ).distinct()
    host_matches = materialize(
        match_longest_prefix(addresses.withColumn("key", _key(host, path)), hosts)
    )

    parents_sql = (
        "transform(split(match, '[.]'), (_, n) -> substring_index(match, '.', -1 - n))"
    )
    # Salt the key with the address's own host, so a path shared by many hosts does not cause skew.
    probes = host_matches.withColumn("parent", F.explode(F.expr(parents_sql))).select(
        "address",
        "count",
        F.concat(_key(F.col("parent"), path), F.lit("#"), host).alias("key"),
    )
    rule = F.concat(host, path).alias("rule")
    ranked_rule = F.struct(F.length(rule), F.length(host), rule, "action").alias(
        "match"
    )
    path_matches = match_longest_prefix(
        probes, rules.select(_key(host, path).alias("key"), ranked_rule)
    )
    unmatched = host_matches.filter("depth = 0").select("address", "count", "depth")
    return (
        path_matches.unionByName(unmatched, allowMissingColumns=True)
        .groupBy("address", "count")
        .agg(F.sum("depth").alias("n_rules"), F.max("match").alias("match"))
    )


def _reversed_host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _key(host: Column, path: Column) -> Column:
    return F.concat(_reversed_host_key(host), F.lit("?"), path)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
