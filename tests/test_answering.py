"""Tests for context assembly, prompt templates and model calls."""

import os
import time
from dataclasses import dataclass, replace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from citerate.functions import hits
from citerate.functions.text import fill_template, format_fixed_point
from citerate.operators.repeats import apply_per_distinct_value
from citerate.operators.retrieval import neighbours
from citerate.plans.search import open_retriever
from citerate.plugins.encoders import WordVectorEncoder
from citerate.settings import Settings
from tests.support.building import EchoModel, CallLog, make_dataframe
from tests.support.comparing import rows_of


@pytest.fixture(scope="module")
def settings(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("small_index")
    passages = [
        (1, "b.pdf", 0, None, "one", "toy", [1.0, 0.0]),
        (2, "a.pdf", 2, None, "two", "toy", [0.6, 0.8]),
        (3, "b.pdf", None, None, "three", "toy", [0.0, 1.0]),
        (4, None, None, None, "four", "toy", [0.0, -1.0]),
        (5, None, 7, None, None, "toy", [-1.0, 0.0]),
        (6, "other.pdf", 0, None, "six", "other", [1.0, 0.0]),
    ]
    make_dataframe(spark, "passages", passages).write.parquet(f"{base_dir}/index")
    make_dataframe(spark, "word_vectors", [("east", [1.0, 0.0])]).write.parquet(
        f"{base_dir}/words"
    )
    return Settings(
        f"{base_dir}/index",
        WordVectorEncoder(f"{base_dir}/words", "toy", 2),
        question_template="{context}|{question}",
        chat_template="{history}{context}|{question}",
    )


@pytest.fixture
def calls(tmp_path):
    return CallLog(tmp_path / "calls")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_formats_citations_sources_and_context(spark, settings):
    retriever = open_retriever(spark, replace(settings, top_k=10))
    hits_df = retriever.with_hits(make_dataframe(spark, "questions", [(1, "east")]))
    citations, sources, context = hits_df.select(
        hits.citations("hits"),
        hits.distinct_sources("hits"),
        hits.context(F.slice("hits", 4, 2)),
    ).first()
    assert citations == [
        "Source: b.pdf, Page: 0",
        "Source: a.pdf, Page: 2",
        "Source: b.pdf",
        "",
        "Source: Inconnue, Page: 7",
    ]
    assert sources == ["b.pdf", "a.pdf"]
    assert context == (
        "--- Document 4 (score: 2.0000) ---\n\nfour\n\n"
        "--- Document 5 (score: 4.0000) ---\nSource: Inconnue, Page: 7\n"
    )


def test_text_scan_prunes_embedding_column(spark, settings, capsys, monkeypatch):
    monkeypatch.setattr(neighbours, "materialize", lambda df: df)
    hits_df = open_retriever(spark, settings).with_hits(
        make_dataframe(spark, "questions", [(1, "east")])
    )
    hits_df.explain("formatted")
    plan = capsys.readouterr().out
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert sorted(("embedding" in scan, "text" in scan) for scan in scans) == [
        (0, 1),
        (1, 0),
    ]
    assert "EqualNullSafe(encoder,toy)" in plan


@pytest.mark.parametrize("decimals", [1, 4])
def test_fixed_point_formatting_matches_python(spark, decimals):
    values = [
        0.03125,
        0.09375,
        0.00015,
        5e-5,
        0.05,
        1.25,
        0.35,
        -0.04,
        0.0,
        12345.678,
        1e22,
    ]
    df = make_dataframe(spark, "x double", [(value,) for value in values])
    actual = rows_of(
        df.select("x", format_fixed_point(F.col("x"), decimals).alias("text"))
    )
    assert actual == [(value, f"{value:.{decimals}f}") for value in sorted(values)]


def test_fill_template_rejects_mismatched_placeholders(spark):
    with pytest.raises(ValueError, match="must use"):
        fill_template("{question} {typo}", question=F.lit(""), context=F.lit(""))


def test_skewed_join_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn("text", F.lit("the same"))
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        joined_df = apply_per_distinct_value(
            skewed_df, "text", ["id"], lambda df: df.withColumn("n", F.length("text"))
        )
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id(), "n").count().collect()
        )
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 1000


@dataclass(frozen=True)
class SlowModel(EchoModel):
    """Simulate latency and record each call's partition ID, start time and end time."""

    def connect(self, temperature):
        partition_id = TaskContext.get().partitionId()

        def complete(prompt):
            start_time = time.time()
            time.sleep(0.05)
            self.journal.note([(partition_id, start_time, time.time())])
            return ""

        return complete


def assert_each_call_was_made_once(answers, call_log):
    actual = rows_of(answers, "answer")
    assert (
        actual == sorted((f"[{prompt}]",) for prompt in call_log.entries())
        and len(actual) == 64
    )
