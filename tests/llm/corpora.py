"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_TEXT = "\n".join(
    " ".join(f"w{line * 7 + n}x" for n in range(20)) for line in range(7000)
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "a row that is stored twice, word for word."),
    (5, "a row that is stored twice, word for word."),
    (6, "the first of two texts under one id"),
    (6, "quite another story with that number"),
    (None, "a text that has lost its id"),
    (7, "ÉCOLE İstanbul K é   日本語 😀 \x00 nul"),
    (8, "12345 !!! ́ ..."),
    (-(2**63), "the least id of all"),
    (2**63 - 1, LONG_TEXT),
]

# Column names that operators add to their output or use internally.
CONFLICTING_COLUMN_NAMES = (
    """row ticket fields words found id root rows least leads fingerprint component_id
    label place count rank range length start piece offset score Matches shard slot row_no n_words
    detections log_weight sample_key lang_pred offending word others odd.name""".split()
)


def docs_frame(spark: SparkSession, rows, *extra_cols: str) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, *strings)`` tuples, or texts with generated IDs."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(["text", *extra_cols], pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def edge_case_docs_frame(spark: SparkSession) -> DataFrame:
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return docs_frame(spark, EDGE_CASE_ROWS).withColumns(
        extra_cols | {"tags": F.expr("map('a', 1)")}
    )


def generate_prose(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra si tu"
) -> str:
    """Generate eight-word sentences, with one to three random syllables per word."""
    choices = syllables.split()
    words = ["".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(n_words)]
    return " ".join(word + "." * (index % 8 == 7) for index, word in enumerate(words))


def split_ascii_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
