"""A search over one large partition is split into bounded tasks and returns the same results."""

from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citerate.functions.vectors import from_matrix
from citerate.operators.retrieval import neighbours
from citerate.queries import search
from tests.support.comparing import rows_of

N_QUERIES = len(ascii_lowercase)
N_PASSAGES = 60
MOST_PAIRS = 520
QUERIES = [
    search.knn_join,
]


@pytest.fixture(scope="module")
def single_files(tmp_path_factory) -> str:
    """Write synthetic passages and single-letter questions, one Parquet file per table."""
    data_dir = tmp_path_factory.mktemp("single_files")
    rng = np.random.default_rng(0)
    letters = list(ascii_lowercase)
    ids = range(N_PASSAGES)

    def generate_vectors(n_rows):
        return from_matrix(rng.normal(0, 0.05, (n_rows, 384)).astype(np.float32))

    tables = {
        "word_vectors": {"word": letters, "weights": generate_vectors(N_QUERIES)},
        "questions": {"query_id": range(N_QUERIES), "question": letters},
        "query_vectors": {
            "probe_id": range(N_QUERIES),
            "embedding": generate_vectors(N_QUERIES),
        },
        "passages": {
            "passage_id": ids,
            "source": [f"{n % 7}.pdf" for n in ids],
            "text": [f"passage {n}" for n in ids],
            "encoder": ["base-384"] * N_PASSAGES,
            "embedding": generate_vectors(N_PASSAGES),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_large_partition_is_split_into_bounded_tasks(
    spark, monkeypatch, single_files, query
):
    splits = []
    original_write = neighbours._StoredCandidates.write

    def write_spy(*args):
        splits.extend(original_write(*args))
        return splits

    monkeypatch.setattr(neighbours._StoredCandidates, "write", write_spy)
    monkeypatch.setattr(neighbours, "_FEW_QUERIES", 0, raising=False)
    single_task_rows = rows_of(query(spark, single_files))
    assert single_task_rows and not splits
    monkeypatch.setattr(neighbours, "_PAIRS_PER_TASK", MOST_PAIRS, raising=False)
    assert rows_of(query(spark, single_files)) == single_task_rows
    assert [N_QUERIES * len(split.rows) for split in splits] == [MOST_PAIRS] * 3
