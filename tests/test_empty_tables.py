"""Tests for queries run against empty passage, file and contract tables."""

import pyarrow.parquet as pq
import pytest

from citerate.queries import chat, search
from citerate.sources.tables import SCHEMAS
from tests.support.comparing import rows_of


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table = pq.read_table(data_root / f"sf0.001/{name}.parquet")
        should_truncate = name in ("passages", "doc_files", "motor_contracts")
        pq.write_table(
            table[:0] if should_truncate else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_empty_passages_table_produces_no_cells_or_hits(spark, folder):
    assert search.grow_index_cells(spark, folder).count() == 0
    assert set(rows_of(chat.chat_from_approx_index(spark, folder), "n_hits")) == {(0,)}
