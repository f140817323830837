import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import edge_case_docs_frame


@pytest.fixture(scope="session")
def documents(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def labels(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_docs(spark):
    return edge_case_docs_frame(spark)
