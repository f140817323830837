import numpy as np
import pytest

import corpus_pipeline
from citerate.llm import queries
from citerate.runtime import store
from citerate.sources.stored import StoredTable
from tests.llm.corpora import EDGE_CASE_ROWS, docs_frame
from tests.support.comparing import rows_of
from tests.support.stopping import stopping


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Return the input documents and each pipeline stage's output, keyed by name."""
    results = {"documents": (docs := queries.load_table(spark, data_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = store(stage(spark, docs, data_dir), name)
    return results


def collect_doc_ids(df) -> set[int]:
    return {doc_id for (doc_id,) in rows_of(df, "doc_id")}


def test_each_filter_returns_strict_subset_of_input(stages):
    *filtered_dfs, packed_df = stages.values()
    for input_df, output_df in zip(filtered_dfs, filtered_dfs[1:]):
        assert output_df.dtypes == input_df.dtypes
        assert set(rows_of(output_df)) < set(rows_of(input_df))
    assert collect_doc_ids(packed_df) == collect_doc_ids(filtered_dfs[-1])


def test_classifiers_drop_bad_documents_and_retain_clean_ones(stages, labels):
    retained_ids = collect_doc_ids(stages["toxicity"])
    is_clean = {
        doc_id: row["quality"] and not row["toxic"] for doc_id, row in labels.items()
    }
    assert (
        np.mean([doc_id in retained_ids for doc_id in labels if is_clean[doc_id]])
        > 0.98
    )
    assert (
        np.mean([doc_id in retained_ids for doc_id in labels if not is_clean[doc_id]])
        < 0.1
    )


def test_removes_duplicates_and_contaminated_documents(spark, data_dir, stages):
    contaminated_ids = collect_doc_ids(
        queries.benchmark_leaks(spark, data_dir).filter("contaminated")
    )
    assert (
        collect_doc_ids(stages["decontamination"])
        == collect_doc_ids(stages["near_duplicates"]) - contaminated_ids
    )
    texts = rows_of(stages["near_duplicates"], "text")
    assert len(set(texts)) == len(texts)


@pytest.mark.parametrize("n_rows", [0, len(EDGE_CASE_ROWS)])
def test_handles_edge_case_rows_and_empty_table(spark, odd_docs, tmp_path, n_rows):
    tables = {
        "documents": odd_docs.limit(n_rows),
        "labels": spark.createDataFrame(
            [(4, 1, 0)], "doc_id long, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, EDGE_CASE_ROWS[8][1])], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    expected = [-(2**63), 4, 5, 6, 6, 7, 8, 2**63 - 1][:n_rows]
    assert rows_of(first_pieces_df, "doc_id") == [(doc_id,) for doc_id in expected]


def test_interrupted_run_resumes_and_filters_edge_case_rows(
    spark, data_dir, stages, tmp_path
):
    stage_names = ("quality", "toxicity", "decontamination")
    quality_df, non_toxic_df, clean_df = (
        stages[name].select("doc_id", "text") for name in stage_names
    )
    toxic_text, clean_text = (
        min(rows_of(docs))[1] for docs in (quality_df.subtract(non_toxic_df), clean_df)
    )
    edge_case_rows = [
        (-1, None),
        (-2, " "),
        (None, toxic_text),
        (-3, toxic_text),
        *[(-4, clean_text)] * 2,
    ]
    for name in ("documents", "labels", "benchmark"):
        table = queries.load_table(spark, data_dir, name)
        if name == "documents":
            table = table.unionByName(
                docs_frame(spark, edge_case_rows), allowMissingColumns=True
            )
        table.withColumnRenamed("lang", "score").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def read_edge_case_ids(stage_name):
        stage_df = StoredTable(spark, f"{tmp_path}/out/{stage_name}").read()
        return [
            doc_id
            for (doc_id,) in rows_of(stage_df.filter("nvl(doc_id, -1) < 0"), "doc_id")
        ]

    with stopping(StoredTable, "replace", on_call=4):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/*/rows/commit=*"))) == len(
        corpus_pipeline.STAGES
    )
    assert read_edge_case_ids("quality") == [None, -4, -4, -3]
    assert read_edge_case_ids("toxicity") == [-4, -4]
    assert read_edge_case_ids("decontamination") == [-4]
