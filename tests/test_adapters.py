"""Full-table tests for the PDF parser, ONNX encoder and hosted model adapters."""

import numpy as np
import pandas as pd
import pyarrow as pa

from citerate.operators.retrieval.chunking import split_pages
from citerate.plugins.encoders import OnnxSentenceEncoder
from citerate.queries import indexing_sql
from citerate.queries.workspace import Workspace
from tests.support.comparing import run_sql
from tests.support.stand_ins import export_encoder


def test_onnx_encoder_matches_word_vector_encoder(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    export_encoder(workspace.table("word_vectors"), workspace.output("encoder"))
    encoder = OnnxSentenceEncoder(workspace.output("encoder"), "onnx-384")
    chunks = encoder.embed(split_pages(workspace.table("doc_pages").distinct()))
    rows = workspace.encoder.embed(
        chunks.select("text", chunks.embedding.alias("onnx"))
    ).toPandas()
    assert len(rows) == run_sql(indexing_sql.SPLIT_DOCUMENTS, awkward_dir).num_rows
    np.testing.assert_allclose(
        np.linalg.norm(np.stack(rows["onnx"]), axis=1), 1, atol=1e-6
    )
    non_null = rows.dropna()
    np.testing.assert_allclose(
        np.stack(non_null["onnx"]), np.stack(non_null["embedding"]), atol=1e-3
    )
