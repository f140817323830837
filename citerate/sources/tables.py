"""Input table schemas, and readers that enforce them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "doc_files": "path string, content binary",
    "file_changes": """change_id bigint, path string, change_kind string, content binary,
        changed_at timestamp, arrived_at timestamp""",
    "doc_pages": "page_id bigint, source string, page int, title string, text string",
    "passages": """passage_id bigint, source string, page int, title string, text string,
        encoder string, embedding array<float>""",
    "word_vectors": "word string, weights array<float>",
    "questions": "query_id bigint, question string, asked_at timestamp, arrived_at timestamp",
    "query_vectors": "probe_id bigint, embedding array<float>",
    "chat_turns": """conv_id bigint, turn bigint, role string, text string, sent_at timestamp,
        arrived_at timestamp""",
    "documents": "doc_id bigint, text string, source string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "motor_contracts": """contract_id bigint, agence_id bigint, age_conducteur int, anciennete int,
        majoration int, canal string, zone_geo int, formule string, puissance int, usage string,
        freq_sinistre double, nb_sinistres_3ans int, nb_conducteurs int, ct double,
        prime_an double, prime_ptf double, resilie boolean""",
    "contract_lines": "line_id bigint, file_name string, raw_line string",
    "tree_nodes": """tree_id bigint, node_id bigint, weight double, feature string,
        threshold double, left_categories array<string>, left_id bigint, right_id bigint,
        value double, cover bigint""",
    "feature_catalog": """entry_no bigint, feature string, label string, feature_group string,
        note string""",
}


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read Parquet using the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(location)


def require_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns declared for ``table_name``; raise on missing columns or wrong types."""
    actual_types = dict(df.dtypes)
    expected_schema = StructType.fromDDL(SCHEMAS[table_name])
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"not a {table_name} table: {'; '.join(errors)}")
    return df.select(*expected_schema.names)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast to ``schema``, filling missing columns with null and placing extra columns last."""
    target_schema = StructType.fromDDL(schema)
    input_cols = df.columns
    source_exprs = [
        f"`{name}`" if name in input_cols else "NULL" for name in target_schema.names
    ]
    cast_exprs = [
        f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        for expr, field in zip(source_exprs, target_schema)
    ]
    extra_cols = [f"`{name}`" for name in input_cols if name not in target_schema.names]
    return df.selectExpr(*cast_exprs, *extra_cols)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it can prune joins."""
    return conform_to_schema(spark.range(1).limit(0).drop("id"), schema)
