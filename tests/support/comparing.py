"""Compare query results with a floating-point tolerance, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float32_columns = {
        field.name
        for field in actual.schema
        if _leaf_type_matches(field.type, pa.types.is_float32)
    }
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name in actual_row:
            tolerance = 3e-7 if name in float32_columns else 1e-9
            assert _is_close(actual_row[name], expected_row[name], tolerance), (
                name,
                actual_row,
                expected_row,
            )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _leaf_type_matches(dtype: pa.DataType, predicate) -> bool:
    return (
        _leaf_type_matches(dtype.value_type, predicate)
        if pa.types.is_list(dtype)
        else predicate(dtype)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name
        for field in table.schema
        if not _leaf_type_matches(field.type, pa.types.is_floating)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: repr([row[name] for name in sort_columns])
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    if (
        isinstance(actual, list)
        and isinstance(expected, list)
        and len(actual) == len(expected)
    ):
        return all(_is_close(a, b, tolerance) for a, b in zip(actual, expected))
    return False
