"""Totals and row numbers for tables of bounded size, such as one row per feature or per band.

An unpartitioned window would give the same result, but Spark warns about every plan that has one.
For tables that grow with the data, use ``ordering`` instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_totals(
    df: DataFrame, aggs: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add aggregates over the table, or over each small group in ``by``, to every row."""
    aggregated = df.groupBy(*by).agg(
        F.collect_list(F.struct("*")).alias("_rows"),
        *(expr.alias(name) for name, expr in aggs.items()),
    )
    return aggregated.select(F.inline("_rows"), *aggs)


def with_row_number(df: DataFrame, name: str, *order_by: Column | str) -> DataFrame:
    """Add a 1-based row number column, sorting by ``order_by`` in ascending order."""
    keyed_row = F.struct(F.struct(*order_by).alias("order"), F.struct("*").alias("row"))
    ordered = df.agg(F.sort_array(F.collect_list(keyed_row)).alias("rows"))
    return ordered.select(F.posexplode("rows")).select(
        "col.row.*", (F.col("pos") + 1).alias(name)
    )
