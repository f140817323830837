"""Run an expensive transformation once per distinct value, using salting to handle skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citerate.functions.text import digest
from citerate.functions.vectors import vector_hash

VALUE_KEY = "_value_key"
DUPLICATE_COUNT = "_copies"

_SALT = "_salt"
_N_SALTS = 4096


def apply_per_distinct_value(
    df: DataFrame,
    column: str,
    id_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to a column's distinct values and join the results back to every row.

    ``transform`` receives one row per value, including null, with a unique ``VALUE_KEY`` and its
    row count in ``DUPLICATE_COUNT``. It must preserve its input columns when adding its own, and
    may drop a value or return several rows for it. Input rows are salted by ``id_columns`` and
    each result is replicated to the salts in use, so a hot key does not overload a single task.
    """
    salted_df = df.withColumns(
        {
            VALUE_KEY: _key(df, column),
            _SALT: F.pmod(F.xxhash64(*id_columns), F.lit(_N_SALTS)),
        }
    )
    distinct_values = salted_df.groupBy(VALUE_KEY).agg(
        F.first(column).alias(column),
        F.count("*").alias(DUPLICATE_COUNT),
        F.collect_set(_SALT).alias(_SALT),
    )
    results = (
        transform(distinct_values)
        .drop(column, DUPLICATE_COUNT)
        .withColumn(_SALT, F.explode(_SALT))
    )
    return salted_df.join(results, [VALUE_KEY, _SALT]).drop(VALUE_KEY, _SALT)


def _key(df: DataFrame, column: str) -> Column:
    is_vector = dict(df.dtypes)[column] in ("array<float>", "array<double>")
    return digest(vector_hash(F.col(column)) if is_vector else column)
