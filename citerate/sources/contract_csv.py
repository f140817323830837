"""Strict parsing of contract CSV exports.

Spark's CSV reader is too permissive: it accepts stray quotes, padded numbers, exponents and
``NaN``, all of which must be rejected here. Lines are instead validated and split with built-in
regex functions, using possessive quantifiers to keep matching linear in the line length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from citerate.operators.ordering import running_totals
from citerate.sources.tables import SCHEMAS

_KEY = "contract_id"
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_HEADER_PATTERN = rf'\A(?:{_KEY}|"{_KEY}")(?:,|\z)'
_LITERAL_PATTERNS = {
    "int": r"\A-?[0-9]++\z",
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
    "boolean": r"(?i)\A(?:true|false)\z",
}


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw CSV lines and assign a 1-based ``line_id`` ordered by file name and position."""
    lines = spark.read.text(location, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("raw_line"),
    )
    numbered = running_totals(
        lines, [], ["file_name", "block", "place"], {"line_id": F.lit(1)}
    )
    return numbered.select("line_id", "file_name", "raw_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed contract columns, with a rejection ``reason`` for invalid lines.

    Null lines, empty lines and headers are dropped.
    """
    columns = _contract_schema().fields
    line = F.col("_line")
    fields = F.col("_fields")
    has_quotes = line.contains('"')
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    split_line = F.when(~has_quotes, F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(quoted_fields, _unquote)
    )
    raw_values = {
        c.name: F.nullif(F.get(fields, i), F.lit("")) for i, c in enumerate(columns)
    }
    cast_errors = [
        F.when(
            raw_values[c.name].isNotNull() & F.col(c.name).isNull(),
            f"{c.name} is not a valid {c.dataType.simpleString()}",
        )
        for c in columns
    ]
    reason = F.coalesce(
        F.when(fields.isNull(), "a quote is left open or misplaced"),
        F.when(
            F.size(fields) != len(columns),
            f"the line does not have {len(columns)} fields",
        ),
        F.when(raw_values[_KEY].isNull(), f"{_KEY} is missing"),
        *cast_errors,
    )
    return (
        lines.withColumn("_line", F.regexp_replace("raw_line", r"\r\z", ""))
        .filter((line != "") & ~line.rlike(_HEADER_PATTERN))
        .withColumn("_fields", split_line)
        .withColumns(
            {c.name: _try_cast_field(raw_values[c.name], c.dataType) for c in columns}
        )
        .withColumn("reason", reason)
        .drop("_line", "_fields")
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter(F.col("reason").isNotNull())
    return rejected.select("file_name", "line_id", "reason", "raw_line")


def get_latest_contracts(parsed: DataFrame) -> DataFrame:
    """Deduplicate by contract, keeping the valid line with the highest ``line_id``."""
    values = F.struct(
        *(name for name in _contract_schema().names if name != _KEY), "line_id"
    )
    return (
        parsed.filter(F.col("reason").isNull())
        .groupBy(_KEY)
        .agg(F.max_by(values, "line_id").alias("latest"))
        .select(_KEY, "latest.*")
    )


def _contract_schema() -> StructType:
    return StructType.fromDDL(SCHEMAS["motor_contracts"])


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _try_cast_field(text: Column, dtype: DataType) -> Column:
    """Cast a field to ``dtype``, returning null if it is empty, malformed or out of range."""
    if dtype == StringType():
        return text
    value = F.when(
        text.rlike(_LITERAL_PATTERNS[dtype.simpleString()]), text.try_cast(dtype)
    )
    return (
        F.when(F.abs(value) < float("inf"), value) if dtype == DoubleType() else value
    )
