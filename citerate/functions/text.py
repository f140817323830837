"""Hashing, formatting and templates."""

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: Column | str) -> Column:
    """Return a non-null SHA-256 hex key of the columns; null hashes differently from any value."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places, rounding half to even.

    Adding zero normalises negative zero, so only negative numbers get a minus sign. Java treats
    the double nearest to half a unit (e.g. 0.00005) as an exact tie, so it is special-cased here.
    """
    half_unit = float(f"5e-{decimals + 1}")
    rounded_half_unit = F.signum(value) * round(half_unit, decimals)
    number = F.when(F.abs(value) == half_unit, rounded_half_unit).otherwise(value + 0.0)
    return F.call_function("format_number", number, F.lit("0." + "0" * decimals))


def validate_template(template: str, fields: Iterable[str]) -> None:
    """Raise ``ValueError`` unless the template's ``{placeholders}`` are exactly ``fields``."""
    found = {name for _, name, _, _ in Formatter().parse(template) if name is not None}
    if found != set(fields):
        raise ValueError(
            f"the template must use {sorted(fields)}, but uses {sorted(found)}"
        )


def fill_template(template: str, **values: Column) -> Column:
    """Substitute columns for the template's placeholders, leaving braces within values as is."""
    validate_template(template, values)
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name])
    return F.concat(*parts)
