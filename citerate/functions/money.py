"""Decimal arithmetic for money, keeping totals exact to the cent regardless of partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sized so that amount * ratio products, and their sums, fit in 38 digits without rounding.
EUROS_TYPE = "decimal(22,2)"
RATIO_TYPE = "decimal(9,6)"
FRACTIONAL_EUROS_TYPE = "decimal(30,8)"


def sum_euros(amount: Column) -> Column:
    """Return the exact sum of euro amounts stored as doubles with cent precision, or 0 if none."""
    cents = F.rint(amount * 100).cast("bigint").cast("decimal(20,0)")
    return (F.coalesce(F.sum(cents), F.lit(0)) * F.lit(Decimal("0.01"))).cast(
        EUROS_TYPE
    )


def exact_ratio(value: float | Decimal) -> Column:
    """Return a ratio such as 1.28 as an exact decimal literal rather than the nearest double."""
    return F.lit(Decimal(str(value))).cast(RATIO_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
