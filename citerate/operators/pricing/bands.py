"""Age bands and the per-band portfolio aggregation behind all recalibration metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citerate.functions.money import EUROS_TYPE, exact_ratio, safe_divide, sum_euros
from citerate.operators.small_tables import with_totals

# Recalibration caps each band's price ratio at this value.
TARGET_RATIO = 1.25


@dataclass(frozen=True)
class Bands:
    """Inclusive ranges for binning a column. Defaults to the three oldest age bands."""

    ranges: tuple[tuple[int, int], ...] = ((81, 85), (86, 90), (91, 95))
    column: str = "age_conducteur"

    def __post_init__(self) -> None:
        has_overlap = any(
            low <= high for (_, high), (low, _) in pairwise(sorted(self.ranges))
        )
        if (
            not self.ranges
            or has_overlap
            or any(low > high for low, high in self.ranges)
        ):
            raise ValueError(
                f"bands must be non-empty ranges that do not overlap: {self.ranges}"
            )

    @property
    def labels(self) -> list[str]:
        return [f"{low}-{high}" for low, high in self.ranges]

    def band(self) -> Column:
        """Return the row's band label, or null if no band matches."""
        conditions = (
            F.col(self.column).between(low, high) for low, high in self.ranges
        )
        return F.coalesce(*map(F.when, conditions, self.labels))


def is_priced() -> Column:
    """Return whether both premiums are non-null. Only these contracts count in premium sums."""
    return F.col("prime_an").isNotNull() & F.col("prime_ptf").isNotNull()


def sum_by_band(banded_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate contract counts, premiums and lapses by ``band``, including the null band.

    Supports both batch and streaming DataFrames.
    """
    return banded_df.groupBy(*by, "band").agg(
        F.count_if(is_priced()).alias("n_contracts"),
        sum_euros(F.when(is_priced(), F.col("prime_an"))).alias("sum_an"),
        sum_euros(F.when(is_priced(), F.col("prime_ptf"))).alias("sum_ptf"),
        F.count("resilie").alias("n_band"),
        F.count_if("resilie").alias("n_lapsed"),
    )


def compute_band_totals(
    contracts: DataFrame, bands: Bands = Bands(), by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate contracts by band and add portfolio metrics for each portfolio in ``by``.

    Without ``by``, all contracts form one portfolio and every band gets a row, even if empty.
    """
    banded_df = contracts.withColumn("band", bands.band())
    if not by:
        placeholders = contracts.sparkSession.createDataFrame(
            pa.table({"band": bands.labels})
        )
        banded_df = banded_df.unionByName(placeholders, allowMissingColumns=True)
    return add_portfolio_metrics(sum_by_band(banded_df, by), by)


def add_portfolio_metrics(band_sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the portfolio's total premium and the lapse rates inside and outside each band."""
    total_exprs = {
        "portfolio_ptf": F.sum("sum_ptf").cast(EUROS_TYPE),
        "portfolio_known": F.sum("n_band"),
        "portfolio_lapsed": F.sum("n_lapsed"),
    }
    n_rest = F.col("portfolio_known") - F.col("n_band")
    return with_totals(band_sums, total_exprs, by).withColumns(
        {
            "lapse_rate": F.try_divide("n_lapsed", "n_band"),
            "n_rest": n_rest,
            "rest_rate": F.try_divide(
                F.col("portfolio_lapsed") - F.col("n_lapsed"), n_rest
            ),
        }
    )


def exceeds_target(target: Column) -> Column:
    """Return whether a band's ratio of summed premiums exceeds the target, in exact arithmetic."""
    sum_an = F.col("sum_an")
    return (
        F.col("band").isNotNull() & (sum_an > 0) & (F.col("sum_ptf") > target * sum_an)
    )


def current_ct() -> Column:
    """Return the ratio of summed premiums, which is premium-weighted, unlike the mean of ``ct``."""
    return safe_divide(F.col("sum_ptf"), F.col("sum_an"))


def summarize_bands(band_totals: DataFrame, target: float = TARGET_RATIO) -> DataFrame:
    """Return the premiums and price ratio of each band with at least one priced contract."""
    return band_totals.filter(
        F.col("band").isNotNull() & (F.col("n_contracts") > 0)
    ).select(
        "band",
        "n_contracts",
        F.col("sum_an").cast("double"),
        F.col("sum_ptf").cast("double"),
        current_ct().alias("current_ct"),
        exceeds_target(exact_ratio(target)).alias("over_target"),
    )


def compare_lapse_rates(band_totals: DataFrame) -> DataFrame:
    """Compare each band's lapse rate with the rest of the portfolio, including unpriced contracts."""
    excess_rate = F.col("lapse_rate") - F.col("rest_rate")
    return band_totals.filter(F.col("band").isNotNull()).select(
        "band",
        "n_band",
        "lapse_rate",
        "n_rest",
        "rest_rate",
        excess_rate.alias("excess"),
    )
