"""Cost and ROI of capping the price ratio of bands that exceed a target.

All calculations except ``reprice`` use the output of ``compute_band_totals``, a few rows per
portfolio, so any number of scenarios needs only one scan of the contracts. Caps apply at band
level: individual contracts are never selected by their own ratio.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citerate.functions.money import (
    EUROS_TYPE,
    FRACTIONAL_EUROS_TYPE,
    RATIO_TYPE,
    exact_ratio,
    safe_divide,
)
from citerate.operators.pricing.bands import (
    TARGET_RATIO,
    Bands,
    compute_band_totals,
    current_ct,
    exceeds_target,
    is_priced,
)

TOTAL = "TOTAL"
OTHER_BAND = "other"

# Yearly targets for a phased cap, and the loss limit as a percentage of total portfolio premium.
TARGET_SCHEDULE = (1.28, 1.25)
LOSS_THRESHOLD_PCT = 2.0
LIFETIME_YEARS = 3


def build_recalibration_table(
    band_totals: DataFrame, target: float = TARGET_RATIO, by: Sequence[str] = ()
) -> DataFrame:
    """Return the premium loss for each band above the target, plus a ``TOTAL`` row per portfolio."""
    ratio = exact_ratio(target)
    return _aggregate_capped_bands(
        band_totals, by, exceeds_target(ratio), ratio
    ).select(
        *by,
        "band",
        "n_contracts",
        F.col("sum_an").cast("double"),
        current_ct().alias("current_ct"),
        F.col("sum_ptf").cast("double"),
        ratio.cast("double").alias("target_ct"),
        (ratio * F.col("sum_an")).cast("double").alias("target_ptf"),
        *_loss_columns(),
    )


def business_case(
    band_totals: DataFrame,
    target: float = TARGET_RATIO,
    lifetime_years: float = LIFETIME_YEARS,
    recovery_rate: float = 1.0,
) -> DataFrame:
    """Compare the premium loss with the value of the contracts that the cap would retain.

    The cap is assumed to prevent a fraction ``recovery_rate`` of a band's excess lapses. Note that
    ``roi`` divides the gain over the whole remaining lifetime by the loss of a single year.
    """
    ratio = exact_ratio(target)
    gain = F.col("yearly_gain") * recovery_rate * lifetime_years
    return _aggregate_capped_bands(
        band_totals, (), exceeds_target(ratio), ratio
    ).select(
        "band",
        "n_contracts",
        F.col("sum_an").cast("double"),
        *_loss_columns(),
        "lapse_rate",
        "rest_rate",
        (F.col("retained") * recovery_rate).alias("retained"),
        *_roi_columns(gain),
    )


def compute_phased_recalibration(
    band_totals: DataFrame,
    schedule: Sequence[float] = TARGET_SCHEDULE,
    threshold_pct: float = LOSS_THRESHOLD_PCT,
) -> DataFrame:
    """Return the loss for each year of the schedule and whether its total is below the threshold."""
    yearly_totals = band_totals.select(
        "*", F.posexplode(F.array(*map(exact_ratio, schedule))).alias("year", "target")
    )
    capped_bands = _aggregate_capped_bands(
        yearly_totals,
        ["year", "target"],
        exceeds_target(exact_ratio(schedule[-1])),
        F.col("target"),
    )
    loss = F.col("loss")
    total_premium = F.col("portfolio_ptf")
    previous_loss = F.lag("loss", default=0).over(
        Window.partitionBy("band").orderBy("year")
    )
    limit = exact_ratio(threshold_pct) * total_premium
    is_within_limit = F.when(total_premium > 0, 100 * loss < limit).when(
        total_premium < 0, 100 * loss > limit
    )
    loss_amount, loss_pct = _loss_columns()
    return capped_bands.select(
        (F.col("year") + 1).alias("year_no"),
        "band",
        F.col("target").cast("double").alias("target_ct"),
        loss_amount,
        (loss - previous_loss).cast("double").alias("added_loss"),
        loss_pct,
        F.when(F.col("band") == TOTAL, is_within_limit).alias("tenable"),
    )


def compute_sensitivity(
    band_totals: DataFrame,
    target_pcts: Sequence[int] = range(120, 136),
    lifetimes: Sequence[int] = range(1, 6),
) -> DataFrame:
    """Return business case totals for each pair of target (in percent) and remaining lifetime."""
    scenarios = band_totals.withColumn(
        "target_pct", F.explode(F.lit(list(target_pcts)))
    )
    ratio = (F.col("target_pct") * F.lit(Decimal("0.01"))).cast(RATIO_TYPE)
    return (
        _aggregate_capped_bands(scenarios, ["target_pct"], exceeds_target(ratio), ratio)
        .filter(F.col("band") == TOTAL)
        .withColumn("lifetime_years", F.explode(F.lit(list(lifetimes))))
        .select(
            "target_pct",
            "lifetime_years",
            F.col("n_bands").cast("int"),
            "n_contracts",
            *_loss_columns(),
            *_roi_columns(F.col("yearly_gain") * F.col("lifetime_years")),
        )
    )


def summarize_cap_impact(
    band_totals: DataFrame, target: float = TARGET_RATIO
) -> DataFrame:
    """Return the cap's premium loss for every band with a priced contract, including ``other``."""
    ratio = exact_ratio(target)
    loss = F.when(exceeds_target(ratio), _excess_premium(ratio)).otherwise(0)
    return (
        band_totals.filter(F.col("n_contracts") > 0)
        .withColumn("loss", loss)
        .select(
            F.coalesce("band", F.lit(OTHER_BAND)).alias("band"),
            "n_contracts",
            F.col("sum_an").cast("double"),
            F.col("sum_ptf").cast("double"),
            current_ct().alias("current_ct"),
            *_loss_columns(),
        )
    )


def get_capped_band_ratios(
    contracts: DataFrame, bands: Bands, target: float
) -> DataFrame:
    """Return one row per ``band`` above the target, with its current ratio as ``band_ct``."""
    capped_bands = compute_band_totals(contracts, bands).filter(
        exceeds_target(exact_ratio(target))
    )
    return capped_bands.select("band", current_ct().alias("band_ct"))


def reprice(
    contracts: DataFrame, bands: Bands = Bands(), target: float = TARGET_RATIO
) -> DataFrame:
    """Add ``repriced`` and ``new_ptf``, scaling each capped band uniformly to the target ratio."""
    capped_bands = get_capped_band_ratios(contracts, bands, target).toDF(
        "_band", "_band_ct"
    )
    is_repriced = is_priced() & F.col("_band_ct").isNotNull()
    premium = F.col("prime_ptf")
    new_premium = F.when(is_repriced, premium * target / F.col("_band_ct")).otherwise(
        premium
    )
    return (
        contracts.withColumn("_band", bands.band())
        .join(F.broadcast(capped_bands), "_band", "left")
        .withColumns({"repriced": is_repriced, "new_ptf": new_premium})
        .drop("_band", "_band_ct")
    )


def _aggregate_capped_bands(
    band_totals: DataFrame, by: Sequence[str], is_capped: Column, target: Column
) -> DataFrame:
    """Return the capped bands of each group in ``by``, plus a total row even if none is capped."""

    def sum_capped(amount: Column | str) -> Column:
        amount = F.col(amount) if isinstance(amount, str) else amount
        return F.coalesce(F.sum(F.when(F.col("capped"), amount)), F.lit(0))

    def get_band_value(name: str) -> Column:
        return F.when(F.grouping("band") == 0, F.first(name)).alias(name)

    excess_lapse_rate = F.greatest(F.col("lapse_rate") - F.col("rest_rate"), F.lit(0.0))
    return (
        band_totals.withColumns(
            {"capped": is_capped, "loss": F.greatest(_excess_premium(target), F.lit(0))}
        )
        .groupingSets([[*by, "band"], [*by]], *by, "band")
        .agg(
            F.grouping("band").cast("boolean").alias("is_total"),
            F.count_if("capped").alias("n_bands"),
            sum_capped("n_contracts").alias("n_contracts"),
            sum_capped("sum_an").cast(EUROS_TYPE).alias("sum_an"),
            sum_capped("sum_ptf").cast(EUROS_TYPE).alias("sum_ptf"),
            sum_capped("loss").cast(FRACTIONAL_EUROS_TYPE).alias("loss"),
            sum_capped(excess_lapse_rate * F.col("n_contracts")).alias("retained"),
            sum_capped(excess_lapse_rate * F.col("sum_an")).alias("yearly_gain"),
            F.first("portfolio_ptf").alias("portfolio_ptf"),
            get_band_value("lapse_rate"),
            get_band_value("rest_rate"),
        )
        .filter(F.col("is_total") | (F.col("n_bands") > 0))
        .withColumn("band", F.coalesce("band", F.lit(TOTAL)))
    )


def _excess_premium(target: Column) -> Column:
    return F.col("sum_ptf") - target * F.col("sum_an")


def _loss_columns() -> tuple[Column, Column]:
    loss_pct = 100 * safe_divide(F.col("loss"), F.col("portfolio_ptf"))
    return F.col("loss").cast("double"), loss_pct.alias("loss_pct")


def _roi_columns(gain: Column) -> tuple[Column, Column]:
    return gain.alias("gain"), safe_divide(gain, F.col("loss")).alias("roi")
