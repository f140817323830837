"""Model lapse probability from the price ratio and forecast the contracts retained by a cap.

This complements ``business_case``, which credits a cap with recovering all of a band's excess
lapses. Here, only the reduction in lapses explained by lower prices is counted.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citerate.operators.pricing.bands import TARGET_RATIO, Bands, is_priced
from citerate.operators.pricing.recalibration import TOTAL, get_capped_band_ratios
from citerate.runtime import materialize

_MAX_ITERATIONS = 200
# Both are relative to the loss: the convergence tolerance and the increase allowed for rounding.
_SETTLED, _ROUNDING = 1e-20, 1e-12


class LapseResponse(NamedTuple):
    """Logistic regression coefficients: the log odds of lapsing are ``intercept + slope * ct``."""

    intercept: float
    slope: float


def fit_lapse_response(contracts: DataFrame) -> LapseResponse | None:
    """Fit an unpenalised logistic regression of ``resilie`` on ``ct``, skipping nulls in either.

    Returns None if the likelihood has no unique finite maximum, which happens when a threshold on
    ``ct`` separates lapses from renewals. The contracts are scanned once and aggregated to counts
    per ``ct`` value; each iteration of Newton's method reads only those counts.
    """
    observations = contracts.select("ct", "resilie").dropna()
    counts = materialize(
        observations.groupBy("ct").agg(
            F.count_if("resilie").alias("lapsed"),
            F.count_if(~F.col("resilie")).alias("renewed"),
        )
    )
    lapsed_ct, renewed_ct = (
        F.when(F.col(name) > 0, F.col("ct")) for name in ("lapsed", "renewed")
    )
    classes_overlap = (F.min(lapsed_ct) < F.max(renewed_ct)) & (
        F.min(renewed_ct) < F.max(lapsed_ct)
    )
    mode_ct = F.max_by("ct", F.struct(F.col("lapsed") + F.col("renewed"), "ct"))
    has_maximum, centre = counts.agg(classes_overlap, mode_ct).first()
    if not has_maximum:
        return None

    coefs = np.zeros(2)
    best_loss = np.inf
    step = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            counts, centre, *(coefs + step).tolist()
        )
        if loss > best_loss * (1 + _ROUNDING):
            step /= 2
            continue
        coefs = coefs + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if -gradient @ step <= _SETTLED * loss:
            centred_intercept, slope = (coefs + step).tolist()
            return LapseResponse(centred_intercept - slope * centre, slope)
    raise RuntimeError(
        f"the lapse response did not settle within {_MAX_ITERATIONS} passes"
    )


def forecast_retention(
    contracts: DataFrame,
    response: LapseResponse | None,
    bands: Bands = Bands(),
    target: float = TARGET_RATIO,
) -> DataFrame:
    """Forecast lapses before and after the cap for each capped band, plus a ``TOTAL`` row.

    Only repriced contracts with a non-null ``ct`` are included. If ``response`` is None, they are
    still counted, but all other metrics are null.
    """
    intercept, slope = (
        F.lit(value).cast("double") for value in response or (None, None)
    )

    def sum_expected_lapses(ct: Column) -> Column:
        return F.sum(_logistic(intercept + slope * ct))

    capped_bands = F.broadcast(get_capped_band_ratios(contracts, bands, target))
    priced_contracts = contracts.filter(is_priced()).select(
        bands.band().alias("band"), "ct"
    )
    # A placeholder with a null band makes the rollup emit a total even when no band is capped.
    placeholder = contracts.sparkSession.range(1).drop("id")
    lapse_totals = (
        priced_contracts.join(capped_bands, "band")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("band")
        .agg(
            F.grouping("band").alias("is_total"),
            F.count("ct").alias("n_contracts"),
            sum_expected_lapses(F.col("ct")).alias("lapses_before"),
            sum_expected_lapses(F.col("ct") * target / F.col("band_ct")).alias(
                "lapses_after"
            ),
        )
        .filter((F.col("is_total") == 1) | F.col("band").isNotNull())
    )
    return (lapse_totals.fillna(0.0) if response else lapse_totals).select(
        F.coalesce("band", F.lit(TOTAL)).alias("band"),
        "n_contracts",
        intercept.alias("intercept"),
        slope.alias("slope"),
        "lapses_before",
        "lapses_after",
        (F.col("lapses_before") - F.col("lapses_after")).alias("retained"),
    )


def _compute_loss_and_derivatives(
    counts: DataFrame, centre: float, centred_intercept: float, slope: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood, its gradient and its Hessian at these coefficients."""
    x = F.col("ct") - centre
    lapsed = F.col("lapsed")
    renewed = F.col("renewed")
    log_odds = centred_intercept + slope * x
    p_lapse = _logistic(log_odds)
    p_renew = _logistic(-log_odds)
    residual = renewed * p_lapse - lapsed * p_renew
    variance = (lapsed + renewed) * p_lapse * p_renew
    log_loss = lapsed * _softplus(-log_odds) + renewed * _softplus(log_odds)
    terms = log_loss, residual, residual * x, variance, variance * x, variance * x * x
    loss, *gradient, h00, h01, h11 = counts.agg(*map(F.sum, terms)).first()
    return loss, np.array(gradient), np.array([[h00, h01], [h01, h11]])


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _softplus(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
