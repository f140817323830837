"""Tests for the logistic regression of lapses on price ratio and the retention forecast."""

import math

import numpy as np
import pytest

from citerate.operators.pricing.bands import Bands
from citerate.operators.pricing.lapses import (
    LapseResponse,
    forecast_retention,
    fit_lapse_response,
)
from tests.support.building import contracts
from tests.support.comparing import rows_of

OUTCOMES_SCHEMA = "ct double, resilie boolean"
PRICES_SCHEMA = "age_conducteur int, prime_an double, prime_ptf double, ct double"


def test_fit_on_two_ratios_matches_empirical_log_odds(spark):
    rows = [(1.0, True)] + [(1.0, False)] * 4 + [(1.5, True)] * 3 + [(1.5, False)]
    intercept, slope = fit_lapse_response(
        contracts(spark, OUTCOMES_SCHEMA, [*rows, (None, True), (9.0,)])
    )
    assert (intercept + slope, intercept + 1.5 * slope) == pytest.approx(
        np.log([1 / 4, 3])
    )


@pytest.mark.parametrize("outlier", [(1.2, True), (1e6, True), (1e4, False)])
def test_fit_converges_to_zero_gradient_despite_outliers(spark, outlier):
    rng = np.random.default_rng(0)
    ratios = rng.uniform(0.85, 1.6, 500).round(4)
    lapsed = rng.random(500) < 1 / (1 + np.exp(20 - 15 * ratios))
    rows = [*zip(ratios.tolist(), lapsed.tolist()), outlier]
    intercept, slope = fit_lapse_response(contracts(spark, OUTCOMES_SCHEMA, rows))
    x, y = np.array(rows).T
    residuals = y - np.exp(-np.logaddexp(0, -intercept - slope * x))
    assert (residuals.sum(), residuals @ x) == pytest.approx((0, 0), abs=1e-8)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, True), (1.2, True)],
        [(1.1, True), (1.1, False)],
        [(1.0, True), (1.2, False)],
        [(1.0, False), (1.1, False), (1.1, True), (1.2, True)],
    ],
    ids=["no rows", "one outcome", "one ratio", "separated", "touching"],
)
def test_fit_returns_none_without_unique_likelihood_maximum(spark, rows):
    assert fit_lapse_response(contracts(spark, OUTCOMES_SCHEMA, rows)) is None


def test_retention_counts_repriced_contracts_with_non_null_ratio(spark):
    rows = [(70, 100.0, 150.0, 1.5), (71, 100.0, 150.0, None), (72, None, 150.0, 1.5)]
    portfolio = contracts(
        spark, PRICES_SCHEMA, [*rows, (80, 100.0, 130.0, None), (90, 100.0, 110.0, 1.1)]
    )
    bands = Bands(((70, 79), (80, 89), (90, 99)))
    response = LapseResponse(-3.0, 2.0)
    new_lapse_rate = 1 / (1 + math.exp(3 - 2 * 1.2))
    actual = rows_of(forecast_retention(portfolio, response, bands, target=1.2))
    assert [row[:2] for row in actual] == [("70-79", 1), ("80-89", 0), ("TOTAL", 1)]
    expected = [
        (0.5, new_lapse_rate, 0.5 - new_lapse_rate),
        (0, 0, 0),
        (0.5, new_lapse_rate, 0.5 - new_lapse_rate),
    ]
    np.testing.assert_allclose([row[4:] for row in actual], expected)
    uncapped = rows_of(forecast_retention(portfolio, response, bands, target=2))
    assert uncapped == [("TOTAL", 0, -3, 2, 0, 0, 0)]
    unfitted = rows_of(forecast_retention(portfolio, None, bands, target=1.4))
    assert unfitted == [(band, 1, *[None] * 5) for band in ("70-79", "TOTAL")]
