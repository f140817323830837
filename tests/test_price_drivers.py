"""Tests for the end-to-end price driver analysis and its chart tables."""

import numpy as np
import pandas as pd
import pytest

from citerate.operators.pricing.features import CONTRACT_INPUTS
from citerate.operators.sampling import draw_sample
from citerate.queries import diagnostics, diagnostics_sql, workspace
from citerate.queries.portfolio_sql import PREPARE_FEATURES
from citerate.sources.stored import StoredTable
from tests.support.comparing import run_sql


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Return a function that reads a query's output table as a pandas DataFrame."""
    monkeypatch.setattr(workspace, "scratch_folder", lambda *_: str(tmp_path))
    return lambda name: StoredTable(spark, f"{tmp_path}/{name}").read().toPandas()


def test_chart_tables_share_one_sample(spark, data_dir, stored):
    summary = diagnostics.chart_tables(spark, data_dir).toPandas()
    sample_ids = set(summary["contract_id"])
    assert (len(sample_ids), len(summary)) == (3000, 42_000)
    assert set(stored("charts/pair")["contract_id"]) == sample_ids
    assert set(stored("charts/dependence/trends")["contract_id"]) <= sample_ids
    assert set(
        stored("charts/dependence/boxes").groupby("feature")["n_rows"].sum()
    ) == {3000}

    full_summary = run_sql(diagnostics_sql.SHAP_SUMMARY, data_dir).to_pandas()
    joined = summary.merge(full_summary, on=["contract_id", "feature", "position"])
    assert len(joined) == len(summary)
    np.testing.assert_allclose(joined["shap_x"], joined["shap_y"], atol=1e-12)
    features = run_sql(PREPARE_FEATURES, data_dir).to_pandas().set_index("contract_id")
    for name, rows in summary.groupby("feature"):
        values = features[name][rows["contract_id"]]
        if name in CONTRACT_INPUTS.categorical:
            values = pd.factorize(values, sort=True)[0]
        low, high = np.nanquantile(values, [0.02, 0.98])
        np.testing.assert_allclose(
            rows["scaled"], np.interp(values, [low, high], [0, 1])
        )


def test_sample_filter_runs_before_shap_udf(spark, data_dir, capsys):
    draw_sample(
        workspace.Workspace(spark, data_dir).explained(), "contract_id"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("ArrowEvalPython") < plan.index("Filter (shiftright(xxhash64")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approximate_percentiles_are_within_rank_error_tolerance(
    spark, data_root, scale
):
    features = run_sql(PREPARE_FEATURES, str(data_root / scale))
    percentile_rows = diagnostics.percentile_bounds_approx(
        spark, str(data_root / scale)
    ).collect()
    assert {row.feature for row in percentile_rows} == set(CONTRACT_INPUTS.numeric)
    for name, n_values, *estimates in percentile_rows:
        values = features[name].drop_null().to_numpy()
        tolerance = 0.001 + 1 / n_values
        assert (n_values, estimates) == (len(values), sorted(estimates))
        for quantile, estimate in zip([0.02, 0.25, 0.5, 0.75, 0.98], estimates):
            assert (values < estimate).mean() - tolerance <= quantile
            assert quantile <= (values <= estimate).mean() + tolerance
