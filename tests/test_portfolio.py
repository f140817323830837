"""Tests for portfolio loading, rating and recalibration against hand-computed results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from citerate.operators.pricing import rating, recalibration
from citerate.operators.pricing.bands import (
    Bands,
    summarize_bands,
    compute_band_totals,
    compare_lapse_rates,
)
from citerate.plans import portfolio
from citerate.sources.stored import StoredTable
from tests.support.building import contracts
from tests.support.comparing import rows_of

SCHEMA = "contract_id int, age_conducteur int, prime_an double, prime_ptf double, resilie boolean"
CSV_LINE_TEMPLATE = "{},7,45,3,1,{},4,Tiers,8,Trajet,0.25,0,2,1.1,600.5,660.55,False"


@pytest.fixture
def small(spark):
    rows = [
        (1, 45, 5000, 5500, False),
        (2, 80, 1000, 1400, False),
        (3, 82, 1000, 1400, True),
        (4, 85, 3000, 3720, False),
        (5, 86, 500, 650, True),
        (6, 90, 1500, 1800, False),
        (7, 93, 1000, 1450, True),
        (8, 95, 1000, 1350, False),
        (9, 95, None, 9999, None),
    ]
    return contracts(spark, SCHEMA, rows)


def test_recalibration_caps_whole_bands_and_appends_total_row(small, tmp_path):
    table = portfolio.write_recalibration_table(small, f"{tmp_path}/cost").collect()
    assert [tuple(row) for row in table] == [
        ("81-85", 2, 4000, 1.28, 5120, 1.25, 5000, 120, pytest.approx(12_000 / 17_270)),
        ("91-95", 2, 2000, 1.4, 2800, 1.25, 2500, 300, pytest.approx(30_000 / 17_270)),
        ("TOTAL", 4, 6000, 1.32, 7920, 1.25, 7500, 420, pytest.approx(42_000 / 17_270)),
    ]
    business_case = portfolio.write_business_case(small, f"{tmp_path}/case").collect()
    assert [row.gain for row in business_case] == pytest.approx([2000, 1000, 3000])
    assert [row.roi for row in business_case] == pytest.approx(
        [2000 / 120, 1000 / 300, 3000 / 420]
    )
    assert [row.rest_rate for row in business_case] == [1 / 3, 1 / 3, None]


def test_bands_target_and_lifetime_are_configurable(small, tmp_path):
    bands = Bands(((9, 80), (100, 120), (81, 99)))
    business_case = portfolio.write_business_case(
        small, str(tmp_path), bands, 1.1, 2
    ).collect()
    losses = [(row.band, row.loss) for row in business_case]
    assert losses == [("9-80", 300), ("81-99", 1570), ("TOTAL", 1870)]
    assert business_case[-1].gain == pytest.approx(0.5 * 8000 * 2)
    with pytest.raises(ValueError, match="overlap"):
        Bands(((1, 5), (5, 9)))


def test_phased_recalibration_reports_yearly_losses(small):
    totals = recalibration.compute_phased_recalibration(
        compute_band_totals(small)
    ).filter("band = 'TOTAL'")
    yearly_rows = rows_of(totals, "year_no", "loss", "added_loss", "tenable")
    assert yearly_rows == [(1, 240, 240, True), (2, 420, 180, False)]


def test_loss_equal_to_threshold_is_not_tenable(spark):
    totals = compute_band_totals(
        contracts(spark, SCHEMA, [(1, 82, 0.56, 0.7), (2, 30, 1, 6.3)])
    )
    for threshold, tenable in ((2, False), (2.000001, True)):
        phased_df = recalibration.compute_phased_recalibration(totals, [1.0], threshold)
        assert rows_of(phased_df.filter("band = 'TOTAL'"), "loss", "tenable") == [
            (0.14, tenable)
        ]


def test_band_at_target_ratio_is_not_capped(spark):
    totals = compute_band_totals(
        contracts(spark, SCHEMA, [(n, 83, 0.08, 0.1, None) for n in range(1001)])
    )
    assert rows_of(summarize_bands(totals)) == [
        ("81-85", 1001, 80.08, 100.1, 1.25, False)
    ]
    expected = [("TOTAL", 0, 0, None, 0, 1.25, 0, 0, 0)]
    assert rows_of(recalibration.build_recalibration_table(totals)) == expected


def test_empty_portfolio_returns_fixed_report_rows(spark):
    totals = compute_band_totals(contracts(spark, SCHEMA, []))
    expected_totals = [("TOTAL", 0, 0, 0, None, None, None, 0, 0, None)]
    assert rows_of(recalibration.business_case(totals)) == expected_totals
    expected_rates = [(band, 0, None, 0, None, None) for band in Bands().labels]
    assert rows_of(compare_lapse_rates(totals)) == expected_rates
    assert recalibration.compute_sensitivity(totals).count() == 80
    assert recalibration.compute_phased_recalibration(totals).count() == 2


def test_scenarios_share_one_column_pruned_scan(spark, data_dir, capsys):
    totals = compute_band_totals(
        spark.read.parquet(f"{data_dir}/motor_contracts.parquet")
    )
    recalibration.compute_sensitivity(totals).explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    columns = "age_conducteur:int,prime_an:double,prime_ptf:double,resilie:boolean"
    assert scans == [f"ReadSchema: struct<{columns}>"]


def test_recalibration_is_idempotent(small, tmp_path):
    first_run_rows = rows_of(portfolio.apply_recalibration(small, str(tmp_path)))
    rerun_df = portfolio.apply_recalibration(small, str(tmp_path))
    assert rows_of(rerun_df) == first_run_rows
    assert rows_of(rerun_df.filter("repriced"), "contract_id") == [
        (3,),
        (4,),
        (7,),
        (8,),
    ]
    assert rerun_df.agg(F.sum(F.col("old_ptf") - F.col("prime_ptf"))).first()[
        0
    ] == pytest.approx(420)
    higher_target_df = portfolio.apply_recalibration(small, str(tmp_path), target=1.3)
    assert rows_of(higher_target_df.filter("prime_ptf != old_ptf"), "contract_id") == [
        (7,),
        (8,),
    ]


def test_formulas_clamp_values_and_preserve_nulls(spark):
    df = contracts(spark, SCHEMA, [(1, None), (2, 10), (3, 80), (4, 2**31 - 1)])
    terms = (
        rating.AbsoluteDistanceTerm("age_conducteur", 1, 20),
        rating.StepTerm("age_conducteur", 80, 0.25, 2),
    )
    formula = replace(
        rating.PRICE_RATIO_FORMULA, base=0, terms=terms, bounds=(15, 100), decimals=1
    )
    rated_rows = rows_of(df.select("contract_id", formula.rate().alias("rate")))
    assert rated_rows == [(1, None), (2, 15), (3, 60.2), (4, 100)]


def test_csv_files_load_in_order_and_malformed_lines_are_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        CSV_LINE_TEMPLATE.format(1, '"open'),
        "",
        "3;4",
        CSV_LINE_TEMPLATE.format("x", ""),
    ]
    files = {
        "1.csv": [
            "contract_id,agence_id",
            CSV_LINE_TEMPLATE.format(1, "first"),
            CSV_LINE_TEMPLATE.format(2, '"a,""b"""'),
        ],
        "2.csv": [CSV_LINE_TEMPLATE.format(1, "second"), *malformed_lines],
    }
    (tmp_path / "csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "csv" / name).write_bytes("\r\n".join(lines).encode())
    for _ in range(2):
        loaded_df = portfolio.load_contracts(
            spark, f"{tmp_path}/csv", f"{tmp_path}/out"
        )
        rows = rows_of(loaded_df, "contract_id", "canal", "line_id")
        assert rows == [(1, "second", 4), (2, 'a,"b"', 3)]
    rejected_df = StoredTable(spark, f"{tmp_path}/out").read(part=portfolio.QUARANTINE)
    assert rows_of(
        rejected_df.filter(F.col("file_name").endswith("2.csv")), "line_id", "reason"
    ) == [
        (5, "a quote is left open or misplaced"),
        (7, "the line does not have 17 fields"),
        (8, "contract_id is not a valid bigint"),
    ]
