"""Queries for capping the price ratio of the oldest age bands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.operators.pricing import bands, recalibration
from citerate.plans import portfolio
from citerate.queries.workspace import Workspace
from citerate.sources.stored import StoredTable
from citerate.streaming.portfolio import AGENCY_KEY, start_costing


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contract to its age band."""
    band = bands.Bands().band().alias("band")
    return _load_contracts(spark, data_dir).select(
        "contract_id", "age_conducteur", band
    )


def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract count, premium totals and weighted price ratio per age band."""
    return bands.summarize_bands(
        bands.compute_band_totals(_load_contracts(spark, data_dir))
    )


def lapse_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each age band's lapse rate with the rest of the portfolio."""
    return bands.compare_lapse_rates(
        bands.compute_band_totals(_load_contracts(spark, data_dir))
    )


def recalibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cost of the cap per age band and in total."""
    workspace = Workspace(spark, data_dir)
    return portfolio.write_recalibration_table(
        workspace.table("motor_contracts"), workspace.output("cost")
    )


def recalibration_business_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the premium lost to the cap versus the value of retained contracts."""
    workspace = Workspace(spark, data_dir)
    return portfolio.write_business_case(
        workspace.table("motor_contracts"), workspace.output("case")
    )


def phased_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly cost of phasing in the cap over two years."""
    return recalibration.compute_phased_recalibration(
        bands.compute_band_totals(_load_contracts(spark, data_dir))
    )


def recalibration_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of the cap within each affected agency's portfolio."""
    totals = bands.compute_band_totals(_load_contracts(spark, data_dir), by=AGENCY_KEY)
    costs = recalibration.build_recalibration_table(totals, by=AGENCY_KEY).filter(
        F.col("n_contracts") > 0
    )
    return costs.select(
        *AGENCY_KEY,
        "band",
        "n_contracts",
        "sum_an",
        "sum_ptf",
        "current_ct",
        "loss",
        "loss_pct"
    )


def recalibration_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cap's total cost and ROI for sixteen targets and five remaining lifetimes."""
    return recalibration.compute_sensitivity(
        bands.compute_band_totals(_load_contracts(spark, data_dir))
    )


def fit_lapse_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of lapses on price ratio and forecast retention under the cap."""
    workspace = Workspace(spark, data_dir)
    contracts = workspace.table("motor_contracts")
    return portfolio.write_retention_forecast(contracts, workspace.output("retention"))


def apply_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cap to a stored portfolio copy and return each contract's old and new premium."""
    workspace = Workspace(spark, data_dir)
    recalibrated = portfolio.apply_recalibration(
        workspace.table("motor_contracts"), workspace.output("copy")
    )
    return recalibrated.select(
        "contract_id", "repriced", "old_ptf", F.col("prime_ptf").alias("new_ptf")
    )


def recalibration_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all contracts and return the final price ratio and cost of the cap per band."""
    workspace = Workspace(spark, data_dir)
    output_path = workspace.output("bands")
    start_costing(
        workspace.stream("motor_contracts"), output_path, workspace.run()
    ).awaitTermination()
    return StoredTable(spark, output_path).read()


def _load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("motor_contracts")
