"""Queries for contract loading, rating, feature preparation and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.operators import sampling
from citerate.operators.pricing import features, rating
from citerate.plans.portfolio import QUARANTINE, load_contracts
from citerate.queries.workspace import Workspace
from citerate.sources.stored import StoredTable
from citerate.sources.tables import require_schema


def load_contracts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a CSV export into typed contracts, quarantining invalid lines."""
    workspace = Workspace(spark, data_dir)
    return load_contracts(
        spark, workspace.table("contract_lines"), workspace.output("contracts")
    )


def rejected_contract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a CSV export and return the quarantined lines with file name and rejection reason."""
    workspace = Workspace(spark, data_dir)
    load_contracts(
        spark, workspace.table("contract_lines"), workspace.output("contracts")
    )
    return StoredTable(spark, workspace.output("contracts")).read(part=QUARANTINE)


def profile_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema and return the row count, mean price ratio and an eight-row preview."""
    contracts = spark.read.parquet(
        Workspace(spark, data_dir).location("motor_contracts")
    )
    return features.profile(require_schema(contracts, "motor_contracts"))


def rate_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's premium using the additive formula."""
    contracts = Workspace(spark, data_dir).table("motor_contracts")
    return contracts.select(
        "contract_id", rating.PREMIUM_FORMULA.rate().alias("rated_premium")
    )


def rate_ct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's price ratio using the piecewise formula."""
    contracts = Workspace(spark, data_dir).table("motor_contracts")
    return contracts.select(
        "contract_id", rating.PRICE_RATIO_FORMULA.rate().alias("rated_ct")
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fourteen model features and the label for each contract."""
    return Workspace(spark, data_dir).features()


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled contracts deterministically, holding out exactly 25% for testing."""
    labelled = (
        Workspace(spark, data_dir)
        .table("motor_contracts")
        .filter(F.col("ct").isNotNull())
    )
    return sampling.split_train_test(labelled.select("contract_id"), "contract_id")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 3,000 contracts."""
    contracts = (
        Workspace(spark, data_dir).table("motor_contracts").select("contract_id")
    )
    return sampling.draw_sample(contracts, "contract_id").select(
        "sample_no", "contract_id"
    )
