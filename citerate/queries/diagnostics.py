"""Queries that compute diagnostic chart data for the imported model."""

from pyspark.sql import DataFrame, SparkSession

from citerate.operators.modelling import diagnostics, distributions, effects
from citerate.operators.modelling.importance import contribution_summary
from citerate.operators.modelling.ranking import N_LEADING_FEATURES, shap_order
from citerate.operators.pricing.bands import Bands
from citerate.operators.pricing.features import CONTRACT_INPUTS
from citerate.plans.price_drivers import write_chart_tables
from citerate.queries.workspace import Workspace
from citerate.runtime import materialize, ensure_parallelism


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ordinal codes to the categories of each categorical feature, in sorted order."""
    codes = distributions.category_codes(
        Workspace(spark, data_dir).features(), CONTRACT_INPUTS
    )
    return codes.withColumnRenamed("n_rows", "n_contracts")


def percentile_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each value to [0, 1] using its feature's 2nd and 98th percentiles as bounds."""
    values = distributions.feature_values(
        Workspace(spark, data_dir).features(), CONTRACT_INPUTS
    )
    scaled = distributions.percentile_scale(values)
    return scaled.select("contract_id", "feature", "feature_value", "scaled")


def percentile_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate scaling bounds and quartiles for each numeric feature."""
    features = Workspace(spark, data_dir).features()
    return distributions.approximate_percentiles(features, CONTRACT_INPUTS)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SHAP value with its scaled feature value and the feature's plot position."""
    shap_df, ranked_features = _explain_and_rank_features(spark, data_dir)
    return diagnostics.shap_summary(shap_df, CONTRACT_INPUTS, ranked_features)


def shap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP box plot statistics per category for the top categorical features."""
    shap_df, ranked_features = _explain_and_rank_features(spark, data_dir)
    box_stats = diagnostics.shap_boxes(shap_df, CONTRACT_INPUTS, ranked_features)
    return box_stats.withColumnRenamed("n_rows", "n_contracts")


def shap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means of feature values and SHAP values for the top numeric features."""
    shap_df, ranked_features = _explain_and_rank_features(spark, data_dir)
    return diagnostics.shap_trend(shap_df, CONTRACT_INPUTS, ranked_features)


def shap_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of SHAP values for each of the top six features."""
    shap_df = Workspace(spark, data_dir).explained()
    contributions = materialize(contribution_summary(shap_df, CONTRACT_INPUTS))
    return diagnostics.shap_ranges(contributions, shap_order(contributions))


def shap_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of the top two features with the SHAP value of the first."""
    shap_df, ranked_features = _explain_and_rank_features(spark, data_dir)
    return diagnostics.shap_pair(shap_df, CONTRACT_INPUTS, ranked_features)


def chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all chart tables from one sample of 3,000 contracts and return the summary table."""
    workspace = Workspace(spark, data_dir)
    shap_df = workspace.explained()
    ranked_features = shap_order(contribution_summary(shap_df, CONTRACT_INPUTS))
    return write_chart_tables(
        shap_df,
        CONTRACT_INPUTS,
        ranked_features,
        workspace.table("feature_catalog"),
        workspace.output("charts"),
    )


def band_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each age band's mean SHAP values with the rest of the portfolio, by feature."""
    banded_df = (
        Workspace(spark, data_dir).explained().withColumn("band", Bands().band())
    )
    return diagnostics.band_gaps(banded_df, CONTRACT_INPUTS)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence curves for the top features over the portfolio."""
    workspace = Workspace(spark, data_dir)
    ranked_features = shap_order(
        contribution_summary(workspace.explained(), CONTRACT_INPUTS)
    )
    curves = effects.partial_dependence(
        workspace.features(), workspace.model, ranked_features[:N_LEADING_FEATURES]
    )
    return curves.withColumnRenamed("n_rows", "n_contracts")


def interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all feature pairs by interaction strength."""
    workspace = Workspace(spark, data_dir)
    return effects.interaction_strength(
        ensure_parallelism(workspace.features()), workspace.model
    )


def _explain_and_rank_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    shap_df = materialize(Workspace(spark, data_dir).explained())
    return shap_df, shap_order(contribution_summary(shap_df, CONTRACT_INPUTS))
