"""Streaming jobs over contracts: scoring, running error metrics and the running cost of a cap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citerate.operators.modelling.diagnostics import top_contribution
from citerate.operators.modelling.scoring import (
    compute_regression_metrics,
    explain,
    predict,
)
from citerate.operators.modelling.trees import Ensemble
from citerate.operators.pricing.bands import (
    TARGET_RATIO,
    Bands,
    add_portfolio_metrics,
    sum_by_band,
)
from citerate.operators.pricing.features import prepare_features
from citerate.operators.pricing.recalibration import summarize_cap_impact
from citerate.sources.stored import StoredTable, write_report
from citerate.streaming.feeds import Run

AGENCY_KEY = ["agence_id"]


def start_scoring(
    contracts: DataFrame, model: Ensemble, output: str, run: Run
) -> StreamingQuery:
    """Append each contract's prediction, residual and top feature by SHAP contribution."""
    inputs = model.inputs
    shap_df = top_contribution(
        explain(prepare_features(contracts, inputs), model), inputs
    )
    residual = (F.col(inputs.label) - F.col("prediction")).alias("residual")
    scores_df = shap_df.select(
        inputs.row_id, "prediction", residual, "top_feature", "top_shap"
    )
    return run.to_files(scores_df, output)


def start_monitoring(
    contracts: DataFrame, model: Ensemble, output: str, run: Run
) -> StreamingQuery:
    """Maintain error metrics per agency; each micro-batch upserts only the affected agencies."""
    scored_df = predict(
        prepare_features(contracts, model.inputs, keep=AGENCY_KEY), model
    )
    metrics_df = compute_regression_metrics(scored_df, model.inputs.label, AGENCY_KEY)

    def upsert(batch: DataFrame, _: str) -> None:
        StoredTable(batch.sparkSession, output).upsert(batch, AGENCY_KEY)

    return run.each_batch(
        metrics_df.withColumnRenamed("n_rows", "n_contracts"), upsert, "update"
    )


def start_costing(
    contracts: DataFrame,
    output: str,
    run: Run,
    bands: Bands = Bands(),
    target: float = TARGET_RATIO,
) -> StreamingQuery:
    """Maintain each band's price ratio and the cost of the cap. State is one row per band."""

    def update_report(totals_df: DataFrame, _: str) -> None:
        write_report(
            summarize_cap_impact(add_portfolio_metrics(totals_df), target),
            output,
            "band",
        )

    totals_df = sum_by_band(contracts.withColumn("band", bands.band()))
    return run.each_batch(totals_df, update_report, "complete")
