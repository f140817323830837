"""Model scoring: predictions, SHAP values and regression metrics."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.functions.batches import gather
from citerate.functions.vectors import from_matrix
from citerate.operators.modelling.shapley import Explainer
from citerate.operators.modelling.trees import Ensemble

# Larger batches let more rows share a tree traversal.
_EXPLAINED_ROWS = 2**15


def predict(
    df: DataFrame, model: Ensemble, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column to a batch or streaming DataFrame."""
    broadcast = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        ensemble = broadcast.value
        batch = pa.record_batch(list(columns), names=ensemble.inputs.features)
        return pa.array(ensemble.predict(ensemble.router(batch), len(batch)))

    return df.withColumn(output_col, score(*model.inputs.features))


def explain(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``prediction``, ``bias`` and ``phi`` (SHAP values in feature order) columns."""
    explainer = Explainer(model)
    broadcast = df.sparkSession.sparkContext.broadcast(explainer)

    @F.arrow_udf("prediction double, phi array<double>")
    def compute_shap(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        ensemble = broadcast.value.model
        batches = (
            pa.record_batch(list(cols), names=ensemble.inputs.features)
            for cols in columns
        )
        for batch in gather(batches, _EXPLAINED_ROWS):
            goes_left = ensemble.router(batch)
            prediction = ensemble.predict(goes_left, len(batch))
            phi = from_matrix(broadcast.value.contributions(goes_left, len(batch)))
            yield pa.StructArray.from_arrays([prediction, phi], ["prediction", "phi"])

    return (
        df.withColumn("_explained", compute_shap(*model.inputs.features))
        .select(
            "*",
            "_explained.prediction",
            F.lit(explainer.bias).alias("bias"),
            "_explained.phi",
        )
        .drop("_explained")
    )


def compute_regression_metrics(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``mae``, ``rmse`` and ``r2`` over labelled batch or streaming rows.

    ``r2`` is ``1 - MSE / variance(label)``, or null if the label is constant.
    """
    error = F.col("prediction") - F.col(label)
    mse = F.avg(error * error)
    label_varies = F.min(label) < F.max(label)
    return (
        df.filter(F.col(label).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            F.when(label_varies, 1 - F.try_divide(mse, F.var_pop(label))).alias("r2"),
        )
    )


def compute_mae_by_iteration(df: DataFrame, model: Ensemble) -> list[float]:
    """Compute the MAE after each tree in one pass. The result is empty if no rows are labelled."""
    inputs = model.inputs
    broadcast = df.sparkSession.sparkContext.broadcast(model)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ensemble = broadcast.value
        errors, n_rows = np.zeros(len(ensemble.trees)), 0
        for batch in batches:
            goes_left = ensemble.router(batch)
            residual = batch[inputs.label].to_numpy().astype(np.float64)
            for iteration, tree in enumerate(ensemble.trees):
                residual -= tree.predict(goes_left)
                errors[iteration] += np.abs(residual).sum()
            n_rows += len(batch)
        if n_rows:
            yield pa.record_batch(
                {"n_rows": [n_rows], "errors": from_matrix(errors[None])}
            )

    # Decimal sums are order-independent, so a tree with no effect leaves the MAE exactly unchanged.
    total_error = F.sum(F.col("error").cast("decimal(38,18)")).cast("double")
    mae_df = (
        df.filter(F.col(inputs.label).isNotNull())
        .select(inputs.label, *inputs.features)
        .mapInArrow(sum_errors, "n_rows bigint, errors array<double>")
        .select("n_rows", F.posexplode("errors").alias("place", "error"))
        .groupBy("place")
        .agg(total_error / F.sum("n_rows"))
    )
    return [mae for _, mae in sorted(mae_df.collect())]
