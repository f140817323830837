"""Partial dependence and pairwise feature interaction strength."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.operators.modelling.inputs import explode_by_feature
from citerate.operators.modelling.shapley import InteractionExplainer
from citerate.operators.modelling.trees import Ensemble, Node, Router
from citerate.operators.ordering import rank_values
from citerate.operators.small_tables import with_row_number


def partial_dependence(
    df: DataFrame, model: Ensemble, features: Sequence[str]
) -> DataFrame:
    """For each distinct feature value, compute the mean prediction with all rows set to it.

    A row reaches a leaf if the substituted value satisfies the path's splits on that feature and
    the row satisfies the remaining splits. One pass counts the rows that meet the second condition
    for each leaf, and any number of values can then be scored from those counts.
    """
    inputs, n_rows = model.inputs, df.count()
    outputs = np.concatenate([[], *(tree.outputs for tree in model.trees)])
    weighted = (
        outputs * _count_reachable(df, model, features, len(outputs)) / max(n_rows, 1)
    )
    broadcast = df.sparkSession.sparkContext.broadcast(
        (model, dict(zip(features, weighted)))
    )

    @F.arrow_udf("double")
    def mean_prediction(
        names: pa.Array, numbers: pa.Array, categories: pa.Array
    ) -> pa.Array:
        (ensemble, outputs_by_feature), means = broadcast.value, np.zeros(len(names))
        for feature, weighted_outputs in outputs_by_feature.items():
            indices = np.flatnonzero(pc.equal(names, feature))
            values = (categories if feature in inputs.categorical else numbers).take(
                indices
            )
            goes_left = ensemble.router(pa.record_batch({feature: values}))
            leaf_outputs = iter(weighted_outputs)
            for tree in ensemble.trees:
                means[indices] += _sum_reachable_leaves(
                    tree.root, feature, goes_left, leaf_outputs
                )
        return pa.array(means)

    feature_values = explode_by_feature(
        features,
        number=F.array(*map(inputs.number, features)),
        category=F.array(*map(inputs.category, features)),
    )
    non_null_df = df.select(feature_values).dropna(
        how="all", subset=["number", "category"]
    )
    return rank_values(non_null_df, ["feature"], ["number", "category"]).select(
        "feature",
        (F.col("code") + 1).cast("int").alias("value_no"),
        F.col("number").alias("feature_value"),
        "category",
        "n_rows",
        mean_prediction("feature", "number", "category").alias("mean_prediction"),
    )


def interaction_strength(df: DataFrame, model: Ensemble) -> DataFrame:
    """Rank all feature pairs by mean absolute Shapley interaction value."""
    spark = df.sparkSession
    explainer = InteractionExplainer(model)
    broadcast = spark.sparkContext.broadcast(explainer)
    pairs = dict(zip(["feature_1", "feature_2"], map(list, zip(*explainer.columns))))

    def sum_abs_interactions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = broadcast.value.contributions(
                broadcast.value.model.router(batch), len(batch)
            )
            totals = np.abs(values).sum(axis=0)
            yield pa.record_batch(
                pairs | {"total": totals, "n_rows": [len(batch)] * len(totals)}
            )

    schema = "feature_1 string, feature_2 string, total double, n_rows bigint"
    strengths_df = (
        df.select(*model.inputs.features)
        .mapInArrow(sum_abs_interactions, schema)
        .unionByName(spark.createDataFrame(pa.table(pairs)), allowMissingColumns=True)
        .groupBy(*pairs)
        .agg((F.sum("total") / F.sum("n_rows")).alias("strength"))
    )
    return with_row_number(strengths_df, "position", -F.col("strength"), *pairs)


def _count_reachable(
    df: DataFrame, model: Ensemble, features: Sequence[str], n_leaves: int
) -> np.ndarray:
    """Count, per feature and leaf, the rows that satisfy the path's splits on other features."""
    broadcast = df.sparkSession.sparkContext.broadcast(model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_leaves, len(features)), np.int64)
        for batch in batches:
            goes_left = broadcast.value.router(batch)
            root_mask = np.zeros(len(batch), np.uint8)
            counts_iter = iter(counts)
            for tree in broadcast.value.trees:
                leaf_masks = _path_mismatch_masks(tree.root, goes_left, (), root_mask)
                for (path, mask), leaf_counts in zip(leaf_masks, counts_iter):
                    hist = np.bincount(mask, minlength=2 ** len(path))
                    mismatches = {
                        feature: hist[1 << bit] for bit, feature in enumerate(path)
                    }
                    leaf_counts += [
                        hist[0] + mismatches.get(feature, 0) for feature in features
                    ]
        yield pa.record_batch(
            {"cell": np.arange(counts.size), "n_rows": counts.T.ravel()}
        )

    counts_df = df.select(*model.inputs.features).mapInArrow(
        count_partition, "cell bigint, n_rows bigint"
    )
    flat_indices, sums = counts_df.groupBy("cell").sum("n_rows").toArrow().columns
    totals = np.zeros((len(features), n_leaves))
    totals.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return totals


def _path_mismatch_masks(
    node: Node, goes_left: Router, path: tuple[str, ...], mask: np.ndarray
) -> Iterator[tuple[tuple[str, ...], np.ndarray]]:
    """Yield each leaf's path features and a per-row bitmask of those whose splits the row fails."""
    if node.split is None:
        yield path, mask
        return
    if node.split.feature not in path:
        path += (node.split.feature,)
    bit = np.uint8(1 << path.index(node.split.feature))
    left_bits = goes_left(node.split) * bit
    yield from _path_mismatch_masks(
        node.left, goes_left, path, mask | (left_bits ^ bit)
    )
    yield from _path_mismatch_masks(node.right, goes_left, path, mask | left_bits)


def _sum_reachable_leaves(
    node: Node, feature: str, goes_left: Router, leaf_outputs: Iterator[float]
) -> np.ndarray | float:
    """Sum the weighted leaf outputs each value can reach, applying only splits on ``feature``."""
    if node.split is None:
        return next(leaf_outputs)
    left, right = (
        _sum_reachable_leaves(n, feature, goes_left, leaf_outputs)
        for n in (node.left, node.right)
    )
    if node.split.feature != feature:
        return left + right
    return np.where(goes_left(node.split), left, right)
