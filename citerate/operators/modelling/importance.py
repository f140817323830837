"""Four measures of how much each feature matters to a model. Each gives one row per feature."""

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from citerate.functions.vectors import from_matrix
from citerate.operators.modelling.inputs import ModelInputs, explode_by_feature
from citerate.operators.modelling.scoring import explain
from citerate.operators.modelling.trees import Ensemble, Node, Router, Split
from citerate.operators.sampling import SEED, random_bits, random_fraction
from citerate.operators.small_tables import with_totals
from citerate.runtime import repartition_evenly, get_parallelism

N_REPEATS = 15

_ROWS_PER_SHUFFLE = 2048
_PILOT_ROWS = 10_000
_MAX_SAMPLE_GROWTH = 100
_EXACT_SUM_TYPE = "decimal(38,20)"
_LOSSES = {"r2": np.square, "mae": np.abs}


def native_importance(nodes: DataFrame, inputs: ModelInputs) -> DataFrame:
    """How far the prediction moves across each feature's splits, from a table of tree nodes.

    ``raw`` sums the cover-weighted squared gaps between sibling nodes; ``native`` scales it to 100.
    """

    def children(side: str) -> DataFrame:
        return nodes.select(
            "tree_id",
            F.col("node_id").alias(f"{side}_id"),
            F.struct("value", F.col("cover").cast("double").alias("cover")).alias(side),
        )

    left, right = F.col("left"), F.col("right")
    gap = F.col("weight") * (left["value"] - right["value"])
    score = (
        left["cover"] * right["cover"] / (left["cover"] + right["cover"]) * gap * gap
    )
    splits = (
        nodes.filter(F.col("feature") != "")
        .join(children("left"), ["tree_id", "left_id"])
        .join(children("right"), ["tree_id", "right_id"])
        .select("feature", score.alias("score"))
    )
    sums = _group_by_feature(splits, inputs).agg(
        F.count("score").alias("n_splits"), F.zeroifnull(F.sum("score")).alias("raw")
    )
    share = F.zeroifnull(F.try_divide(100 * F.col("raw"), "total"))
    return with_totals(sums, {"total": F.sum("raw")}).select(
        *sums.columns, share.alias("native")
    )


def contribution_summary(explained: DataFrame, inputs: ModelInputs) -> DataFrame:
    """Everything that one aggregation of explained rows says about each feature.

    ``shap`` is the mean absolute contribution and ``min_shap`` and ``max_shap`` its extremes, over
    all rows. ``loss_change`` is the rise in RMSE, over the labelled rows, when the contribution is
    taken out of the predictions.
    """
    error, own = F.col("error"), F.col("own")
    contributions = explained.select(
        (F.col("prediction") - F.col(inputs.label)).alias("error"),
        explode_by_feature(inputs.features, own=F.col("phi")),
    )
    return _group_by_feature(contributions, inputs).agg(
        F.avg(F.abs(own)).alias("shap"),
        (_root_mean_square(error - own) - _root_mean_square(error)).alias(
            "loss_change"
        ),
        F.min(own).alias("min_shap"),
        F.max(own).alias("max_shap"),
    )


def sampled_shap_importance(
    rows: DataFrame,
    model: Ensemble,
    tolerance: float = 0.05,
    risk: float = 1e-3,
    seed: int = SEED,
) -> DataFrame:
    """Estimate ``shap`` within a relative ``tolerance``, explaining as few rows as that allows.

    A repeatable sample grows until the empirical Bernstein bound (Maurer and Pontil, 2009) holds
    for every feature, except with probability ``risk``. The bound allows for the largest
    contribution the model could make, so rare large ones are not missed.
    """
    inputs, n_rows = model.inputs, rows.count()
    ceilings = {
        name: _contribution_upper_bound(model, name) for name in inputs.features
    }
    size = F.abs(F.col("own"))
    share = _PILOT_ROWS / max(n_rows, 1)
    while True:
        sample = rows.filter(random_fraction("shap", seed, inputs.row_id) < share)
        contributions = explain(repartition_evenly(sample), model).select(
            explode_by_feature(inputs.features, own=F.col("phi"))
        )
        estimates = (
            _group_by_feature(contributions, inputs)
            .agg(
                # Rounding hides the last digits, which depend on the order of summing.
                F.avg(size).cast("float").cast("double").alias("shap"),
                F.var_samp(size).alias("variance"),
                F.count(size).alias("n_sampled"),
            )
            .toArrow()
        )
        if share >= 1:
            break
        risk /= 2
        shortfall = max(
            _required_sample_size(
                row, ceilings[row["feature"]], tolerance, risk / len(ceilings)
            )
            / row["n_sampled"]
            for row in estimates.to_pylist()
        )
        if shortfall <= 1:
            break
        share *= min(1.25 * shortfall, _MAX_SAMPLE_GROWTH)
    result = rows.sparkSession.createDataFrame(estimates.drop_columns("variance"))
    return result.withColumn("n_rows", F.lit(n_rows).cast("bigint"))


def permutation_importance(
    rows: DataFrame,
    model: Ensemble,
    n_repeats: int = N_REPEATS,
    seed: int = SEED,
    metric: str = "r2",
) -> DataFrame:
    """How much worse the model gets when one feature is shuffled among the labelled rows.

    Gives ``base_<metric>``, and the mean and deviation of the drop in ``r2`` or rise in ``mae``.

    Rows are dealt at random into groups of about two thousand, within which each repeat passes the
    values along a random cycle. Every other row of the table is thus equally likely to be a row's
    donor, and a single shuffle of the table serves all features and repeats.
    """
    if metric not in _LOSSES:
        raise ValueError(
            f"the metric must be one of {', '.join(_LOSSES)}, not {metric}"
        )
    inputs = model.inputs
    shared = rows.sparkSession.sparkContext.broadcast(model)
    labelled = rows.filter(F.col(inputs.label).isNotNull())
    varies = F.min(inputs.label) < F.max(inputs.label)
    n_rows, variance = labelled.agg(
        F.count("*"), F.when(varies, F.var_pop(inputs.label))
    ).first()
    n_groups = n_rows // _ROWS_PER_SHUFFLE + 1
    group = F.pmod(random_bits("permutation", seed, inputs.row_id), F.lit(n_groups))

    def shuffle_group(key: tuple, table: pa.Table) -> pa.Table:
        random = np.random.default_rng([seed, key[0].as_py()])
        table = table.sort_by(inputs.row_id)
        return _compute_permutation_losses(
            shared.value, table, n_repeats, random, _LOSSES[metric]
        )

    def scaled(errors: str) -> Column:
        total = F.sum(F.col(errors).cast(_EXACT_SUM_TYPE)).cast("double")
        unit = variance if metric == "r2" else 1.0
        return F.try_divide(total, F.lit(unit and unit * n_rows).cast("double"))

    base = 1 - scaled("base") if metric == "r2" else scaled("base")
    drops = (
        labelled.select(inputs.row_id, inputs.label, *inputs.features)
        .withColumn("group", group.cast("int"))
        .repartitionById(get_parallelism(rows.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(shuffle_group, "feature string, base double, added array<double>")
        .select("feature", "base", F.posexplode("added").alias("repeat", "added"))
        .groupBy("feature", "repeat")
        .agg(base.alias("base"), scaled("added").alias("drop"))
    )
    return _group_by_feature(drops, inputs).agg(
        F.max("base").alias(f"base_{metric}"),
        F.avg("drop").alias("permutation"),
        F.stddev_pop("drop").alias("perm_std"),
    )


def _group_by_feature(rows: DataFrame, inputs: ModelInputs) -> GroupedData:
    """Group by ``feature``; a row of nulls for each feature gives all of them a group."""
    every_feature = inputs.feature_frame(rows.sparkSession)
    return rows.unionByName(every_feature, allowMissingColumns=True).groupBy("feature")


def _root_mean_square(value: Column) -> Column:
    return F.sqrt(F.avg(value * value))


def _required_sample_size(
    estimate: dict, ceiling: float, tolerance: float, risk: float
) -> float:
    """The sample size n at which the bound, ``noise / √n + tail / n``, meets the tolerance."""
    if ceiling == 0:
        return 0.0
    allowed = estimate["shap"] * tolerance / (1 + tolerance)
    if allowed == 0:
        return math.inf
    surprise = math.log(4 / risk)
    noise = math.sqrt(2 * estimate["variance"] * surprise)
    tail = 7 * ceiling * surprise / 3
    return 1 + ((noise + math.sqrt(noise**2 + 4 * allowed * tail)) / (2 * allowed)) ** 2


def _compute_permutation_losses(
    model: Ensemble,
    rows: pa.Table,
    n_repeats: int,
    random: np.random.Generator,
    loss: Callable,
) -> pa.Table:
    """The summed loss of one group, and what each feature's shuffles add to it."""
    features = model.inputs.features
    goes_left = model.router(rows)
    error = model.predict(goes_left, len(rows)) - rows[model.inputs.label].to_numpy()
    cycles = random.permuted(np.tile(np.arange(len(rows)), (n_repeats, 1)), axis=1)
    donors = np.empty_like(cycles)
    np.put_along_axis(donors, cycles, np.roll(cycles, 1, axis=1), axis=1)
    added = np.zeros((len(features), n_repeats))
    # The first line of sources leaves every value in place, for the others to be compared with.
    sources = np.vstack([np.arange(len(rows)), donors])
    for feature, part in model.by_feature.items():
        outputs = part.predict(
            _build_permuted_router(goes_left, feature, sources), sources.shape
        )
        shift = outputs[1:] - outputs[0]
        added[features.index(feature)] = (loss(error + shift) - loss(error)).sum(axis=1)
    bases = np.full(len(features), loss(error).sum())
    return pa.table(
        {"feature": list(features), "base": bases, "added": from_matrix(added)}
    )


def _build_permuted_router(
    goes_left: Router, feature: str, donors: np.ndarray
) -> Router:
    """Route all repeats at once; splits on other features are shared between them."""

    @functools.lru_cache(maxsize=256)
    def shuffled(split: Split) -> np.ndarray:
        return goes_left(split).take(donors)

    return lambda split: (
        shuffled(split) if split.feature == feature else goes_left(split)
    )


def _contribution_upper_bound(model: Ensemble, feature: str) -> float:
    """No contribution of the feature exceeds the spread of the leaves below its splits."""

    def spread_below(node: Node) -> float:
        if node.split is None:
            return 0.0
        if node.split.feature == feature:
            return float(np.ptp([leaf.value for leaf in node.leaves()]))
        return max(spread_below(node.left), spread_below(node.right))

    return sum(abs(tree.weight) * spread_below(tree.root) for tree in model.trees)
