"""Feature engineering on contracts for the price-ratio model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.operators.modelling.inputs import ModelInputs

# The model's features in their fixed order: numeric, categorical, then derived.
NUMERIC_FEATURES = (
    "age_conducteur",
    "anciennete",
    "majoration",
    "zone_geo",
    "puissance",
    "freq_sinistre",
    "nb_sinistres_3ans",
    "nb_conducteurs",
)
CATEGORICAL_FEATURES = ("canal", "formule", "usage")
DERIVED_FEATURES = ("age_x_anciennete", "maj_x_anciennete", "is_80plus")

# The label ct is the ratio of these two premiums, so using them as features would leak it.
PREMIUM_COLUMNS = ("prime_an", "prime_ptf")

CONTRACT_INPUTS = ModelInputs(
    "contract_id",
    "ct",
    NUMERIC_FEATURES + CATEGORICAL_FEATURES + DERIVED_FEATURES,
    CATEGORICAL_FEATURES,
)
MISSING_CATEGORY = "None"
SENIOR_AGE = 80


def prepare_features(
    contracts: DataFrame,
    inputs: ModelInputs = CONTRACT_INPUTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the id, features and label of each contract, plus any columns in ``keep``."""
    leaky_features = [
        name
        for name in inputs.features
        if name.lower() in (*PREMIUM_COLUMNS, inputs.label)
    ]
    if leaky_features:
        raise ValueError(
            f"{', '.join(leaky_features)} would reveal {inputs.label} and cannot be a feature"
        )
    age = F.col("age_conducteur")
    tenure = F.col("anciennete").cast("bigint")
    feature_exprs = {
        "age_x_anciennete": age * tenure,
        "maj_x_anciennete": F.col("majoration") * tenure,
        "is_80plus": F.when(age >= SENIOR_AGE, 1).otherwise(0),
    }
    for name in inputs.categorical:
        feature_exprs[name] = F.coalesce(
            F.col(name).cast("string"), F.lit(MISSING_CATEGORY)
        )
    features = [
        feature_exprs[name].alias(name) if name in feature_exprs else name
        for name in inputs.features
    ]
    return contracts.select(inputs.row_id, *features, inputs.label, *keep)


def profile(contracts: DataFrame, n_preview: int = 8) -> DataFrame:
    """Preview the first contracts by id, with the full table's row count and mean ``ct``."""
    n_contracts, mean_ct = contracts.agg(F.count("*"), F.avg("ct")).first()
    summary_columns = {
        "n_contracts": F.lit(n_contracts).cast("bigint"),
        "mean_ct": F.lit(mean_ct).cast("double"),
    }
    preview = contracts.drop("agence_id", *PREMIUM_COLUMNS, "resilie")
    return preview.orderBy("contract_id").limit(n_preview).withColumns(summary_columns)
