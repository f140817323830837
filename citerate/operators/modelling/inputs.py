"""Row id, label and feature column definitions for a regression model."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelInputs:
    """Column names for the unique integer row id, the label and the ordered features.

    Categorical features are non-null strings; all other features are numeric and nullable.
    """

    row_id: str
    label: str
    features: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.features if name not in self.categorical)

    def feature_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``feature``."""
        return spark.createDataFrame(pa.table({"feature": list(self.features)}))

    def number(self, feature: str) -> Column:
        """Return the feature cast to double, or null if it is categorical."""
        return (F.lit(None) if feature in self.categorical else F.col(feature)).cast(
            "double"
        )

    def category(self, feature: str) -> Column:
        """Return the feature's category, or null if it is numeric."""
        return (
            F.col(feature)
            if feature in self.categorical
            else F.lit(None).cast("string")
        )


def explode_by_feature(features: Sequence[str], **arrays: Column) -> Column:
    """Explode arrays aligned with ``features`` into one row per ``feature``."""
    names = F.lit(list(features)).cast("array<string>").alias("feature")
    return F.inline(
        F.arrays_zip(names, *(array.alias(name) for name, array in arrays.items()))
    )
