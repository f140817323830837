"""PCA whitening for embeddings: centre, project onto principal axes and scale to unit variance.

The covariance is computed on deduplicated vectors so that duplicates do not bias the axes. It takes
two passes, one for the mean and one for the centred outer products, and each task emits only a
single square matrix.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from citerate.functions.vectors import from_matrix, to_matrix
from citerate.llm.eigenpairs import compute_eigenpairs
from citerate.runtime import store
from citerate.sources.stored import StoredTable

# A covariance matrix with this many dimensions takes 128 MB.
MAX_WIDTH = 4096

# Variances below this fraction of the largest are not reliably distinguishable from rounding error.
_MIN_VARIANCE = 1e-11
_PRODUCTS_SCHEMA = "row bigint, products array<double>"


@dataclass(frozen=True)
class Centre:
    """Vector count and per-dimension sums for mean centring. Integer sums are exact."""

    n: int
    sums: list[int] | list[float]

    @classmethod
    def of(cls, vectors: DataFrame) -> "Centre":
        is_integral = isinstance(
            vectors.schema["vector"].dataType.elementType, IntegralType
        )
        total = F.sum(F.col("col").cast("decimal(28, 0)" if is_integral else "double"))
        values = vectors.select(F.posexplode("vector"))
        rows = sorted(values.groupBy("pos").agg(F.count("*"), total).collect())
        return cls(
            rows[0][1] if rows else 0,
            [(int if is_integral else float)(r[2]) for r in rows],
        )

    def subtract_from(self, vectors: pa.Array) -> np.ndarray:
        rounded_mean, residual = self._mean
        return (
            to_matrix(vectors).reshape(len(vectors), len(self.sums))
            - rounded_mean
            - residual
        )

    @cached_property
    def _mean(self) -> np.ndarray:
        """The rounded mean and its residual, to keep precision for vectors far from the origin."""
        means = [Fraction(total) / self.n for total in self.sums]
        return np.array(
            [means, [mean - Fraction(float(mean)) for mean in means]], np.float64
        )


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model. ``axes`` holds unit column vectors, ordered by descending ``variances``.

    ``fitted`` holds the training vectors. Input rows need a numeric array column ``vector``.
    Vectors that are null or contain a null, NaN or infinity are ignored. Shorter vectors are
    zero-padded to the width of the longest.
    """

    fitted: DataFrame | None
    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, df: DataFrame, n_components: int | None = None) -> "Whitening":
        """Fit on all distinct vectors, keeping at most ``n_components`` axes.

        Zero-variance axes cannot be whitened and are dropped, so an empty table or a single vector
        yields no axes. Raises ``ValueError`` for vectors wider than ``MAX_WIDTH``.
        """
        valid_df = df.select("vector").filter(_is_valid_vector())
        width = valid_df.agg(F.max(F.size("vector"))).first()[0] or 0
        if width > MAX_WIDTH:
            raise ValueError(
                f"vectors may have at most {MAX_WIDTH} values, not {width}"
            )
        fitted = store(
            valid_df.select(_pad_to_width(width).alias("vector")).distinct(), "vectors"
        )
        centre = Centre.of(fitted)
        cov = covariance(fitted, centre)
        variances, axes = compute_eigenpairs(cov)
        selected = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[
            :n_components
        ]
        return cls(
            fitted, centre, axes[:, selected], variances[selected], float(cov.trace())
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Whitening":
        """Load a saved model. It produces identical output but has no ``fitted`` table."""
        table = StoredTable(spark, location)
        dimensions = table.read(part="dimensions").toArrow().sort_by("dimension")
        n, sums, variances, total_variance = table.read(part="fit").first()
        axes = to_matrix(dimensions["axes"])
        centre = Centre(n, json.loads(sums))
        return cls(None, centre, axes, np.array(variances), total_variance)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model so that new vectors and queries can be projected into the same space."""
        dimensions = {
            "dimension": np.arange(len(self.axes)),
            "axes": from_matrix(self.axes),
        }
        # Serialize the sums as JSON so that integers stay exact beyond 64 bits.
        stats = {"n": [self.centre.n], "sums": [json.dumps(self.centre.sums)]}
        stats |= {
            "variances": from_matrix(self.variances[None]),
            "total": [self.total_variance],
        }
        parts = {"dimensions": pa.table(dimensions), "fit": pa.table(stats)}
        frames = {name: spark.createDataFrame(part) for name, part in parts.items()}
        StoredTable(spark, location).write(frames, since=0)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``whitened`` column with one value per axis. Duplicate rows get equal values.

        The result is null for invalid vectors and for vectors wider than the training vectors.
        """
        width = len(self.axes)
        scaled_axes = self.axes / np.sqrt(self.variances)
        model_bc = df.sparkSession.sparkContext.broadcast((self.centre, scaled_axes))

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            centre, projection = model_bc.value
            is_valid = np.asarray(vectors.is_valid())
            whitened = np.zeros((len(vectors), projection.shape[1]))
            whitened[is_valid] = centre.subtract_from(vectors.drop_null()) @ projection
            return from_matrix(whitened, is_valid)

        padded = F.when(
            _is_valid_vector() & (F.size("vector") <= width), _pad_to_width(width)
        )
        return df.withColumn("whitened", whiten.asNondeterministic()(padded))

    def identity_error(self, df: DataFrame) -> float:
        """Return the whitened covariance's max absolute deviation from the identity (0 if empty).

        On the ``fitted`` vectors this is rounding error. On new data it indicates when to refit.
        """
        whitened = self.apply(df).select(F.col("whitened").alias("vector")).dropna()
        cov = covariance(whitened, Centre.of(whitened))
        return float(np.abs(cov - np.eye(len(cov))).max(initial=0))


def covariance(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """Compute the population covariance about ``centre``. All vectors must match its width."""
    width = len(centre.sums)
    if not width:
        return np.zeros((0, 0))

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centred = (centre.subtract_from(batch["vector"]) for batch in batches)
        products = sum((block.T @ block for block in centred), np.zeros((width, width)))
        yield pa.record_batch(
            {"row": np.arange(width), "products": from_matrix(products)}
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, products in zip(
                batch["row"].to_pylist(), to_matrix(batch["products"])
            ):
                totals[row] = totals.get(row, 0) + products
        if totals:
            yield pa.record_batch(
                {"row": list(totals), "products": list(totals.values())}
            )

    partial = vectors.select("vector").mapInArrow(sum_outer_products, _PRODUCTS_SCHEMA)
    summed = (
        partial.repartition("row")
        .mapInArrow(merge_sums, _PRODUCTS_SCHEMA)
        .toArrow()
        .sort_by("row")
    )
    return to_matrix(summed["products"]) / centre.n


def _is_valid_vector() -> Column:
    """Check that all values are finite. Nulls yield null, which filters drop; NaN sorts above inf."""
    return F.forall("vector", lambda value: F.abs(value.cast("double")) < float("inf"))


def _pad_to_width(width: int) -> Column:
    zeros = F.array_repeat(F.lit(0).cast("tinyint"), width - F.size("vector"))
    return F.when(F.size("vector") < width, F.concat("vector", zeros)).otherwise(
        F.col("vector")
    )
