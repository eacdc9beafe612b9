"""PCA whitening of embeddings: project onto principal components and scale to unit variance.

Raw embeddings are anisotropic, so even unrelated ones have high cosine similarity. Whitening makes
them isotropic. The covariance is aggregated across tasks, and only that matrix is decomposed on
the driver, using `spectral`. The resulting projection is broadcast and applied without a shuffle.
The size of both matrices is bounded by the number of dimensions, regardless of row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName, as_column
from civiclake.llm.spectral import EPSILON, eigen_decomposition

MAX_DIMENSIONS = 4096

# Larger values are treated as infinite because their sum of squares could overflow.
_MAX_ABS_VALUE = 1e140


def is_finite_vector(vector: ColumnOrName) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite elements."""
    values = as_column(vector).cast("array<double>")
    # NaN sorts above all doubles. With no match, array_contains is null only if an element is null.
    in_range = (F.array_max(values) < _MAX_ABS_VALUE) & (
        F.array_min(values) > -_MAX_ABS_VALUE
    )
    return (in_range & ~F.array_contains(values, _MAX_ABS_VALUE)).eqNullSafe(True)


def deduplicate_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Return the distinct finite vectors, so that duplicates do not bias a fit."""
    return df.select(column).where(is_finite_vector(column)).distinct()


def _as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one vector per row."""
    values = vectors.flatten().to_numpy().astype(float, copy=False)
    return values.reshape(len(vectors) - vectors.null_count, dimensions)


def _aggregate_by_position(vectors: DataFrame, **aggregates: Column) -> pa.Table:
    """Explode a single array column into `entry` values, then aggregate and sort by position."""
    exploded = vectors.toDF("vector").select(
        F.posexplode_outer("vector").alias("place", "entry")
    )
    result = exploded.groupBy("place").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return result.toArrow().sort_by("place")


def _compute_moments(
    vectors: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean's offset from `origin` and the covariance of a single vector column.

    `origin` must be close to the mean. It is subtracted before multiplying, so a large common
    offset causes no precision loss. Each task emits only the upper triangle of its partial sums.
    """
    size = len(origin) + 1

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = _as_matrix(batch[0], size - 1) - origin
            augmented = np.column_stack([centred, np.ones(len(centred))])
            products += augmented.T @ augmented
        if products[-1, -1]:
            yield pa.record_batch({"products": [products[np.triu_indices(size)]]})

    partial_sums = vectors.mapInArrow(sum_products, "products array<double>")
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = _aggregate_by_position(
        partial_sums, total=F.sum("entry")
    )["total"]
    moments = (upper + np.triu(upper, 1).T) / upper[-1, -1]
    mean_offset = moments[-1, :-1]
    return mean_offset, moments[:-1, :-1] - np.outer(mean_offset, mean_offset)


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on `count` vectors, with per-dimension totals in `sums`.

    The mean is stored in two parts, `origin + drift`, to preserve precision. The columns of
    `components` are unit eigenvectors of the population covariance, by descending `variances`.

    Vectors that are null, empty, contain null or non-finite elements, or differ from the most
    common length (ties go to the longest) are excluded from the fit and whitened to null. Duplicate
    rows are each counted; fit on `deduplicate_vectors` to count them once. Zero-variance directions
    cannot be scaled and are dropped, so a single vector or empty input yields no components.
    Components with equal variance form an arbitrary orthonormal basis. Other columns are preserved.
    """

    count: int
    sums: list
    origin: np.ndarray
    drift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str = "embedding",
        max_components: int | None = None,
        max_dimensions: int = MAX_DIMENSIONS,
    ) -> "Whitening":
        """Fit in three passes over `df`. Raise `ValueError` if vectors exceed `max_dimensions`."""
        finite_vectors = df.select(column).where(is_finite_vector(column))
        lengths = finite_vectors.groupBy(F.size(column).alias("length")).count()
        count, dimensions = lengths.agg(F.max(F.struct("count", "length"))).first()[
            0
        ] or (0, 0)
        if dimensions > max_dimensions:
            raise ValueError(
                f"Vectors have {dimensions} dimensions: raise max_dimensions"
            )
        if not count:
            return cls(
                0, [], np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
            )

        vectors = finite_vectors.where(F.size(column) == dimensions)
        stats = _aggregate_by_position(
            vectors, sums=F.try_sum("entry"), means=F.avg("entry")
        )
        origin = stats["means"].to_numpy()
        mean_offset, covariance = _compute_moments(vectors, origin)
        variances, components = eigen_decomposition(covariance)
        total_variance = float(np.trace(covariance))
        tolerance = dimensions * EPSILON * (total_variance + mean_offset @ mean_offset)
        selected = np.flatnonzero(variances > tolerance)[:max_components]
        sums = stats["sums"].to_pylist()
        return cls(
            count,
            sums,
            origin,
            mean_offset,
            components[:, selected],
            variances[selected],
            total_variance,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, with one row per dimension.

        Vectors are only comparable if whitened by the same model, so store it with its output.
        """
        dimensions = len(self.origin)
        table = pa.table(
            {
                "dimension": np.arange(dimensions),
                "sum": pa.array(self.sums, None if any(self.sums) else pa.float64()),
                "origin": self.origin,
                "drift": self.drift,
                "loadings": pa.array(list(self.components), pa.list_(pa.float64())),
                # Row i holds the variance of component i, zero-padded past the last retained one.
                "variance": np.pad(
                    self.variances, (0, dimensions - len(self.variances))
                ),
                "count": np.full(dimensions, self.count),
                "total_variance": np.full(dimensions, self.total_variance),
            }
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(str(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`, with no loss of precision."""
        table = spark.read.parquet(str(path)).toArrow().sort_by("dimension")
        origin, mean_offset, variances = (
            table[name].to_numpy() for name in ("origin", "drift", "variance")
        )
        count, total_variance = (
            max(table[name].to_pylist(), default=0)
            for name in ("count", "total_variance")
        )
        variances = variances[variances > 0]
        components = _as_matrix(table["loadings"].combine_chunks(), len(variances))
        return cls(
            count,
            table["sum"].to_pylist(),
            origin,
            mean_offset,
            components,
            variances,
            total_variance,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def fits(self, column: str = "embedding") -> Column:
        """Return whether a row's vector is finite and matches the model's dimensionality."""
        return is_finite_vector(column) & (F.size(column) == len(self.origin))

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a `whitened` array column with one coordinate per component."""
        projection = self.components / np.sqrt(self.variances)
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.origin, self.drift, projection)
        )

        def whiten(vectors: pa.Array) -> pa.Array:
            origin, mean_offset, projection = broadcast_model.value
            whitened = (
                _as_matrix(vectors, len(origin)) - origin - mean_offset
            ) @ projection
            end_offsets = (
                np.cumsum(vectors.is_valid().to_numpy(False)) * projection.shape[1]
            )
            offsets = pa.array(np.append(0, end_offsets), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        valid_vector = F.when(self.fits(column), F.col(column))
        return df.withColumn(
            "whitened", F.arrow_udf(whiten, "array<double>")(valid_vector)
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        On the training data this is rounding error; on other data it measures distribution drift.
        Return 0 if there is nothing to whiten.
        """
        vectors = df.select(column).where(self.fits(column))
        num_components = len(self.variances)
        if not num_components or vectors.isEmpty():
            return 0.0
        _, covariance = _compute_moments(
            self.apply(vectors, column).select("whitened"), np.zeros(num_components)
        )
        return float(np.abs(covariance - np.eye(num_components)).max())
