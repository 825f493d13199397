"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Vectors are quantized to integers so that the scatter matrix can be computed exactly in one scan: each task aggregates
its products, and only the partial sums are shuffled. No precision is lost when the mean is far from 0, and the model
is independent of partitioning and row order. The eigendecomposition is implemented in `spectrum`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shorelens.functions.tensors import as_lists
from shorelens.llm.batches import build_struct_array
from shorelens.llm.spectrum import leading_eigenpairs
from shorelens.llm.vectors import (
    QuantizationGrid,
    as_matrix,
    exact_product,
    filter_valid_vectors,
)

# The scatter matrix is collected to the driver and sent to tasks, so its size is checked first.
MAX_DIMENSION = 2048
_INTEGER_DECIMAL_TYPE = pa.decimal128(38, 0)
_MODEL_SCHEMA = (
    "scale bigint, offset bigint, n bigint, sums array<decimal(38, 0)>,"
    " components array<array<double>>, variances array<double>, total_variance double"
)


@dataclass(frozen=True, eq=False)
class Whitening:
    """A PCA whitening model fitted to `n` vectors quantized on `grid`.

    `sums` holds the per-dimension sums. `components` holds one unit vector per row, in descending order of variance.
    """

    grid: QuantizationGrid
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "Whitening":
        """Load a model serialized by `to_table`."""
        rows = model_df.take(2)
        if len(rows) != 1:
            raise ValueError("The table must hold exactly one model")
        (row,) = rows
        sums = np.array([int(total) for total in row.sums], object)
        components = np.array(row.components).reshape(len(row.components), len(sums))
        return cls(
            QuantizationGrid(row.scale, row.offset),
            row.n,
            sums,
            components,
            np.array(row.variances),
            row.total_variance,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model losslessly to one row, so that future vectors are whitened identically."""
        sums = [Decimal(total) for total in self.sums]
        eigenpairs = (self.components.tolist(), self.variances.tolist())
        row = (
            self.grid.scale,
            self.grid.offset,
            self.n,
            sums,
            *eigenpairs,
            float(self.total_variance),
        )
        return spark.createDataFrame([row], _MODEL_SCHEMA)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def whiten(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, the `whitened` coordinates and the `deviation` for each valid row, including duplicates.

        A point's deviation is the exact sum of (n x - sums)^2, or n^2 times its squared distance from the mean.
        """
        # Split the mean into an integer part and a remainder so that centring loses no precision.
        mean_floor, remainder = (
            np.array(part, np.int64)
            for part in (self.sums // self.n, self.sums % self.n)
        )
        projection = self.components.T / np.sqrt(self.variances)

        @F.arrow_udf("whitened array<double>, deviation decimal(38, 0)")
        def project(vectors: pa.Array) -> pa.Array:
            shifted = self.grid.points(vectors) - mean_floor
            squared_norms = np.einsum("ij,ij->i", shifted, shifted).astype(object)
            cross_terms = exact_product(shifted, remainder[:, None]).ravel()
            deviations = (
                self.n**2 * squared_norms
                - 2 * self.n * cross_terms
                + sum(value**2 for value in remainder.tolist())
            )
            whitened = as_lists((shifted - remainder / self.n) @ projection)
            return build_struct_array(
                whitened=whitened, deviation=pa.array(deviations, _INTEGER_DECIMAL_TYPE)
            )

        valid_df, _ = filter_valid_vectors(embeddings, len(self.sums))
        return valid_df.select(
            "vec_id", project.asNondeterministic()("embedding").alias("new")
        ).select("vec_id", "new.*")

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        Returns 0 if there are no components or no valid embeddings.
        """
        if not (n_components := len(self.components)):
            return 0.0
        whitened_df = self.whiten(embeddings).select("whitened")
        n, sums, products = _compute_moments(
            whitened_df, n_components, as_matrix, np.matmul, pa.float64()
        )
        return (
            float(
                np.abs(
                    products / n - np.outer(sums, sums) / n**2 - np.eye(n_components)
                ).max()
            )
            if n
            else 0.0
        )


def fit_whitening(
    embeddings: DataFrame,
    n_components: int = 8,
    grid: QuantizationGrid = QuantizationGrid(),
) -> Whitening:
    """Fit a whitening model with at most `n_components` components, using the population covariance (divisor n).

    A row is skipped if its `embedding` is null or empty, contains a null or non-finite value, or differs from the most
    common dimension. Duplicate rows are all counted, ids may be null, and other columns are ignored whatever their
    names. A vector whose norm is too large for 64-bit distances on the grid (2^20 by default) raises an error.

    Components with equal variances form an arbitrary but deterministic orthonormal basis of their eigenspace.
    Zero-variance directions cannot be scaled to unit variance and are dropped, so an empty table, or one containing
    only copies of a single vector, yields no components.
    """
    valid_df, dimension = filter_valid_vectors(embeddings)
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"Vectors of {dimension} components are too long to whiten; the limit is {MAX_DIMENSION}"
        )
    n, sums, products = _compute_moments(
        valid_df.select("embedding"),
        dimension,
        grid.points,
        exact_product,
        _INTEGER_DECIMAL_TYPE,
    )
    # This scatter matrix is n^2 times the covariance.
    scatter = n * products - np.outer(sums, sums)
    divisor = max(n, 1) ** 2
    eigenvalues, eigenvectors = leading_eigenpairs(
        embeddings.sparkSession, scatter, n_components
    )
    return Whitening(
        grid,
        n,
        sums,
        eigenvectors,
        eigenvalues / float(divisor),
        scatter.trace() / divisor,
    )


def _compute_moments(
    vectors_df: DataFrame,
    dimension: int,
    to_matrix: Callable[[pa.Array], np.ndarray],
    matmul: Callable[[np.ndarray, np.ndarray], np.ndarray],
    sum_type: pa.DataType,
) -> tuple[int | float, np.ndarray, np.ndarray]:
    """Return the count, per-dimension sums and Gram matrix of the vectors in a single-column DataFrame."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Prepend a 1 to each vector so that a single matrix product yields all three moments.
        augmented = (
            np.insert(to_matrix(batch[0]), 0, 1, axis=1)
            for batch in batches
            if len(batch)
        )
        moments = sum(matmul(matrix.T, matrix) for matrix in augmented)
        if np.ndim(moments):
            cells = moments[np.triu_indices(dimension + 1)]
            yield pa.record_batch(
                {"cell": np.arange(len(cells)), "total": pa.array(cells, sum_type)}
            )

    partial_sums_df = vectors_df.mapInArrow(
        aggregate_partition,
        f"cell bigint, total {from_arrow_type(sum_type).simpleString()}",
    )
    cell_totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    python_type = float if pa.types.is_floating(sum_type) else int
    moments = np.zeros((dimension + 1, dimension + 1), object)
    upper_indices = np.triu_indices(dimension + 1)
    moments[upper_indices] = moments.T[upper_indices] = [
        python_type(total) for total in cell_totals["total"].to_pylist()
    ] or 0
    return moments[0, 0], moments[0, 1:], moments[1:, 1:]
