"""Represent embeddings as integer matrices, so sums are exact and independent of row order and partitioning."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this squared norm, the squared distance between any two vectors fits in 64 bits.
MAX_SQUARED_LENGTH = 2.0**60


@dataclass(frozen=True)
class QuantizationGrid:
    """Scalar quantiser that maps a component c, cast to double, to the integer `floor(scale * c) + offset`."""

    scale: int = 1024
    offset: int = 0

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Quantise equal-length vectors into an integer matrix with one row per vector."""
        values = (
            np.floor(as_matrix(vectors).astype(np.float64) * self.scale) + self.offset
        )
        if not (np.einsum("ij,ij->i", values, values) < MAX_SQUARED_LENGTH).all():
            raise OverflowError(
                f"A vector is too long for 64-bit arithmetic on {self}; choose a smaller scale"
            )
        return values.astype(np.int64)

    def vectors(self, points: np.ndarray) -> pa.Array:
        """Dequantise each row to the centre of its grid cell."""
        centers = np.float32((points - self.offset + 0.5) / self.scale)
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1, dtype=np.int32) * points.shape[1],
            centers.ravel(),
        )


def filter_valid_vectors(
    df: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    """Return the rows whose `embedding` consists of exactly `dimension` finite numbers, and that dimension.

    `dimension` defaults to the most common length among finite vectors (the larger on a tie), or 0 if there are none.
    """
    # array_contains returns null instead of false for an array containing nulls, so those rows are dropped too.
    finite_df = df.filter(
        """NOT array_contains(embedding, float('NaN'))
           AND array_min(embedding) > float('-inf') AND array_max(embedding) < float('inf')"""
    )
    if dimension is None:
        length_counts = finite_df.groupBy(F.size("embedding").alias("length")).count()
        most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
        dimension = most_common.length if most_common else 0
    return finite_df.filter(F.size("embedding") == dimension), dimension


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two integer matrices in the fastest dtype that keeps the result exact, and return Python integers."""
    upper_bound = (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * len(right)
    )
    if upper_bound < 2**53:
        return (
            (left.astype(np.float64) @ right.astype(np.float64))
            .astype(np.int64)
            .astype(object)
        )
    dtype = np.int64 if upper_bound < 2**63 else object
    return (left.astype(dtype) @ right.astype(dtype)).astype(object)
