"""A softmax classifier over average-pooled colour features, stored as a single table row."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions.tensors import (
    Preprocessing,
    iter_sampled_pixels,
    sample_points,
)
from shorelens.functions.text import split_lines
from shorelens.models.base import Scorer, softmax
from shorelens.schemas import MODEL_SCHEMA

GRID_SIZE = 8
N_FEATURES = GRID_SIZE * GRID_SIZE * 3


class CellMeans(Preprocessing):
    """Preprocessing that average-pools each tensor channel over an 8 x 8 grid, flattened in row-major order.

    Resizing and pooling are both linear, so they are fused into one small matrix per axis and applied directly to the
    pixels. This gives the same result as materializing the full tensor first, at a fraction of the cost.
    """

    shape = (N_FEATURES,)

    def converter(self) -> Callable[[pa.Array], np.ndarray]:
        @lru_cache
        def build_pooling_matrix(source_size: int, target_size: int) -> np.ndarray:
            """Return the weight of each sampled pixel index in each grid cell along one axis."""
            low, high, high_weight = sample_points(source_size, target_size)
            cell_ids = np.arange(target_size) * GRID_SIZE // target_size
            weights = np.zeros((GRID_SIZE, min(source_size, 2 * target_size)))
            np.add.at(weights, (cell_ids, low), 1 - high_weight)
            np.add.at(weights, (cell_ids, high), high_weight)
            return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)

        def convert(images: pa.Array) -> np.ndarray:
            means = np.empty((len(images), GRID_SIZE, GRID_SIZE, 3), np.float32)
            for cell_means, (image_size, pixels) in zip(
                means, iter_sampled_pixels(images, self.size)
            ):
                y_weights, x_weights = map(build_pooling_matrix, image_size, self.size)
                cell_means[:] = x_weights @ (
                    y_weights @ pixels.reshape(len(pixels), -1)
                ).reshape(GRID_SIZE, -1, 3)
            return ((means - np.float32(self.mean)) / np.float32(self.scale)).reshape(
                -1, N_FEATURES
            )

        return convert


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier that computes `softmax(biases + weights @ cell_means)`, with one `weights` row per class."""

    name: str
    labels: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray
    preprocessing: CellMeans = CellMeans()

    @classmethod
    def from_table(cls, models_df: DataFrame, name: str) -> "LinearModel":
        labels_col = (
            "labels" if "labels" in models_df.columns else split_lines("label_text")
        )
        row = (
            models_df.filter(F.col("model_name") == name)
            .select(labels_col, "weights", "biases")
            .first()
        )
        if row is None:
            raise LookupError(f"There is no model called {name!r}")
        labels, weights, biases = row
        if len(weights) != len(biases) * N_FEATURES:
            raise ValueError(
                f"Model {name!r} needs {N_FEATURES} weights for each of its {len(biases)} classes"
            )
        return cls(
            name,
            tuple(labels),
            np.array(weights, float).reshape(-1, N_FEATURES),
            np.array(biases, float),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row of the models table.

        The extra `labels` column preserves line breaks within labels, which `label_text` cannot represent.
        """
        row = {
            "model_name": [self.name],
            "label_text": [
                "".join(re.sub("[\r\n]", " ", label) + "\n" for label in self.labels)
            ],
            "weights": [self.weights.astype(np.float32).ravel()],
            "biases": [self.biases.astype(np.float32)],
            "labels": [self.labels],
        }
        return spark.createDataFrame(
            pa.table(row), f"{MODEL_SCHEMA}, labels array<string>"
        )

    def load(self) -> Scorer:
        return lambda cell_means: softmax(cell_means @ self.weights.T + self.biases)
