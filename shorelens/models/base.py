"""The classifier interface used by the jobs, and helpers for label vocabularies."""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions.tensors import Preprocessing
from shorelens.functions.text import split_lines

# Maps float32 tensors, by default of shape (n, 224, 224, 3), to scores of shape (n, classes).
Scorer = Callable[[np.ndarray], np.ndarray]


class Model(Protocol):
    """A picklable classifier definition. `labels[k]` names class k; there may be fewer labels than classes."""

    labels: Sequence[str]
    preprocessing: Preprocessing

    def load(self) -> Scorer:
        """Load the model and return its scorer. Called once per executor Python worker, which caches the result."""


def build_label_table(models_df: DataFrame) -> DataFrame:
    """Return one row per model and vocabulary line, with the zero-based line number as `label_id`."""
    return models_df.select(
        "model_name", F.posexplode(split_lines("label_text")).alias("label_id", "label")
    )


def read_labels(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read a vocabulary file with one label per line."""
    row = spark.read.text(path, wholetext=True).select(split_lines("value")).first()
    return tuple(row[0]) if row else ()


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
