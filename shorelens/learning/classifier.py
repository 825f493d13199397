"""Image classifier training on reviewed photos, using linear discriminant analysis (LDA).

LDA needs only per-class feature sums and one Gram matrix. Training is therefore deterministic and takes a single pass
over the photos, where a gradient-based method would need around a hundred.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.tensors import as_lists
from shorelens.models.linear import N_FEATURES, CellMeans, LinearModel
from shorelens.operators.images import with_decoded_image

# Limits the model size: it has one row of weights per class and is serialized with every task.
MAX_CLASSES = 10_000


def train_classifier(
    examples_df: DataFrame, name: str, shrinkage: float = 0.3
) -> tuple[LinearModel | None, int]:
    """Fit a model to files with `content` and `true_label` columns.

    Returns the model (None if no file can be decoded) and the number of decoded files. `shrinkage`, from 0 to 1,
    regularizes the feature covariance towards a scaled identity matrix, which stabilizes it on small training sets.
    """
    images_df = with_decoded_image(examples_df, CellMeans()).select(
        "true_label", "picture"
    )
    partial_sums_df = images_df.mapInArrow(
        _partial_sums, "label string, feature int, n bigint, sums array<double>"
    )
    totals = (
        partial_sums_df.groupBy("label", "feature")
        .agg(
            F.expr("sum(n) AS n"), Summarizer.sum(array_to_vector("sums")).alias("sums")
        )
        .orderBy("label", "feature")
        .take(N_FEATURES + MAX_CLASSES + 1)
    )
    gram_rows = totals[:N_FEATURES]
    class_rows = totals[N_FEATURES:]
    if not class_rows:
        return None, 0
    if len(class_rows) > MAX_CLASSES:
        raise ValueError(f"The reviews use more than {MAX_CLASSES} different labels")

    class_counts = np.array([row.n for row in class_rows])
    means = np.array([row.sums.toArray() for row in class_rows]) / class_counts[:, None]
    scatter = (
        np.array([row.sums.toArray() for row in gram_rows])
        - (means.T * class_counts) @ means
    )
    covariance = scatter / max(class_counts.sum() - len(class_rows), 1)
    # Floor the variance at one gray level, since a class of identical photos has zero variance.
    shrinkage_target = max(np.trace(covariance) / N_FEATURES, 1.0) * np.eye(N_FEATURES)
    weights = np.linalg.solve(
        (1 - shrinkage) * covariance + shrinkage * shrinkage_target, means.T
    ).T
    biases = (
        np.log(class_counts / class_counts.sum()) - (weights * means).sum(axis=1) / 2
    )
    return LinearModel(
        name, tuple(row.label for row in class_rows), weights, biases
    ), int(class_counts.sum())


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial aggregates: feature sums per `label`, and one Gram matrix row per `feature`."""
    convert = CellMeans().converter()
    gram_matrix = np.zeros((N_FEATURES, N_FEATURES))
    for batch in filter(len, map(pa.RecordBatch.drop_null, batches)):
        features = convert(batch["picture"]).astype(np.float64)
        gram_matrix += features.T @ features
        labels = batch["true_label"].dictionary_encode()
        sums = np.zeros((len(labels.dictionary), N_FEATURES))
        np.add.at(sums, labels.indices.to_numpy(), features)
        yield _rows(
            labels.dictionary,
            pa.nulls(len(sums), pa.int32()),
            np.bincount(labels.indices),
            sums,
        )
    yield _rows(
        pa.nulls(N_FEATURES, pa.string()),
        np.arange(N_FEATURES, dtype=np.int32),
        [0] * N_FEATURES,
        gram_matrix,
    )


def _rows(labels, feature_indexes, counts, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "label": labels,
            "feature": feature_indexes,
            "n": counts,
            "sums": as_lists(sums),
        }
    )
