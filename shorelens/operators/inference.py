"""Score image files and convert the score vectors to labelled predictions. Neither step requires a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions import scores
from shorelens.functions.once import evaluate_once
from shorelens.functions.tensors import TensorConsumer, as_lists, map_tensors
from shorelens.models.base import Model
from shorelens.models.cache import make_cached_loader
from shorelens.operators.images import with_decoded_image
from shorelens.operators.joins import lookup_join


def with_scores(files: DataFrame, model: Model) -> DataFrame:
    """Add the model's `scores` for each file's `content`, or null if it cannot be decoded."""
    return (
        with_decoded_image(files, model.preprocessing)
        .withColumn("scores", image_scores(model))
        .drop("picture")
    )


def image_scores(model: Model) -> Column:
    """Score the decoded `picture` column. The job fails unless each image gets one vector of scores in [0, 1]."""
    load_scorer = make_cached_loader(SparkSession.active(), model)

    def make_predict_fn() -> TensorConsumer:
        scorer = load_scorer()

        def predict_batch(tensors: np.ndarray) -> pa.Array:
            score_vectors = np.asarray(scorer(tensors), np.float32)
            if score_vectors.ndim != 2 or len(score_vectors) != len(tensors):
                raise ValueError(
                    f"The model must return one score vector per image, but gave shape {score_vectors.shape}"
                    f" for {len(tensors)} images"
                )
            if len(
                out_of_range := score_vectors[
                    (score_vectors < 0) | (score_vectors > 1.0001)
                ]
            ):
                raise ValueError(
                    f"The model's scores must lie from 0 to 1, but one is {out_of_range[0]}."
                    " If a network ends without a softmax, set gives_logits (--logits)."
                )
            return as_lists(score_vectors)

        return predict_batch

    return map_tensors("picture", model.preprocessing, make_predict_fn, "array<float>")


def with_prediction(scored_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add the top-scoring `label_id`, its `label` and its `probability` as a percentage to rows with `scores`.

    `status` is `bad_scores` for an invalid score vector, `no_label` if the top class has no label, and `ok` otherwise.
    """
    top_class = F.when(
        scores.is_valid_score_vector("scores"), scores.argmax_class("scores")
    )
    status = f"CASE WHEN label_id IS NULL THEN 'bad_scores' WHEN label_id < {len(labels)} THEN 'ok' ELSE 'no_label' END"
    return scored_df.withColumn("label_id", evaluate_once(top_class)).withColumns(
        {
            "status": F.expr(status),
            "label": scores.class_label("label_id", labels),
            "probability": scores.to_percent("get(scores, label_id)"),
        }
    )


def get_valid_predictions(scored_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Apply `with_prediction` and keep only the rows that have a label."""
    return (
        with_prediction(scored_df, labels)
        .filter(f"label_id < {len(labels)}")
        .drop("status")
    )


def classify(files: DataFrame, model: Model) -> DataFrame:
    """Decode, score and label each file. `status` is `undecodable` if the file is not a complete JPEG."""
    predictions = with_prediction(with_scores(files, model), model.labels)
    return predictions.withColumn(
        "status", F.expr("if(scores IS NULL, 'undecodable', status)")
    ).drop("scores")


def get_top_classes(
    scored_df: DataFrame, labels: Sequence[str], top_k: int
) -> DataFrame:
    """Return the `top_k` classes of each valid score vector, ranked by `rank_no`. Ties go to the lower class id."""
    ranked = "sort_array(transform(scores, (score, label_id) -> struct(-score AS inverse, label_id, score)))"
    return (
        scored_df.filter(scores.is_valid_score_vector("scores"))
        .selectExpr(
            "path", f"posexplode(slice({ranked}, 1, {top_k})) AS (position, entry)"
        )
        .selectExpr("path", "position + 1 AS rank_no", "entry.label_id", "entry.score")
        .withColumns(
            {
                "label": scores.class_label("label_id", labels),
                "probability": scores.to_percent("score"),
            }
        )
        .drop("score")
    )


def label_events(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join events to predictions on the file path, adding `label` and `probability`."""
    return lookup_join(
        events,
        predictions.selectExpr("path AS source_file", "label", "probability"),
        "source_file",
    )


def build_log_entries(events: DataFrame) -> DataFrame:
    """Emit a `started` stage row per event, with a null prediction, plus a `matched` row if the event has a `label`."""
    stages = "explode(if(label IS NULL, array('started'), array('started', 'matched')))"
    prediction_cols = {
        name: F.expr(f"if(stage = 'matched', {name}, NULL)")
        for name in ("label", "probability")
    }
    return events.withColumn("stage", F.expr(stages)).withColumns(prediction_cols)
