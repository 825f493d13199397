"""Evaluate the classifier against human-reviewed ground truth and compare it with a candidate model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.models.base import Model
from shorelens.operators.images import with_decoded_image
from shorelens.operators.inference import image_scores, with_prediction
from shorelens.operators.routing import is_on_watch_list


def get_ground_truth(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `true_label` for each path, breaking ties by the highest review id."""
    latest_label = F.expr(
        "max_by(true_label, struct(reviewed_at, review_id)) AS true_label"
    )
    return reviews.dropna(subset="true_label").groupBy("path").agg(latest_label)


def join_ground_truth(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return `label`, `probability` and `true_label` for each path that has both a prediction and ground truth."""
    return predictions.select("path", "label", "probability").join(
        get_ground_truth(reviews), "path"
    )


def confusion_matrix(labelled_predictions: DataFrame) -> DataFrame:
    """Count images per true and predicted label, with shares normalised by each (recall and precision)."""
    return (
        labelled_predictions.groupBy("true_label", F.expr("label AS predicted_label"))
        .agg(
            F.expr("count(*) AS n_images"),
            F.expr("avg(probability) AS mean_probability"),
        )
        .selectExpr(
            "* EXCEPT (mean_probability)",
            "n_images / sum(n_images) OVER (PARTITION BY true_label) AS share_of_true",
            "n_images / sum(n_images) OVER (PARTITION BY predicted_label) AS share_of_predicted",
            "mean_probability",
        )
    )


def threshold_curve(labelled_predictions: DataFrame, step: int = 5) -> DataFrame:
    """Count true positive, false positive and missed alerts at each `min_probability` threshold (in percent)."""
    points_sql = ", ".join(
        f"""struct({threshold} AS min_probability,
                   count_if(is_flagged AND probability >= {threshold} AND is_real) AS n_true,
                   count_if(is_flagged AND probability >= {threshold} AND NOT is_real) AS n_false)"""
        for threshold in range(0, 101, step)
    )
    return (
        labelled_predictions.withColumns(
            {
                "is_flagged": is_on_watch_list("label"),
                "is_real": is_on_watch_list("true_label"),
            }
        )
        .selectExpr(f"array({points_sql}) AS points", "count_if(is_real) AS n_real")
        .selectExpr("inline(points)", "n_real")
        .selectExpr(
            "* EXCEPT (n_real)",
            "n_real - n_true AS n_missed",
            "try_divide(n_true, n_true + n_false) AS alert_precision",
            "try_divide(n_true, n_real) AS alert_recall",
        )
    )


def rollout_impact(
    events: DataFrame, files: DataFrame, current_model: Model, candidate_model: Model
) -> DataFrame:
    """Backtest a candidate model: count images, events and alerts gained per pair of current and candidate label.

    A label is null where a model gives no prediction. Images are decoded without a shuffle, and only once if both
    models use the same input size.
    """
    scored = with_decoded_image(files, current_model.preprocessing).withColumn(
        "scores", image_scores(current_model)
    )
    if candidate_model.preprocessing.size != current_model.preprocessing.size:
        scored = with_decoded_image(scored, candidate_model.preprocessing)
    scored = scored.withColumn("others", image_scores(candidate_model))
    current_predictions = with_prediction(scored, current_model.labels).selectExpr(
        "path", "label AS current_label", "others AS scores"
    )
    label_pairs = with_prediction(
        current_predictions, candidate_model.labels
    ).selectExpr("path", "current_label", "label AS candidate_label")
    event_counts = events.groupBy(F.expr("source_file AS path")).count()
    alert_delta = is_on_watch_list("candidate_label").cast("int") - is_on_watch_list(
        "current_label"
    ).cast("int")
    return (
        label_pairs.join(event_counts, "path")
        .groupBy("current_label", "candidate_label")
        .agg(F.expr("count(*) AS n_images"), F.expr("sum(count) AS n_events"))
        .withColumn("alerts_gained", alert_delta * F.col("n_events"))
    )
