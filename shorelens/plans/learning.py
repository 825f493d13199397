"""Classifier evaluation against human reviews, and model training on reviews and historical traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.analytics import evaluation
from shorelens.analytics.sightings import aggregate_by_position
from shorelens.learning.calibration import calibrate
from shorelens.learning.classifier import train_classifier
from shorelens.learning.false_alarms import FalseAlarmFilter
from shorelens.learning.forecast import forecast_week
from shorelens.learning.patrol import place_bases
from shorelens.models.linear import LinearModel
from shorelens.operators.inference import classify
from shorelens.operators.routing import split_by_route, is_on_watch_list
from shorelens.plans.inputs import (
    CUTOFF,
    NUM_RECORDED_CLASSES,
    alert_events,
    recorded_predictions,
)
from shorelens.session import new_scratch_path
from shorelens.sources.catalog import Catalog
from shorelens.storage.tables import SnapshotTable


def prediction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of predicted and reviewed labels, to show which vessel types are misclassified."""
    return evaluation.confusion_matrix(
        _load_reviewed_predictions(Catalog(spark, data_dir))
    )


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade-off between false alarms and missed speedboats at each alert confidence threshold."""
    return evaluation.threshold_curve(
        _load_reviewed_predictions(Catalog(spark, data_dir))
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network's actual accuracy at each confidence percentage it reports."""
    return calibrate(_load_reviewed_predictions(Catalog(spark, data_dir)))


def model_rollout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical events and alerts that the candidate model would have labelled differently."""
    catalog = Catalog(spark, data_dir)
    models = catalog.model("current"), catalog.model("candidate")
    return evaluation.rollout_impact(
        catalog.table("camera_events"), catalog.table("image_files"), *models
    )


def retrain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on reviewed pre-cutoff photos, then label newer photos with the saved model."""
    catalog = Catalog(spark, data_dir)
    files = catalog.table("image_files")
    is_new = F.col("modified_at") >= CUTOFF
    examples = files.filter(~is_new).join(
        evaluation.get_ground_truth(catalog.table("image_reviews")), "path"
    )
    model, n_train = train_classifier(examples, "retrained")
    if model is None:
        return files.selectExpr(
            "path", "string(NULL) label", "float(NULL) probability", "0L n_train"
        ).filter("false")
    model_table = SnapshotTable(spark, new_scratch_path(spark, "classifier")).replace(
        model.to_table(spark)
    )
    predictions = classify(
        files.filter(is_new), LinearModel.from_table(model_table, model.name)
    ).filter("status = 'ok'")
    return predictions.selectExpr(
        "path", "label", "probability", f"{n_train}L AS n_train"
    )


def false_alarm_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a false alarm filter on pre-cutoff reviews, then score all speedboat predictions."""
    catalog = Catalog(spark, data_dir)
    ground_truth = evaluation.get_ground_truth(
        catalog.table("image_reviews").filter(F.col("reviewed_at") < CUTOFF)
    )
    alerts = split_by_route(recorded_predictions(catalog)).alerts.join(
        ground_truth, "path", "left"
    )
    examples = alerts.dropna(subset="true_label").withColumn(
        "is_real", is_on_watch_list("true_label")
    )
    model = FalseAlarmFilter.train(examples, NUM_RECORDED_CLASSES)
    SnapshotTable(spark, new_scratch_path(spark, "false-alarm-filter")).replace(
        model.to_table(spark)
    )
    return model.rate(alerts).selectExpr(
        "path", "true_label IS NOT NULL AS trained", "p_real"
    )


def patrol_base_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose eight patrol base locations close to the speedboat sightings."""
    return place_bases(aggregate_by_position(alert_events(Catalog(spark, data_dir))))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's traffic for the week starting at the cutoff, alongside the actual counts."""
    return forecast_week(
        Catalog(spark, data_dir).table("tracking_records"), CUTOFF.date()
    )


def _load_reviewed_predictions(catalog: Catalog) -> DataFrame:
    return evaluation.join_ground_truth(
        recorded_predictions(catalog), catalog.table("image_reviews")
    )
