"""Alert queries for responders: traffic context, surges, incidents and vessel movements."""

from pyspark.sql import DataFrame, SparkSession

from shorelens.analytics import alerts, sightings
from shorelens.analytics.handoffs import find_handoffs
from shorelens.operators.neighbours import nearest_neighbours
from shorelens.operators.routing import split_by_route
from shorelens.plans.inputs import (
    MAX_BATCH_BYTES,
    NUM_RECORDED_CLASSES,
    alert_events,
    recorded_predictions,
)
from shorelens.session import new_scratch_path
from shorelens.sources.catalog import Catalog
from shorelens.streaming.alerts import AlertCooldownJob, AlertIncidentJob, AlertSurgeJob


def alert_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of detections that are alerts, per camera and hour of day."""
    catalog = Catalog(spark, data_dir)
    return alerts.share_by_hour(
        catalog.table("alert_records"), catalog.table("tracking_records")
    )


def alert_traffic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its camera's preceding traffic volume and last tracked event."""
    catalog = Catalog(spark, data_dir)
    return alerts.traffic_context(
        catalog.table("alert_records"), catalog.table("tracking_records")
    )


def stream_alert_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alerts and flag the 30-minute windows in which a camera raised five or more."""
    records = Catalog(spark, data_dir).stream("alert_records", MAX_BATCH_BYTES)
    return AlertSurgeJob(records, new_scratch_path(spark, "surges")).run().surges()


def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alerts and sessionise them into incidents per camera."""
    records = Catalog(spark, data_dir).stream("alert_records", MAX_BATCH_BYTES)
    return (
        AlertIncidentJob(records, new_scratch_path(spark, "incidents"))
        .run()
        .incidents()
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alerts, rate-limit them to one per camera every ten minutes, and count those suppressed."""
    records = Catalog(spark, data_dir).stream("alert_records")
    return AlertCooldownJob(records, new_scratch_path(spark, "cooldown")).run().passes()


def alert_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each speedboat sighting to the latest one from another nearby camera, to show where the boat came from."""
    return find_handoffs(alert_events(Catalog(spark, data_dir)))


def alert_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link speedboat sightings into tracks along the coast."""
    return sightings.build_tracks(alert_events(Catalog(spark, data_dir)))


def alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of speedboat sightings, separating them from isolated sightings."""
    return sightings.find_hotspots(alert_events(Catalog(spark, data_dir)))


def camera_coverage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the cameras into zones of contiguous coastal coverage."""
    return sightings.assign_coverage_zones(
        Catalog(spark, data_dir).table("camera_events")
    )


def similar_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each speedboat photo's five approximate nearest neighbours by score vector, to help spot returning boats."""
    is_finite = "abs(array_max(scores)) < double('inf') AND abs(array_min(scores)) < double('inf')"
    speedboats = split_by_route(recorded_predictions(Catalog(spark, data_dir))).alerts
    vectors = speedboats.filter(
        f"size(scores) = {NUM_RECORDED_CLASSES} AND {is_finite}"
    )
    neighbours = nearest_neighbours(
        vectors.selectExpr("path AS id", "scores AS vector"), count=5, reach=0.5
    )
    return neighbours.toDF("path", "rank_no", "similar_path", "distance")
