"""Health and data quality checks for the cameras, topics and photo store."""

from pyspark.sql import DataFrame, SparkSession

from shorelens.analytics import audits, cameras, estimates
from shorelens.operators import spool, wire
from shorelens.operators.inference import with_prediction
from shorelens.operators.messages import deduplicate_messages
from shorelens.plans.inputs import MAX_BATCH_BYTES
from shorelens.session import new_scratch_path
from shorelens.sources.catalog import Catalog
from shorelens.streaming.events import (
    CameraRegistryJob,
    EventDeduplicationJob,
    ImageWaitJob,
)

TOPICS = ("event_messages", "tracking_records", "alert_records")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, offset gaps and key skew for each partition of the three topics."""
    catalog = Catalog(spark, data_dir)
    return audits.audit_offsets({name: catalog.table(name) for name in TOPICS})


def event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile events per camera and day by outcome: missing image, unscored, rejected, alerted or tracked."""
    catalog = Catalog(spark, data_dir)
    scored = with_prediction(catalog.table("recorded_scores"), catalog.model().labels)
    return audits.reconcile_events(
        catalog.table("camera_events"), catalog.table("image_files"), scored
    )


def orphan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored photos that are never classified because no event in the three input feeds references them."""
    catalog = Catalog(spark, data_dir)
    feeds = [
        catalog.table("camera_events"),
        wire.decode_events(catalog.table("event_messages"), catalog.registry().schemas),
        spool.events(spool.validate_files(catalog.table("spool_files"))),
    ]
    return audits.find_orphan_images(catalog.table("image_files"), feeds)


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input topic's messages and cameras by day, writer schema and decoding status."""
    catalog = Catalog(spark, data_dir)
    messages = deduplicate_messages(
        catalog.table("event_messages"), "appended_at", "message_key", "message_value"
    )
    return audits.schema_usage(wire.decode_events(messages, catalog.registry().schemas))


def repeated_spool_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spool files that duplicate an earlier upload under a new name and therefore republish its events."""
    return audits.find_duplicate_uploads(Catalog(spark, data_dir).table("spool_files"))


def event_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each camera's events with field values that the search index cannot use."""
    return cameras.field_quality(_events(spark, data_dir))


def arrival_lag_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order each camera's events arrive."""
    return cameras.arrival_lag(_events(spark, data_dir))


def camera_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day in which a camera sent no events."""
    return cameras.find_inactivity_gaps(_events(spark, data_dir))


def camera_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's location history as versioned rows with validity periods (SCD Type 2)."""
    return cameras.location_history(_events(spark, data_dir))


def frozen_camera_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frozen cameras that repeatedly store the same image under new file names."""
    return cameras.find_frozen_frame_runs(
        _events(spark, data_dir), Catalog(spark, data_dir).table("image_files")
    )


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of photos and cameras per day, per week and overall."""
    return estimates.distinct_images(_events(spark, data_dir))


def approx_frequent_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently referenced file names (heavy hitters), such as placeholders and images from frozen cameras."""
    return estimates.find_frequent_images(_events(spark, data_dir))


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, keeping the first arrival so that each sighting raises only one alert."""
    events = Catalog(spark, data_dir).stream("camera_events")
    return (
        EventDeduplicationJob(events, new_scratch_path(spark, "distinct-events"))
        .run()
        .table.read()
    )


def stream_wait_for_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and uploads, and report whether each event's photo already existed, arrived in time or timed out."""
    catalog = Catalog(spark, data_dir)
    # Only upload paths and timestamps are read, so that stream must not be rate-limited by file size.
    events = catalog.stream("camera_events", MAX_BATCH_BYTES)
    uploads = catalog.stream("image_files")
    return (
        ImageWaitJob(events, uploads, new_scratch_path(spark, "image-wait"))
        .run()
        .final_outcomes()
    )


def stream_camera_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a table with one current row per camera."""
    events = Catalog(spark, data_dir).stream("camera_events", MAX_BATCH_BYTES)
    return (
        CameraRegistryJob(events, new_scratch_path(spark, "camera-registry"))
        .run()
        .table.read()
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).table("camera_events")
