"""Event classification and routing, using model inference or scores recorded by an external network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.jobs.audit_trail import write_audit_trail
from shorelens.jobs.backfill import Backfill
from shorelens.jobs.photo_store import validate_paths
from shorelens.jobs.retention import find_archivable_photos
from shorelens.models.onnx import OnnxModel
from shorelens.operators import images
from shorelens.operators.detection import Detector
from shorelens.operators.inference import label_events
from shorelens.operators.joins import bloom_semi_join
from shorelens.operators.messages import key_by_camera, with_alert, with_tracking_record
from shorelens.operators.routing import (
    SPEEDBOAT,
    split_by_route,
    is_on_watch_list,
    with_route,
)
from shorelens.plans.inputs import (
    DETECTION_BATCH_BYTES,
    MAX_BATCH_BYTES,
    classified_events,
    recorded_predictions,
)
from shorelens.schemas import MESSAGE_ID_COLUMNS, TRACKING_FIELDS
from shorelens.session import new_scratch_path
from shorelens.sinks.chat import Chat, IdempotentFolderTransport
from shorelens.sources.catalog import Catalog
from shorelens.storage.tables import SnapshotTable
from shorelens.streaming.correction_delivery import CorrectionDeliveryJob
from shorelens.streaming.corrections import ReviewCorrectionJob
from shorelens.streaming.detection import DetectionOutputs, TopicDetectionJob
from shorelens.streaming.statistics import DetectionMonitorJob

IMAGE_ROOT = "/srv/shots"
WIDE_WATCH_LIST = (SPEEDBOAT, "water scooter", "tender")


def detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topic through the detector and return the resulting alerts and tracking records."""
    job = _build_topic_detection_job(
        Catalog(spark, data_dir), new_scratch_path(spark, "detection")
    ).run()
    alerts = job.alerts.read().selectExpr(
        *MESSAGE_ID_COLUMNS,
        "message_key",
        "'alert' AS route",
        "photo_message.photo.name AS label",
        "photo_message.caption",
        "sha2(photo_message.photo.contents, 256) AS photo_sha256",
    )
    tracking = (
        job.tracking.read()
        .drop("appended_at")
        .withColumnRenamed("predictionlabel", "label")
    )
    return alerts.unionByName(
        tracking.withColumn("route", F.lit("tracking")), allowMissingColumns=True
    )


def detection_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and route all historical events in one batch and return each event's outcome."""
    catalog = Catalog(spark, data_dir)
    detector = Detector(catalog.images(), catalog.model())
    return Backfill(spark, new_scratch_path(spark, "backfill")).run(
        catalog.table("camera_events"), detector
    )


def network_detection(
    spark: SparkSession, data_dir: str, network: str, labels: str, **settings
) -> DataFrame:
    """Run the backfill with the ONNX file `network` and label file `labels`, passing `settings` to `OnnxModel`."""
    catalog = Catalog(spark, data_dir)
    detector = Detector(
        catalog.images(), OnnxModel.from_files(spark, network, labels, **settings)
    )
    return Backfill(spark, new_scratch_path(spark, "backfill")).run(
        catalog.table("camera_events"), detector
    )


def filter_existing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose image file exists."""
    catalog = Catalog(spark, data_dir)
    return images.filter_events_with_files(
        catalog.table("camera_events").drop("received_at"), catalog.table("image_files")
    )


def attach_image_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the full contents of the image file it references."""
    catalog = Catalog(spark, data_dir)
    return images.attach_bytes(
        catalog.table("camera_events"), catalog.table("image_files")
    ).selectExpr(
        "event_id",
        "camera_id",
        "source_file",
        "bigint(length(image_bytes)) AS n_bytes",
        "image_bytes",
    )


def image_path_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and validate each event's image path. Events pointing outside the image root go to a rejects table."""
    rejects = SnapshotTable(spark, new_scratch_path(spark, "path-rejects"))
    return validate_paths(
        Catalog(spark, data_dir).table("camera_events"), IMAGE_ROOT, rejects
    )


def route_by_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write classified events partitioned by route, using the wide watch list and flagging default-list matches."""
    routed = with_route(
        key_by_camera(classified_events(Catalog(spark, data_dir))), WIDE_WATCH_LIST
    )
    suspicious = is_on_watch_list("label").alias("suspicious")
    output = routed.select(
        "event_id", "message_key", "label", "probability", suspicious, "route"
    )
    return SnapshotTable(spark, new_scratch_path(spark, "routes")).replace(
        output, split_by=["route"]
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a photo alert, with caption and original image, for each speedboat event."""
    catalog = Catalog(spark, data_dir)
    speedboats = split_by_route(recorded_predictions(catalog)).alerts
    photos = bloom_semi_join(
        catalog.table("image_files").dropna(subset="content"),
        "path",
        speedboats.select("path"),
    )
    with_photos = images.attach_bytes(
        label_events(catalog.table("camera_events"), speedboats), photos
    )
    return with_alert(key_by_camera(with_photos)).select(
        "event_id", "message_key", "message_type", "photo_message"
    )


def tracking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five-field tracking record for each classified event that is not a speedboat."""
    tracked = split_by_route(classified_events(Catalog(spark, data_dir))).tracking
    return with_tracking_record(key_by_camera(tracked)).select(
        "event_id", "message_key", *TRACKING_FIELDS
    )


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit trail of each file submitted for scoring and its top prediction."""
    catalog = Catalog(spark, data_dir)
    events = catalog.table("camera_events")
    files = catalog.table("image_files")
    return write_audit_trail(
        events,
        files,
        recorded_predictions(catalog),
        new_scratch_path(spark, "audit-trail"),
    ).entries


def live_detection_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection and monitoring jobs and return statistics for all messages, including dropped ones."""
    folder = new_scratch_path(spark, "monitored")
    _build_topic_detection_job(Catalog(spark, data_dir), f"{folder}/detection").run()
    return (
        DetectionMonitorJob(
            DetectionOutputs(spark, f"{folder}/detection"), f"{folder}/monitor"
        )
        .run()
        .statistics()
    )


def review_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews into the alerts and tracking tables and return the active corrections."""
    catalog = Catalog(spark, data_dir)
    classified = images.filter_events_with_files(
        classified_events(catalog), catalog.table("image_files")
    )
    reviews = catalog.stream("image_reviews", MAX_BATCH_BYTES)
    job = ReviewCorrectionJob(
        reviews, catalog.images(), new_scratch_path(spark, "corrections")
    )
    return job.load(classified).run().corrections()


def correction_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews to stub chat and search index sinks and return the correction delivery log."""
    catalog = Catalog(spark, data_dir)
    folder = new_scratch_path(spark, "correction-delivery")
    classified = images.filter_events_with_files(
        classified_events(catalog), catalog.table("image_files")
    )
    chat_args = Chat("coast-watch"), IdempotentFolderTransport(f"{folder}/chat")
    job = CorrectionDeliveryJob(
        catalog.stream("image_reviews"), catalog.images(), *chat_args, folder
    )
    return job.load(classified).run().deliveries()


def photo_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the photos that can be archived because no alert, open incident or review references them."""
    catalog = Catalog(spark, data_dir)
    files = catalog.table("image_files")
    events = catalog.table("camera_events")
    cases = catalog.table("incident_cases")
    reviews = catalog.table("image_reviews")
    archivable = find_archivable_photos(
        files,
        events,
        split_by_route(recorded_predictions(catalog)).alerts,
        cases,
        reviews,
    )
    return SnapshotTable(spark, new_scratch_path(spark, "retention")).replace(
        archivable
    )


def _build_topic_detection_job(catalog: Catalog, folder: str) -> TopicDetectionJob:
    messages = catalog.stream("event_messages", DETECTION_BATCH_BYTES)
    detector = Detector(catalog.images(), catalog.model())
    return TopicDetectionJob(
        messages, catalog.registry, detector, folder, remember_verdicts=True
    )
