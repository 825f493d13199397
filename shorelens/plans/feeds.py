"""Feed ingestion and publishing: CSV files, Avro values, topics, the chat and the search index."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions.avro import WriterSchema
from shorelens.jobs.replay import (
    REPLAYED_ORIGIN_SCHEMA,
    QuarantineReplay,
    decode_replayed_events,
)
from shorelens.jobs.weekly_loads import TypedTrackingTable
from shorelens.operators import spool, wire
from shorelens.operators.messages import deduplicate_messages, key_by_camera
from shorelens.plans.inputs import MAX_BATCH_BYTES
from shorelens.schemas import ENCODED_SCHEMA, MESSAGE_ID_COLUMNS, TRACKING_FIELDS
from shorelens.session import new_scratch_path
from shorelens.sinks import search
from shorelens.sinks.chat import Chat, FolderTransport
from shorelens.sources.catalog import Catalog
from shorelens.sources.registry import SchemaRegistry
from shorelens.sources.topics import EventTopic, TableTopic
from shorelens.storage.tables import SnapshotTable
from shorelens.streaming.delivery import AlertDeliveryJob
from shorelens.streaming.indexing import SearchIndexJob

# The stored schema registry has no subject for full alerts, so their schema uses a dedicated id.
ALERT_SCHEMA = WriterSchema(1000, wire.ALERT_DEFINITION)
FIRST_REPLAY_TIME = datetime(2024, 2, 19, tzinfo=UTC)


def spool_header_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header columns of each spool file, to detect schema drift across cameras."""
    return spool.extract_header_schemas(Catalog(spark, data_dir).table("spool_files"))


def spool_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record of the invalid CSV files, with errors flagged, for repair and replay."""
    records = spool.get_quarantined_records(
        spool.validate_files(Catalog(spark, data_dir).table("spool_files"))
    )
    return SnapshotTable(spark, new_scratch_path(spark, "quarantine")).replace(records)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish repaired records and recovered messages exactly once across two runs: as of a past date, then now."""
    catalog = Catalog(spark, data_dir)
    folder = new_scratch_path(spark, "replay")
    # The stored topic is read-only, so replayed events use partition numbers after its last one.
    (next_partition,) = (
        catalog.table("event_messages")
        .selectExpr("coalesce(max(partition_no) + 1, 0)")
        .first()
    )
    topic = EventTopic(
        spark,
        f"{folder}/events",
        catalog.registry,
        REPLAYED_ORIGIN_SCHEMA,
        first_partition=next_partition,
    )
    replay = QuarantineReplay(spark, folder, catalog.registry, topic)
    for cutoff in (FIRST_REPLAY_TIME, None):

        def read_as_of(table: str, time_col: str) -> DataFrame:
            return catalog.table(table).filter(
                F.col(time_col) < cutoff if cutoff else "true"
            )

        records = spool.get_quarantined_records(
            spool.validate_files(read_as_of("spool_files", "modified_at"))
        )
        messages = wire.decode_events(
            read_as_of("event_messages", "appended_at"), catalog.registry().schemas
        )
        replay.admit(records, messages.filter("status <> 'ok'"))
        replay.run(
            read_as_of("spool_repairs", "repaired_at"),
            SchemaRegistry(read_as_of("late_schemas", "registered_at")),
        )
    return decode_replayed_events(topic.read(), catalog.registry())


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each input topic message into event columns, or report why decoding failed."""
    catalog = Catalog(spark, data_dir)
    messages = deduplicate_messages(
        catalog.table("event_messages"), "message_key", "message_value"
    )
    return wire.decode_events(messages, catalog.registry().schemas).drop(
        "message_value"
    )


def publish_camera_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the stored events by camera, encode them, and publish them to a topic in arrival order."""
    catalog = Catalog(spark, data_dir)
    schema = catalog.registry().find(wire.EVENT_SUBJECT, version_no=1)
    records = wire.encode_events(key_by_camera(catalog.table("camera_events")), schema)
    topic = TableTopic(
        spark,
        new_scratch_path(spark, "events-topic"),
        f"event_id bigint, {ENCODED_SCHEMA}",
    )
    topic.publish(records, ["received_at", "event_id"], batch_id=0)
    return topic.read().select(
        "event_id", "message_key", "message_value", *MESSAGE_ID_COLUMNS
    )


def encode_tracking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each tracking message as the framed Avro value that the topic's consumers expect."""
    catalog = Catalog(spark, data_dir)
    messages = deduplicate_messages(
        catalog.table("tracking_records"), "message_key", *TRACKING_FIELDS
    )
    return wire.encode_tracking(
        messages, catalog.registry().find(wire.TRACKING_SUBJECT)
    )


def encode_alert_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each alert's photo as a framed Avro image record."""
    catalog = Catalog(spark, data_dir)
    photos = deduplicate_messages(catalog.table("alert_records"), "photo_message.photo")
    return wire.encode_photos(photos, catalog.registry().find(wire.IMAGE_SUBJECT))


def encode_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each full alert (type, caption and photo) as a single framed Avro value."""
    alerts = Catalog(spark, data_dir).table("alert_records")
    return wire.encode_alerts(
        deduplicate_messages(alerts, "message_key", "message_type", "photo_message"),
        ALERT_SCHEMA,
    )


def alert_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alerts topic to a folder-backed chat stub and return the delivery log."""
    folder = new_scratch_path(spark, "delivery")
    alerts = Catalog(spark, data_dir).stream("alert_records")
    return (
        AlertDeliveryJob(
            alerts, Chat("coast-watch"), FolderTransport(f"{folder}/chat"), folder
        )
        .run()
        .log.read()
    )


def search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracking topic into a table-backed search index stub and return its documents."""
    records = Catalog(spark, data_dir).stream("tracking_records", MAX_BATCH_BYTES)
    return (
        SearchIndexJob(records, new_scratch_path(spark, "indexing")).run().index.read()
    )


def search_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tracking topic as bulk request files for a search index and return the written requests."""
    requests = search.build_bulk_requests(
        Catalog(spark, data_dir).table("tracking_records")
    )
    return search.read_bulk_files(
        spark, search.write_bulk_files(requests, new_scratch_path(spark, "bulk-export"))
    )


def typed_tracking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tracking topic week by week into a typed table partitioned by event date, and summarise each date."""
    table = TypedTrackingTable(spark, new_scratch_path(spark, "typed-tracking"))
    return table.load(Catalog(spark, data_dir).table("tracking_records")).summary()
