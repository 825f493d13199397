"""Tests for schema evolution on framed Avro output topics while jobs run, backed by tables or a fake broker."""

import pytest

from shorelens.functions import avro_reader
from shorelens.jobs.replay import QuarantineReplay
from shorelens.operators.detection import Detector
from shorelens.operators.wire import ALERT_SUBJECT, TRACKING_SUBJECT
from shorelens.schemas import ENCODED_SCHEMA
from shorelens.sinks.chat import Chat, FolderTransport
from shorelens.sources.catalog import Catalog
from shorelens.sources.codec import AvroCodec
from shorelens.sources.kafka import KafkaTopic, KafkaTopics
from shorelens.sources.topics import TableTopic
from shorelens.streaming.delivery import AlertDeliveryJob
from shorelens.streaming.detection import TopicDetectionJob
from shorelens.streaming.indexing import SearchIndexJob
from shorelens.streaming.statistics import DetectionMonitorJob
from shorelens.streaming.system import get_deliveries_by_schema_version
from tests.support import expected
from tests.support.awkward import CSV_HEADER

ALERT_COLUMNS_SQL = "'PHOTO' message_type, struct(text caption, struct('speedboat' name, X'01' contents) photo) photo_message"
TRACKING_COLUMNS_SQL = "text locationname, '41.2,2' latitudelongitude, '' timestamp, 'ferry' predictionlabel, 70F probability"


def make_message_df(spark, columns: str, offset: int):
    envelope = (
        f"0 partition_no, {offset}L log_offset, now() appended_at, 'c' message_key"
    )
    return spark.sql(
        f"SELECT {envelope}, {columns} FROM VALUES ('text {offset}') AS given (text)"
    )


@pytest.mark.parametrize("on_broker", [False, True])
def test_running_consumers_read_mixed_writer_schema_versions(
    spark, registry, broker, tmp_path, on_broker
):
    def make_topic(subject: str):
        codec = AvroCodec(registry, subject, extra={"site": "'north'"})
        if on_broker:
            return KafkaTopic(spark, subject, {}, codec)
        return TableTopic(spark, f"{tmp_path}/{subject}", ENCODED_SCHEMA, codec=codec)

    chat_args = Chat("watch"), FolderTransport(f"{tmp_path}/chat")
    delivery_job = AlertDeliveryJob(
        make_topic(ALERT_SUBJECT).stream(), *chat_args, f"{tmp_path}/delivery"
    )
    index_job = SearchIndexJob(
        make_topic(TRACKING_SUBJECT).stream(), f"{tmp_path}/indexing"
    )
    for job, subject, columns in (
        (delivery_job, ALERT_SUBJECT, ALERT_COLUMNS_SQL),
        (index_job, TRACKING_SUBJECT, TRACKING_COLUMNS_SQL),
    ):
        old_writer = make_topic(subject).for_producer("old")
        v1_schema = registry().find(subject).definition
        old_writer.append(make_message_df(spark, columns, 0), 0)
        query = job.start("100 milliseconds")
        try:
            query.processAllAvailable()
            registry.register(
                subject,
                v1_schema
                | {
                    "fields": [
                        {"name": "site", "type": "string"},
                        *v1_schema["fields"][::-1],
                    ]
                },
            )
            make_topic(subject).for_producer("new").append(
                make_message_df(spark, columns, 1), 0
            )
            old_writer.append(make_message_df(spark, columns, 2), 1)
            query.processAllAvailable()
        finally:
            query.stop()

    deliveries_df = get_deliveries_by_schema_version(delivery_job, index_job)
    assert sorted(
        deliveries_df.selectExpr(
            "destination", "nvl(caption, locationname)", "version_no"
        ).collect()
    ) == [
        (destination, f"text {offset}", version_no)
        for destination in ("chat", "index")
        for offset, version_no in enumerate([1, 2, 1])
    ]


def test_alert_backlog_is_decoded_in_size_limited_batches(
    spark, registry, tmp_path, monkeypatch
):
    class SizeRecordingReader(avro_reader._BatchReader):
        def __init__(self, values, *args):
            (tmp_path / f"{values.nbytes}.bytes").touch()
            super().__init__(values, *args)

    monkeypatch.setattr(avro_reader, "_BatchReader", SizeRecordingReader)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    columns = ALERT_COLUMNS_SQL.replace("X'01'", "binary(repeat('x', 100000))")
    alerts_df = spark.sql(
        f"SELECT {columns} FROM (SELECT string(id) text FROM range(0, 200, 1, 1))"
    )
    codec = AvroCodec(registry, ALERT_SUBJECT)
    decoded_df = codec.decode(codec.encode(alerts_df)).selectExpr(
        "status", "length(photo_message.photo.contents)"
    )
    assert decoded_df.collect() == [("ok", 100_000)] * 200
    assert max(int(file.stem) for file in tmp_path.glob("*.bytes")) < 5 << 20


def test_undecodable_values_are_quarantined_with_raw_bytes(spark, registry, tmp_path):
    codec = AvroCodec(registry, TRACKING_SUBJECT)
    raw_topic = TableTopic(spark, f"{tmp_path}/topic", ENCODED_SCHEMA)
    valid_value = (
        codec.encode(make_message_df(spark, TRACKING_COLUMNS_SQL, 0))
        .first()
        .message_value
    )
    alert_value = (
        AvroCodec(registry, ALERT_SUBJECT)
        .encode(make_message_df(spark, ALERT_COLUMNS_SQL, 0))
        .first()
        .message_value
    )
    # Synthetic corrupt payloads, mapped to their expected failure reasons.
    bad_values = {
        None: "null_value",
        b"{}": "bad_frame",
        b"\0\1\2\3\4": "unknown_schema",
        valid_value[:-1]: "bad_body",
    }
    bad_values[alert_value] = "missing_field"
    values_df = spark.createDataFrame(
        list(enumerate([*bad_values, valid_value])) * 2,
        "log_offset long, message_value binary",
    )
    raw_topic.append(
        values_df.selectExpr(
            "*", "0 partition_no", "NULL appended_at", "NULL message_key"
        ),
        0,
    )

    job = SearchIndexJob(
        raw_topic.stream().transform(codec.decode), f"{tmp_path}/job"
    ).run()
    assert sorted(
        job.unreadable().select("reason", "message_value").collect()
    ) == sorted(zip(bad_values.values(), bad_values))
    assert job.index.read().select("locationname", "lat").collect() == [
        ("text 0", 41.2)
    ]


def test_schema_registration_rejects_incompatible_versions_and_is_idempotent(registry):
    v1_schema = registry().find(TRACKING_SUBJECT).definition
    *string_fields, _ = v1_schema["fields"]
    for fields in (
        string_fields,
        [*string_fields, {"name": "probability", "type": "string"}],
    ):
        with pytest.raises(ValueError, match="probability"):
            registry.register(TRACKING_SUBJECT, v1_schema | {"fields": fields})
    assert registry.register(TRACKING_SUBJECT, v1_schema) == 1 and registry().versions(
        TRACKING_SUBJECT
    ) == [1]


def test_replay_detection_and_monitor_jobs_run_on_kafka_topics(
    spark, registry, broker, tiny_dir, tmp_path
):
    catalog = Catalog(spark, tiny_dir)
    topics = KafkaTopics.connect(spark, KafkaTopics._fields, {}, registry)
    path_by_outcome = {
        expected.classify_photo(tiny_dir, path).outcome: path
        for path in [*expected.photos(tiny_dir), "lost.jpg"]
    }
    csv_lines = [
        CSV_HEADER,
        *(
            f"c,{outcome} at sea,1,2,noon,{path}"
            for outcome, path in path_by_outcome.items()
        ),
        "short",
    ]
    numbered_lines = [("a.csv", *row) for row in enumerate(csv_lines)]
    records_df = spark.createDataFrame(
        numbered_lines, ["file_name", "row_no", "raw_record"]
    )
    for _ in range(2):
        replay = QuarantineReplay(spark, f"{tmp_path}/replay", registry, topics.events)
        replay.admit(records_df, catalog.table("event_messages").filter("false")).run(
            catalog.table("spool_repairs")
        )

    detector = Detector(catalog.images(), catalog.model())
    outputs = dict(alerts=topics.alerts, tracking=topics.tracking)
    detection_job = TopicDetectionJob(
        topics.events.stream(), registry, detector, f"{tmp_path}/detection", **outputs
    )
    monitor_job = DetectionMonitorJob(detection_job.run(), f"{tmp_path}/monitor").run()
    counts = (
        monitor_job.statistics().select("outcome", "location", "n_messages").collect()
    )
    assert sorted(counts) == sorted(
        (outcome, f"{outcome} at sea", 1) for outcome in path_by_outcome
    )
    assert {
        "alert",
        "tracked",
        "missing",
    } <= path_by_outcome.keys() and monitor_job.unrouted().isEmpty()
