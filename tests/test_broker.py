"""Tests for message IDs and ordering against a fake broker. Events, reviews and malformed headers are synthetic."""

from collections import Counter
from dataclasses import replace
from functools import partial

import pytest

from shorelens.cli import main
from shorelens.schemas import EVENT_FIELDS, MESSAGE_ID_COLUMNS
from shorelens.sinks.chat import Chat, FolderTransport
from shorelens.sources.kafka import (
    FIRST_FOREIGN_PARTITION,
    FIRST_OUTBOX_PARTITION,
    ID_HEADER,
    KafkaTopics,
)
from shorelens.streaming.delivery import AlertDeliveryJob, open_delivery_log
from shorelens.streaming.indexing import IndexOutputs, SearchIndexJob
from shorelens.streaming.job import StreamJob, TopicJob
from shorelens.streaming.statistics import HourlyStatisticsJob
from tests.support import expected
from tests.support.rows import append_to_table, read_table
from tests.test_corrections import read_chat_messages
from tests.test_live_corrections import drop, add_review
from tests.test_rollout import ALERT_COLUMNS_SQL, TRACKING_COLUMNS_SQL, make_message_df


@pytest.fixture
def connect(spark, registry, broker, tmp_path):
    return partial(
        KafkaTopics.connect,
        spark,
        KafkaTopics._fields,
        {},
        registry,
        outbox=f"{tmp_path}/outbox",
    )


def events(spark, count: int, key_expr: str = "string(id % 3)"):
    return spark.range(count).selectExpr(
        "id",
        f"{key_expr} message_key",
        *(f"string(id) {name}" for name in EVENT_FIELDS),
    )


def consume_new_message_ids(topic, base_dir) -> list[tuple[int, int]]:
    """Run a consumer job with its state under `base_dir` and return the sorted IDs of newly consumed messages."""

    class RecordingJob(TopicJob):
        def handle(self, messages, batch_id: int) -> None:
            consumed_ids.extend(messages.select(*MESSAGE_ID_COLUMNS).collect())

    consumed_ids = []
    RecordingJob(topic.stream(), f"{base_dir}/reader").run()
    return sorted(consumed_ids)


def test_hot_key_is_published_in_order_in_bounded_writes(spark, connect, broker):
    topic = replace(connect(outbox=None).events, wave_size=40)
    events_df = events(
        spark, 200, "CASE WHEN id % 2 = 0 THEN 'busy' WHEN id % 8 = 1 THEN 'calm' END"
    )
    topic.publish(events_df.repartition(5), ["id"], 0)
    assert [
        Counter(row.key for row in write_df.collect()) for write_df in broker.writes
    ] == [
        {"busy": 40, "calm": 25, None: 75},
        {"busy": 40},
        {"busy": 20},
    ]
    for key in ("busy", "calm"):
        expected_df = (
            topic.codec.encode(events_df)
            .filter(f"message_key = '{key}'")
            .orderBy("id")
            .select("message_value")
        )
        actual_df = (
            broker.log("events")
            .filter(f"string(key) = '{key}'")
            .orderBy("offset")
            .select("value")
        )
        assert actual_df.collect() == expected_df.collect()


def test_republished_batches_are_deduplicated_per_producer(
    spark, connect, broker, tmp_path
):
    for producer in ("ingest", "replay", "ingest"):
        replace(connect().events, wave_size=3).for_producer(producer).publish(
            events(spark, 10), ["id"], 0
        )
    first_ids = consume_new_message_ids(connect().events, tmp_path)
    for batch_id in (0, 1, 0):
        connect().events.for_producer("replay").publish(
            events(spark, 10), ["id"], batch_id
        )
    second_ids = consume_new_message_ids(connect().events, tmp_path)
    assert (
        broker.log("events").count(),
        len(first_ids),
        len(second_ids),
        len({*first_ids, *second_ids}),
    ) == (50, 20, 10, 30)
    assert first_ids[0].partition_no >= FIRST_OUTBOX_PARTITION


def test_missing_or_malformed_id_header_falls_back_to_partition_and_offset(
    spark, connect, broker, tmp_path
):
    malformed_ids = [
        None,
        b"",
        b"\xff",
        b"[]",
        b'{"partition_no": 1}',
        b'{"partition_no": "x", "log_offset": 1}',
    ]
    header_cases = [
        None,
        [],
        [("trace", b"1")],
        *([(ID_HEADER, value)] for value in malformed_ids),
    ]
    schema = (
        "key string, value binary, headers array<struct<key: string, value: binary>>"
    )
    broker.receive(
        "events",
        spark.createDataFrame(
            [("c", b"", headers) for headers in header_cases], schema
        ),
    )
    assert consume_new_message_ids(connect().events, tmp_path) == [
        (FIRST_FOREIGN_PARTITION, offset) for offset in range(len(header_cases))
    ]


def test_message_republished_with_newer_schema_is_deduplicated(
    spark, connect, registry, tmp_path
):
    tracking_columns = TRACKING_COLUMNS_SQL.replace(
        "'' timestamp", "'2024-02-05T10:00:00' timestamp"
    )
    for topic_name, columns in (
        ("alerts", ALERT_COLUMNS_SQL),
        ("tracking", tracking_columns),
    ):
        message_df = spark.createDataFrame(make_message_df(spark, columns, 7).toArrow())
        old_writer = getattr(connect(), topic_name)
        old_writer.append(message_df, 0)
        old_schema = registry().find(old_writer.codec.subject).definition
        registry.register(
            old_writer.codec.subject,
            old_schema | {"fields": old_schema["fields"][::-1]},
        )
        getattr(connect(), topic_name).append(message_df, 0)

    chat_args = Chat("watch"), FolderTransport(f"{tmp_path}/chat")
    delivery_job = AlertDeliveryJob(
        connect().alerts.stream(), *chat_args, f"{tmp_path}/delivery"
    ).run()
    index_job = SearchIndexJob(
        connect().tracking.stream(), f"{tmp_path}/indexing"
    ).run()
    hourly_job = HourlyStatisticsJob(
        connect().tracking.stream(), f"{tmp_path}/hourly"
    ).run()
    assert delivery_job.log.read().select("log_offset", "send_no").collect() == [(7, 1)]
    assert (
        index_job.index.read().count() == hourly_job.statistics().first().n_records == 1
    )


def test_crash_after_publish_does_not_duplicate_alerts_documents_or_corrections(
    spark, registry, broker, tiny_dir, tmp_path
):
    def process_batch_then_crash(job, batch_df, batch_id):
        process_batch(job, batch_df, batch_id)
        raise OSError("power cut")

    def run_command(command: str, *options: str) -> None:
        main(
            [
                command,
                "--data",
                str(tmp_path),
                "--state",
                f"{tmp_path}/{command}",
                "--once",
                *options,
            ]
        )

    for table in ("image_files", "classifier_models"):
        append_to_table(tmp_path, table, read_table(tiny_dir, table))
    path_by_outcome = {
        expected.classify_photo(tiny_dir, path).outcome: path
        for path in expected.photos(tiny_dir)
    }
    drop(
        tmp_path,
        Mole=path_by_outcome["alert"],
        Pier=path_by_outcome["tracked"],
        Bay=path_by_outcome["tracked"],
    )
    add_review(tmp_path, 1, path_by_outcome["alert"], "dinghy")
    process_batch = StreamJob._take
    kafka_args = ["--kafka", "broker.example:9092", "--outbox", f"{tmp_path}/outbox"]
    for stage in (["ingest", "--spool", str(tmp_path)], ["detect"]):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(StreamJob, "_take", process_batch_then_crash)
            run_command(*stage, *kafka_args)
        run_command(*stage, *kafka_args)
    run_command("deliver", *kafka_args)
    run_command("index", *kafka_args)
    run_command(
        "correct",
        "--stages",
        *(f"{tmp_path}/{stage}" for stage in ("detect", "deliver", "index")),
    )

    assert [broker.log(topic).count() for topic in ("alerts", "tracking")] == [2, 4]
    documents_df = IndexOutputs(spark, f"{tmp_path}/index").index.read()
    assert sorted(row.locationname for row in documents_df.collect()) == ["Bay", "Pier"]
    (alert,) = open_delivery_log(spark, f"{tmp_path}/deliver").read().collect()
    (retraction,) = read_chat_messages(tmp_path / "correct/chat")
    assert retraction["withdraws"] == f"{alert.partition_no}+{alert.log_offset}"
