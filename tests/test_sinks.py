import io
import json
import time
import urllib.request
from contextlib import contextmanager
from email import message_from_bytes
from urllib.error import HTTPError

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from shorelens.plans import feeds
from shorelens.plans.sql import load_statements
from shorelens.schemas import MESSAGE_ID_COLUMNS, TRACKING_FIELDS
from shorelens.sinks import http, search
from shorelens.sinks.chat import (
    Chat,
    FolderTransport,
    PhotoRequest,
    Retraction,
    TelegramTransport,
)
from shorelens.sources.catalog import Catalog
from shorelens.sources.kafka import KafkaTopics
from shorelens.streaming.delivery import AlertDeliveryJob, ChunkedSender
from shorelens.streaming.indexing import SearchIndexJob
from tests.support import expected
from tests.support.passes import with_row_counter
from tests.support.rows import (
    append_to_table,
    assert_same_rows,
    read_table,
    rows_of,
    run_sql,
)

# Dummy chat ID and token.
CHAT = Chat("-100", "0:made-up-token")


def test_delivery_preserves_per_camera_order_across_chunks_and_after_outage(
    spark, awkward_dir, tmp_path
):
    class UnreachableTransport:
        @contextmanager
        def connect(self, chat):
            raise ConnectionError(f"no route to chat {chat.chat_id}")

    def run_job(transport) -> AlertDeliveryJob:
        alerts = Catalog(spark, awkward_dir).stream("alert_records")
        return AlertDeliveryJob(
            alerts, CHAT, transport, str(tmp_path / "job"), wave_size=30
        ).run()

    with pytest.raises(Exception, match="no route to chat -100"):
        run_job(UnreachableTransport())
    run_job(FolderTransport(f"{tmp_path}/chat"))
    job = run_job(FolderTransport(f"{tmp_path}/chat"))

    log = {
        "{partition_no}+{log_offset}".format(**row): row
        for row in rows_of(job.log.read())
    }
    transcripts = sorted((tmp_path / "chat").iterdir())
    requests = [
        json.loads(line)
        for file in transcripts
        for line in file.read_text().splitlines()
    ]
    sent = [log.pop(request["request_id"]) for request in requests]
    assert max(row["send_no"] for row in sent) > 30
    assert [request["caption"] for request in requests] == [
        row["caption"] for row in sent
    ]
    assert {request["chat_id"] for request in requests} == {CHAT.chat_id}
    for ordering_key in {(row["partition_no"], row["message_key"]) for row in sent}:
        offsets = [
            row["log_offset"]
            for row in sent
            if (row["partition_no"], row["message_key"]) == ordering_key
        ]
        assert offsets == sorted(offsets)
    assert {row["status"] for row in log.values()} == {"rejected"}
    rejected = [expected.pick(row, *MESSAGE_ID_COLUMNS) for row in log.values()]
    assert_same_rows(job.quarantine.read().select(*MESSAGE_ID_COLUMNS), rejected)


def test_task_retry_resends_alerts_but_logs_each_once(spark, awkward_dir, tmp_path):
    class FailOnceTransport:
        @contextmanager
        def connect(self, chat):
            with FolderTransport(f"{tmp_path}/chat").connect(chat) as send:
                yield send
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    job = AlertDeliveryJob(
        Catalog(spark, awkward_dir).stream("alert_records"),
        CHAT,
        FailOnceTransport(),
        f"{tmp_path}/job",
    )
    log = rows_of(job.run().log.read())
    assert_same_rows(log, run_sql(awkward_dir, load_statements()["alert_delivery_job"]))
    lines = [
        line
        for file in (tmp_path / "chat").iterdir()
        for line in file.read_text().splitlines()
    ]
    assert len(lines) > len(set(lines)) == sum(row["status"] == "sent" for row in log)


def deliver_six_alerts(spark, folder, error_status: int | None) -> AlertDeliveryJob:
    """Deliver six alerts from one camera in chunks of two, failing offset 3 with HTTP `error_status` if set."""

    class FaultInjectingTransport:
        @contextmanager
        def connect(self, chat):
            def send_or_fail(request):
                if error_status and request.request_id == "0+3":
                    raise HTTPError("https://chat.example", error_status, "", {}, None)
                send(request)

            with FolderTransport(f"{folder}/chat").connect(chat) as send:
                yield send_or_fail

    alert = {
        "partition_no": 0,
        "message_type": "PHOTO",
        "photo_message": {"photo": {"contents": b"photo"}},
    }
    append_to_table(
        folder,
        "alert_records",
        [alert | {"log_offset": offset, "message_key": "c"} for offset in range(6)],
    )
    alerts = Catalog(spark, str(folder)).stream("alert_records")
    return AlertDeliveryJob(
        alerts, CHAT, FaultInjectingTransport(), f"{folder}/job", wave_size=2
    ).run()


def read_delivered_offsets(folder) -> list[int]:
    lines = [
        line
        for file in sorted((folder / "chat").iterdir())
        for line in file.read_text().splitlines()
    ]
    return [int(json.loads(line)["request_id"][2:]) for line in lines]


def test_restart_resends_only_the_incomplete_chunk(spark, tmp_path):
    with pytest.raises(Exception, match="401"):
        deliver_six_alerts(spark, tmp_path, 401)
    initial_offsets = read_delivered_offsets(tmp_path)
    job = deliver_six_alerts(spark, tmp_path, None)
    assert set(initial_offsets) == {0, 1, 2} and read_delivered_offsets(tmp_path) == [
        *initial_offsets,
        2,
        3,
        4,
        5,
    ]
    assert sorted(job.log.read().select("log_offset", "send_no").collect()) == [
        (offset, offset + 1) for offset in range(6)
    ]


def test_refused_alert_is_quarantined_without_blocking_later_alerts(spark, tmp_path):
    job = deliver_six_alerts(spark, tmp_path, 400)
    assert read_delivered_offsets(tmp_path) == [0, 1, 2, 4, 5]
    assert [row.send_no for row in sorted(job.log.read().collect())] == [
        1,
        2,
        3,
        None,
        4,
        5,
    ]
    (refused,) = job.quarantine.read().collect()
    assert (
        refused.log_offset,
        refused.reason,
        refused.photo_message.photo.contents,
    ) == (3, "refused_400", b"photo")


def test_receipts_are_scanned_only_for_numbering_despite_duplicates_and_nulls(
    spark, tmp_path, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)
    original_send = ChunkedSender.send
    monkeypatch.setattr(
        ChunkedSender,
        "send",
        lambda *args: with_row_counter(original_send(*args), row_counter),
    )
    alert = {
        "partition_no": 0,
        "message_type": "PHOTO",
        "photo_message": {"photo": {"contents": b"photo"}},
    }
    invalid_alerts = [
        alert | {"log_offset": 3, "photo_message": None},
        alert | {"log_offset": 4, "message_type": None},
    ]
    append_to_table(
        tmp_path,
        "alert_records",
        2 * [*(alert | {"log_offset": offset} for offset in range(3)), *invalid_alerts],
    )
    alerts = Catalog(spark, str(tmp_path)).stream("alert_records")
    job = AlertDeliveryJob(
        alerts, CHAT, FolderTransport(f"{tmp_path}/chat"), f"{tmp_path}/job"
    ).run()
    assert [row.send_no for row in sorted(job.log.read().collect())] == [
        1,
        2,
        3,
        None,
        None,
    ]
    assert job.log.note(0) == {"0": 3}
    reasons_df = job.quarantine.read().select("log_offset", "reason")
    assert sorted(reasons_df.collect()) == [(3, "no_contents"), (4, "not_a_photo")]
    # Slicing takes two passes; the first computes the slice boundaries.
    assert row_counter.value == 2 * 3


@pytest.mark.parametrize(
    ("answer", "error"),
    [(b"chat not found", PermissionError), (b"PHOTO_INVALID", HTTPError)],
)
def test_unknown_chat_error_is_distinguished_from_invalid_photo(answer, error):
    def post(url, body, headers):
        raise HTTPError(url, 400, "", {}, io.BytesIO(answer))

    with TelegramTransport(post=post).connect(CHAT) as send, pytest.raises(error):
        send(PhotoRequest("0+1", CHAT.chat_id, None, None, b"photo"))


def test_telegram_sends_photo_and_caption_without_truncation():
    calls = []

    def post(url, body, headers):
        form = message_from_bytes(
            f"Content-Type: {headers['Content-Type']}\r\n\r\n".encode() + body
        ).get_payload()
        fields = {
            part.get_param("name", header="Content-Disposition"): part.get_payload(
                decode=True
            )
            for part in form
        }
        calls.append(fields | {"url": url})

    caption = "\U0001f6a4" * 700
    with TelegramTransport("https://chat.example", post).connect(CHAT) as send:
        send(PhotoRequest("0+1", CHAT.chat_id, caption, 'a"b', bytes(range(256))))
        send(Retraction("0+2", CHAT.chat_id, "0+1", "It was a ferry"))
    photo, overflow, retraction = calls
    assert retraction["text"] == b"It was a ferry" and retraction["url"].endswith(
        "/sendMessage"
    )
    assert photo[
        "url"
    ] == f"https://chat.example/bot{CHAT.token}/sendPhoto" and overflow["url"].endswith(
        "/sendMessage"
    )
    assert (photo["chat_id"], photo["photo"]) == (b"-100", bytes(range(256)))
    assert (photo["caption"] + overflow["text"]).decode() == caption
    assert CHAT.token not in repr(CHAT)


def test_post_retries_only_transient_errors(monkeypatch):
    def fake_urlopen(request, timeout):
        status, headers = responses.pop(0)
        if status != 200:
            raise HTTPError(request.full_url, status, "", headers, None)
        return io.BytesIO(b"done")

    responses = [(429, {"Retry-After": "7"}), (503, {}), (200, {}), (403, {})]
    delays = []
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(time, "sleep", delays.append)
    assert http.post("https://service.example", b"", {}) == b"done"
    with pytest.raises(HTTPError, match="403"):
        http.post("https://service.example", b"", {})
    assert delays == [7, 4]


def test_bulk_export_round_trips_all_values(spark, data_dir):
    actual_rows = []
    for row in rows_of(feeds.search_bulk_export(spark, data_dir)):
        (line,) = row.pop("document_line").splitlines()
        document = json.loads(line)
        actual_rows.append(
            row | document | {"probability": float(np.float32(document["probability"]))}
        )
    index_name = "image-events-elasticsearch"
    expected_rows = []
    for row in expected.messages(data_dir, "tracking_records"):
        doc_id = f"{index_name}+{row['partition_no']}+{row['log_offset']}"
        action = json.dumps(
            {"index": {"_index": index_name, "_type": index_name, "_id": doc_id}},
            separators=",:",
        )
        expected_rows.append(
            {
                "doc_id": doc_id,
                "action_line": action,
                **expected.pick(row, *TRACKING_FIELDS),
            }
        )
    assert_same_rows(actual_rows, expected_rows, tolerance=0)


def test_every_message_is_indexed_or_rejected_after_outage(
    spark, awkward_dir, tmp_path
):
    def run_job(ferry_status: int) -> SearchIndexJob:
        def post(url, body, headers):
            lines = list(map(json.loads, body.splitlines()))
            statuses = [
                ferry_status if line["predictionlabel"] == "ferry" else 201
                for line in lines[1::2]
            ]
            for action, document, status in zip(lines[::2], lines[1::2], statuses):
                if status == 201:
                    (tmp_path / "taken" / action["index"]["_id"]).write_text(
                        json.dumps(document)
                    )
            return json.dumps(
                {
                    "items": [
                        {"index": {"status": status, "error": "no"}}
                        for status in statuses
                    ]
                }
            )

        records = Catalog(spark, str(tmp_path)).stream("tracking_records")
        service = search.SearchService("", post=post, first_pause=0)
        return SearchIndexJob(records, f"{tmp_path}/job", service=service).run()

    (tmp_path / "taken").mkdir()
    unreadable_record = {"partition_no": 99, "log_offset": 0}
    append_to_table(
        tmp_path,
        "tracking_records",
        [*read_table(awkward_dir, "tracking_records"), unreadable_record],
    )
    with pytest.raises(Exception, match="did not take"):
        run_job(429)
    job = run_job(400)

    rejects = dict(job.rejects.read().collect())
    documents = rows_of(job.index.read())
    accepted = {
        file.name: json.loads(file.read_text())
        for file in (tmp_path / "taken").iterdir()
    }
    assert (
        len(accepted) + len(rejects)
        == len(documents)
        == len(expected.messages(awkward_dir, "tracking_records")) + 1
    )
    for row in documents:
        assert rejects.get(row["doc_id"]) == {
            "ferry": 'refused: "no"',
            None: "unreadable",
        }.get(row["predictionlabel"])
        if sent := accepted.get(row["doc_id"]):
            assert sent["latitudelongitude"] == (
                None if row["lat"] is None else expected.pick(row, "lat", "lon")
            )
            assert sent["timestamp"] == (
                row["event_time"] and round(1000 * row["event_time"].timestamp())
            )


def test_kafka_topics_map_to_connector_columns_and_options(
    spark, tiny_dir, monkeypatch
):
    """The Kafka connector is not installed, so its reader and writer are stubbed to return the written rows."""

    def fake_save(writer, **options):
        calls.append(options)
        written_dfs.append(
            writer._df.selectExpr(
                "binary(key) key",
                "value",
                "0 partition",
                "0L offset",
                "now() timestamp",
            )
        )

    calls, written_dfs = [], []
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda reader, **options: calls.append(options) or written_dfs[0],
    )
    catalog = Catalog(spark, tiny_dir)
    kafka_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    records_df = catalog.table("tracking_records")
    topic = KafkaTopics.connect(
        spark, ["events", "alerts", "tracking"], kafka_options, catalog.registry
    ).tracking
    topic.append(records_df, batch_id=0)
    compared_columns = ("message_key", *TRACKING_FIELDS)
    source = topic.stream()
    assert_same_rows(
        source.rows(source.open())
        .select(*records_df.columns)
        .select(*compared_columns),
        rows_of(records_df.select(*compared_columns)),
    )
    read_options = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000000"}
    assert calls == [
        {"format": "kafka", "mode": "append", "topic": "tracking", **kafka_options},
        {"format": "kafka", "subscribe": "tracking", **read_options, **kafka_options},
    ]
