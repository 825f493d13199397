import base64
import json
import uuid
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from shorelens.functions.tensors import Preprocessing
from shorelens.jobs.backfill import Backfill
from shorelens.operators.detection import Detector, UndecodableImageError
from shorelens.plans import detection
from shorelens.schemas import EVENT_SCHEMA, EVENT_FIELDS, MESSAGE_ID_COLUMNS, TRACKING
from shorelens.sinks.chat import Chat, FolderTransport
from shorelens.sources.catalog import Catalog
from shorelens.sources.images import ImageFolder
from shorelens.sources.spool import SpoolFolders
from shorelens.storage.tables import BatchTable
from shorelens.streaming.detection import (
    DetectionJob,
    DetectionOutputs,
    TopicDetectionJob,
)
from shorelens.streaming.statistics import DetectionMonitorJob
from shorelens.streaming.system import CoastWatch, summarize_file_outcomes
from tests.support import expected
from tests.support.crashes import crash_before_commit
from tests.support.expected import DECODER_TOLERANCE, pick
from tests.support.formats import make_corrupt_oversized_jpeg
from tests.support.rows import append_to_table, assert_same_rows, read_table, rows_of


@pytest.fixture(scope="module")
def catalog(spark, awkward_dir):
    return Catalog(spark, awkward_dir)


def test_backfill_accounts_for_every_event(spark, data_dir):
    assert_same_rows(
        detection.detection_backfill(spark, data_dir),
        [
            pick(event, "event_id", "camera_id")
            | expected.classify_photo(data_dir, event["source_file"])._asdict()
            for event in read_table(data_dir, "camera_events")
        ],
        DECODER_TOLERANCE,
    )


def test_backfill_row_counts_reconcile_and_rerun_is_idempotent(
    spark, catalog, tmp_path
):
    job = Backfill(spark, str(tmp_path))
    detector = Detector(catalog.images(), catalog.model())
    missing_df = job.run(catalog.table("camera_events"), detector).filter(
        "outcome = 'missing'"
    )
    tables = [job.alerts, job.tracking, job.rejects]
    first_run_rows = [rows_of(table.read()) for table in tables]
    event_ids = [
        row["event_id"]
        for rows in (*first_run_rows, rows_of(missing_df))
        for row in rows
    ]
    assert (
        all(first_run_rows)
        and len(event_ids)
        == len(set(event_ids))
        == catalog.table("camera_events").count()
    )

    job.run(catalog.table("camera_events"), detector)
    for table, rows in zip(tables, first_run_rows):
        assert_same_rows(table.read(), rows)


def test_strict_backfill_fails_before_writing(spark, catalog, tmp_path):
    strict_detector = Detector(
        catalog.images(), catalog.model(), fail_on_undecodable=True
    )
    with pytest.raises(UndecodableImageError, match="not a whole JPEG"):
        Backfill(spark, str(tmp_path)).run(
            catalog.table("camera_events"), strict_detector
        )
    assert not list(tmp_path.iterdir())


def test_only_stored_columns_are_joined_and_cached(spark, tiny_dir, tmp_path):
    class SpyDetector(Detector):
        def detect(self, events, known=None):
            input_columns.append(events.columns)
            return super().detect(events, known)

    # Synthetic events: a duplicated row, an all-null row, and a row without a photo.
    path = next(
        path
        for path in expected.photos(tiny_dir)
        if expected.classify_photo(tiny_dir, path).outcome == "tracked"
    )
    events = [(1, "gull", "unused", "cam", "Pier", "1", "2", "noon", path)] * 2
    events += [(None,) * 9, (2, None, None, "", "", "", "", "", "")]
    schema = f"Event_Id long, remark string, spare string, {EVENT_SCHEMA}"
    spark.createDataFrame(events, schema).write.parquet(f"{tmp_path}/events")

    input_columns = []
    catalog = Catalog(spark, tiny_dir)
    stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/events")
    detector = SpyDetector(catalog.images(), catalog.model())
    job = DetectionJob(stream, detector, f"{tmp_path}/job", carried="event_id long")
    job.tracking = BatchTable(
        spark, f"{tmp_path}/tracking", f"event_id long, remark string, {TRACKING}"
    )
    job.run()
    assert input_columns == [["Event_Id", "remark", *EVENT_FIELDS]]
    assert (
        job.tracking.read().select("event_id", "remark", "locationname").collect()
        == [(1, "gull", "Pier")] * 2
    )
    assert Counter(
        job.dropped.read().select("event_id", "source_file").collect()
    ) == Counter([(None, None), (2, "")])


def test_each_referenced_photo_is_scored_once(spark, catalog, awkward_dir, tmp_path):
    def score(tensors: np.ndarray) -> np.ndarray:
        (tmp_path / f"{uuid.uuid4().hex}.scored").write_text(str(len(tensors)))
        return np.ones((len(tensors), 1))

    def count_scored() -> int:
        return sum(int(file.read_text()) for file in tmp_path.glob("*.scored"))

    class CountingModel:
        labels, preprocessing = ("kayak",), Preprocessing(4, 4)

        def load(self):
            return score

    backfill_job = Backfill(spark, str(tmp_path))
    backfill_job.run(
        catalog.table("camera_events"),
        Detector(catalog.images(), CountingModel(), watch_list=["kayak"]),
    )
    referenced_paths = {
        event["source_file"] for event in read_table(awkward_dir, "camera_events")
    }
    assert count_scored() == len(
        referenced_paths & expected.pictures(awkward_dir).keys()
    )
    assert (
        backfill_job.tracking.read().isEmpty()
        and not backfill_job.alerts.read().isEmpty()
    )

    backfill_count = count_scored()
    stream = catalog.stream("camera_events", max_batch_bytes=1)
    detector = Detector(catalog.images(), CountingModel(), watch_list=["kayak"])
    streaming_job = DetectionJob(
        stream,
        detector,
        f"{tmp_path}/job",
        remember_verdicts=True,
        carried="event_id long",
    ).run()
    assert (
        len(streaming_job.alerts.batch_ids()) == 3
        and count_scored() == 2 * backfill_count
    )
    columns = ("event_id", "photo_message")
    assert_same_rows(
        streaming_job.alerts.read().select(*columns),
        rows_of(backfill_job.alerts.read().select(*columns)),
    )


def test_large_corrupt_photo_is_rejected_without_stopping_stream(
    spark, catalog, awkward_dir, tmp_path
):
    valid_path = next(
        path
        for path in expected.photos(awkward_dir)
        if expected.classify_photo(awkward_dir, path)[0] == "tracked"
    )
    photos = [
        make_corrupt_oversized_jpeg(30_000, [77] * 3),
        expected.photos(awkward_dir)[valid_path],
    ]
    live_catalog = Catalog(spark, str(tmp_path))
    for event_id, content in enumerate(photos):
        append_to_table(
            tmp_path, "image_files", [{"path": str(event_id), "content": content}]
        )
        append_to_table(
            tmp_path,
            "camera_events",
            [{"event_id": event_id, "source_file": str(event_id)}],
        )
    stream = live_catalog.stream("camera_events", max_batch_bytes=1)
    detector = Detector(live_catalog.images(), catalog.model())
    job = DetectionJob(
        stream, detector, f"{tmp_path}/job", carried="event_id long"
    ).run()
    assert job.rejects.read().select("event_id", "reason").collect() == [
        (0, "undecodable")
    ]
    assert job.tracking.read().select("event_id").collect() == [(1,)]


def test_streamed_messages_are_routed_to_one_output_each(spark, data_dir):
    result_df = detection.detection_job(spark, data_dir)
    expected_rows = []
    for message in expected.decode_messages(data_dir):
        outcome, label, probability = expected.classify_photo(
            data_dir, message["source_file"]
        )
        row = (
            dict.fromkeys(result_df.columns)
            | pick(message, *MESSAGE_ID_COLUMNS, "message_key")
            | {"label": label}
        )
        if outcome == "alert":
            digest = sha256(
                expected.photos(data_dir)[message["source_file"]]
            ).hexdigest()
            expected_rows.append(
                row
                | dict(
                    route="alert",
                    caption=expected.caption(label, message),
                    photo_sha256=digest,
                )
            )
        elif outcome == "tracked":
            row |= dict(
                locationname=message["location"],
                latitudelongitude="{latitude},{longitude}".format(**message),
            )
            expected_rows.append(
                row
                | dict(
                    route="tracking",
                    timestamp=message["timestamp"],
                    probability=probability,
                )
            )
    assert_same_rows(result_df, expected_rows, DECODER_TOLERANCE)


def test_crash_between_alert_and_tracking_writes_causes_no_loss_or_duplicates(
    spark, catalog, awkward_dir, tmp_path
):
    def run_job() -> TopicDetectionJob:
        source = Catalog(spark, str(tmp_path)).stream("event_messages")
        detector = Detector(catalog.images(), catalog.model())
        return TopicDetectionJob(
            source, catalog.registry, detector, str(tmp_path / "job")
        ).run()

    rows = read_table(awkward_dir, "event_messages")
    append_to_table(tmp_path, "event_messages", rows[:200])
    with crash_before_commit("tracking"):
        run_job()
    assert (tmp_path / "job/alerts/batch_id=0").exists()
    partial_outputs = DetectionOutputs(spark, f"{tmp_path}/job")
    assert (
        not DetectionMonitorJob(partial_outputs, f"{tmp_path}/monitor")
        .run()
        .unrouted()
        .isEmpty()
    )
    append_to_table(tmp_path, "event_messages", rows[100:])
    batch_ids = run_job().tracking.batch_ids()
    job = run_job()

    assert job.tracking.batch_ids() == batch_ids
    tables = {
        "alert": job.alerts,
        "tracked": job.tracking,
        "rejected": job.rejects,
        "unreadable": job.unreadable,
    }
    actual_rows = [
        pick(row, *MESSAGE_ID_COLUMNS) | {"outcome": row.get("reason", name)}
        for name, table in tables.items()
        for row in rows_of(table.read())
    ]
    expected_rows = [
        pick(row, *MESSAGE_ID_COLUMNS)
        | {
            "outcome": (
                expected.classify_photo(awkward_dir, row["source_file"])[0]
                if row["status"] == "ok"
                else row["status"]
            )
        }
        for row in expected.decode_messages(awkward_dir)
    ]
    assert_same_rows(
        actual_rows, [row for row in expected_rows if row["outcome"] != "missing"]
    )

    outcome_counts = Counter(row["outcome"] for row in expected_rows)
    n_matched = outcome_counts["alert"] + outcome_counts["tracked"]
    n_started = (
        n_matched + outcome_counts["undecodable"] + outcome_counts["no_prediction"]
    )
    assert dict(job.log.read().groupBy("stage").count().collect()) == {
        "started": n_started,
        "matched": n_matched,
    }
    assert job.dropped.read().count() == outcome_counts["missing"]
    monitor = DetectionMonitorJob(job, f"{tmp_path}/monitor").run()
    assert (
        monitor.statistics().selectExpr("sum(n_messages)").first()
        == (len(expected_rows),)
        and monitor.unrouted().isEmpty()
    )


def test_monitor_counts_every_message_by_outcome(spark, data_dir):
    probabilities_by_group = defaultdict(list)
    for raw_message, row in zip(
        expected.messages(data_dir, "event_messages"),
        expected.decode_messages(data_dir),
    ):
        is_readable = row["status"] == "ok"
        prediction = (
            expected.classify_photo(data_dir, row["source_file"])
            if is_readable
            else expected.DetectionResult("unreadable")
        )
        hour_start = raw_message["appended_at"].replace(
            minute=0, second=0, microsecond=0
        )
        probabilities_by_group[
            hour_start, row["location"], prediction.outcome, prediction.label
        ].append(prediction.probability)
    result_df = detection.live_detection_monitor(spark, data_dir)
    expected_rows = [
        (
            *key,
            len(values),
            *(
                None if None in values else float(agg_func(values))
                for agg_func in (min, np.mean, max)
            ),
        )
        for key, values in probabilities_by_group.items()
    ]
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row)) for row in expected_rows],
        DECODER_TOLERANCE,
    )


def test_job_picks_up_photos_and_schemas_added_after_creation(
    spark, catalog, awkward_dir, tmp_path
):
    live_catalog = Catalog(spark, str(tmp_path))
    for name in ("event_messages", "image_files", "writer_schemas"):
        append_to_table(tmp_path, name, [])
    detector = Detector(live_catalog.images(), catalog.model())
    job = TopicDetectionJob(
        live_catalog.stream("event_messages"),
        live_catalog.registry,
        detector,
        str(tmp_path / "job"),
    )
    for name in ("event_messages", "image_files", "writer_schemas"):
        append_to_table(tmp_path, name, read_table(awkward_dir, name))
    assert not job.run().tracking.read().isEmpty()


def test_image_folder_reads_only_normalized_file_paths_under_root(spark, tmp_path):
    (tmp_path / "photos/day").mkdir(parents=True)
    (tmp_path / "photos/day/a [1]%20.jpg").write_bytes(b"photo")
    (tmp_path / "photos/empty.jpg").touch()
    (tmp_path / "private").write_bytes(b"not for cameras")
    deep_path = "/".join(["d" * 200] * 6)
    (tmp_path / "photos" / deep_path).parent.mkdir(parents=True)
    (tmp_path / "photos" / deep_path).write_bytes(b"deep")
    expected_contents = {
        "/shots/day/a [1]%20.jpg": b"photo",
        "/shots/empty.jpg": b"",
        f"/shots/{deep_path}": b"deep",
    }
    invalid_paths = [
        "/shots/../private",
        f"{tmp_path}/private",
        "/shots//empty.jpg",
        "empty.jpg",
        "/shots/day",
        "/shots/\0",
    ]
    invalid_paths += [
        "/shots/empty.jpg/x",
        "/shots/" + "x" * 300,
        "/shots" + "/x" * 3000,
        "/shots/lost.jpg",
        "",
    ]
    paths_df = spark.createDataFrame(
        [(path,) for path in [*expected_contents, *invalid_paths]], "path string"
    )
    assert (
        dict(ImageFolder(f"{tmp_path}/photos", "/shots").fetch(paths_df).collect())
        == expected_contents
    )


def test_end_to_end_from_files_to_chat_and_index_with_crash_recovery(
    spark, catalog, awkward_dir, tmp_path
):
    def run_pipeline() -> CoastWatch:
        detector = Detector(
            ImageFolder(f"{tmp_path}/photos", "/srv/shots"), catalog.model()
        )
        chat = Chat("watch")
        transport = FolderTransport(f"{tmp_path}/chat")
        spool = SpoolFolders.under(str(tmp_path))
        return CoastWatch(
            spark, spool, detector, chat, transport, f"{tmp_path}/state"
        ).run()

    def write_file(relative_path: str, content: bytes) -> None:
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_bytes(content)

    for path, content in expected.photos(awkward_dir).items():
        write_file(path.replace("/srv/shots", "photos"), content or b"")
    files = sorted(
        (file["file_name"], file["content"])
        for file in read_table(awkward_dir, "spool_files")
    )
    for name, text in files[:3]:
        write_file(f"input/{name}", text.encode())
    with crash_before_commit("index"):
        run_pipeline()
    for name, text in files[3:]:
        write_file(f"input/{name}", text.encode())
    pipeline = run_pipeline()
    arrivals_df = pipeline.arrivals()

    expected_rows, expected_photos = [], []
    for event in expected.read_spooled_events(awkward_dir):
        outcome, label, probability = expected.classify_photo(
            awkward_dir, event["source_file"]
        )
        row = pick(event, "file_name", "row_no", "camera_id", "location") | {
            "label": label
        }
        if outcome == "alert":
            expected_rows.append(
                row
                | dict(
                    destination="chat",
                    caption=expected.caption(label, event),
                    probability=None,
                )
            )
            expected_photos.append(expected.photos(awkward_dir)[event["source_file"]])
        elif outcome == "tracked":
            expected_rows.append(
                row | dict(destination="index", caption=None, probability=probability)
            )
    assert_same_rows(
        arrivals_df.drop("lat", "lon", "event_time"), expected_rows, DECODER_TOLERANCE
    )
    sent_requests = [
        json.loads(line)
        for file in (tmp_path / "chat").iterdir()
        for line in file.read_text().splitlines()
    ]
    assert expected_photos and sorted(
        base64.b64decode(request["photo"]) for request in sent_requests
    ) == sorted(expected_photos)

    file_summaries = rows_of(summarize_file_outcomes(*pipeline.jobs))
    expected_counts = Counter(
        (row["file_name"], row["destination"]) for row in expected_rows
    )
    assert sorted(row["file_name"] for row in file_summaries) == [
        name for name, _ in files
    ]
    for row in file_summaries:
        assert (row["n_delivered"], row["n_indexed"]) == tuple(
            expected_counts[row["file_name"], destination]
            for destination in ("chat", "index")
        )
        assert row["n_published"] == sum(
            row[f"n_{status}"]
            for status in ("missing", "rejected", "delivered", "indexed")
        )
