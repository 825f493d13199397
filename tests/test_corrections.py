"""Tests for jobs that correct earlier results: quarantine replay and review corrections."""

import json
from operator import itemgetter

import pytest

from shorelens.jobs.replay import REPLAYED_ORIGIN_SCHEMA, QuarantineReplay
from shorelens.operators.images import filter_events_with_files
from shorelens.plans import feeds
from shorelens.plans.inputs import classified_events
from shorelens.plans.sql import load_statements
from shorelens.schemas import MESSAGE_ID_COLUMNS
from shorelens.sinks.chat import Chat, IdempotentFolderTransport
from shorelens.sinks.search import INDEX_NAME, SearchService
from shorelens.sources.catalog import Catalog
from shorelens.sources.registry import SchemaRegistry
from shorelens.sources.topics import EventTopic
from shorelens.storage.lookup import BucketedTable
from shorelens.streaming.correction_delivery import CorrectionDeliveryJob
from shorelens.streaming.corrections import ReviewCorrectionJob
from tests.support import expected
from tests.support.awkward import CSV_HEADER
from tests.support.crashes import crash_before_commit
from tests.support.repairs import get_publishable_events
from tests.support.rows import (
    append_to_table,
    assert_same_rows,
    time_at,
    read_table,
    rows_of,
    run_sql,
)


def test_two_replays_publish_only_first_version_of_each_repaired_event(spark, data_dir):
    expected_by_origin = {}
    for run_no, replay_time in enumerate(
        [feeds.FIRST_REPLAY_TIME, time_at(days=9999)], start=1
    ):
        for origin, event in get_publishable_events(data_dir, replay_time).items():
            expected_by_origin.setdefault(
                origin,
                dict(
                    zip(["file_name", "row_no", *MESSAGE_ID_COLUMNS], origin),
                    run_no=run_no,
                    **event,
                ),
            )
    assert {row["run_no"] for row in expected_by_origin.values()} == {1, 2}
    assert_same_rows(
        feeds.quarantine_replay(spark, data_dir), expected_by_origin.values()
    )


def test_replay_is_idempotent_across_crashes_and_preserves_quarantine_reasons(
    spark, tiny_dir, tmp_path
):
    catalog = Catalog(spark, tiny_dir)
    records = [
        ("a.csv", *row)
        for row in enumerate([CSV_HEADER, "c,l,1,2,t,f", "short", '"open'])
    ]
    topic = EventTopic(
        spark, f"{tmp_path}/events", catalog.registry, REPLAYED_ORIGIN_SCHEMA
    )
    replay = QuarantineReplay(spark, str(tmp_path), catalog.registry, topic).admit(
        spark.createDataFrame(
            records, "file_name string, row_no long, raw_record string"
        ),
        catalog.table("event_messages").filter("false"),
    )
    replay_args = catalog.table("spool_repairs"), SchemaRegistry(
        catalog.table("late_schemas")
    )
    for table in ("outbox", "events", "remaining"):
        with crash_before_commit(table):
            replay.run(*replay_args)
    assert replay.run(*replay_args).topic.read().select(
        "row_no", "run_no"
    ).collect() == [(1, 1)]
    assert dict(replay.remaining.read().select("row_no", "reason").collect()) == {
        2: "field_count",
        3: "bad_quoting",
    }


def test_reviews_keep_each_event_in_exactly_one_table_across_batches_and_crashes(
    spark, awkward_dir, tmp_path
):
    def build_job() -> ReviewCorrectionJob:
        stream = Catalog(spark, str(tmp_path)).stream("image_reviews")
        return ReviewCorrectionJob(stream, catalog.images(), f"{tmp_path}/job").load(
            classified_df
        )

    def assert_each_event_routed_once(job: ReviewCorrectionJob) -> None:
        alerts, tracking = map(rows_of, job.tables())
        assert sorted(row["event_id"] for row in alerts + tracking) == sorted(
            path_by_event_id
        )
        assert all(
            row["image_bytes"]
            == expected.photos(awkward_dir)[path_by_event_id[row["event_id"]]]
            for row in alerts
        )
        assert {row["label"] for row in alerts} == {"speedboat"} - {
            row["label"] for row in tracking
        }

    catalog = Catalog(spark, awkward_dir)
    reviews = read_table(awkward_dir, "image_reviews")
    classified_df = filter_events_with_files(
        classified_events(catalog), catalog.table("image_files")
    )
    path_by_event_id = dict(classified_df.select("event_id", "source_file").collect())
    append_to_table(tmp_path, "image_reviews", reviews[:80])
    with crash_before_commit("truths"):
        build_job().run()
    with crash_before_commit("tracking"):
        build_job().run()
    assert_each_event_routed_once(build_job())
    append_to_table(tmp_path, "image_reviews", reviews[60:])
    assert_each_event_routed_once(job := build_job().run())
    assert_same_rows(
        job.corrections(),
        run_sql(awkward_dir, load_statements()["review_correction_job"]),
    )


def read_chat_messages(chat_dir) -> list[dict]:
    return sorted(
        (json.loads(file.read_text()) for file in chat_dir.glob("*.json")),
        key=itemgetter("received_ns"),
    )


def test_corrections_are_delivered_exactly_once_in_order_across_batches_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_job() -> CorrectionDeliveryJob:
        stream = Catalog(spark, str(tmp_path)).stream("image_reviews")
        transport = IdempotentFolderTransport(f"{tmp_path}/chat")
        job = CorrectionDeliveryJob(
            stream, catalog.images(), Chat("watch"), transport, f"{tmp_path}/job"
        )
        return job.load(
            filter_events_with_files(
                classified_events(catalog), catalog.table("image_files")
            )
        ).run()

    monkeypatch.setattr(BucketedTable, "ROWS_PER_BUCKET", 40)
    catalog = Catalog(spark, awkward_dir)
    reviews = sorted(
        read_table(awkward_dir, "image_reviews"),
        key=itemgetter("reviewed_at", "review_id"),
    )
    append_to_table(tmp_path, "image_reviews", reviews[:80])
    # The first crash happens after the chat receives the requests but before the receipts are committed.
    for table in ("receipts/0", "log"):
        with crash_before_commit(table):
            run_job()
    append_to_table(tmp_path, "image_reviews", reviews[60:])
    with crash_before_commit("index"):
        run_job()

    job = run_job()
    expected_rows = run_sql(awkward_dir, load_statements()["correction_delivery"])
    assert_same_rows(job.deliveries(), expected_rows)
    documents = rows_of(job.documents())
    assert len({row["event_id"] for row in documents}) == len(documents)
    assert "speedboat" not in {row["predictionlabel"] for row in documents}

    review_positions = {
        review["review_id"]: position for position, review in enumerate(reviews)
    }
    expected_by_request_id = {
        "event-{event_id}+review-{review_id}".format(**row): row
        for row in expected_rows
        if row["chat_action"]
    }
    received = [
        (expected_by_request_id.pop(request["request_id"]), request)
        for request in read_chat_messages(tmp_path / "chat")
    ]
    assert not expected_by_request_id and {
        row["chat_action"] for row, _ in received
    } == {"alert", "retraction"}
    last_position_by_event = {}
    for row, request in received:
        assert request.get("withdraws") == (
            f"event-{row['event_id']}" if row["chat_action"] == "retraction" else None
        )
        assert (
            last_position_by_event.get(row["event_id"], -1)
            < review_positions[row["review_id"]]
        )
        last_position_by_event[row["event_id"]] = review_positions[row["review_id"]]


@pytest.mark.parametrize(
    ("content", "place", "name", "posted"),
    [
        (b"photo", ["3 AS partition_no", "40 AS log_offset"], "3+40", "delete index "),
        (b"", [], "event-7", "index delete index "),
    ],
)
def test_single_event_corrections_match_hand_computed_results(
    spark, tmp_path, content, place, name, posted
):
    def fake_post(url, body, headers):
        (action,) = json.loads(body.splitlines()[0])
        with (tmp_path / "posted").open("a") as call_log:
            call_log.write(f"{action} ")
        result = (
            {"status": 404, "result": "not_found"}
            if action == "delete"
            else {"status": 400}
        )
        return json.dumps({"items": [{action: result}]})

    def add_reviews(*reviews: tuple[int, str]) -> None:
        rows = [
            dict(
                review_id=hour,
                path="a",
                reviewed_at=time_at(hours=hour),
                true_label=label,
            )
            for hour, label in reviews
        ]
        append_to_table(tmp_path, "image_reviews", rows)

    event = dict(
        event_id=7,
        camera_id="c",
        location="Mole",
        latitude="41.2",
        longitude="2",
        timestamp="noon",
    )
    append_to_table(tmp_path, "camera_events", [event | {"source_file": "a"}])
    append_to_table(tmp_path, "image_files", [{"path": "a", "content": content}])
    add_reviews((1, "kayak"), (2, "ferry"), (3, None), (5, "speedboat"))
    catalog = Catalog(spark, str(tmp_path))
    chat_args = (Chat("watch"), IdempotentFolderTransport(f"{tmp_path}/chat"))
    service = SearchService("", post=fake_post)
    job = CorrectionDeliveryJob(
        catalog.stream("image_reviews"),
        catalog.images(),
        *chat_args,
        f"{tmp_path}/job",
        service,
    )
    job.load(
        catalog.table("camera_events").selectExpr(
            "*", "'kayak' AS label", "50F AS probability", *place
        )
    )
    assert job.run().documents().isEmpty()

    add_reviews((4, "outdated"), (6, "yawl"))
    alert, retraction = ("alert", "retraction") if content else (None, None)
    assert sorted(
        job.run()
        .log.read()
        .select("review_id", "old_label", "index_action", "chat_action")
        .collect()
    ) == [
        (2, "kayak", "update", None),
        (5, "ferry", "delete", alert),
        (6, "speedboat", "insert", retraction),
    ]
    assert job.documents().select("predictionlabel", "lat", "event_time").collect() == [
        ("yawl", 41.2, None)
    ]
    assert [
        request.get("withdraws") for request in read_chat_messages(tmp_path / "chat")
    ] == [None, name] * bool(content)
    assert (tmp_path / "posted").read_text() == posted
    assert set(job.rejects.read().select("destination", "id").collect()) == {
        ("index", f"{INDEX_NAME}+{name}")
    }
