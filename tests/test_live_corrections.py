"""Tests for applying corrections to a running pipeline, using synthetic events and reviews."""

import json

import pytest

from shorelens.cli import main
from shorelens.operators.detection import Detector
from shorelens.sinks.chat import Chat, IdempotentFolderTransport
from shorelens.sinks.search import INDEX_NAME, SearchService
from shorelens.sources.catalog import Catalog
from shorelens.sources.spool import SpoolFolders
from shorelens.streaming.live_corrections import LiveCorrectionJob, StageFolders
from shorelens.streaming.system import CoastWatch
from tests.support import expected
from tests.support.awkward import CSV_HEADER
from tests.support.crashes import crash_before_commit
from tests.support.rows import append_to_table, time_at, read_table
from tests.test_corrections import read_chat_messages


@pytest.fixture(scope="module")
def paths(tiny_dir) -> dict[str, str]:
    return {
        expected.classify_photo(tiny_dir, path).outcome: path
        for path in expected.photos(tiny_dir)
    }


def drop(spool_dir, **photo_by_location: str) -> None:
    (spool_dir / "input").mkdir(exist_ok=True)
    records = [
        f"c1,{location},41.2,-33.6,noon,{path}"
        for location, path in photo_by_location.items()
    ]
    (spool_dir / "input/new.csv").write_text("\n".join([CSV_HEADER, *records]))


def add_review(data_dir, review_id: int, path: str, true_label: str) -> None:
    row = dict(
        review_id=review_id,
        path=path,
        reviewed_at=time_at(hours=review_id),
        true_label=true_label,
    )
    append_to_table(data_dir, "image_reviews", [row])


def test_corrections_wait_for_upstream_commit_and_apply_once_to_later_events(
    spark, tiny_dir, tmp_path, paths
):
    def fake_bulk_post(url, body, headers):
        lines = map(json.loads, body.splitlines())
        items = []
        for action in lines:
            ((operation, metadata),) = action.items()
            label = "" if operation == "delete" else next(lines)["predictionlabel"]
            (tmp_path / "service" / metadata["_id"]).write_text(label)
            items.append({operation: {"status": 200}})
        return json.dumps({"items": items})

    def run_corrections() -> LiveCorrectionJob:
        reviews_df = Catalog(spark, str(tmp_path)).stream("image_reviews")
        stages = StageFolders.under(f"{tmp_path}/watch")
        return LiveCorrectionJob(
            reviews_df, stages, catalog.images(), *chat_args, f"{tmp_path}/job", service
        ).run()

    (tmp_path / "service").mkdir()
    catalog = Catalog(spark, tiny_dir)
    service = SearchService("", post=fake_bulk_post)
    chat_args = (Chat("watch"), IdempotentFolderTransport(f"{tmp_path}/chat"))
    detector = Detector(catalog.images(), catalog.model())
    system = CoastWatch(
        spark,
        SpoolFolders.under(str(tmp_path)),
        detector,
        *chat_args,
        f"{tmp_path}/watch",
        service,
    )
    drop(tmp_path, Mole=paths["alert"], Pier=paths["tracked"], Nowhere="lost.jpg")
    add_review(tmp_path, 1, paths["alert"], "dinghy")
    add_review(tmp_path, 2, paths["tracked"], "speedboat")
    system.ingest.run()
    system.detection.run()
    # The indexing job will repost its document on restart, which would overwrite any correction applied now.
    with crash_before_commit("indexing/rejects"):
        system.indexing.run()
    assert (
        run_corrections().waiting().count() == 2
        and read_chat_messages(tmp_path / "chat") == []
    )

    predictions = {
        path: expected.classify_photo(tiny_dir, path)
        for path in expected.photos(tiny_dir)
    }
    unreviewed_path = next(
        path
        for path, prediction in predictions.items()
        if prediction.outcome == "tracked"
    )
    drop(tmp_path, Cape=paths["alert"], Bay=unreviewed_path)
    add_review(tmp_path, 3, paths["alert"], "raft")
    system.run()
    with crash_before_commit("job/log"):
        run_corrections()
    job = run_corrections()

    log_df = job.log.read().select(
        "review_id", "old_label", "index_action", "chat_action"
    )
    assert job.waiting().isEmpty() and sorted(log_df.collect()) == [
        *[(1, "speedboat", "insert", "retraction")] * 2,
        (2, predictions[paths["tracked"]].label, "delete", "alert"),
        *[(3, "dinghy", "update", None)] * 2,
    ]
    documents = job.documents().collect()
    labels = sorted((row.locationname, row.predictionlabel) for row in documents)
    assert labels == [
        ("Bay", predictions[unreviewed_path].label),
        ("Cape", "raft"),
        ("Mole", "raft"),
    ]
    indexed_labels = {
        file.name: file.read_text()
        for file in (tmp_path / "service").iterdir()
        if file.read_text()
    }
    assert indexed_labels == {row.doc_id: row.predictionlabel for row in documents}

    received = read_chat_messages(tmp_path / "chat")
    original_ids = {request["request_id"] for request in received[:2]}
    assert len(received) == 5 and {
        request.get("withdraws") for request in received[2:]
    } == {None, *original_ids}
    assert {
        indexed_labels[f"{INDEX_NAME}+{request_id}"] for request_id in original_ids
    } == {"raft"}


def test_correct_command_applies_corrections_end_to_end(
    spark, tiny_dir, tmp_path, paths
):
    for table in ("image_files", "classifier_models"):
        append_to_table(tmp_path, table, read_table(tiny_dir, table))
    drop(tmp_path, Pier=paths["tracked"])
    add_review(tmp_path, 1, paths["tracked"], "gunboat")
    common_args = [
        "--data",
        str(tmp_path),
        "--watch-list",
        "speedboat",
        "gunboat",
        "--expire-after",
        "0",
        "--once",
    ]
    main(
        [
            "watch",
            "--spool",
            str(tmp_path),
            "--state",
            f"{tmp_path}/watch",
            *common_args,
        ]
    )
    main(
        [
            "correct",
            "--system",
            f"{tmp_path}/watch",
            "--state",
            f"{tmp_path}/job",
            *common_args,
        ]
    )
    (request,) = read_chat_messages(tmp_path / "job/chat")
    assert (
        request["caption"]
        == "This gunboat has been detected by the camera installed in Pier at noon"
    )
