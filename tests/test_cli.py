import json
import os
import signal
import threading
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from shorelens.cli import main
from shorelens.plans import all_queries
from tests.support import expected, networks
from tests.support.awkward import CSV_HEADER
from tests.support.formats import make_solid_color_jpeg
from tests.support.rows import append_to_table, time_at, read_table


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_query_writes_output_and_refuses_to_overwrite(spark, tiny_dir, tmp_path):
    arguments = [
        "query",
        "top_prediction",
        "--data",
        tiny_dir,
        "--output",
        f"{tmp_path}/result",
    ]
    main(arguments)
    with pytest.raises(Exception, match="already exists"):
        main(arguments)
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()


def test_watch_alerts_on_new_file_and_stops_on_sigterm(spark, tiny_dir, tmp_path):
    path = next(
        path
        for path in expected.photos(tiny_dir)
        if expected.classify_photo(tiny_dir, path).outcome == "alert"
    )

    def write_input_and_stop_after_delivery() -> None:
        (tmp_path / "input").mkdir(exist_ok=True)
        (tmp_path / "input/new.tmp").write_text(
            f"{CSV_HEADER}\nc1,North Mole,41.2,-33.6,noon,{path}\n"
        )
        (tmp_path / "input/new.tmp").rename(tmp_path / "input/new.csv")
        deadline = time.monotonic() + 180
        while (
            not any(map(len, map(pq.read_table, tmp_path.glob(log_glob))))
            and time.monotonic() < deadline
        ):
            if finished.wait(0.2):
                return
        os.kill(os.getpid(), signal.SIGTERM)

    finished = threading.Event()
    log_glob = "state/delivery/log/batch_id=*/*.parquet"
    threading.Thread(target=write_input_and_stop_after_delivery).start()
    try:
        path_args = [
            "--spool",
            str(tmp_path),
            "--data",
            tiny_dir,
            "--state",
            f"{tmp_path}/state",
        ]
        main(["watch", *path_args, "--interval", "1 second"])
    finally:
        finished.set()
    (transcript,) = (tmp_path / "state/chat").iterdir()
    assert (
        "This speedboat has been detected by the camera installed in North Mole at noon"
        in transcript.read_text()
    )
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["detect"], "alerts"),
        (["deliver"], "log"),
        (["index"], "index"),
        (["monitor", "surges"], "periods"),
    ],
)
def test_standalone_jobs_process_backlog(spark, tiny_dir, tmp_path, command, table):
    main([*command, "--data", tiny_dir, "--state", str(tmp_path), "--once"])
    assert not spark.read.parquet(f"{tmp_path}/{table}").isEmpty()


def test_backfill_runs_with_trained_model(spark, tiny_dir, tmp_path):
    main(["train", "--data", tiny_dir, "--output", f"{tmp_path}/model"])
    main(
        [
            "backfill",
            "--data",
            tiny_dir,
            "--models",
            f"{tmp_path}/model",
            "--output",
            f"{tmp_path}/found",
        ]
    )
    assert not spark.read.parquet(f"{tmp_path}/found/tracking").isEmpty()


def test_stages_and_monitors_chain_through_topic_tables(spark, tiny_dir, tmp_path):
    path_by_outcome = {
        expected.classify_photo(tiny_dir, path).outcome: path
        for path in [*expected.photos(tiny_dir), "lost.jpg"]
    }
    records = [
        f"c1,Mole,41.2,-33.6,2024-02-05T10:00:00Z,{path_by_outcome[outcome]}"
        for outcome in ("alert", "tracked", "missing")
    ]
    (tmp_path / "input").mkdir()
    (tmp_path / "input/new.txt").write_text("\n".join([CSV_HEADER, *records]))
    commands = {
        "ingest": [
            "ingest",
            "--spool",
            str(tmp_path),
            "--pattern",
            r".*\.txt",
            "--data",
            tiny_dir,
        ],
        "detect": ["detect", "--data", tiny_dir],
        "deliver": ["deliver"],
        "index": ["index"],
        "hourly": ["monitor", "hourly-statistics"],
        "outcomes": ["monitor", "detections", "--detection", f"{tmp_path}/detect"],
    }
    for name, command in commands.items():
        main(
            [
                *command,
                "--topic-folder",
                f"{tmp_path}/topics",
                "--state",
                f"{tmp_path}/{name}",
                "--once",
            ]
        )
    expected_counts = {
        "deliver/log": 1,
        "index/index": 1,
        "hourly/totals": 1,
        "detect/log": 4,
        "outcomes/totals": 5,
    }
    assert {
        table: spark.read.parquet(f"{tmp_path}/{table}").count()
        for table in expected_counts
    } == expected_counts


def test_uploaded_photos_and_replayed_records_reach_chat_and_index_through_framed_topics(
    spark, tiny_dir, tmp_path
):
    def run_command(command: str, *options: str) -> None:
        topic_args = ["--topic-folder", f"{tmp_path}/topics", "--framed"]
        main(
            [
                command,
                "--data",
                str(tmp_path),
                *topic_args,
                "--state",
                f"{tmp_path}/{command}",
                *options,
            ]
        )

    (tmp_path / "input").mkdir()
    (tmp_path / "uploads").mkdir()
    path_by_outcome = {
        expected.classify_photo(tiny_dir, path).outcome: path
        for path in expected.photos(tiny_dir)
    }
    for outcome in ("alert", "tracked"):
        (tmp_path / "uploads" / outcome).write_bytes(
            expected.photos(tiny_dir)[path_by_outcome[outcome]]
        )
    alert_record, tracked_record = (
        f"c1,Mole,41.2,-33.6,noon,/srv/shots/{outcome}"
        for outcome in ("alert", "tracked")
    )
    (tmp_path / "input/sound.csv").write_text(
        "\n".join([CSV_HEADER, alert_record, tracked_record])
    )
    (tmp_path / "input/faulty.csv").write_text(
        "\n".join([CSV_HEADER, alert_record, "cut short"])
    )
    repair = {
        "repair_id": 1,
        "file_name": "faulty.csv",
        "row_no": 2,
        "repaired_at": time_at(),
        "new_record": tracked_record,
    }
    append_to_table(tmp_path, "spool_repairs", [repair])
    for table in ("writer_schemas", "classifier_models"):
        append_to_table(tmp_path, table, read_table(tiny_dir, table))

    main(
        [
            "register-schema",
            "alerts-value",
            "--registry",
            f"{tmp_path}/writer_schemas.parquet",
        ]
    )
    main(
        [
            "gather",
            "--uploads",
            f"{tmp_path}/uploads",
            "--state",
            f"{tmp_path}/gather",
            "--once",
        ]
    )
    run_command("ingest", "--spool", str(tmp_path), "--once")
    for _ in range(2):
        run_command("replay", "--ingest", f"{tmp_path}/ingest")
    run_command(
        "detect",
        "--photo-table",
        f"{tmp_path}/gather/photos",
        "--expire-after",
        "0",
        "--once",
    )
    run_command("deliver", "--chat-rate", "50", "--once")
    run_command("index", "--once")
    sent_requests = [
        json.loads(line)
        for file in tmp_path.glob("deliver/chat/*")
        for line in file.read_text().splitlines()
    ]
    documents = spark.read.parquet(f"{tmp_path}/index/index").select("doc_id").collect()
    assert (
        len({request["request_id"] for request in sent_requests})
        == len(sent_requests)
        == len(set(documents))
        == len(documents)
        == 2
    )


def test_onnx_model_runs_with_custom_output_and_preprocessing(spark, tmp_path):
    weights = networks.make_cnn_weights(n_classes=9)
    (tmp_path / "network.onnx").write_bytes(networks.build_cnn_model(weights))
    (tmp_path / "labels.txt").write_text("\n".join(map(str, range(9))))
    append_to_table(
        tmp_path,
        "image_files",
        [{"path": "grey", "content": make_solid_color_jpeg(8, 8, [200])}],
    )
    append_to_table(tmp_path, "camera_events", [{"event_id": 1, "source_file": "grey"}])
    options = "--onnx-output logits --logits --mean 100 120 250 --scale 1 2 0.5".split()
    options += ["--onnx", f"{tmp_path}/network.onnx", f"{tmp_path}/labels.txt"]
    main(
        ["backfill", "--data", str(tmp_path), "--output", f"{tmp_path}/found", *options]
    )
    scores = networks.compute_cnn_scores(
        weights, np.full((224, 224, 3), (100, 40, -100))
    )
    (row,) = spark.read.parquet(f"{tmp_path}/found/outcomes").collect()
    assert (row.label, row.probability) == (
        str(scores.argmax()),
        pytest.approx(100 * scores.max(), rel=1e-3),
    )
