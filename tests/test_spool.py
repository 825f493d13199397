import os
import random
from collections import Counter
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from shorelens.functions import csv
from shorelens.operators import spool
from shorelens.plans import feeds, health
from shorelens.schemas import EVENT_FIELDS
from shorelens.sources import listing
from shorelens.sources.spool import SpoolFolders
from shorelens.streaming import ingest
from shorelens.streaming.ingest import SpoolIngestJob, SpoolRoutingJob
from tests.support import expected
from tests.support.awkward import CSV_HEADER
from tests.support.crashes import crash_before_commit
from tests.support.formats import parse_csv_records
from tests.support.rows import assert_same_rows, read_table, rows_of


def drop(root: Path, files: dict[str, str]) -> SpoolFolders:
    (root / "input").mkdir(exist_ok=True)
    for name, content in files.items():
        (root / "input" / name).write_bytes(content.encode())
    return SpoolFolders.under(str(root))


def make_events_csv(*camera_ids: str) -> str:
    return "\n".join(
        [CSV_HEADER, *(f"{camera_id},l,1,2,t,f" for camera_id in camera_ids)]
    )


def test_csv_parsing_matches_reference_parser_on_random_input(spark):
    # Synthetic inputs, most of them deliberately malformed.
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        '"x,\n"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\ufeff",
        "\U0001f6a4",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(10))) for _ in range(4000)]
    files_df = spark.createDataFrame([(text,) for text in set(texts)], "text string")
    records_df = files_df.withColumn("all", csv.records("text")).selectExpr(
        "text", "posexplode(all) AS (place, raw)"
    )
    parsed_df = records_df.withColumns(
        {"is_sound": csv.has_valid_quoting("raw"), "values": csv.parse_fields("raw")}
    )
    assert_same_rows(
        parsed_df.selectExpr(
            "text", "place", "raw", "if(is_sound, values, NULL) AS values"
        ),
        [
            {"text": text, "place": position, "raw": raw, "values": values}
            for text in set(texts)
            for position, (raw, values) in enumerate(parse_csv_records(text))
        ],
    )


def test_large_field_and_large_file_are_read_without_truncation(spark):
    content = make_events_csv('"' + 'a""\n' * 200_000 + '"', *["c"] * 50_000)
    files_df = spark.createDataFrame(
        [("big.csv", content), ("small.csv", make_events_csv("c"))],
        ["file_name", "content"],
    )
    events_df = spool.events(
        spool.validate_files(files_df), large_file_bytes=1000
    ).selectExpr("*", "spark_partition_id() task")
    agg_exprs = (
        "count(*)",
        "max(length(camera_id))",
        "count(DISTINCT task) FILTER (WHERE file_name = 'big.csv')",
    )
    assert tuple(events_df.selectExpr(*agg_exprs).first()) == (50_002, 600_000, 4)


def test_header_schemas(spark, data_dir):
    files = [
        file
        for file in read_table(data_dir, "spool_files")
        if file["file_name"].endswith(".csv")
    ]
    assert_same_rows(
        feeds.spool_header_schemas(spark, data_dir),
        [
            {
                "file_name": file["file_name"],
                "column_no": column_no,
                "column_name": name,
                "data_type": "string",
                "is_event_field": name in EVENT_FIELDS,
                "is_key": name == "camera_id",
            }
            for file in files
            for _, header in parse_csv_records(file["content"])[:1]
            for column_no, name in enumerate(header or [], start=1)
        ],
    )


def test_quarantine_keeps_all_records_of_invalid_files_and_flags_errors(
    spark, data_dir
):
    expected_rows = []
    for file in read_table(data_dir, "spool_files"):
        if (
            not file["file_name"].endswith(".csv")
            or expected.get_file_error(file["content"]) is None
        ):
            continue
        records = parse_csv_records(file["content"]) or [("", [])]
        for row_no, (raw, values) in enumerate(records):
            if values is None:
                problem = "bad_quoting"
            elif row_no == 0:
                problem = "bad_header" if expected.is_invalid_header(values) else None
            else:
                field_count_diff = len(values) - len(records[0][1])
                problem = (
                    "too_few_fields"
                    if field_count_diff < 0
                    else "too_many_fields" if field_count_diff > 0 else None
                )
            n_fields = None if values is None else len(values)
            expected_rows.append(
                dict(
                    file_name=file["file_name"],
                    row_no=row_no,
                    raw_record=raw,
                    n_fields=n_fields,
                    problem=problem,
                )
            )
    assert_same_rows(feeds.spool_quarantine(spark, data_dir), expected_rows)


def test_orphan_images_are_not_referenced_by_any_feed(spark, data_dir):
    events = read_table(data_dir, "camera_events") + expected.decode_messages(data_dir)
    referenced_paths = {
        event["source_file"]
        for event in events + expected.read_spooled_events(data_dir)
    }
    assert_same_rows(
        health.orphan_images(spark, data_dir),
        [
            {
                **expected.pick(file, "path", "modified_at"),
                "size_bytes": None if content is None else len(content),
            }
            for file in read_table(data_dir, "image_files")
            if file["path"] not in referenced_paths
            for content in [file["content"]]
        ],
    )


def test_duplicate_uploads_reference_the_original_file(spark, data_dir):
    event_counts = Counter(
        event["file_name"] for event in expected.read_spooled_events(data_dir)
    )
    originals, expected_rows = {}, []
    for file in sorted(
        read_table(data_dir, "spool_files"), key=itemgetter("modified_at", "file_name")
    ):
        name = file["file_name"]
        if (
            event_counts[name]
            and (original := originals.setdefault(file.pop("content"), name)) != name
        ):
            expected_rows.append(
                file | {"original_name": original, "n_events": event_counts[name]}
            )
    assert expected_rows
    assert_same_rows(health.repeated_spool_uploads(spark, data_dir), expected_rows)


def test_ingest_publishes_valid_files_and_routes_each_file_by_status(
    spark, data_dir, tmp_path
):
    files = {
        file["file_name"]: file["content"]
        for file in read_table(data_dir, "spool_files")
    }
    job = SpoolIngestJob(
        spark, drop(tmp_path, files), str(tmp_path / "job"), max_batch_files=120
    ).run()

    events = expected.read_spooled_events(data_dir)
    assert_same_rows(
        job.topic.read().select("file_name", "row_no", "message_key", *EVENT_FIELDS),
        [event | {"message_key": event["camera_id"]} for event in events],
    )
    expected_rows = []
    for name, content in files.items():
        reason = expected.get_file_error(content) if name.endswith(".csv") else None
        folder = (
            "input" if not name.endswith(".csv") else "error" if reason else "finished"
        )
        assert (tmp_path / folder / name).read_bytes() == content.encode()
        n_events = sum(event["file_name"] == name for event in events)
        expected_rows.append(
            dict(
                file_name=name,
                folder=folder,
                reason=reason,
                n_events=n_events,
                size_bytes=len(content.encode()),
            )
        )
    assert_same_rows(job.report(), expected_rows)
    assert sum(
        len(list((tmp_path / folder).iterdir()))
        for folder in ("input", "finished", "error")
    ) == len(files)


@pytest.mark.parametrize(
    "limits",
    [{"max_batch_files": 7}, {"max_batch_bytes": 7 * len(make_events_csv("c"))}],
)
def test_backlog_is_paginated_and_processed_oldest_first_across_a_crash(
    spark, tmp_path, monkeypatch, limits
):
    def run_job() -> SpoolRoutingJob:
        return SpoolRoutingJob(spark, folders, str(tmp_path / "job"), **limits).run()

    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 3)
    names = [f"{number}.csv" for number in random.Random(0).sample(range(100), 20)]
    folders = drop(tmp_path, dict.fromkeys(names, make_events_csv("c")))
    for mtime, name in enumerate(names):
        os.utime(tmp_path / "input" / name, (mtime, mtime))
    with crash_before_commit("dispositions"):
        run_job()
    drop(tmp_path, {"later.csv": make_events_csv("c")})
    batch_id_by_file = dict(
        run_job()
        .dispositions.with_batch_ids()
        .select("file_name", "batch_id")
        .collect()
    )
    assert batch_id_by_file == {
        name: index // 7 for index, name in enumerate(names)
    } | {"later.csv": 3}


def test_non_local_folder_listing_is_paginated_through_hadoop(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 2)
    drop(tmp_path, files := {"a b.csv": "x", "_hidden": "xy", ".empty": ""})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.coast.link./spool", tmp_path.as_uri()
    )
    with listing.listed(spark, "viewfs://coast/spool/input") as listing_df:
        assert dict(listing_df.select("file_name", "size_bytes").collect()) == {
            name: len(files[name]) for name in files
        }


def test_empty_input_folder_produces_no_output(spark, tmp_path):
    job = SpoolIngestJob(spark, drop(tmp_path, {}), str(tmp_path / "job")).run()
    assert job.topic.read().isEmpty() and job.report().isEmpty()


def test_restarts_publish_each_file_exactly_once_even_if_its_name_is_reused(
    spark, tmp_path
):
    def run_job() -> SpoolIngestJob:
        return SpoolIngestJob(spark, folders, str(tmp_path / "job")).run()

    def move_then_fail(*args, **kwargs):
        original_move_files(*args, **kwargs)
        raise OSError("power cut")

    folders = drop(tmp_path, {"a.csv": make_events_csv("x", "x", "y")})
    original_move_files = ingest.move_files
    with crash_before_commit("dispositions"):
        run_job()
    assert (tmp_path / "input/a.csv").exists()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(ingest, "move_files", move_then_fail)
        run_job()

    drop(tmp_path, {"a.csv": make_events_csv("x")})
    batch_ids = run_job().dispositions.batch_ids()
    job = run_job()
    assert job.dispositions.batch_ids() == batch_ids
    published_rows = rows_of(
        job.topic.read().filter("camera_id = 'x'").orderBy("log_offset")
    )
    assert [row["row_no"] for row in published_rows] == [1, 2, 1]
    assert [
        file.read_text() for file in sorted((tmp_path / "finished").rglob("a.csv"))
    ] == [
        make_events_csv("x", "x", "y"),
        make_events_csv("x"),
    ]


def test_invalid_files_with_the_same_name_are_identified_by_error_folder_path(
    spark, tmp_path
):
    for content in ("first", "second"):
        SpoolIngestJob(
            spark, drop(tmp_path, {"a.csv": content}), f"{tmp_path}/job"
        ).run()
    records = dict(
        ingest.read_quarantined_uploads(spark, f"{tmp_path}/job")
        .select("file_name", "raw_record")
        .collect()
    )
    assert records == {
        name: (tmp_path / "error" / name).read_text()
        for name in ("a.csv", "batch-1/a.csv")
    }


def test_expiry_retains_only_the_latest_listing(spark, tmp_path):
    job = SpoolRoutingJob(spark, drop(tmp_path, {}), f"{tmp_path}/job").expiring(
        timedelta(0)
    )
    for files in (
        {"a.csv": make_events_csv("x")},
        {},
        {"b.csv": make_events_csv("x")},
        {},
        {},
    ):
        drop(tmp_path, files)
        job.run()
    assert dict(
        job.dispositions.with_batch_ids().select("file_name", "batch_id").collect()
    ) == {"a.csv": 0, "b.csv": 1}
    assert [
        any(listing_dir.iterdir())
        for listing_dir in sorted(tmp_path.glob("job/listings/*"))
    ] == [False, True]
