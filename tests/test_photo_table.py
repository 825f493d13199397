"""Tests for photo table ingestion and selective reads, using synthetic photo bytes."""

import os
import random
from collections import Counter
from itertools import batched
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import DataFrame, DataFrameReader

from shorelens.operators.detection import Detector
from shorelens.operators.joins import only_named
from shorelens.sources.catalog import Catalog
from shorelens.sources.images import PhotoTable
from shorelens.storage.lookup import BlobTable, BucketedTable
from shorelens.streaming.detection import DetectionJob
from shorelens.streaming.photos import PhotoImportJob, PhotoIngestJob
from tests.support import expected
from tests.support.crashes import crash_before_commit
from tests.support.passes import with_row_counter, count_spark_jobs
from tests.support.rows import append_to_table


def upload_files(folder: Path, files: dict[str, bytes]) -> dict[str, bytes]:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return {f"/shots/{name}": content for name, content in files.items()}


def make_string_df(spark, column: str, *values) -> DataFrame:
    return spark.createDataFrame(
        [(str(value),) for value in values], f"{column} string"
    )


def bytes_behind(rows: DataFrame) -> int:
    return sum(
        os.path.getsize(unquote(file.removeprefix("file:")))
        for file in rows.inputFiles()
    )


def test_ingests_uploads_exactly_once_across_crashes_and_reingests_modified_files(
    spark, tmp_path
):
    def run_job() -> PhotoIngestJob:
        return PhotoIngestJob(
            spark, str(upload_dir), "/shots/", f"{tmp_path}/job", max_batch_files=4
        ).run()

    upload_dir = tmp_path / "up loads%20"
    files = {
        "a.jpg": b"1",
        "A.jpg": b"1",
        "empty": b"",
        "_day/.hidden": b"2",
        "b/c/d/a+b [1]%20:é.JPG": b"3",
    }
    expected_photos = upload_files(upload_dir, files)
    reader = PhotoTable(spark, f"{tmp_path}/job/photos")
    (upload_dir / "b/loop").symlink_to(upload_dir)
    for table in ("listings", "files", "index"):
        with crash_before_commit(table):
            run_job()
    assert sorted(
        run_job().photos.read().select("path", "content").collect()
    ) == sorted(expected_photos.items())
    assert (
        run_job().photos.index.batch_ids() == [0, 1]
        and reader.fetch(make_string_df(spark, "path", "/shots/b/new")).isEmpty()
    )
    assert all(
        (upload_dir / name).read_bytes() == content for name, content in files.items()
    )

    expected_photos |= upload_files(upload_dir, {"a.jpg": b"the rest", "b/new": b"4"})
    assert sorted(
        run_job().photos.read().select("path", "content").collect()
    ) == sorted(expected_photos.items())
    assert sorted(
        reader.fetch(
            make_string_df(spark, "path", *expected_photos, "/shots/lost")
        ).collect()
    ) == sorted(expected_photos.items())


def test_small_batch_scan_size_stays_low_as_store_and_history_grow_tenfold(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def make_photo(photo_id: int) -> bytes:
        """Return a sample photo made unique by a JPEG comment. Every fourth photo triggers an alert."""
        jpeg = expected.photos(tiny_dir)[
            path_by_outcome["tracked" if photo_id % 4 else "alert"]
        ]
        return (
            jpeg[:2]
            + b"\xff\xfe\x04\x02"
            + random.Random(photo_id).randbytes(1024)
            + jpeg[2:]
        )

    def measure_bytes_read_and_stored(n_photos: int) -> tuple[int, int]:
        def append_events(photo_ids) -> None:
            append_to_table(
                base_dir,
                "camera_events",
                [{"event_id": i, "source_file": str(i)} for i in photo_ids],
            )

        base_dir = tmp_path / str(n_photos)
        scanned_dfs = []
        read_parquet = DataFrameReader.parquet
        for photo_ids in batched(range(n_photos), 100):
            append_to_table(
                base_dir,
                "image_files",
                [{"path": str(i), "content": make_photo(i)} for i in photo_ids],
            )
        append_events(range(2, n_photos))
        catalog = Catalog(spark, str(base_dir))
        detector = Detector(
            PhotoImportJob(catalog.stream("image_files"), f"{base_dir}/job")
            .run()
            .photos,
            model,
        )
        options = {"remember_verdicts": True, "carried": "event_id long"}
        job = DetectionJob(
            catalog.stream("camera_events"),
            detector,
            f"{base_dir}/job/detection",
            **options,
        ).run()

        # Two photos are new to the detector; the other two have cached results.
        append_events([0, 1, 300, 501])
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrameReader,
                "parquet",
                lambda *args: scanned_dfs.append(df := read_parquet(*args)) or df,
            )
            job.run()
        alerts_df = job.alerts.read_batch(1).select(
            "event_id", "photo_message.photo.contents"
        )
        assert (
            dict(alerts_df.collect()) == {0: make_photo(0), 300: make_photo(300)}
            and job.tracking.read_batch(1).count() == 2
        )
        stored_files = [
            *base_dir.glob("job/photos/**/*.parquet"),
            *base_dir.glob("job/detection/verdicts/**/*.parquet"),
        ]
        return sum(map(bytes_behind, scanned_dfs)), sum(
            map(os.path.getsize, stored_files)
        )

    monkeypatch.setattr(BucketedTable, "ROWS_PER_BUCKET", 500)
    monkeypatch.setattr(BlobTable, "FILE_BYTES", 100_000)
    path_by_outcome = {
        expected.classify_photo(tiny_dir, path).outcome: path
        for path in expected.photos(tiny_dir)
    }
    model = Catalog(spark, tiny_dir).model()
    (read_1x, _), (read_10x, stored_10x) = measure_bytes_read_and_stored(
        1000
    ), measure_bytes_read_and_stored(10_000)
    print(
        f"Four events cost {read_1x} bytes, and {read_10x} of {stored_10x} with ten times the store and history"
    )
    assert read_10x < 1.5 * read_1x and read_10x < stored_10x / 30


def test_fetch_scans_index_once(spark, tmp_path, monkeypatch):
    files = [{"path": str(i), "content": b"x" if i else None} for i in range(20)]
    append_to_table(tmp_path, "image_files", files)
    photos = (
        PhotoImportJob(
            Catalog(spark, str(tmp_path)).stream("image_files"), f"{tmp_path}/job"
        )
        .run()
        .photos
    )
    row_counter = spark.sparkContext.accumulator(0)
    original_scan = photos.index._scan
    monkeypatch.setattr(
        photos.index,
        "_scan",
        lambda parts: with_row_counter(original_scan(parts), row_counter),
    )
    assert dict(
        photos.fetch(make_string_df(spark, "path", 0, 1, "lost")).collect()
    ) == {"0": None, "1": b"x"}
    assert row_counter.value == len(files)


def test_fetch_estimates_broadcast_size_without_an_extra_job(
    spark, tmp_path, monkeypatch
):
    def spy_only_named(rows: DataFrame, keys_df: DataFrame, **kwargs) -> DataFrame:
        calls.append(
            (
                kwargs,
                count_spark_jobs(spark, lambda: only_named(rows, keys_df, **kwargs)),
            )
        )
        return only_named(rows, keys_df, **kwargs)

    calls = []
    table = BlobTable(spark, str(tmp_path), "key string, blob binary", "key", "blob")
    table.append(spark.range(8).selectExpr("string(id) AS key", "X'01' AS blob"), 0)
    monkeypatch.setattr("shorelens.storage.lookup.only_named", spy_only_named)
    assert table.find(make_string_df(spark, "key", *range(8))).count() == 8
    expected_size = sum(
        len(key) + len(file) + 64 for key, file in table.index.read().collect()
    )
    assert calls == [({"size": expected_size}, 0)]


def test_append_reads_written_files_once_and_scales_bucket_count_with_run_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BucketedTable, "ROWS_PER_BUCKET", 2)
    monkeypatch.setattr(BucketedTable, "RUNS_PER_FOLD", 4)
    schema = "key string, blob binary"
    table = BlobTable(spark, str(tmp_path), schema, "key", "blob")
    row_counter = spark.sparkContext.accumulator(0)
    read_batch = table._files.read_batch
    monkeypatch.setattr(
        table._files,
        "read_batch",
        lambda batch_id: with_row_counter(read_batch(batch_id), row_counter),
    )
    table.append(
        spark.createDataFrame(
            [("a", b"1"), ("a", b"1"), ("", b""), ("b", None), (None, b"3")], schema
        ),
        0,
    )
    assert row_counter.value == 5

    table.append(spark.createDataFrame([], schema), 1)
    retried_df = spark.createDataFrame([(key, b"4") for key in "cde"], schema)
    with crash_before_commit("index"):
        table.append(retried_df, 2)
    table.append(retried_df, 2)
    table.append(spark.createDataFrame([("a", b"5")], schema), 3)
    assert [table.index.note(batch_id)["n_buckets"] for batch_id in range(4)] == [
        4,
        1,
        2,
        4,
    ]


def test_lookup_handles_null_duplicate_and_overwritten_keys(spark, tmp_path):
    def lookup(*keys: str | None, **kwargs) -> Counter:
        result_df = table.find(
            spark.createDataFrame([(key,) for key in keys], "key string"), **kwargs
        )
        return Counter(map(tuple, result_df.collect()))

    schema = "key string, n int, blob binary"
    table = BlobTable(spark, str(tmp_path), schema, "key", "blob")
    first_batch = [
        ("a", 1, b"1"),
        ("a", 1, b"1"),
        ("", 2, b""),
        ("b", None, None),
        (None, 3, b"3"),
        (None, 4, None),
    ]
    table.append(spark.createDataFrame(first_batch, schema).coalesce(1), 0)
    table.append(spark.createDataFrame([("a", 5, None), ("b", 6, b"6")], schema), 1)
    assert lookup("a", "a", "", "b", None, "lost", before=1) == Counter(first_batch[:4])
    assert lookup("a", "a", "b", None) == Counter([("a", 5, None), ("b", 6, b"6")])
    assert not lookup()


@pytest.mark.parametrize("key_type", ["string", "int"])
def test_bucketed_table_finds_keys_across_runs_of_varying_size(
    spark, tmp_path, monkeypatch, key_type
):
    monkeypatch.setattr(BucketedTable, "ROWS_PER_BUCKET", 8)
    monkeypatch.setattr(BucketedTable, "RUNS_PER_FOLD", 3)
    table = BucketedTable(
        spark, str(tmp_path), f"key {key_type}, n bigint", {"n": "sum"}
    )
    sizes = [100, 0, 30, 3, 60]
    for batch_id, size in enumerate(sizes):
        table.add(spark.range(size).selectExpr("id AS key", "1 AS n"), batch_id)
    keys = [0, *random.Random(0).sample(range(1, 120), 5)]
    keys_df = make_string_df(spark, "key", *keys).selectExpr(f"CAST(key AS {key_type})")
    result_df = (
        table.read(among=keys_df).join(keys_df, "key").selectExpr("int(key)", "n")
    )
    assert dict(result_df.collect()) == {
        key: sum(key < size for size in sizes) for key in keys if key < max(sizes)
    }
    assert (
        table.read().count() == 100
        and len(result_df.inputFiles()) < len(table.read().inputFiles()) / 2
    )


@pytest.mark.parametrize(("max_batch_files", "n_pages"), [(12, 1), (6, 2)])
def test_listing_of_many_subfolders_writes_one_file_per_page(
    spark, tmp_path, max_batch_files, n_pages
):
    for camera in range(12):
        (tmp_path / f"uploads/{camera}").mkdir(parents=True)
        (tmp_path / f"uploads/{camera}/a.jpg").write_bytes(b"x")
    job = PhotoIngestJob(
        spark,
        f"{tmp_path}/uploads",
        "/shots",
        f"{tmp_path}/job",
        max_batch_files=max_batch_files,
    )
    assert job.run().photos.read().count() == 12
    assert len(list((tmp_path / "job/listings").rglob("*.parquet"))) == n_pages
