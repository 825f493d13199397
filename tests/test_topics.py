"""Tests for topic tables: concurrent producers, ordered and bounded reads, metadata overhead, and expiry."""

import shutil
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from shorelens.schemas import ALERT_SCHEMA, MESSAGE_ID_COLUMNS
from shorelens.session import run_in_parallel, checkpoint_to_parquet
from shorelens.sources.topics import TableTopic
from shorelens.storage import feed
from shorelens.storage.files import folder_bytes
from shorelens.storage.folders import Folder
from shorelens.storage.tables import AggregateTable
from shorelens.streaming.job import StreamJob
from tests.support.crashes import crash_before_commit


@pytest.fixture
def topic(spark, tmp_path) -> TableTopic:
    return TableTopic(spark, f"{tmp_path}/topic", "id bigint", partitions=2)


def records(spark, batch_id: int):
    return spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=1).selectExpr(
        "id",
        "string(id % 3) AS message_key",
        "0 AS partition_no",
        "id AS log_offset",
        "NULL AS appended_at",
    )


class CountingJob(StreamJob):
    """Counts messages per key, staging each batch's counts in a scratch table."""

    def __init__(self, source, folder: str):
        super().__init__(source, folder)
        self.totals = AggregateTable(
            self.spark,
            f"{folder}/totals",
            "message_key string, count bigint",
            {"count": "sum"},
        )
        self.scratch: list[Path] = []

    def process(self, batch_df, batch_id: int) -> None:
        (counts_df,) = run_in_parallel(
            self.spark,
            lambda: checkpoint_to_parquet(batch_df.groupBy("message_key").count()),
        )
        self.scratch.append(
            Path(counts_df.inputFiles()[0].removeprefix("file:")).parent
        )
        self.totals.add(counts_df, batch_id)


def test_concurrent_producers_are_idempotent_and_get_unique_message_ids(spark, topic):
    def produce(producer_name: str) -> None:
        for batch_id in (0, 1, 1, 0):
            topic.for_producer(producer_name).publish(
                records(spark, batch_id), ["id"], batch_id
            )

    run_in_parallel(
        spark, *(partial(produce, producer_name) for producer_name in "abc")
    )
    assert topic.batch_ids() == list(range(6))
    assert (
        topic.read().count()
        == topic.read().select(*MESSAGE_ID_COLUMNS).distinct().count()
        == 60
    )
    groups = (
        topic.read()
        .orderBy("log_offset")
        .toPandas()
        .groupby(["partition_no", "message_key"])
    )
    assert len(groups) == 9 and groups["id"].is_monotonic_increasing.all()


def test_producer_retries_with_the_next_batch_id_after_a_commit_conflict(
    spark, topic, monkeypatch
):
    def has_with_concurrent_commit(folder: Folder, name: str) -> bool:
        exists = original_has(folder, name)
        if name == "batch_id=0":
            monkeypatch.undo()
            topic.for_producer("faster").append(records(spark, 1), 0)
        return exists

    original_has = Folder.has
    monkeypatch.setattr(Folder, "has", has_with_concurrent_commit)
    topic.for_producer("slower").append(records(spark, 0), 0)
    assert dict(topic.with_batch_ids().groupBy("batch_id").min("id").collect()) == {
        0: 10,
        1: 0,
    }
    assert topic.read().count() == 20 and topic.last_note().keys() == {
        "faster",
        "slower",
    }


def test_backlog_is_read_in_ordered_bounded_ranges_and_a_failed_range_is_replayed(
    spark, topic, tmp_path
):
    class RecordingJob(StreamJob):
        def process(self, batch_df, batch_id: int) -> None:
            processed_batches.append(
                (batch_id, sorted({row.id // 10 for row in batch_df.collect()}))
            )
            if len(processed_batches) == 2:
                raise OSError("power cut")

    def run_job() -> None:
        two_and_a_half_batches = 5 * folder_bytes(f"{tmp_path}/topic/batch_id=0") // 2
        RecordingJob(topic.stream(two_and_a_half_batches), f"{tmp_path}/job").run()

    processed_batches = []
    for batch_id in range(5):
        topic.append(records(spark, batch_id), batch_id)
    with pytest.raises(Exception, match="power cut"):
        run_job()
    run_job()
    topic.append(records(spark, 5).repartition(8), 5)
    run_job()
    assert processed_batches == [
        (0, [0, 1]),
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [4]),
        (3, [5]),
    ]


def test_shares_are_balanced_despite_offset_gaps_and_skew_and_keep_redeliveries_together(
    spark, topic
):
    message_id_exprs = (
        "least(id % 6, 2) AS partition_no",
        "id * id * id + if(id > 2000, 1L << 40, 0) AS log_offset",
    )
    messages_df = spark.range(3000).selectExpr(
        "id", "'c' AS message_key", *message_id_exprs, "NULL AS appended_at"
    )
    topic.append(messages_df.union(messages_df.where("id % 7 = 0")), 0)
    quarters = [
        range(start, start + feed.SHARES_PER_BATCH // 4)
        for start in range(0, feed.SHARES_PER_BATCH, feed.SHARES_PER_BATCH // 4)
    ]
    for index, shares in enumerate(quarters):
        expected_counts = {
            row_id: 1 + (row_id % 7 == 0)
            for row_id in range(750 * index, 750 * index + 750)
        }
        assert (
            Counter(row.id for row in topic.read_shares(0, shares).collect())
            == expected_counts
        )


def test_shares_are_balanced_by_bytes_when_large_photos_are_consecutive(
    spark, tmp_path
):
    photo_expr = (
        "struct('boat' name, binary(repeat('x', if(id < 40, 100000, 10))) contents)"
    )
    alert_exprs = (
        "'PHOTO' message_type",
        f"if(id < 900, struct('' caption, {photo_expr} photo), NULL) photo_message",
    )
    envelope_exprs = (
        "0 partition_no",
        "id log_offset",
        "NULL appended_at",
        "NULL message_key",
    )
    topic = TableTopic(spark, f"{tmp_path}/alerts", ALERT_SCHEMA)
    step = feed.SHARES_PER_BATCH // 4
    topic.append(spark.range(1000).selectExpr(*envelope_exprs, *alert_exprs), 0)
    quarter_dfs = [
        topic.read_shares(0, range(start, start + step))
        for start in range(0, feed.SHARES_PER_BATCH, step)
    ]
    offsets_by_quarter = [
        sorted(row.log_offset for row in df.select("log_offset").collect())
        for df in quarter_dfs
    ]
    assert sum(offsets_by_quarter, []) == list(range(1000))
    assert [
        sum(offset < 40 for offset in offsets) for offsets in offsets_by_quarter
    ] == [11, 10, 10, 9]


def test_oversized_batch_is_read_in_ordered_slices_across_a_crash_and_a_limit_change(
    spark, topic, tmp_path
):
    class RecordingJob(StreamJob):
        def process(self, batch_df, batch_id: int) -> None:
            processed_batches.append(
                batch_df.orderBy(*MESSAGE_ID_COLUMNS)
                .select("message_key", "id")
                .collect()
            )
            if len(processed_batches) == 2:
                raise OSError("power cut")

    def run_job(n_slices: int) -> None:
        max_batch_bytes = folder_bytes(f"{tmp_path}/topic/batch_id=0") // n_slices + 1
        RecordingJob(
            topic.stream(max_batch_bytes, min_slice_bytes=1), f"{tmp_path}/job"
        ).run()

    processed_batches = []
    topic.publish(
        spark.range(5120).selectExpr("id", "string(least(id % 8, 4)) AS message_key"),
        ["id"],
        0,
    )
    topic.publish(records(spark, 512), ["id"], 1)
    with pytest.raises(Exception, match="power cut"):
        run_job(n_slices=8)
    run_job(n_slices=2)
    assert processed_batches.pop(1) == processed_batches[1] and list(
        map(len, processed_batches)
    ) == [640, 640, 2560, 1280, 10]
    processed_rows = [row for rows in processed_batches for row in rows]
    assert sorted(processed_rows, key=lambda row: row.message_key) == sorted(
        processed_rows
    )
    assert sorted(row.id for row in processed_rows) == list(range(5130))


def test_file_system_calls_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    def count_calls_for_batch(batch_id: int) -> Counter:
        base_dir = tmp_path / str(batch_id)
        topic = TableTopic(spark, f"{base_dir}/topic", "id bigint")
        totals = AggregateTable(
            spark, f"{base_dir}/totals", "message_key string, id bigint", {"id": "max"}
        )

        def write_and_read(current_id: int) -> None:
            topic.publish(records(spark, current_id), ["id"], current_id)
            end = feed._find_range_end(
                current_id, f"{base_dir}/topic", feed.MAX_BATCH_BYTES
            )
            totals.add(
                topic.read_batches(range(current_id, end)).dropDuplicates(
                    ["message_key"]
                ),
                current_id,
            )
            totals.read(before=current_id).collect()

        write_and_read(0)
        # Simulate the batch history by copying the first batch.
        for table in ("topic", "totals"):
            for copy_id in range(1, batch_id - 1):
                shutil.copytree(
                    base_dir / table / "batch_id=0",
                    base_dir / table / f"batch_id={copy_id}",
                )
        write_and_read(batch_id - 1)
        calls.clear()
        discovered_before = files_discovered.getCount()
        write_and_read(batch_id)
        return calls + Counter(
            files_listed_by_spark=files_discovered.getCount() - discovered_before
        )

    def spy_on(target, name: str) -> None:
        original = getattr(target, name)
        monkeypatch.setattr(
            target,
            name,
            lambda *args, **kwargs: calls.update([name]) or original(*args, **kwargs),
        )

    calls = Counter()
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    for method in ("_entry", "numbered", "entries"):
        spy_on(Folder, method)
    spy_on(feed, "folder_bytes")
    early_calls = count_calls_for_batch(5)
    late_calls = count_calls_for_batch(500)
    assert early_calls == late_calls and late_calls.keys() == {
        "_entry",
        "folder_bytes",
        "files_listed_by_spark",
    }


@pytest.mark.parametrize(
    ("grace", "emptied"), [(None, []), (timedelta(hours=1), []), (timedelta(0), [2, 4])]
)
def test_expiry_deletes_only_obsolete_data_written_by_the_same_job_instance(
    spark, topic, tmp_path, monkeypatch, grace, emptied
):
    def build_job() -> CountingJob:
        job = CountingJob(topic.stream(max_batch_bytes=1), f"{tmp_path}/job")
        return job if grace is None else job.expiring(grace)

    monkeypatch.setattr(AggregateTable, "RUNS_PER_FOLD", 2)
    for batch_id in range(7):
        topic.append(records(spark, batch_id), batch_id)
        if batch_id == 1:
            build_job().run()
    job = build_job()
    with crash_before_commit("totals"):
        job.run()
    assert dict(job.run().totals.read().collect()) == {"0": 24, "1": 23, "2": 23}
    # Runs 0 and 1 are also superseded, but are retained because an earlier job instance wrote them.
    assert [
        run_id
        for run_id in range(7)
        if not any((tmp_path / f"job/totals/batch_id={run_id}").iterdir())
    ] == emptied
    assert [scratch_dir.exists() for scratch_dir in job.scratch[1:]] == [
        not emptied
    ] * 4 + [True]
