"""Tests that streaming jobs match the equivalent batch query, regardless of micro-batch boundaries and restarts."""

import itertools
import random
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.sql import DataFrame

from shorelens.operators.cooldown import throttle
from shorelens.plans.sql import load_statements
from shorelens.schemas import MESSAGE_ID_COLUMNS
from shorelens.sinks.chat import Chat, FolderTransport
from shorelens.sources.catalog import Catalog
from shorelens.storage.tables import BatchTable, AggregateTable
from shorelens.streaming.alerts import AlertCooldownJob, AlertIncidentJob, AlertSurgeJob
from shorelens.streaming.delivery import AlertDeliveryJob
from shorelens.streaming.events import (
    CameraRegistryJob,
    EventDeduplicationJob,
    ImageWaitJob,
)
from shorelens.streaming.indexing import SearchIndexJob
from shorelens.streaming.job import StreamJob
from shorelens.streaming.statistics import HourlyStatisticsJob
from tests.support.crashes import crash_before_commit
from tests.support.rows import (
    append_to_table,
    assert_same_rows,
    time_at,
    read_table,
    rows_of,
    run_sql,
)


@dataclass
class StreamingCase:
    tables: list[str]
    job: Callable[..., StreamJob]
    result: Callable[[StreamJob], DataFrame]
    crash_at: str
    order: tuple[str, ...] = ()


def delivery(alerts: DataFrame, folder: str) -> AlertDeliveryJob:
    return AlertDeliveryJob(
        alerts, Chat("watch"), FolderTransport(f"{folder}/chat"), folder
    )


STREAMING_CASES = {
    "alert_delivery_job": StreamingCase(
        ["alert_records"], delivery, lambda job: job.log.read(), "log", ("log_offset",)
    ),
    "search_index_job": StreamingCase(
        ["tracking_records"], SearchIndexJob, lambda job: job.index.read(), "quality"
    ),
    "stream_hourly_statistics": StreamingCase(
        ["tracking_records"],
        HourlyStatisticsJob,
        lambda job: job.statistics(),
        "ledger",
    ),
    "stream_alert_surges": StreamingCase(
        ["alert_records"], AlertSurgeJob, AlertSurgeJob.surges, "surges"
    ),
    "stream_alert_incidents": StreamingCase(
        ["alert_records"], AlertIncidentJob, AlertIncidentJob.incidents, "incidents"
    ),
    "stream_alert_cooldown": StreamingCase(
        ["alert_records"],
        AlertCooldownJob,
        AlertCooldownJob.passes,
        "passed",
        ("appended_at", *MESSAGE_ID_COLUMNS),
    ),
    "stream_distinct_events": StreamingCase(
        ["camera_events"],
        EventDeduplicationJob,
        lambda job: job.table.read(),
        "first_arrivals",
        ("received_at", "event_id"),
    ),
    "stream_camera_registry": StreamingCase(
        ["camera_events"], CameraRegistryJob, lambda job: job.table.read(), "cameras"
    ),
    "stream_wait_for_image": StreamingCase(
        ["camera_events", "image_files"],
        ImageWaitJob,
        ImageWaitJob.final_outcomes,
        "outcomes",
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that builds a new job on the test's catalog and state folder and processes all available input."""

    def build_and_run(job_factory: Callable[..., StreamJob], *tables: str):
        return job_factory(
            *map(Catalog(spark, str(tmp_path)).stream, tables), str(tmp_path / "job")
        ).run()

    return build_and_run


def alert(offset: int, minutes: float, photo: bytes = b"photo") -> dict:
    envelope = {
        "partition_no": 0,
        "log_offset": offset,
        "appended_at": time_at(minutes=minutes),
        "message_key": "c",
    }
    return envelope | {
        "message_type": "PHOTO",
        "photo_message": {"photo": {"contents": photo}},
    }


def append_input_part(
    case: StreamingCase, source_dir: str, target_dir, part_index: int
) -> None:
    """Append one third of each of the case's input tables to the target directory."""
    for table in case.tables:
        rows = read_table(source_dir, table)
        rows = sorted(rows, key=itemgetter(*case.order)) if case.order else rows
        append_to_table(
            target_dir,
            table,
            rows[part_index * len(rows) // 3 : (part_index + 1) * len(rows) // 3],
        )


@pytest.mark.parametrize("name", STREAMING_CASES)
def test_result_matches_batch_query_after_restarts_and_a_crash(
    run, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(AggregateTable, "RUNS_PER_FOLD", 2)
    case = STREAMING_CASES[name]
    append_input_part(case, awkward_dir, tmp_path, 0)
    run(case.job, *case.tables)
    append_input_part(case, awkward_dir, tmp_path, 1)
    with crash_before_commit(case.crash_at):
        run(case.job, *case.tables)
    append_input_part(case, awkward_dir, tmp_path, 2)
    assert_same_rows(
        case.result(run(case.job, *case.tables)),
        run_sql(awkward_dir, load_statements()[name]),
    )


@pytest.mark.parametrize(
    "name", ["alert_delivery_job", "stream_alert_incidents", "stream_wait_for_image"]
)
def test_result_matches_batch_query_after_expiry_and_a_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(AggregateTable, "RUNS_PER_FOLD", 2)
    case = STREAMING_CASES[name]
    append_input_part(case, awkward_dir, tmp_path, 0)
    job = case.job(
        *map(Catalog(spark, str(tmp_path)).stream, case.tables), f"{tmp_path}/job"
    ).expiring(timedelta(0))
    job.run()
    append_input_part(case, awkward_dir, tmp_path, 1)
    with crash_before_commit(case.crash_at):
        job.run()
    append_input_part(case, awkward_dir, tmp_path, 2)
    assert_same_rows(
        case.result(job.run()), run_sql(awkward_dir, load_statements()[name])
    )
    assert any(
        not any(batch_dir.iterdir()) for batch_dir in tmp_path.glob("job/*/batch_id=0")
    )


def test_state_survives_a_crash_after_the_table_was_written(run, awkward_dir, tmp_path):
    class CrashAfterWriteJob(EventDeduplicationJob):
        def store(self, changes, batch_id):
            super().store(changes, batch_id)
            raise OSError("power cut")

    events = read_table(awkward_dir, "camera_events")
    append_to_table(tmp_path, "camera_events", events)
    with pytest.raises(Exception, match="power cut"):
        run(CrashAfterWriteJob, "camera_events")
    append_to_table(
        tmp_path,
        "camera_events",
        [event | {"received_at": time_at(days=900)} for event in events],
    )
    job = run(EventDeduplicationJob, "camera_events")
    assert_same_rows(
        job.table.read(),
        run_sql(awkward_dir, load_statements()["stream_distinct_events"]),
    )


def test_late_alert_merges_two_incidents(run, tmp_path):
    def run_and_collect_incidents() -> list[tuple]:
        incidents_df = run(AlertIncidentJob, "alert_records").incidents()
        return [
            tuple(row.values())[1:]
            for row in rows_of(incidents_df.orderBy("started_at"))
        ]

    midnight = 3 * 24 * 60
    append_to_table(
        tmp_path,
        "alert_records",
        [alert(0, midnight - 5), alert(1, midnight + 10, b"other")],
    )
    assert len(run_and_collect_incidents()) == 2
    append_to_table(
        tmp_path, "alert_records", [alert(2, midnight), alert(0, midnight - 5)]
    )
    assert run_and_collect_incidents() == [
        (time_at(minutes=midnight - 5), time_at(minutes=midnight + 10), 3, 2)
    ]


def test_cooldown_throttles_a_long_continuous_alert_sequence(run, tmp_path):
    append_to_table(
        tmp_path, "alert_records", [alert(offset, 3 * offset) for offset in range(400)]
    )
    job = run(AlertCooldownJob, "alert_records")
    expected_rows = [{"log_offset": offset, "n_held": 3} for offset in range(0, 400, 4)]
    assert_same_rows(job.passes().select("log_offset", "n_held"), expected_rows)
    assert [
        row.photo_message.photo.contents for row in job.passed.read().collect()
    ] == [b"photo"] * 100


def test_cooldown_matches_sequential_reference_on_dense_irregular_traffic(spark):
    gaps = random.Random(5).choices(
        [0, 1, 7, 45, 200, 599, 600, 1300], [9, 9, 40, 40, 20, 2, 0.1, 0.1], k=4000
    )
    timestamps = list(itertools.accumulate(gaps, initial=-90_000))
    expected_rows = []
    for offset, timestamp in enumerate(timestamps):
        if (
            expected_rows
            and timestamp - timestamps[expected_rows[-1]["log_offset"]] < 600
        ):
            expected_rows[-1]["n_held"] += 1
        else:
            expected_rows.append({"log_offset": offset, "n_held": 0})
    messages_df = spark.createDataFrame(
        list(enumerate(timestamps)), "log_offset bigint, second bigint"
    ).selectExpr(
        "0 AS partition_no",
        "log_offset",
        "'c' AS message_key",
        "timestamp_seconds(second) AS appended_at",
    )
    assert_same_rows(
        throttle(messages_df, timedelta(minutes=10)).select("log_offset", "n_held"),
        expected_rows,
    )


def test_expired_event_still_matches_an_upload_timestamped_within_the_timeout(
    run, tmp_path
):
    def get_status_after_upload(**upload) -> str:
        append_to_table(tmp_path, "image_files", [upload])
        (outcome,) = (
            run(ImageWaitJob, "camera_events", "image_files").outcomes.read().collect()
        )
        return outcome.status

    append_to_table(
        tmp_path,
        "camera_events",
        [{"event_id": 1, "received_at": time_at(), "source_file": "mine"}],
    )
    assert (
        get_status_after_upload(path="other", modified_at=time_at(minutes=10))
        == "waiting"
    )
    assert (
        get_status_after_upload(path="later", modified_at=time_at(minutes=11))
        == "expired"
    )
    assert (
        get_status_after_upload(path="mine", modified_at=time_at(minutes=10))
        == "waited"
    )


def test_index_counts_documents_with_invalid_values(spark, awkward_dir, tmp_path):
    job = SearchIndexJob(
        Catalog(spark, awkward_dir).stream("tracking_records"), str(tmp_path)
    ).run()
    documents = rows_of(job.index.read())
    assert rows_of(job.quality.read()) == [
        {
            "n_documents": len(documents),
            "n_invalid_time": sum(
                document["event_time"] is None for document in documents
            ),
            "n_invalid_position": sum(
                document["lat"] is None for document in documents
            ),
        }
    ]


def test_index_quality_metrics_read_files_only_on_replay_and_handle_edge_case_batches(
    spark, tmp_path, monkeypatch
):
    def spy_append(counts_df, batch_id: int) -> None:
        reads_files.append(bool(counts_df.inputFiles()))
        BatchTable.append(job.quality, counts_df, batch_id)

    valid_row = {
        "partition_no": 0,
        "log_offset": 0,
        "latitudelongitude": "1,2",
        "timestamp": "2024-02-01T00:00:00Z",
    }
    invalid_rows = [
        valid_row | {"log_offset": 1, "timestamp": "never"},
        {"partition_no": 0, "log_offset": 2},
    ]
    append_to_table(tmp_path, "tracking_records", [valid_row, valid_row, *invalid_rows])
    catalog = Catalog(spark, str(tmp_path))
    reads_files = []
    job = SearchIndexJob(catalog.stream("tracking_records"), f"{tmp_path}/job")
    monkeypatch.setattr(job.quality, "append", spy_append)
    records_df = catalog.table("tracking_records")
    for batch_id, batch_df in enumerate(
        [records_df, records_df.filter("log_offset < 0"), records_df.limit(0)]
    ):
        job.process(batch_df, batch_id)
    with crash_before_commit("quality"):
        job.process(records_df, 3)
    job.process(records_df, 3)
    quality_df = job.quality.with_batch_ids().orderBy("batch_id").drop("batch_id")
    assert quality_df.collect() == [(3, 2, 1), (0, 0, 0), (0, 0, 0), (3, 2, 1)]
    assert reads_files == [False, False, False, False, True]
