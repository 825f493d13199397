"""Boundary condition tests with hand-computed expected results."""

from datetime import UTC, datetime

from shorelens.plans import alerts, dashboard, detection, health
from tests.support import expected
from tests.support.rows import append_to_table, time_at, read_table, rows_of


def result(query, spark, folder, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in rows_of(query(spark, str(folder)).select(*columns).orderBy(*columns))
    ]


def append_messages(folder, topic: str, rows: list[dict]) -> None:
    append_to_table(
        folder,
        topic,
        [
            {"partition_no": 0, "log_offset": offset, **row}
            for offset, row in enumerate(rows)
        ],
    )


def add_speedboat_photo(folder, tiny_dir: str, path: str) -> None:
    scores = [
        float(label == "speedboat")
        for label in expected.model(tiny_dir)["labels"].values()
    ]
    append_to_table(
        folder, "classifier_models", read_table(tiny_dir, "classifier_models")
    )
    append_to_table(folder, "recorded_scores", [{"path": path, "scores": scores}])


def test_camera_silence_requires_gap_over_24_hours(spark, tmp_path):
    times_by_camera = {
        "a": [time_at(), time_at(hours=24), time_at(hours=48, microseconds=1)],
        "b": [time_at(hours=24, microseconds=1)],
        "c": [time_at()],
    }
    events = [
        {"camera_id": camera, "received_at": time}
        for camera, times in times_by_camera.items()
        for time in times
    ]
    append_to_table(tmp_path, "camera_events", events)
    assert result(
        health.camera_silences,
        spark,
        tmp_path,
        "camera_id",
        "silent_from",
        "silent_seconds",
        "ongoing",
    ) == [
        ("a", time_at(hours=24), 86_400, False),
        ("c", time_at(), 172_800, True),
    ]


def test_handoff_lookback_includes_30_minutes_and_excludes_equal_timestamps(
    spark, tiny_dir, tmp_path
):
    add_speedboat_photo(tmp_path, tiny_dir, "boat")
    common_fields = {"latitude": "1", "longitude": "2", "source_file": "boat"}
    sightings = [
        ("a", "10:00:00"),
        ("b", "10:00:00"),
        ("c", "10:30:00"),
        ("d", "11:00:00.001"),
    ]
    events = [
        {
            "event_id": event_id,
            "camera_id": camera,
            "timestamp": f"2024-02-05T{time}",
            **common_fields,
        }
        for event_id, (camera, time) in enumerate(sightings)
    ]
    append_to_table(tmp_path, "camera_events", events)
    assert result(
        alerts.alert_handoffs,
        spark,
        tmp_path,
        "event_id",
        "previous_event_id",
        "gap_ms",
    ) == [
        (0, None, None),
        (1, None, None),
        (2, 0, 1_800_000),
        (3, None, None),
    ]


def test_unusual_label_lift_and_count_thresholds_are_inclusive(spark, tmp_path):
    counts = {
        ("Mole", "tug"): 5,
        ("Mole", "ferry"): 10,
        ("Bay", "ferry"): 11,
        ("Bay", "sloop"): 4,
    }
    rows = [
        {"locationname": location, "predictionlabel": label}
        for (location, label), n in counts.items()
        for _ in range(n)
    ]
    append_messages(tmp_path, "tracking_records", rows)
    actual = result(
        dashboard.unusual_labels_by_location,
        spark,
        tmp_path,
        "locationname",
        "predictionlabel",
        "lift",
    )
    assert actual == [("Mole", "tug", 2.0)]


def test_tied_labels_rank_by_code_point(spark, tmp_path):
    labels = ["\U0001f6a4", "\uffee", "a", "Z"]
    append_messages(
        tmp_path,
        "tracking_records",
        [{"locationname": "", "predictionlabel": label} for label in labels],
    )
    actual = result(
        dashboard.top_labels_by_location, spark, tmp_path, "rank_no", "predictionlabel"
    )
    assert actual == [(1, "Z"), (2, "a"), (3, "\uffee"), (4, None)]


def test_rolling_window_spans_24_hours_across_long_gap(spark, tmp_path):
    times = [f"{time_at(hours=hour):%Y-%m-%dT%H:%M:%S}" for hour in (0, 990, 1014)]
    append_messages(
        tmp_path,
        "tracking_records",
        [{"predictionlabel": "tug", "timestamp": time} for time in times],
    )
    actual = result(
        dashboard.tracking_hourly_histogram, spark, tmp_path, "hour_start", "n_last_24h"
    )
    assert actual == [
        (time_at(hours=hour), int(not 24 <= hour < 990)) for hour in range(1015)
    ]


def test_surge_window_end_is_exclusive_and_15_minute_gap_ends_incident(spark, tmp_path):
    rows = [
        {"message_key": "c", "appended_at": time_at(minutes=minute)}
        for minute in (0, 0, 10, 25, 29, 30)
    ]
    append_messages(tmp_path, "alert_records", rows)
    assert result(
        alerts.stream_alert_surges, spark, tmp_path, "period_start", "n_alerts"
    ) == [(time_at(), 5)]
    actual = result(
        alerts.stream_alert_incidents, spark, tmp_path, "started_at", "n_alerts"
    )
    assert actual == [(time_at(), 3), (time_at(minutes=25), 3)]


def test_case_retention_bounds_are_inclusive_and_unreferenced_speedboat_is_not_retained(
    spark, tiny_dir, tmp_path
):
    add_speedboat_photo(tmp_path, tiny_dir, "unnamed boat")
    times = {
        "before": time_at(microseconds=-1),
        "start": time_at(),
        "end": time_at(hours=1),
        "after": time_at(hours=1, microseconds=1),
    }
    times["endless"] = datetime(9000, 1, 1, tzinfo=UTC)
    events = [
        {
            "event_id": event_id,
            "camera_id": "c",
            "received_at": time,
            "source_file": path,
        }
        for event_id, (path, time) in enumerate(times.items())
    ]
    periods = [
        (time_at(), time_at(hours=1), None),
        (time_at(days=9), None, None),
        (time_at(days=-1), None, time_at()),
    ]
    cases = [
        dict(camera_id="c", covers_from=start, covers_until=end, closed_at=closed_at)
        for start, end, closed_at in periods
    ]
    append_to_table(tmp_path, "camera_events", events)
    append_to_table(tmp_path, "incident_cases", cases)
    append_to_table(tmp_path, "image_reviews", [{"path": "reviewed"}])
    append_to_table(
        tmp_path,
        "image_files",
        [{"path": path} for path in [*times, "reviewed", "unnamed boat"]],
    )
    assert result(detection.photo_retention, spark, tmp_path, "path") == [
        ("after",),
        ("before",),
        ("unnamed boat",),
    ]
