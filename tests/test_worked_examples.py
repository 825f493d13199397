"""Tests that run the core queries on a small synthetic dataset and check hand-computed results."""

from datetime import date

import pytest

from shorelens.plans import dashboard, detection, images
from tests.support.rows import append_to_table


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    labels = ["speedboat", "Speedboat", "tender"]
    paths = [
        "fast.jpg",
        "fast.jpg",
        "capital.jpg",
        "lost.jpg",
        "unscored.jpg",
        "FAST.jpg",
    ]
    base_event = {
        "camera_id": " c",
        "location": "Mole",
        "latitude": "41.200",
        "longitude": "",
        "timestamp": "noon",
    }
    scores = {
        "fast.jpg": [0.5, 0.5, 0],
        "capital.jpg": [0, 0.75, 0.25],
        "lost.jpg": [0, 0, 0.125],
        "unscored.jpg": [],
    }
    files = {"fast.jpg": b"abc", "capital.jpg": b"", "unscored.jpg": None}
    base_record = {
        "partition_no": 0,
        "locationname": "Mole",
        "predictionlabel": "ferry",
    }
    valid_record = base_record | {
        "latitudelongitude": "41.3,-0.1",
        "timestamp": "2024-02-05T23:30:00-01:00",
    }
    tables = {
        "camera_events": [
            base_event | {"event_id": event_id, "source_file": path}
            for event_id, path in enumerate(paths)
        ],
        "recorded_scores": [
            {"path": path, "scores": vector} for path, vector in scores.items()
        ],
        "image_files": [
            {"path": path, "content": content} for path, content in files.items()
        ],
        "classifier_models": [
            {
                "model_name": "current",
                "label_text": "\n".join(labels),
                "weights": [0] * 576,
                "biases": [0] * 3,
            }
        ],
        "pixel_frames": [
            {"frame_id": frame_id, "height": 1, "width": 1, "pixels": pixels}
            for frame_id, pixels in enumerate([[0, 117, 255], [0, 117], [0, None, 255]])
        ],
        "tracking_records": [
            *[valid_record | {"log_offset": 0, "probability": 10}] * 2,
            valid_record | {"log_offset": 1, "probability": 20},
            base_record
            | {
                "log_offset": 2,
                "probability": 60,
                "latitudelongitude": "91,0",
                "timestamp": "noon",
            },
        ],
    }
    for name, rows in tables.items():
        append_to_table(input_dir, name, rows)
    return lambda query: sorted(
        map(tuple, query(spark, str(input_dir)).collect()), key=str
    )


def test_image_bytes_are_joined_to_every_matching_event(result):
    assert result(detection.attach_image_bytes) == [
        (0, " c", "fast.jpg", 3, b"abc"),
        (1, " c", "fast.jpg", 3, b"abc"),
        (2, " c", "capital.jpg", 0, b""),
        (4, " c", "unscored.jpg", None, None),
    ]


def test_watch_list_routing_requires_an_exact_label_match(result):
    assert result(detection.route_by_watch_list) == [
        (0, " c", "speedboat", 50, True, "alert"),
        (1, " c", "speedboat", 50, True, "alert"),
        (2, " c", "Speedboat", 75, False, "tracking"),
        (3, " c", "tender", 12.5, False, "alert"),
    ]


def test_tracking_records_preserve_raw_string_values(result):
    assert result(detection.tracking_documents) == [
        (2, " c", "Mole", "41.200,", "noon", "Speedboat", 75),
        (3, " c", "Mole", "41.200,", "noon", "tender", 12.5),
    ]


def test_each_existing_file_is_logged_as_started_and_each_prediction_as_matched(result):
    assert result(detection.prediction_log) == [
        (0, "matched", "fast.jpg", "speedboat", 50),
        (0, "started", "fast.jpg", None, None),
        (1, "matched", "fast.jpg", "speedboat", 50),
        (1, "started", "fast.jpg", None, None),
        (2, "matched", "capital.jpg", "Speedboat", 75),
        (2, "started", "capital.jpg", None, None),
        (4, "started", "unscored.jpg", None, None),
    ]


def test_only_valid_frames_are_normalized(result):
    assert result(images.normalize_pixels) == [(0, 1, 1, [-117, 0, 138])]


def test_statistics_deduplicate_redeliveries_and_group_invalid_values_separately(
    result,
):
    rows = result(dashboard.tracking_statistics)
    assert len(rows) == 4 + 2 * 12
    assert [row for row in rows if row[0] in ("all", "label+day+cell")] == [
        ("all", None, None, None, None, None, 3, 10, 30, 60),
        ("label+day+cell", "ferry", None, None, None, None, 1, 60, 60, 60),
        ("label+day+cell", "ferry", None, date(2024, 2, 6), 165, -1, 2, 10, 15, 20),
    ]
