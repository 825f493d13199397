import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from shorelens.learning.classifier import train_classifier
from shorelens.learning.false_alarms import FalseAlarmFilter
from shorelens.learning.patrol import place_bases
from shorelens.operators.neighbours import nearest_neighbours
from shorelens.plans import alerts, learning
from shorelens.plans.inputs import CUTOFF
from shorelens.plans.sql import prepend_views
from tests.support import expected
from tests.support.expected import pick
from tests.support.formats import encode_jpeg
from tests.support.rows import (
    append_to_table,
    assert_same_rows,
    time_at,
    read_table,
    rows_of,
    run_sql,
)


def copy_catalog(source: str, target, **table_filters) -> str:
    for name, predicate in table_filters.items():
        append_to_table(target, name, filter(predicate, read_table(source, name)))
    return str(target)


@pytest.mark.parametrize(
    ("folder", "accuracy"), [("sample_dir", 0.5), ("large_dir", 0.8)]
)
def test_retrained_classifier_labels_unseen_photos(spark, request, folder, accuracy):
    folder = request.getfixturevalue(folder)
    true_labels = expected.get_true_labels(read_table(folder, "image_reviews"))
    valid_files = [
        file
        for file in read_table(folder, "image_files")
        if (file["content"] or b"").endswith(b"\xff\xd9")
    ]
    rows = rows_of(learning.retrain_classifier(spark, folder))
    new_paths = [file["path"] for file in valid_files if file["modified_at"] >= CUTOFF]
    assert sorted(row["path"] for row in rows) == sorted(new_paths)
    n_train = sum(
        file["modified_at"] < CUTOFF and file["path"] in true_labels
        for file in valid_files
    )
    assert all(
        row["n_train"] == n_train and 0 < row["probability"] <= 100 for row in rows
    )
    assert (
        np.mean(
            [
                row["label"] == true_labels[row["path"]]
                for row in rows
                if row["path"] in true_labels
            ]
        )
        >= accuracy
    )


def test_holdout_reviews_do_not_leak_into_training(spark, sample_dir, tmp_path):
    rows = rows_of(learning.retrain_classifier(spark, sample_dir))
    holdout_paths = {row["path"] for row in rows}
    filtered_dir = copy_catalog(
        sample_dir,
        tmp_path,
        image_files=None,
        image_reviews=lambda review: review["path"] not in holdout_paths,
    )
    assert_same_rows(
        learning.retrain_classifier(spark, filtered_dir), rows, tolerance=1e-4
    )


def test_model_rollout_impact_matches_reference(spark, data_dir):
    paths_by_labels = defaultdict(list)
    for path in (
        event["source_file"] for event in read_table(data_dir, "camera_events")
    ):
        if path in expected.photos(data_dir):
            paths_by_labels[
                tuple(
                    expected.classify_photo(data_dir, path, name).label
                    for name in ("current", "candidate")
                )
            ].append(path)
    result_df = learning.model_rollout_impact(spark, data_dir)
    expected_rows = [
        (
            old,
            new,
            len(set(paths)),
            len(paths),
            len(paths) * ((new == "speedboat") - (old == "speedboat")),
        )
        for (old, new), paths in paths_by_labels.items()
    ]
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row)) for row in expected_rows]
    )


def test_classifier_trains_on_single_example(spark, tiny_dir):
    photo = expected.photos(tiny_dir)[next(iter(expected.pictures(tiny_dir)))]
    examples_df = spark.createDataFrame(
        [(photo, "tug"), (None, "ferry")], "content binary, true_label string"
    )
    model, n_train = train_classifier(examples_df, "tiny")
    assert (model.labels, n_train) == (("tug",), 1) and np.isfinite(model.weights).all()


def test_false_alarms_score_lower_on_holdout_reviews(spark, large_dir, tmp_path):
    def is_before_cutoff(review: dict) -> bool:
        return review["reviewed_at"] < CUTOFF

    reviews = read_table(large_dir, "image_reviews")
    train_labels = expected.get_true_labels(list(filter(is_before_cutoff, reviews)))
    true_labels = expected.get_true_labels(reviews)
    rows = rows_of(learning.false_alarm_filter(spark, large_dir))
    assert {row["path"]: row["trained"] for row in rows} == {
        path: path in train_labels
        for path, (label, _) in expected.recorded(large_dir).items()
        if label == "speedboat"
    }
    probabilities = defaultdict(list)
    for row in rows:
        if not row["trained"] and row["path"] in true_labels:
            probabilities[true_labels[row["path"]] == "speedboat"].append(row["p_real"])
    assert np.greater.outer(probabilities[True], probabilities[False]).mean() >= 0.77

    filtered_dir = copy_catalog(
        large_dir,
        tmp_path,
        recorded_scores=None,
        classifier_models=None,
        image_reviews=is_before_cutoff,
    )
    assert_same_rows(
        learning.false_alarm_filter(spark, filtered_dir), rows, tolerance=1e-6
    )


def test_saved_filter_scores_vectors_of_any_length(spark):
    vectors = [
        ([0.9], True),
        ([0.1, 0.9], True),
        ([0.5, 0.4, 0.1, 0.0, 0.0], False),
        ([math.inf, -1.0], False),
    ]
    examples_df = spark.createDataFrame(vectors, "scores array<float>, is_real boolean")
    model_df = FalseAlarmFilter.train(examples_df, n_classes=4).to_table(spark)
    assert all(
        0 < row.p_real < 1
        for row in FalseAlarmFilter.from_table(model_df).rate(examples_df).collect()
    )
    single_class_model = FalseAlarmFilter.train(
        examples_df.filter("is_real"), n_classes=4
    )
    assert {row.p_real for row in single_class_model.rate(examples_df).collect()} == {
        0.5
    }


def test_score_at_index_beyond_n_classes_affects_prediction(spark):
    vectors = [
        ([0.6] + [0.0] * 31 + [extra_score], extra_score == 0)
        for extra_score in (0.0, 0.4)
    ]
    examples_df = spark.createDataFrame(vectors, "scores array<float>, is_real boolean")
    probabilities = dict(
        FalseAlarmFilter.train(examples_df, n_classes=32)
        .rate(examples_df)
        .select("is_real", "p_real")
        .collect()
    )
    assert probabilities[False] < 0.2 < 0.8 < probabilities[True]


def test_calibration_matches_isotonic_regression(spark, data_dir):
    counts_sql = (
        "least(floor(greatest(probability, 0)), 100)::INT band, count(*) n_images"
    )
    correct_sql = "count(*) FILTER (label = true_label) n_correct"
    bands = run_sql(
        data_dir,
        prepend_views(f"SELECT {counts_sql}, {correct_sql} FROM judged GROUP BY 1"),
    )
    bands.sort(key=lambda band: band["band"])

    def compute_pooled_accuracy(start: int, end: int) -> float:
        pooled = bands[start : end + 1]
        return (
            100
            * sum(band["n_correct"] for band in pooled)
            / sum(band["n_images"] for band in pooled)
        )

    for index, band in enumerate(bands):
        starts, ends = range(index + 1), range(index, len(bands))
        band["calibrated"] = max(
            min(compute_pooled_accuracy(start, end) for end in ends) for start in starts
        )
    assert_same_rows(learning.calibrate_probabilities(spark, data_dir), bands)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, request, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    messages = expected.messages(folder, "tracking_records")
    counts = Counter(
        (row["locationname"], row["appended_at"].date()) for row in messages
    )
    rows = rows_of(learning.traffic_forecast(spark, folder))
    week = timedelta(weeks=1)
    assert_same_rows(
        [pick(row, "locationname", "day", "n_actual", "n_week_before") for row in rows],
        [
            dict(
                locationname=location,
                day=day,
                n_actual=counts[location, day],
                n_week_before=counts[location, day - week],
            )
            for location in {
                location for location, day in counts if day < CUTOFF.date()
            }
            for day in (CUTOFF.date() + timedelta(days) for days in range(7))
        ],
    )
    error = sum(abs(row["forecast"] - row["n_actual"]) for row in rows)
    naive_error = sum(abs(row["n_week_before"] - row["n_actual"]) for row in rows)
    assert error <= 0.8 * naive_error

    filtered_dir = copy_catalog(
        folder, tmp_path, tracking_records=lambda row: row["appended_at"] < CUTOFF
    )
    columns = ("locationname", "day", "forecast")
    assert_same_rows(
        learning.traffic_forecast(spark, filtered_dir).select(*columns),
        [pick(row, *columns) for row in rows],
    )


def test_forecast_captures_weekly_seasonality_despite_outliers_and_duplicates(
    spark, tmp_path
):
    weekly_pattern = {"Mole": [40] * 5 + [80] * 2, "": [20] * 5 + [40] * 2}
    daily_counts = [
        (location, day, week[day % 7])
        for location, week in weekly_pattern.items()
        for day in range(21)
    ]
    daily_counts += [("", 9, 60), ("Mole", -3, 1), ("opened later", 22, 500)]
    messages = [
        {
            "partition_no": partition,
            "log_offset": offset,
            "appended_at": time_at(days=day),
            "locationname": location,
        }
        for partition, (location, day, count) in enumerate(daily_counts)
        for offset in range(count)
    ]
    append_to_table(tmp_path, "tracking_records", messages + messages[:300])
    rows = rows_of(
        learning.traffic_forecast(spark, str(tmp_path)).orderBy("locationname", "day")
    )
    assert [row["forecast"] for row in rows] == pytest.approx(
        weekly_pattern[""] + weekly_pattern["Mole"], rel=0.07
    )


def test_forecast_handles_stale_history(spark, tmp_path):
    messages = [
        {
            "partition_no": 0,
            "log_offset": offset,
            "appended_at": time_at(days=offset // 3 - 4000),
            "locationname": "Mole",
        }
        for offset in range(21)
    ]
    append_to_table(tmp_path, "tracking_records", messages)
    assert [
        row.forecast
        for row in learning.traffic_forecast(spark, str(tmp_path)).collect()
    ] == pytest.approx([3] * 7)


def test_classifier_learns_synthetic_photos_despite_invalid_files_and_reviews(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    colors = {"tug": (200, 60, 60), "": (60, 200, 60), "two\nlines": (60, 60, 200)}
    labels = {f"{index}.jpg": label for index, label in enumerate(list(colors) * 6)}
    files = [
        {
            "path": path,
            "modified_at": time_at(days=2 * index),
            "content": encode_jpeg(spark, pixels),
        }
        for index, (path, label) in enumerate(labels.items())
        for pixels in [colors[label] + rng.integers(-40, 40, (index + 1, 9, 3))]
    ]
    files += [
        {"path": "broken", "modified_at": time_at(), "content": b""},
        {"path": "lost", "modified_at": CUTOFF},
    ]
    review_labels = [
        ("0.jpg", "overruled"),
        *labels.items(),
        ("1.jpg", None),
        ("broken", "ferry"),
        ("deleted", "ferry"),
    ]
    reviews = [
        {
            "review_id": review_id,
            "path": path,
            "reviewed_at": time_at(),
            "true_label": label,
        }
        for review_id, (path, label) in enumerate(review_labels)
    ]
    append_to_table(tmp_path, "image_files", files)
    append_to_table(tmp_path, "image_reviews", reviews)
    assert_same_rows(
        learning.retrain_classifier(spark, str(tmp_path)).drop("probability"),
        [
            {"path": path, "label": label, "n_train": 11}
            for path, label in list(labels.items())[11:]
        ],
    )


def test_place_bases_returns_one_base_per_position_for_small_input(spark):
    rows = [(10.0, 179.0, 3), (-5.0, 1.0, 1), (10.0, -179.0, 2)]
    positions_df = spark.createDataFrame(rows, "lat double, lon double, n_alerts long")
    bases = place_bases(positions_df).orderBy("base_no").collect()
    assert np.allclose(
        bases,
        [(1, -5, 1, 1, 0), (2, 10, -179, 2, 0), (3, 10, 179, 3, 0)],
        rtol=0,
        atol=1e-6,
    )


def test_place_bases_converges_from_poor_initialization(spark):
    positions_df = spark.range(200).selectExpr(
        "0D AS lat", "id / 100 AS lon", "1L AS n_alerts"
    )
    bases = place_bases(positions_df, count=2).orderBy("base_no").collect()
    assert [base.lon for base in bases] == pytest.approx([0.5, 1.5], abs=0.03)


@pytest.mark.parametrize("count", [1, 3, 400])
def test_exhaustive_search_finds_exact_neighbours_with_duplicate_vectors(spark, count):
    vectors = np.random.default_rng(0).normal(size=(count, 4)).astype(np.float32)
    vectors[: count // 3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<float>"
    )
    distances = np.linalg.norm(vectors[:, None].astype(float) - vectors, axis=2)
    expected_rows = [
        {
            "id": query_id,
            "rank_no": rank_no,
            "neighbour": other_id,
            "distance": distances[query_id, other_id],
        }
        for query_id, ranked_ids in enumerate(
            distances.argsort(axis=1, stable=True).tolist()
        )
        for rank_no, other_id in enumerate(
            [other_id for other_id in ranked_ids if other_id != query_id][:5], start=1
        )
    ]
    assert_same_rows(
        nearest_neighbours(vectors_df, count=5, block_rows=15), expected_rows
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_similar_sightings_has_high_recall_at_5(spark, request, folder):
    folder = request.getfixturevalue(folder)
    recorded = expected.recorded(folder).items()
    vectors = {
        path: vector
        for path, (label, vector) in recorded
        if label == "speedboat" and len(vector) == 32
    }
    matrix = np.array(list(vectors.values()))
    neighbours_by_path = defaultdict(list)
    for row in rows_of(alerts.similar_sightings(spark, folder).orderBy("rank_no")):
        neighbours_by_path[row["path"]].append((row["distance"], row["similar_path"]))
    assert neighbours_by_path.keys() == vectors.keys()
    hits = []
    for path, neighbours in neighbours_by_path.items():
        assert (
            neighbours == sorted(set(neighbours))
            and len(neighbours) == 5
            and path not in dict(map(reversed, neighbours))
        )
        assert all(
            distance == pytest.approx(math.dist(vectors[path], vectors[other]))
            for distance, other in neighbours
        )
        kth_distance = np.sort(np.linalg.norm(matrix - vectors[path], axis=1))[5]
        hits += [distance <= kth_distance + 1e-12 for distance, _ in neighbours]
    assert np.mean(hits) >= 0.97
