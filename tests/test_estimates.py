import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shorelens.analytics.estimates import find_frequent_images
from shorelens.plans import dashboard, health
from tests.support import expected
from tests.support.rows import read_table, rows_of


def test_distinct_counts(spark, data_dir):
    events = read_table(data_dir, "camera_events")
    events_by_period = defaultdict(list)
    first_day = min(event["received_at"] for event in events).date()
    for event in events:
        day = event["received_at"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ]:
            events_by_period[period].append(event)
    for row in rows_of(health.approx_distinct_images(spark, data_dir)):
        period_events = events_by_period.pop((row["grain"], row["period_start"]))
        assert row["n_events"] == len(period_events)
        for estimate_col, source_col in [
            ("approx_images", "source_file"),
            ("approx_cameras", "camera_id"),
        ]:
            assert row[estimate_col] == pytest.approx(
                len({event[source_col] for event in period_events}), rel=0.03
            )
    assert not events_by_period


def test_percentiles(spark, data_dir):
    probabilities_by_label = defaultdict(list)
    for message in expected.messages(data_dir, "tracking_records"):
        probabilities_by_label[message["predictionlabel"]].append(
            message["probability"]
        )
    for row in rows_of(dashboard.approx_probability_percentiles(spark, data_dir)):
        sorted_values = sorted(probabilities_by_label.pop(row["predictionlabel"]))
        assert row["n_records"] == (n := len(sorted_values))
        for percentile in (5, 50, 95, 99):
            min_rank = max((percentile - 1) * n // 100, 1)
            max_rank = min(math.ceil((percentile + 1) * n / 100) + 1, n)
            assert (
                sorted_values[min_rank - 1]
                <= row[f"p{percentile:02}"]
                <= sorted_values[max_rank - 1]
            )
    assert not probabilities_by_label


def assert_frequency_estimates(
    rows: list[dict], exact_counts: Counter, min_support: float
) -> None:
    total = exact_counts.total()
    estimates = {row["source_file"]: row["approx_events"] for row in rows}
    assert {row["total_events"] for row in rows} == {total}
    assert {
        name for name, count in exact_counts.items() if count >= min_support * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert (
            exact_counts[name]
            >= min_support / 2 * total
            >= abs(estimate - exact_counts[name])
        )


def test_frequent_images(spark, data_dir):
    exact_counts = Counter(
        event["source_file"] for event in read_table(data_dir, "camera_events")
    )
    assert_frequency_estimates(
        rows_of(health.approx_frequent_images(spark, data_dir)), exact_counts, 0.0004
    )


def test_frequent_images_when_cardinality_far_exceeds_counter_capacity(spark):
    file_name_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 7500 < 600 THEN 'often' || id % 2500 ELSE 'rare' || id END"
    file_name_expr = f"if(id % 2500 BETWEEN 700 AND 760, 'just enough' || id % 2500, {file_name_expr})"
    events_df = spark.range(0, 750_000, numPartitions=7).selectExpr(
        f"{file_name_expr} AS source_file"
    )
    assert_frequency_estimates(
        rows_of(find_frequent_images(events_df)),
        Counter(events_df.toArrow()[0].to_pylist()),
        0.0004,
    )
