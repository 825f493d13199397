import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from shorelens.functions import geo, paths, scores, text, times
from shorelens.operators.messages import alert_caption
from shorelens.operators.routing import is_on_watch_list
from tests.support.rows import rows_of


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column: Column, values, schema: str = "value string") -> list:
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        return [
            row["result"]
            for row in rows_of(
                spark.createDataFrame(rows, schema).select(column.alias("result"))
            )
        ]

    return evaluate_column


def test_parse_time_returns_same_instant_for_all_formats(evaluate):
    timestamps = [
        "2024-02-05T10:00:00.500Z",
        "2024-02-05T10:00:00.5",
        "2024-02-05T11:00:00.50+01:00",
        "2024-02-05T06:30:00.5-03:30",
        "2024-02-05T09:30:00.5-00:30",
        "1707127200500",
    ]
    assert set(evaluate(times.parse_time("value"), timestamps)) == {
        datetime(2024, 2, 5, 10, 0, 0, 500_000, UTC)
    }


def test_parse_time_returns_null_for_malformed_input(evaluate):
    invalid = [
        "",
        "null",
        "05/02/2024 10:00",
        "2024-02-05",
        "2024-02-30T10:00:00Z",
        "2023-02-29T10:00:00",
    ]
    invalid += [
        f"2024-02-05T{time}"
        for time in ("24:00:00", "10:00:60", "10:00", "10:00:00.", "10:00:00.1234")
    ]
    invalid += [
        f"2024-02-05T10:00:00{suffix}" for suffix in ("z", "+01", "+0100", " ", "Z\n")
    ]
    invalid += ["170712720050", "17071272005000", "-170712720050", "\u0661" * 13, None]
    assert set(evaluate(times.parse_time("value"), invalid)) == {None}


def test_date_parts_use_utc_before_and_after_epoch(evaluate):
    instants = [
        datetime(2024, 2, 11, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    date_parts = F.struct(
        times.utc_date("value"),
        times.utc_week_start("value"),
        times.utc_hour_of_day("value"),
    )
    assert [
        tuple(row.values()) for row in evaluate(date_parts, instants, "value timestamp")
    ] == [
        (date(2024, 2, 11), date(2024, 2, 5), 23),
        (date(1969, 12, 31), date(1969, 12, 29), 23),
    ]


def test_elapsed_units_floors_negative_durations(evaluate):
    start = datetime(2024, 2, 5, tzinfo=UTC)
    pairs = [
        (start, start + timedelta(microseconds=duration))
        for duration in (1999, -1, -1000)
    ]
    milliseconds = times.elapsed_units("a", "b", timedelta(milliseconds=1))
    assert evaluate(milliseconds, pairs, "a timestamp, b timestamp") == [1, -1, -1]


def test_parse_geo_point_accepts_only_plain_decimals_in_range(evaluate):
    valid = {" 41.20 , -33 ": (41.2, -33), "90,-180": (90, -180), "0.0,0.0": (0, 0)}
    invalid = [
        "",
        ",",
        "1",
        "1,2,3",
        "90.01,0",
        "0,180.01",
        "+1,2",
        "1.,2",
        ".5,2",
        "1e1,2",
        "NaN,1",
        "1,2\n",
        "1d,2",
    ]
    actual = evaluate(geo.parse_geo_point("value"), [*valid, *invalid])
    assert [point and tuple(point.values()) for point in actual] == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("length", [1, 6, 11])
def test_geohash(evaluate, length):
    cases = {
        (57.64911, 10.40744): "u4pruydqqvj",
        (0.0, 0.0): "s0000000000",
        (-1e-20, -1e-20): "7zzzzzzzzzz",
        (90.0, 180.0): "zzzzzzzzzzz",
        (-90.0, -180.0): "00000000000",
    }
    actual = evaluate(
        geo.geohash("lat", "lon", length), cases, "lat double, lon double"
    )
    assert actual == [geohash[:length] for geohash in cases.values()]


def test_distance_across_date_line_and_to_antipode(evaluate):
    actual = evaluate(
        geo.distance_km("0", "179.5", "0", "value"),
        [-179.5, -0.5, 179.5],
        "value double",
    )
    assert actual == pytest.approx([math.radians(6371), math.pi * 6371, 0])


def test_paths_are_resolved_lexically(evaluate):
    cases = {
        "": "/r/s",
        "a//b/./c/": "/r/s/a/b/c",
        "../../../x": "/x",
        "/..": "/",
        "/a/.../%20 b": "/a/.../%20 b",
    }
    assert evaluate(paths.resolve_path("value", "/r/s"), cases) == list(cases.values())
    assert evaluate(
        paths.is_under_root("value", "/r/s/"), ["/r/s/a", "/r/s", "/r/s-old/a"]
    ) == [True, False, False]


def test_split_lines(evaluate):
    cases = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\n": ["a"],
        "a\n\na\n\n": ["a", "", "a", ""],
        " a\rb\r": [" a\rb\r"],
    }
    assert evaluate(text.split_lines("value"), cases) == list(cases.values())


def test_normalize_location_ignores_case_whitespace_and_unicode_form(evaluate):
    assert evaluate(text.normalize_location("value"), [" CÁDIZ ", "Cádiz", None]) == [
        "cádiz",
        "cádiz",
        None,
    ]


def test_argmax_class_returns_first_index_on_ties(evaluate):
    vectors = [[1.0, 2.0, 3.0, 7.5, 2.0], [2.0, 2.0], [-3.0, -1.0]]
    assert evaluate(scores.argmax_class("value"), vectors, "value array<float>") == [
        3,
        0,
        1,
    ]


def test_score_vector_validation_rejects_null_empty_and_nan(evaluate):
    vectors = [None, [], [1.0, None], [math.nan], [None, math.nan], [math.inf, 0.0]]
    assert evaluate(
        scores.is_valid_score_vector("value"), vectors, "value array<float>"
    ) == [False] * 5 + [True]


def test_to_percent_uses_float32_precision(evaluate):
    assert evaluate(scores.to_percent("value"), [0.7], "value float") == [70.0]


def test_watch_list_requires_exact_match_and_never_returns_null(evaluate):
    labels = ["speedboat", "Speedboat", "speedboat trailer", None]
    assert evaluate(is_on_watch_list("value"), labels) == [True, False, False, False]
    assert evaluate(is_on_watch_list("value", []), labels) == [False] * 4


def test_alert_caption_inserts_values_verbatim(evaluate):
    assert evaluate(alert_caption("'speedboat'", "value", "'noon'"), ["100% {x}"]) == [
        "This speedboat has been detected by the camera installed in 100% {x} at noon"
    ]
