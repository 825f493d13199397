"""Camera health reports: invalid values, arrival lag, inactivity gaps, location changes and frozen frames."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.geo import parse_position
from shorelens.functions.once import evaluate_once
from shorelens.functions.text import normalize_location
from shorelens.functions.times import (
    DAY,
    elapsed_units,
    to_micros,
    parse_time,
    time_slot,
)
from shorelens.operators.ordering import KeyedOrdering, max_before, sum_before
from shorelens.schemas import EVENT_FIELDS


def field_quality(events: DataFrame) -> DataFrame:
    """Count each camera's duplicate events and events with values that cannot be indexed."""
    error_conditions = {
        "bad_time": parse_time("timestamp").isNull(),
        "bad_position": parse_position("latitude", "longitude").isNull(),
        "blank_location": F.expr("trim(location) = ''"),
        "blank_file": F.expr("trim(source_file) = ''"),
    }
    return (
        events.groupBy(*EVENT_FIELDS)
        .count()
        .withColumns(error_conditions)
        .groupBy("camera_id")
        .agg(
            F.expr("sum(count) AS n_events"),
            *(
                F.expr(f"sum(if({error_name}, count, 0)) AS n_{error_name}")
                for error_name in error_conditions
            ),
            F.expr(f"sum(if({' OR '.join(error_conditions)}, 0, count)) AS n_clean"),
            F.expr("sum(count - 1) AS n_repeats"),
        )
    )


def arrival_lag(events: DataFrame) -> DataFrame:
    """Compute each camera's exact median, p95 and maximum arrival lag, and count its out-of-order events."""
    arrival_order = KeyedOrdering(["camera_id"], ["received_at", "event_id"])
    arrivals = arrival_order.slice(
        _with_event_time(events).select(
            "camera_id", "received_at", "event_id", "event_time"
        )
    )
    camera_totals = (
        arrival_order.accumulate(arrivals, newest_before=max_before("event_time"))
        .groupBy("camera_id")
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("count_if(event_time < newest_before) AS n_out_of_order"),
        )
    )

    # Each camera's totals row has a null lag, so it sorts first and is forward-filled over the ascending lags.
    lag_order = KeyedOrdering(["camera_id"], ["lag"])
    lag = elapsed_units("event_time", "received_at", timedelta(milliseconds=1)).alias(
        "lag"
    )
    lag_counts = lag_order.slice(
        arrivals.groupBy("camera_id", lag)
        .count()
        .unionByName(camera_totals, allowMissingColumns=True)
    )
    return (
        lag_order.accumulate(
            lag_counts, n_lower=sum_before("count"), n_all=max_before("n_events")
        )
        .groupBy("camera_id")
        .agg(
            F.expr("max(n_events) AS n_events"),
            F.expr(
                "min(lag) FILTER (WHERE 100 * (n_lower + count) >= 50 * n_all) AS median_lag_ms"
            ),
            F.expr(
                "min(lag) FILTER (WHERE 100 * (n_lower + count) >= 95 * n_all) AS p95_lag_ms"
            ),
            F.expr("max(lag) AS max_lag_ms"),
            F.expr("max(n_out_of_order) AS n_out_of_order"),
        )
    )


def find_inactivity_gaps(events: DataFrame, threshold: timedelta = DAY) -> DataFrame:
    """Return each camera's gaps longer than `threshold`. A gap is `ongoing` if it extends to the latest event overall."""
    # Such a gap cannot fit inside a time slot of that length, so only each slot's first and last arrival are needed.
    slot_bounds = events.groupBy(
        "camera_id", time_slot("received_at", threshold).alias("slot")
    ).agg(
        F.expr("min(received_at) AS first_at"),
        F.expr("max(received_at) AS silent_from"),
    )
    return (
        slot_bounds.selectExpr(
            "*", "lead(first_at) OVER (PARTITION BY camera_id ORDER BY slot) AS next_at"
        )
        .withColumn(
            "silent_until",
            F.coalesce("next_at", events.selectExpr("max(received_at)").scalar()),
        )
        .filter(elapsed_units("silent_from", "silent_until") > to_micros(threshold))
        .withColumn(
            "silent_seconds",
            elapsed_units("silent_from", "silent_until", timedelta(seconds=1)),
        )
        .selectExpr(
            "camera_id",
            "silent_from",
            "silent_until",
            "silent_seconds",
            "next_at IS NULL AS ongoing",
        )
    )


def location_history(events: DataFrame) -> DataFrame:
    """Build each camera's SCD Type 2 location history by event time. Returning to a location starts a new version."""
    time_order = KeyedOrdering(["camera_id"], ["event_time", "event_id"])
    located_events = _with_event_time(events.filter("trim(location) <> ''"))
    sliced = time_order.slice(
        located_events.select(
            "camera_id",
            "event_time",
            "event_id",
            normalize_location("location").alias("place"),
        )
    )
    versions = (
        time_order.runs(sliced, "place")
        .groupBy("camera_id", "run_no", "place")
        .agg(F.expr("min(event_time) AS valid_from"), F.expr("count(*) AS n_events"))
    )
    # Also emit each version under the previous version number, to supply that version's `valid_to`.
    return (
        versions.selectExpr(
            "*", "explode(array(int(run_no), int(run_no) - 1)) AS version_no"
        )
        .filter("version_no > 0")
        .groupBy("camera_id", "version_no")
        .agg(
            F.expr("min_by(place, run_no) AS place"),
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max(valid_from) FILTER (WHERE run_no > version_no) AS valid_to"),
            F.expr("min_by(n_events, run_no) AS n_events"),
        )
    )


def find_frozen_frame_runs(events: DataFrame, files: DataFrame) -> DataFrame:
    """Return runs of two or more consecutive byte-identical images per camera. Only digests are shuffled."""
    digests = files.filter("length(content) > 0").selectExpr(
        "path", "unhex(sha2(content, 256)) AS digest"
    )
    images = events.groupBy("camera_id", F.expr("source_file AS path")).agg(
        F.expr("min(received_at) AS seen_at")
    )
    time_order = KeyedOrdering(["camera_id"], ["seen_at", "path"])
    return (
        time_order.runs(time_order.slice(images.join(digests, "path")), "digest")
        .groupBy("camera_id", "run_no")
        .agg(
            F.expr("min(struct(seen_at, path)).path AS first_path"),
            F.expr("count(*) AS n_photos"),
            F.expr("min(seen_at) AS first_seen"),
            F.expr("max(seen_at) AS last_seen"),
        )
        .filter("n_photos > 1")
        .drop("run_no")
    )


def _with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "event_time", evaluate_once(parse_time("timestamp"))
    ).dropna(subset="event_time")
