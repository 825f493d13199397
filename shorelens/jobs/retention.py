"""Retention job that finds photos that are no longer referenced and can be archived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.operators.joins import lookup_join
from shorelens.operators.ordering import KeyedOrdering, max_before

_OPEN_END_SENTINEL = 2**63 - 1


def find_archivable_photos(
    files_df: DataFrame,
    events_df: DataFrame,
    suspicious_df: DataFrame,
    cases_df: DataFrame,
    reviews_df: DataFrame,
) -> DataFrame:
    """Return the files that raised no alert and are not referenced by a review or by an event in an open case.

    `suspicious_df` contains the paths whose prediction raises an alert as soon as any event references them.
    """
    last_referenced_df = events_df.groupBy(F.expr("source_file AS path")).agg(
        F.expr("max(received_at) AS last_named_at")
    )
    retained_df = (
        find_events_in_cases(events_df, cases_df.filter("closed_at IS NULL"))
        .select("source_file")
        .union(reviews_df.select("path"))
    )
    return (
        files_df.selectExpr(
            "path", "modified_at", "bigint(length(content)) AS size_bytes"
        )
        .join(retained_df.toDF("path").distinct(), "path", "left_anti")
        .join(last_referenced_df, "path", "left")
        .join(suspicious_df.selectExpr("path", "true AS is_suspicious"), "path", "left")
        .filter("is_suspicious IS NULL OR last_named_at IS NULL")
        .drop("is_suspicious")
    )


def find_events_in_cases(events_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Return `camera_id` and `source_file` for each event within the inclusive time range of a case for its camera.

    Avoids a range join, since a busy camera has many events and many cases. Instead, both are ordered by time per
    camera, and an event is covered if the running maximum of case end times is at or after the event time.
    """
    case_starts_df = cases_df.selectExpr(
        "camera_id",
        "unix_micros(covers_from) AS at",
        f"coalesce(unix_micros(covers_until), {_OPEN_END_SENTINEL}) AS ends_at",
    )
    candidate_events_df = lookup_join(
        events_df, cases_df.select("camera_id").distinct(), "camera_id", how="left_semi"
    )
    # Case rows have a null event_id and nulls sort first, so cases precede events with the same timestamp.
    event_times_df = candidate_events_df.selectExpr(
        "camera_id", "unix_micros(received_at) AS at", "event_id", "source_file"
    )
    ordering = KeyedOrdering(["camera_id"], ["at", "event_id"])
    timeline_df = ordering.slice(
        case_starts_df.unionByName(event_times_df, allowMissingColumns=True)
    )
    covered_df = ordering.accumulate(timeline_df, reach=max_before("ends_at")).filter(
        "event_id IS NOT NULL AND reach >= at"
    )
    return covered_df.select("camera_id", "source_file")
