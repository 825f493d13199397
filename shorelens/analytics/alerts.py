"""Reports that combine the alerts and tracking topics. Redelivered messages are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.times import DAY, HOUR, to_micros, utc_hour_of_day
from shorelens.operators.messages import deduplicate_messages
from shorelens.operators.ordering import KeyedOrdering, last_before, sum_before
from shorelens.schemas import MESSAGE_ID_COLUMNS


def share_by_hour(alerts: DataFrame, tracking: DataFrame) -> DataFrame:
    """Compute the share of detections that were alerts, per camera and UTC hour of day."""

    def to_detections(messages: DataFrame, is_alert: bool) -> DataFrame:
        camera = F.expr("message_key AS camera_id")
        hour = utc_hour_of_day("appended_at").alias("hour_of_day")
        return deduplicate_messages(
            messages.dropna(subset="message_key"),
            camera,
            hour,
            F.lit(is_alert).alias("is_alert"),
        )

    return (
        to_detections(alerts, True)
        .union(to_detections(tracking, False))
        .groupBy("camera_id", "hour_of_day")
        .agg(
            F.expr("count_if(is_alert) AS n_alerts"),
            F.expr("count_if(NOT is_alert) AS n_tracked"),
        )
        .selectExpr("*", "n_alerts / (n_alerts + n_tracked) AS alert_share")
    )


def traffic_context(alerts: DataFrame, tracking: DataFrame) -> DataFrame:
    """For each alert, return its camera's tracking counts for the preceding hour and day, and its last sighting.

    A range join would match each alert from a busy camera with a full day of traffic. Instead, each alert adds three
    marker rows to its camera's timeline, and the counts are differences between the running totals at those markers.
    """
    timestamp_micros = F.expr("unix_micros(appended_at) AS at")
    sightings = deduplicate_messages(
        tracking.dropna(subset="message_key"),
        "message_key",
        timestamp_micros,
        "predictionlabel",
    )
    # Markers sort after sightings with the same timestamp, so window-start markers are placed one microsecond earlier.
    markers = (
        deduplicate_messages(alerts, "message_key", timestamp_micros)
        .selectExpr(
            "*",
            f"posexplode(array(0, {to_micros(HOUR) + 1}, {to_micros(DAY) + 1})) AS (marker, lead_time)",
        )
        .selectExpr(
            *MESSAGE_ID_COLUMNS, "message_key", "at - lead_time AS at", "marker"
        )
    )
    time_order = KeyedOrdering(["message_key"], ["at", "marker", *MESSAGE_ID_COLUMNS])
    running_totals = time_order.accumulate(
        time_order.slice(sightings.unionByName(markers, allowMissingColumns=True)),
        n_seen=sum_before("int(marker IS NULL)"),
        latest=last_before("if(marker IS NULL, struct(at, predictionlabel), NULL)"),
    )
    return (
        running_totals.dropna(subset="marker")
        .groupBy(*MESSAGE_ID_COLUMNS, "message_key")
        .agg(
            F.expr(
                "max(n_seen) - max(n_seen) FILTER (WHERE marker = 1) AS n_last_hour"
            ),
            F.expr("max(n_seen) - max(n_seen) FILTER (WHERE marker = 2) AS n_last_day"),
            F.expr("min_by(latest, marker).predictionlabel AS last_label"),
            F.expr("timestamp_micros(min_by(latest, marker).at) AS last_tracked_at"),
        )
    )
