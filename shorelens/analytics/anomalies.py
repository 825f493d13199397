"""Anomaly detection on tracked traffic: daily spikes, locally overrepresented labels and per-camera label drift.

Thresholds and ties are evaluated with integer arithmetic to avoid floating-point error.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.analytics.dashboard import label_counts
from shorelens.functions.times import utc_date
from shorelens.operators.messages import deduplicate_messages, with_typed_fields
from shorelens.session import checkpoint


def detect_traffic_spikes(
    records: DataFrame, min_records: int = 10, spike_factor: int = 3
) -> DataFrame:
    """Return days on which a location's count exceeded `spike_factor` times its mean over the previous seven days."""
    previous_week_window = "(PARTITION BY locationname ORDER BY unix_date(day) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    timestamped_records = with_typed_fields(records).dropna(subset="event_time")
    return (
        deduplicate_messages(
            timestamped_records, "locationname", utc_date("event_time").alias("day")
        )
        .groupBy("locationname", "day")
        .agg(F.expr("count(*) AS n_records"))
        .selectExpr(
            "*", f"sum(n_records) OVER {previous_week_window} AS n_previous_week"
        )
        .filter(
            f"n_records >= {min_records} AND 7 * n_records > {spike_factor} * n_previous_week"
        )
        .selectExpr("*", "7 * n_records / n_previous_week AS ratio")
    )


def find_overrepresented_labels(
    records: DataFrame, min_records: int = 5, min_lift: int = 2
) -> DataFrame:
    """Return labels whose share at a location is at least `min_lift` times their share across all locations."""
    location_label_counts = checkpoint(label_counts(records))
    label_totals = location_label_counts.groupBy("predictionlabel").agg(
        F.expr("sum(n_records) AS n_label")
    )
    return (
        location_label_counts.selectExpr(
            "*", "sum(n_records) OVER (PARTITION BY locationname) AS n_location"
        )
        .filter(f"n_records >= {min_records}")
        .join(label_totals, "predictionlabel")
        .withColumn(
            "n_all", location_label_counts.selectExpr("sum(n_records)").scalar()
        )
        .filter(
            f"{_widen_count_sql('n_records')} * n_all >= {min_lift} * {_widen_count_sql('n_location')} * n_label"
        )
        .selectExpr(
            "locationname",
            "predictionlabel",
            "n_records",
            "n_records / n_location AS local_share",
            "n_label / n_all AS overall_share",
            "local_share / overall_share AS lift",
        )
    )


def compute_label_drift(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute the total variation distance between each camera's label distributions before and after `cutoff`.

    Also returns the label whose share increased the most.
    """
    is_before = (F.col("appended_at") < cutoff).alias("is_before")
    keyed_records = records.dropna(subset="message_key")
    return (
        deduplicate_messages(
            keyed_records,
            F.expr("message_key AS camera_id"),
            "predictionlabel",
            "probability",
            is_before,
        )
        .groupBy("camera_id", "predictionlabel")
        .agg(
            F.expr("count_if(is_before) AS before"),
            F.expr("count_if(NOT is_before) AS after"),
            F.expr("sum(probability) FILTER (WHERE is_before) AS sum_before"),
            F.expr("sum(probability) FILTER (WHERE NOT is_before) AS sum_after"),
        )
        .selectExpr(
            "*",
            "sum(before) OVER (PARTITION BY camera_id) AS n_before",
            "sum(after) OVER (PARTITION BY camera_id) AS n_after",
        )
        .filter("n_before > 0 AND n_after > 0")
        .selectExpr(
            "*",
            f"{_widen_count_sql('before')} * n_after - {_widen_count_sql('after')} * n_before AS fall",
        )
        .groupBy("camera_id", "n_before", "n_after")
        .agg(
            F.expr("double(sum(abs(fall))) / (2D * n_before * n_after) AS drift"),
            F.expr(
                "min(struct(fall, predictionlabel)).predictionlabel AS rising_label"
            ),
            F.expr("sum(sum_before) / n_before AS mean_before"),
            F.expr("sum(sum_after) / n_after AS mean_after"),
        )
    )


def _widen_count_sql(count_column: str) -> str:
    """Return SQL that casts a count to decimal so that multiplying counts cannot overflow."""
    return f"CAST({count_column} AS decimal(19, 0))"
