"""Backfill job that runs detection over historical events in a single batch."""

from pyspark.sql import DataFrame, SparkSession

from shorelens.operators.detection import Detector
from shorelens.operators.messages import key_by_camera
from shorelens.schemas import EVENT_FIELDS, TRACKING_FIELDS
from shorelens.session import run_in_parallel
from shorelens.storage.tables import SnapshotTable


class Backfill:
    """Writes `alerts`, `tracking` and `rejects`, plus an `outcomes` row for every event, with or without a photo."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.outcomes = SnapshotTable(spark, f"{folder}/outcomes")
        self.alerts = SnapshotTable(spark, f"{folder}/alerts")
        self.tracking = SnapshotTable(spark, f"{folder}/tracking")
        self.rejects = SnapshotTable(spark, f"{folder}/rejects")

    def run(self, events_df: DataFrame, detector: Detector) -> DataFrame:
        """Overwrite all four tables with the results for `events_df` and return the stored outcomes."""
        key_cols = ("event_id", "message_key")
        with detector.detect(
            key_by_camera(events_df.select("event_id", *EVENT_FIELDS))
        ) as result:
            outcomes_df = result.outcomes.select(
                "event_id", "camera_id", "outcome", "label", "probability"
            )
            stored_df, *_ = run_in_parallel(
                self._spark,
                lambda: self.outcomes.replace(outcomes_df),
                lambda: self.alerts.replace(
                    result.alerts().select(*key_cols, "message_type", "photo_message")
                ),
                lambda: self.tracking.replace(
                    result.tracking().select(*key_cols, *TRACKING_FIELDS)
                ),
                lambda: self.rejects.replace(
                    result.rejects().select("event_id", "reason", *EVENT_FIELDS)
                ),
            )
        return stored_df
