"""Apply a stream of reviewed labels to the alerts and tracked events."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.operators.images import attach_bytes
from shorelens.operators.joins import lookup_join
from shorelens.operators.messages import (
    alert_caption,
    key_by_camera,
    with_tracking_record,
)
from shorelens.operators.routing import DEFAULT_WATCH_LIST, is_on_watch_list
from shorelens.session import cached, run_in_parallel
from shorelens.sources.images import ImageStore
from shorelens.storage.feed import Feed
from shorelens.storage.lookup import BucketedTable
from shorelens.storage.tables import KeyedTable
from shorelens.streaming.job import StreamJob

# `label` is the current effective label. `probability` is the model's score for `predicted_label`.
_ROUTED_SCHEMA = "event_id bigint, message_key string, label string, predicted_label string, probability float, review_id long"
_GROUND_TRUTH_SCHEMA = "source_file string, truth struct<reviewed_at: timestamp, review_id: bigint, true_label: string>"
_PREDICTED_SCHEMA = (
    "source_file string, event_id bigint, camera_id string, location string, latitude string, longitude string,"
    " timestamp string, predicted_label string, probability float"
)


class ReviewJob(StreamJob):
    """Base class for review jobs. Events and reviews are bucketed by photo, so a batch reads only those it needs."""

    event_columns = _PREDICTED_SCHEMA

    def __init__(
        self,
        reviews: DataFrame,
        images: ImageStore,
        folder: str,
        watch_list: Sequence[str],
    ):
        super().__init__(self._inputs(reviews.dropna(subset="true_label")), folder)
        self._images = images
        self._watch_list = watch_list
        self._events = BucketedTable(
            self.spark,
            f"{folder}/events",
            self.event_columns,
            {"predicted_label": "newest"},
        )
        self._truths = BucketedTable(
            self.spark, f"{folder}/truths", _GROUND_TRUTH_SCHEMA, {"truth": "max"}
        )

    def _inputs(self, reviews: DataFrame) -> Feed:
        return Feed.of(reviews)

    def _store(self, classified_events: DataFrame) -> DataFrame:
        self._events.add(
            classified_events.withColumnRenamed("label", "predicted_label"), 0
        )
        return self._events.read()


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    latest_review = F.expr("max(struct(reviewed_at, review_id, true_label)) AS truth")
    return reviews.groupBy(F.expr("path AS source_file")).agg(latest_review)


class ReviewCorrectionJob(ReviewJob):
    """Routes each event to either `alerts` or `tracking` by its photo's latest review, falling back to its prediction.

    Call `load` before the first start. Reviews may arrive out of order, and a batch writes only the events whose photo
    has a newer review. The initial load is batch 0 of both tables, so micro-batch n is stored as batch n + 1.
    """

    def __init__(
        self,
        reviews: DataFrame,
        images: ImageStore,
        folder: str,
        watch_list: Sequence[str] = DEFAULT_WATCH_LIST,
    ):
        super().__init__(reviews, images, folder, watch_list)
        tracking_schema = f"{_ROUTED_SCHEMA}, locationname string, latitudelongitude string, timestamp string"
        alerts_schema = f"{_ROUTED_SCHEMA}, caption string, image_bytes binary"
        self._alerts = KeyedTable(
            self.spark, f"{folder}/alerts", alerts_schema, keys=["event_id"]
        )
        self._tracking = KeyedTable(
            self.spark, f"{folder}/tracking", tracking_schema, keys=["event_id"]
        )

    def load(self, classified_events: DataFrame) -> Self:
        """Load the initial events, whose photos must exist, and route them by `label`. Idempotent."""
        events = self._store(classified_events)
        if not (self._alerts.has(0) and self._tracking.has(0)):
            self._route(
                events.selectExpr("*", "predicted_label AS label", "NULL AS review_id"),
                0,
            )
        return self

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_reviews = get_latest_reviews(batch_df)
        reviewed_files = batch_df.selectExpr("path AS source_file")
        self._truths.add(latest_reviews, batch_id)

        previous_reviews = self._truths.read(before=batch_id, among=reviewed_files)
        joined = latest_reviews.join(
            previous_reviews.withColumnRenamed("truth", "earlier"),
            "source_file",
            "left",
        )
        events = self._events.read(among=reviewed_files)
        updates = lookup_join(
            events, joined.filter("earlier IS NULL OR truth > earlier"), "source_file"
        ).selectExpr(
            "*",
            "truth.true_label AS label",
            "truth.review_id",
            "coalesce(earlier.true_label, predicted_label) AS was",
        )
        with cached(updates):
            rerouted = updates.filter(
                is_on_watch_list("was", self._watch_list)
                != is_on_watch_list("label", self._watch_list)
            )
            self._route(updates, batch_id + 1, rerouted)

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the alerts and tracked events as of the last batch committed to both tables."""
        before = 1 + min(
            max(table.batch_ids(), default=-1)
            for table in (self._alerts, self._tracking)
        )
        return self._alerts.read(before), self._tracking.read(before)

    def corrections(self) -> DataFrame:
        """Return events whose current label differs from the prediction, as `raised`, `retracted` or `relabelled`."""
        alerts, tracking = self.tables()
        is_alert, was_alert = (
            is_on_watch_list(label, self._watch_list)
            for label in ("label", "predicted_label")
        )
        action = (
            F.when(is_alert == was_alert, "relabelled")
            .when(is_alert, "raised")
            .otherwise("retracted")
        )
        corrected = alerts.unionByName(tracking, allowMissingColumns=True).filter(
            "label <> predicted_label"
        )
        return corrected.withColumn("action", action).selectExpr(
            "event_id",
            "message_key",
            "action",
            "predicted_label",
            "label AS true_label",
            "review_id",
            "caption",
        )

    def _route(
        self, events: DataFrame, batch_id: int, rerouted: DataFrame | None = None
    ) -> None:
        """Upsert each event into the table for its label, and delete `rerouted` events from their previous table."""
        events, is_alert = key_by_camera(events), is_on_watch_list(
            "label", self._watch_list
        )

        def write_alerts() -> None:
            alerts = events.filter(is_alert).withColumn(
                "caption", alert_caption("label", "location", "timestamp")
            )
            photos = self._images.fetch(
                alerts.selectExpr("source_file AS path").distinct()
            )
            self._alerts.change(
                attach_bytes(alerts, photos, how="left"), batch_id, rerouted
            )

        tracked = with_tracking_record(events.filter(~is_alert))
        run_in_parallel(
            self.spark,
            write_alerts,
            lambda: self._tracking.change(tracked, batch_id, rerouted),
        )
