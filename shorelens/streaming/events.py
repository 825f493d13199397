"""Jobs that prepare and monitor the event stream: deduplication, matching events to uploads, and the camera registry."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.geo import parse_position
from shorelens.functions.times import to_micros, parse_time
from shorelens.operators.joins import lookup_join
from shorelens.schemas import EVENT_FIELDS, TABLE_SCHEMAS
from shorelens.storage.lookup import BucketedTable
from shorelens.storage.tables import BatchTable, KeyedTable, UpsertTable
from shorelens.streaming.job import AggregationJob, StreamJob

RELEASE_SCHEMA = (
    "event_id bigint, source_file string, status string, released_at timestamp,"
    " received_at timestamp, has_photo boolean"
)
UPLOAD_SCHEMA = "source_file string, modified_at timestamp"
UNMATCHED_SCHEMA = (
    "deadline bigint, event_id bigint, source_file string, received_at timestamp"
)
CAMERA_SCHEMA = (
    "camera_id string, n_events bigint, first_received timestamp, last_received timestamp,"
    " reported_at timestamp, location string, lat double, lon double"
)


class EventDeduplicationJob(AggregationJob):
    """Writes the first occurrence of each event to `table`, and drops duplicates no matter how late they arrive.

    `dropDuplicates` would keep an arbitrary duplicate within a batch, so the earliest is selected by aggregation.
    Batches must be in arrival order; rows within a batch may be in any order.
    """

    def __init__(self, events_df: DataFrame, folder: str):
        # `current_timestamp` is constant within a batch and its replays, so it identifies the batches that saw an event.
        grouped_events = events_df.withColumn(
            "batch_time", F.current_timestamp()
        ).groupBy(*EVENT_FIELDS)
        first_arrivals_df = grouped_events.agg(
            F.expr("min(struct(received_at, event_id)) AS first"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        table = BatchTable(
            events_df.sparkSession,
            f"{folder}/first_arrivals",
            TABLE_SCHEMAS["camera_events"],
        )
        super().__init__(
            first_arrivals_df.filter("is_new").select("first.*", *EVENT_FIELDS),
            folder,
            table,
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.append(changes_df, batch_id)


class CameraRegistryJob(AggregationJob):
    """Maintains one row per camera in `table`, with its activity statistics and the location of its latest valid report."""

    # Events are partially aggregated before the shuffle, and the state is only one row per camera.
    state_partitions = 8

    def __init__(self, events_df: DataFrame, folder: str):
        report_expr = "struct(reported_at, event_id, location, point.lat, point.lon)"
        cameras_df = (
            events_df.withColumn("reported_at", parse_time("timestamp"))
            .withColumn("point", parse_position("latitude", "longitude"))
            .groupBy("camera_id")
            .agg(
                F.expr("count(*) AS n_events"),
                F.expr("min(received_at) AS first_received"),
                F.expr("max(received_at) AS last_received"),
                F.expr(
                    f"max(if(reported_at IS NULL OR point IS NULL, NULL, {report_expr})) AS newest"
                ),
            )
        )
        table = KeyedTable(
            events_df.sparkSession,
            f"{folder}/cameras",
            CAMERA_SCHEMA,
            keys=["camera_id"],
        )
        super().__init__(
            cameras_df.select("*", "newest.*").drop("newest", "event_id"), folder, table
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.change(changes_df, batch_id)


class ImageWaitJob(StreamJob):
    """Joins events with uploads, releasing each event whose photo is uploaded within the `patience` timeout.

    An event's `status` in `outcomes` is `ready` or `waited` once it is released, `expired` if its photo is too late,
    and `waiting` until the upload watermark passes its deadline. The outcome depends only on the two timestamps: if an
    on-time upload is reported after its event has expired, the event is still released. A stream-stream join cannot do
    this without keeping every event in state, because a photo may be arbitrarily old.
    """

    def __init__(
        self,
        events_df: DataFrame,
        uploads: DataFrame,
        folder: str,
        patience: timedelta = timedelta(minutes=10),
    ):
        combined_df = events_df.select(
            "event_id", "source_file", "received_at"
        ).unionByName(
            uploads.selectExpr("path AS source_file", "modified_at"),
            allowMissingColumns=True,
        )
        super().__init__(combined_df, folder)
        self._patience = to_micros(patience)
        self._uploads = BucketedTable(
            self.spark, f"{folder}/uploads", UPLOAD_SCHEMA, {"modified_at": "min"}
        )
        # Only key filters are pushed down to the stored runs before they are merged, so both lookup columns are keys.
        key_columns = ["deadline", "source_file", "event_id"]
        self._unmatched = KeyedTable(
            self.spark, f"{folder}/unmatched", UNMATCHED_SCHEMA, key_columns
        )
        self.outcomes = UpsertTable(
            self.spark, f"{folder}/outcomes", RELEASE_SCHEMA, key="event_id"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_uploads_df = (
            batch_df.filter("event_id IS NULL")
            .groupBy("source_file")
            .agg(F.expr("min(modified_at) AS modified_at"))
        )
        # The watermark (stored as "clock") is the latest upload time, in microseconds.
        previous_watermark = self._uploads.last_note(before=batch_id).get(
            "clock", -(2**62)
        )
        (watermark,) = batch_df.selectExpr(
            f"greatest(max(unix_micros(modified_at)), {previous_watermark})"
        ).first()
        self._uploads.add(new_uploads_df, batch_id, note={"clock": watermark})

        deadline = F.expr(f"unix_micros(received_at) + {self._patience}")
        events_df = (
            batch_df.filter("event_id IS NOT NULL")
            .drop("modified_at")
            .withColumn("deadline", deadline)
        )
        matched_df = None
        if self._unmatched.last_batch(before=batch_id) is not None:
            overdue_df = self._unmatched.read(before=batch_id).filter(
                f"deadline >= {previous_watermark} AND deadline < {watermark}"
            )
            candidates_df = self._unmatched.read(
                before=batch_id, among=new_uploads_df.select("source_file")
            )
            matched_df = candidates_df.join(new_uploads_df, "source_file", "left_semi")
            events_df = events_df.unionByName(
                overdue_df.unionByName(matched_df).distinct()
            )

        uploads_df = self._uploads.read(
            before=batch_id + 1, among=events_df.select("source_file")
        )
        on_time_predicate = "unix_micros(modified_at) <= deadline"
        outcomes_df = lookup_join(
            events_df, uploads_df, "source_file", how="left"
        ).selectExpr(
            "*",
            f"""CASE WHEN modified_at <= received_at THEN 'ready'
                     WHEN {on_time_predicate} THEN 'waited'
                     WHEN deadline < {watermark} THEN 'expired'
                     ELSE 'waiting' END AS status""",
            f"if({on_time_predicate}, greatest(received_at, modified_at), NULL) AS released_at",
            "modified_at IS NOT NULL AS has_photo",
        )
        self.outcomes.append(outcomes_df, batch_id)
        unmatched_df = (
            self.outcomes.read_batch(batch_id)
            .filter("NOT has_photo")
            .withColumn("deadline", deadline)
        )
        self._unmatched.change(unmatched_df, batch_id, removed=matched_df)

    def final_outcomes(self) -> DataFrame:
        """Return the outcomes assuming no more uploads arrive, marking events that are still waiting as expired."""
        outcomes_df = self.outcomes.read().select(
            "event_id", "source_file", "status", "released_at"
        )
        return outcomes_df.replace("waiting", "expired", "status")
