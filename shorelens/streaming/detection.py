"""The main application: classify each event's photo as it arrives, and route it to the alerts or tracking topic."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shorelens.operators.detection import CLASSIFICATION_SCHEMA, Detector
from shorelens.operators.wire import decode_events
from shorelens.schemas import (
    DETECTED_ALERT_SCHEMA,
    ENCODED_SCHEMA,
    ENVELOPE_SCHEMA,
    EVENT_SCHEMA,
    TRACKING,
)
from shorelens.session import run_in_parallel
from shorelens.sources.registry import SchemaRegistry
from shorelens.sources.topics import Topic
from shorelens.storage.feed import Feed
from shorelens.storage.folders import Folder
from shorelens.storage.lookup import BlobTable
from shorelens.storage.tables import BatchTable
from shorelens.streaming.job import StreamJob
from shorelens.streaming.ledger import OffsetLedger

LOG_ENTRY_SCHEMA = (
    f"stage string, {EVENT_SCHEMA}, label string, probability float, outcome string"
)


class DetectionOutputs:
    """The sinks of a detection job: tables under `folder`, unless other topics are provided.

    `carried` is the schema of the pass-through columns that identify an event in every output, including its key. Each
    event is written to one of `alerts`, `tracking`, `rejects` or, if its photo is missing, `dropped`. Messages that cannot
    be decoded go to `unreadable` with their raw bytes. `log` records each event before scoring, and then its best match.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        carried: str = ENVELOPE_SCHEMA,
        alerts: Topic | None = None,
        tracking: Topic | None = None,
    ):
        def open_table(name: str, schema: str) -> BatchTable:
            return BatchTable(spark, f"{folder}/{name}", f"{carried}, {schema}")

        self.alerts = alerts or open_table("alerts", DETECTED_ALERT_SCHEMA)
        self.tracking = tracking or open_table("tracking", TRACKING)
        self.is_framed = any(topic and topic.codec for topic in (alerts, tracking))
        self.rejects = open_table("rejects", f"reason string, {EVENT_SCHEMA}")
        self.dropped = open_table("dropped", EVENT_SCHEMA)
        self.unreadable = open_table("unreadable", f"reason string, {ENCODED_SCHEMA}")
        self.log = open_table("log", LOG_ENTRY_SCHEMA)


class DetectionJob(StreamJob, DetectionOutputs):
    """Runs detection on a stream of decoded events. `output_options` are passed to `DetectionOutputs`.

    Each output commits a batch independently and idempotently, so a failure between writes loses and duplicates nothing.
    `remember_verdicts` caches classifications across batches, so no photo is fetched or scored twice. Enable it only if
    the model does not change and cameras never reuse a file name for a new photo.
    """

    def __init__(
        self,
        events: DataFrame | Feed,
        detector: Detector,
        folder: str,
        remember_verdicts: bool = False,
        **output_options,
    ):
        StreamJob.__init__(self, events, folder)
        for name in filter(output_options.get, ("alerts", "tracking")):
            output_options[name] = output_options[name].for_producer(
                Folder(self.spark, folder).identity()
            )
        DetectionOutputs.__init__(self, self.spark, folder, **output_options)
        self._detector = detector
        self._verdicts = None
        if remember_verdicts:
            self._verdicts = BlobTable(
                self.spark,
                f"{folder}/verdicts",
                CLASSIFICATION_SCHEMA,
                "source_file",
                "image_bytes",
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        source_files_df = batch_df.select("source_file").distinct()
        cached_results_df = (
            self._verdicts.find(source_files_df, before=batch_id)
            if self._verdicts and batch_id
            else None
        )
        with self._detector.detect(self._needed(batch_df), cached_results_df) as result:
            writes = [
                (self.alerts, result.alerts()),
                (self.tracking, result.tracking()),
                (self.rejects, result.rejects()),
                (self.dropped, result.dropped()),
                (self.log, result.log()),
                (self._verdicts, result.new_verdicts),
            ]
            run_in_parallel(
                self.spark,
                *(partial(table.append, df, batch_id) for table, df in writes if table),
            )

    def _needed(self, events_df: DataFrame) -> DataFrame:
        """Drop the columns that no output stores. Spark cannot push column pruning through the detector's cache."""
        outputs = (self.alerts, self.tracking, self.dropped)
        # A codec's extra fields, or a topic not backed by a table, may use any column.
        if self.is_framed or not all(
            isinstance(output, BatchTable) for output in outputs
        ):
            return events_df
        output_columns = {name.lower() for output in outputs for name in output.columns}
        return events_df.drop(
            *(name for name in events_df.columns if name.lower() not in output_columns)
        )


class TopicDetectionJob(DetectionJob):
    """Runs detection on a topic of framed Avro values, processing each message once.

    `registry` is called for every batch, so new schema versions are picked up without a restart.
    """

    def __init__(
        self,
        messages: DataFrame | Feed,
        registry: Callable[[], SchemaRegistry],
        detector: Detector,
        folder: str,
        **options,
    ):
        super().__init__(messages, detector, folder, **options)
        self._registry = registry
        self._ledger = OffsetLedger(self.spark, f"{folder}/ledger")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_detection = super().process
        with self._ledger.unseen(batch_df, batch_id, self._decode) as messages_df:
            unreadable_df = messages_df.filter("status <> 'ok'").withColumnRenamed(
                "status", "reason"
            )
            run_in_parallel(
                self.spark,
                lambda: run_detection(
                    messages_df.filter("status = 'ok'").drop("status", "message_value"),
                    batch_id,
                ),
                lambda: self.unreadable.append(unreadable_df, batch_id),
                lambda: self._ledger.record(messages_df, batch_id),
            )

    def _decode(self, messages_df: DataFrame) -> DataFrame:
        return decode_events(messages_df, self._registry().schemas).selectExpr(
            "* EXCEPT (schema_id, message_value)",
            "if(status = 'ok', NULL, message_value) AS message_value",
        )
