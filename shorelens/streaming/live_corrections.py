"""Correct the alerts and documents of a running pipeline while both events and reviews continue to arrive."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shorelens.operators.joins import lookup_join
from shorelens.operators.routing import DEFAULT_WATCH_LIST, is_on_watch_list
from shorelens.schemas import EVENT_SCHEMA, TABLE_SCHEMAS
from shorelens.sinks.chat import Chat, Transport
from shorelens.sinks.search import SearchService, document_id
from shorelens.sources.images import ImageStore
from shorelens.storage.feed import Feed
from shorelens.storage.tables import BatchTable
from shorelens.streaming.correction_delivery import CorrectionDeliveryJob, with_sink_ids
from shorelens.streaming.delivery import open_delivery_log
from shorelens.streaming.detection import DetectionOutputs
from shorelens.streaming.indexing import IndexOutputs

_CLASSIFIED_EVENT_SCHEMA = f"partition_no int, log_offset bigint, {EVENT_SCHEMA}, label string, probability float"
# Per-message state: its event, once the detector has logged it, and whether a sink has finished processing it.
_PROGRESS_SCHEMA = (
    f"doc_id string, event struct<{_CLASSIFIED_EVENT_SCHEMA}>, has_arrived boolean"
)
_INPUT_SCHEMA = f"{_PROGRESS_SCHEMA}, review struct<{TABLE_SCHEMAS['image_reviews']}>"
_IS_SETTLED_PREDICATE = "event IS NOT NULL AND has_arrived IS TRUE"
_EVENT_ID_EXPR = "shiftleft(bigint(partition_no), 48) + log_offset AS event_id"


class StageFolders(NamedTuple):
    """The state folders of three jobs connected by topic tables."""

    detection: str
    delivery: str
    indexing: str

    @classmethod
    def under(cls, folder: str) -> "StageFolders":
        return cls(*(f"{folder}/{name}" for name in cls._fields))


class LiveCorrectionJob(CorrectionDeliveryJob):
    """Delivers corrections for the events of the running `stages`, which do not depend on this job.

    An event becomes eligible only after its alert is sent to the chat or its document is indexed, so a correction never
    precedes the output it corrects. If its photo has been reviewed by then, it immediately gets a single correction to
    the current reviewed label. `event_id` is derived from the message's partition and offset.

    Outputs are matched to their events by ID, so the stages must be connected by tables, or by a broker with an outbox.
    """

    def __init__(
        self,
        reviews_df: DataFrame,
        stages: StageFolders,
        image_store: ImageStore,
        chat: Chat,
        transport: Transport,
        folder: str,
        service: SearchService | None = None,
        watch_list: Sequence[str] = DEFAULT_WATCH_LIST,
    ):
        spark = reviews_df.sparkSession
        self._predictions = DetectionOutputs(spark, stages.detection).log
        self._delivered = open_delivery_log(spark, stages.delivery)
        self._indexing = IndexOutputs(spark, stages.indexing)
        super().__init__(
            reviews_df, image_store, chat, transport, folder, service, watch_list
        )
        self._progress = BatchTable(spark, f"{folder}/messages", _PROGRESS_SCHEMA)
        self.load(
            spark.createDataFrame([], _CLASSIFIED_EVENT_SCHEMA).selectExpr(
                "*", _EVENT_ID_EXPR
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_df = (
            batch_df.dropna(subset="doc_id")
            .select(self._progress.columns)
            .union(self.waiting(before=batch_id))
        )
        agg_exprs = (
            F.any_value(name, ignoreNulls=True).alias(name)
            for name in ("event", "has_arrived")
        )
        self._progress.append(progress_df.groupBy("doc_id").agg(*agg_exprs), batch_id)
        self._events.add(self._settled(batch_id), batch_id + 1)
        super().process(batch_df.dropna(subset="review").select("review.*"), batch_id)
        self._progress.give_up(batch_id - 1)

    def waiting(self, before: int | None = None) -> DataFrame:
        """Return the messages that only one stage has reported so far. Their count measures the lag of the slower stages."""
        last_batch_id = self._progress.last_batch(before)
        return self._progress.read_batches(
            [] if last_batch_id is None else [last_batch_id]
        ).filter(f"NOT ({_IS_SETTLED_PREDICATE})")

    def documents(self) -> DataFrame:
        """Return the current index: the corrected documents plus the indexing job's documents that no review has changed."""
        unchanged_df = self._indexing.index.read().join(
            self._index.with_batch_ids(), "doc_id", "left_anti"
        )
        return super().documents().unionByName(unchanged_df, allowMissingColumns=True)

    def standing(self) -> DataFrame:
        """Return each eligible event with its current `label` and its state in the chat and the search index.

        Unlike the log, the result does not depend on whether an event arrived before or after its reviews.
        """
        offsets_df = self.corrections.read().select(
            "event_id", "review_id", "log_offset"
        )
        latest_df = (
            self.log.read()
            .join(offsets_df, ["event_id", "review_id"])
            .groupBy("event_id")
            .agg(
                F.expr("max_by(new_label, log_offset) AS label"),
                F.expr(
                    "max_by(chat_action, log_offset) FILTER (WHERE chat_action IS NOT NULL) = 'alert' AS is_raised"
                ),
            )
        )
        indexed_df = self.documents().selectExpr(
            "doc_id", "predictionlabel AS indexed_label"
        )
        events_df = (
            self._events.read()
            .join(latest_df, "event_id", "left")
            .join(indexed_df, "doc_id", "left")
        )
        return events_df.select(
            "doc_id",
            "predicted_label",
            F.coalesce("label", "predicted_label").alias("label"),
            F.coalesce(
                "is_raised", is_on_watch_list("predicted_label", self._watch_list)
            ).alias("is_alerted"),
            "indexed_label",
        )

    def _inputs(self, reviews_df: DataFrame) -> Feed:
        matched_feed = self._predictions.stream().transform(
            lambda log_df: log_df.filter("stage = 'matched'")
        )
        feeds = [
            _align_to_input_schema(
                Feed.of(reviews_df),
                review=_struct_from_schema(TABLE_SCHEMAS["image_reviews"]),
            ),
            _align_to_input_schema(
                matched_feed,
                doc_id=document_id(),
                event=_struct_from_schema(_CLASSIFIED_EVENT_SCHEMA),
            ),
            _align_to_input_schema(
                self._delivered.stream(), doc_id=document_id(), has_arrived=F.lit(True)
            ),
            _align_to_input_schema(
                self._indexing.finished(),
                doc_id=F.col("doc_id"),
                has_arrived=F.lit(True),
            ),
        ]
        return reduce(Feed.union, feeds)

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_events_df = self._settled(batch_id)
        current_labels_df = self._truths.read(
            before=batch_id, among=new_events_df.select("source_file")
        )
        backfill_df = lookup_join(
            new_events_df, current_labels_df, "source_file"
        ).selectExpr(
            "*",
            "truth.reviewed_at",
            "truth.review_id",
            "predicted_label AS old_label",
            "truth.true_label AS new_label",
        )
        return (
            super()
            ._changes(batch_df, batch_id)
            .unionByName(backfill_df, allowMissingColumns=True)
        )

    def _settled(self, batch_id: int) -> DataFrame:
        events_df = (
            self._progress.read_batch(batch_id)
            .filter(_IS_SETTLED_PREDICATE)
            .select("event.*")
            .selectExpr("*", _EVENT_ID_EXPR)
        )
        return (
            with_sink_ids(events_df)
            .withColumnRenamed("label", "predicted_label")
            .select(self._events.columns)
        )


def _struct_from_schema(schema: str) -> Column:
    return F.struct(*StructType.fromDDL(schema).names)


def _align_to_input_schema(feed: Feed, **column_exprs: Column) -> Feed:
    input_schema = StructType.fromDDL(_INPUT_SCHEMA)
    columns = [
        column_exprs.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in input_schema
    ]
    return feed.transform(lambda df: df.select(columns))
