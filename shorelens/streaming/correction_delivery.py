"""Deliver label corrections from reviewers to the chat and search index sinks."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shorelens.operators.images import attach_bytes, filter_events_with_files
from shorelens.operators.joins import lookup_join
from shorelens.operators.messages import (
    alert_caption,
    key_by_camera,
    with_tracking_record,
    with_typed_fields,
)
from shorelens.operators.ordering import KeyedOrdering, last_before
from shorelens.operators.routing import DEFAULT_WATCH_LIST, is_on_watch_list
from shorelens.schemas import EVENT_SCHEMA, MESSAGE_ID_COLUMNS
from shorelens.session import cached, run_in_parallel
from shorelens.sinks.chat import Chat, Transport
from shorelens.sinks.search import (
    DOCUMENT_SCHEMA,
    INDEX_NAME,
    SearchService,
    build_delete_requests,
    build_typed_requests,
)
from shorelens.sources.images import ImageStore
from shorelens.sources.topics import TableTopic
from shorelens.storage.tables import BatchTable, UpsertTable
from shorelens.streaming.corrections import ReviewJob, get_latest_reviews
from shorelens.streaming.delivery import ChunkedSender

_LABEL_CHANGE_SCHEMA = (
    "event_id bigint, review_id bigint, old_label string, new_label string"
)
_SINK_IDS_SCHEMA = "doc_id string, alert_name string"
CORRECTION_SCHEMA = f"{_LABEL_CHANGE_SCHEMA}, {_SINK_IDS_SCHEMA}, {EVENT_SCHEMA}, probability float, index_action string"
DELIVERED_SCHEMA = (
    "event_id bigint, review_id bigint, message_key string, old_label string, new_label string,"
    " index_action string, chat_action string, caption string, photo_sha256 string"
)
_REQUEST_ID_EXPR = "concat(alert_name, '+review-', review_id)"
_REVIEW_ORDER = KeyedOrdering(["source_file"], ["reviewed_at", "review_id"])


class CorrectionDeliveryJob(ReviewJob):
    """Creates a correction for each review that changes an event's label and sends it to the chat and the index.

    A new label on the watch list raises an alert and deletes the event's document. Moving off the list sends a
    retraction and inserts the document. Any other change updates it. Events without photo content skip the chat.

    Each batch's corrections are first committed to the `corrections` topic, keyed by camera and in review order. Both
    sinks are fed from that topic, so a restart replays the same requests with the same IDs, even if the job stopped
    between the two sinks. `log` records what was sent, and `rejects` records what a sink permanently rejected.

    Call `load` before the first start. Batches must arrive in review order; order within a batch does not matter.
    A review older than one already applied to the same photo is stale and is ignored.
    """

    event_columns = f"{ReviewJob.event_columns}, {_SINK_IDS_SCHEMA}"

    def __init__(
        self,
        reviews: DataFrame,
        images: ImageStore,
        chat: Chat,
        transport: Transport,
        folder: str,
        service: SearchService | None = None,
        watch_list: Sequence[str] = DEFAULT_WATCH_LIST,
    ):
        super().__init__(reviews, images, folder, watch_list)
        self._sender = ChunkedSender(self.spark, chat, transport, f"{folder}/receipts")
        self._service = service
        self.corrections = TableTopic(
            self.spark, f"{folder}/corrections", CORRECTION_SCHEMA
        )
        # In the index table and `rejects`, batch 0 is the initial load, so micro-batch n is stored as batch n + 1.
        index_schema = f"{DOCUMENT_SCHEMA}, event_id bigint, review_id bigint, index_action string, version bigint"
        self._index = UpsertTable(
            self.spark, f"{folder}/index", index_schema, key="doc_id", version="version"
        )
        self.log = BatchTable(self.spark, f"{folder}/log", DELIVERED_SCHEMA)
        self.rejects = BatchTable(
            self.spark,
            f"{folder}/rejects",
            "destination string, id string, reason string",
        )

    def load(self, classified_events: DataFrame) -> Self:
        """Load the initial events, treating them as already alerted or indexed according to `label`. Idempotent.

        Events with a message partition and offset keep the IDs used by the delivery and indexing jobs. Other events
        get IDs derived from `event_id`, and their documents are sent now, since the search service cannot have them yet.
        """
        tracked = self._store(with_sink_ids(classified_events)).filter(
            ~is_on_watch_list("predicted_label", self._watch_list)
        )
        insert_exprs = (
            "predicted_label AS new_label",
            "NULL AS review_id",
            "'insert' AS index_action",
            "-1 AS log_offset",
        )
        self._index.append(
            _build_index_requests(tracked.selectExpr("*", *insert_exprs)), 0
        )
        if self._service and not _has_message_id_columns(classified_events):
            self.rejects.append(self._tell_service(self._index.read_batch(0)), 0)
        return self

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.corrections.has(batch_id):
            self.corrections.publish(
                self._decide(batch_df, batch_id),
                [*_REVIEW_ORDER.order, "event_id"],
                batch_id,
            )
        corrections = self.corrections.read_batch(batch_id)
        receipts, *_ = run_in_parallel(
            self.spark,
            lambda: self._tell_chat(corrections, batch_id),
            lambda: self._index.append(
                _build_index_requests(corrections), batch_id + 1
            ),
            lambda: self._truths.add(get_latest_reviews(batch_df), batch_id),
        )
        self._record(
            corrections, self._index.read_batch(batch_id + 1), receipts, batch_id
        )

    def documents(self) -> DataFrame:
        """Return the current index contents: one typed document per non-alert event."""
        return (
            self._index.read()
            .filter("index_action <> 'delete'")
            .drop("index_action", "version")
        )

    def deliveries(self) -> DataFrame:
        """Return every correction, including those later reverted, with its event's current `indexed_label`."""
        indexed_labels = self.documents().selectExpr(
            "event_id", "predictionlabel AS indexed_label"
        )
        return lookup_join(self.log.read(), indexed_labels, "event_id", how="left")

    def _decide(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        label_changes = self._changes(batch_df, batch_id).filter(
            "old_label <> new_label"
        )
        is_alert, was_alert = (
            is_on_watch_list(label, self._watch_list)
            for label in ("new_label", "old_label")
        )
        action = (
            F.when(is_alert, "delete").when(was_alert, "insert").otherwise("update")
        )
        return key_by_camera(label_changes.withColumn("index_action", action))

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return old and new labels per event and review. Repeated labels are dropped first to limit join fan-out."""
        reviews = batch_df.withColumnRenamed("path", "source_file")
        applied_reviews = self._truths.read(
            before=batch_id, among=reviews.select("source_file")
        )
        new_reviews = lookup_join(
            reviews, applied_reviews, "source_file", how="left"
        ).filter(
            "truth IS NULL OR (reviewed_at, review_id) > (truth.reviewed_at, truth.review_id)"
        )
        transitions = (
            _REVIEW_ORDER.accumulate(
                _REVIEW_ORDER.slice(new_reviews), previous=last_before("true_label")
            )
            .withColumn("previous", F.coalesce("previous", "truth.true_label"))
            .filter("previous IS DISTINCT FROM true_label")
        )
        return lookup_join(
            self._events.read(among=reviews.select("source_file")),
            transitions,
            "source_file",
        ).selectExpr(
            "*",
            "coalesce(previous, predicted_label) AS old_label",
            "true_label AS new_label",
        )

    def _tell_chat(self, corrections: DataFrame, batch_id: int) -> DataFrame:
        to_send = corrections.filter("index_action <> 'update'").selectExpr(
            "*", f"{_REQUEST_ID_EXPR} AS request_id"
        )
        paths = to_send.selectExpr("source_file AS path").distinct()
        with cached(self._images.fetch(paths).filter("length(content) > 0")) as photos:
            alerts = attach_bytes(
                to_send.filter("index_action = 'delete'"), photos
            ).withColumns(
                {
                    "caption": _caption("new_label"),
                    "photo_name": F.col("new_label"),
                    "photo": F.col("image_bytes"),
                }
            )
            text = F.concat(
                F.lit("A reviewer saw a "),
                "new_label",
                F.lit(". Withdrawn: "),
                _caption("old_label"),
            )
            retractions = to_send.filter("index_action = 'insert'").withColumns(
                {"caption": text, "withdraws": F.col("alert_name")}
            )
            requests = alerts.unionByName(retractions, allowMissingColumns=True)
            return self._sender.send(
                filter_events_with_files(to_send, photos).select(*MESSAGE_ID_COLUMNS),
                requests,
                batch_id,
            )

    def _record(
        self,
        corrections: DataFrame,
        index_requests: DataFrame,
        receipts: DataFrame,
        batch_id: int,
    ) -> None:
        deliveries = (
            corrections.drop("index_action")
            .join(
                index_requests.select("event_id", "review_id", "index_action"),
                ["event_id", "review_id"],
            )
            .join(
                receipts.withColumn("is_sent", F.isnull("refusal")),
                list(MESSAGE_ID_COLUMNS),
                "left",
            )
        )
        is_alert = F.isnotnull("photo_sha256")
        chat_action = F.when(is_alert, "alert").when(F.col("is_sent"), "retraction")
        log_entries = deliveries.withColumns(
            {
                "chat_action": chat_action,
                "caption": F.when(is_alert, _caption("new_label")),
            }
        )

        rejected = deliveries.selectExpr(
            "'chat' AS destination", f"{_REQUEST_ID_EXPR} AS id", "refusal AS reason"
        ).dropna()
        self.rejects.append(
            (
                rejected.union(self._tell_service(index_requests))
                if self._service
                else rejected
            ),
            batch_id + 1,
        )
        self.log.append(log_entries, batch_id)

    def _tell_service(self, index_requests: DataFrame) -> DataFrame:
        """Send only each document's latest version, since bulk requests are unordered. Return the rejected requests."""
        latest = (
            index_requests.groupBy("doc_id")
            .agg(F.max_by(F.struct("*"), "version").alias("last"))
            .select("last.*")
        )
        is_delete = F.col("index_action") == "delete"
        rejected = self._service.load(
            build_typed_requests(latest.filter(~is_delete)).union(
                build_delete_requests(latest.filter(is_delete))
            )
        )
        return rejected.selectExpr("'index' AS destination", "doc_id AS id", "reason")


def with_sink_ids(events: DataFrame) -> DataFrame:
    """Add `alert_name` and `doc_id`, which identify each event in the chat and the search index respectively."""
    name = (
        F.concat_ws("+", *MESSAGE_ID_COLUMNS)
        if _has_message_id_columns(events)
        else F.concat(F.lit("event-"), "event_id")
    )
    return events.withColumns(
        {"alert_name": name, "doc_id": F.concat_ws("+", F.lit(INDEX_NAME), name)}
    )


def _has_message_id_columns(events: DataFrame) -> bool:
    return set(MESSAGE_ID_COLUMNS) <= set(events.columns)


def _build_index_requests(corrections: DataFrame) -> DataFrame:
    documents = with_typed_fields(
        with_tracking_record(corrections.withColumn("label", F.col("new_label")))
    )
    return documents.withColumnRenamed("log_offset", "version")


def _caption(label_col: str) -> Column:
    return alert_caption(label_col, "location", "timestamp")
