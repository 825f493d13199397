"""Deliver messages from the alerts topic to the chat service."""

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.operators.messages import fetch_full_messages
from shorelens.operators.ordering import KeyedOrdering
from shorelens.schemas import ALERT_SCHEMA, ENVELOPE_SCHEMA, MESSAGE_ID_COLUMNS
from shorelens.session import run_in_parallel, checkpoint_to_parquet, new_scratch_path
from shorelens.sinks.chat import (
    RECEIPT_SCHEMA,
    Chat,
    Transport,
    send_requests,
    with_rejection_reason,
)
from shorelens.storage.expiry import give_up
from shorelens.storage.feed import Feed
from shorelens.storage.folders import Folder
from shorelens.storage.tables import BatchTable
from shorelens.streaming.consumer import OutputConsumer
from shorelens.streaming.ledger import OffsetLedger

DELIVERY_SCHEMA = (
    "partition_no int, log_offset bigint, message_key string, status string, send_no bigint,"
    " caption string, photo_name string, photo_bytes bigint, photo_sha256 string"
)
SEND_CHUNK_SIZE = 20_000
_ALERT_METADATA_COLUMNS = (
    *MESSAGE_ID_COLUMNS,
    "message_key",
    "photo_message.caption",
    "photo_message.photo.name AS photo_name",
)
_OFFSET_ORDER = KeyedOrdering(["partition_no"], ["log_offset"])


def open_delivery_log(spark: SparkSession, folder: str) -> BatchTable:
    """Open the log table of the delivery job in `folder`. A message is logged after it has been sent or rejected."""
    return BatchTable(spark, f"{folder}/log", DELIVERY_SCHEMA)


class ChunkedSender:
    """Sends a batch's chat requests at least once, in offset order per camera.

    Preserving order makes sending serial per camera, so a backlog is split into chunks of at most `wave_size` requests
    per partition. Receipts are committed under `folder` after each chunk, so a restart resends at most one chunk.
    """

    def __init__(
        self,
        spark: SparkSession,
        chat: Chat,
        transport: Transport,
        folder: str,
        wave_size: int = SEND_CHUNK_SIZE,
    ):
        self.spark = spark
        self._chat = chat
        self._transport = transport
        self._folder = Folder(spark, folder)
        self._wave_size = wave_size

    def send(
        self, pending_ids_df: DataFrame, requests_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Send the requests listed in `pending_ids_df` that have no receipt yet, and return all receipts for the batch."""
        batch_folder = self._folder.child(str(batch_id))
        if not batch_folder.has(""):
            give_up(batch_folder.create().remove)
        receipts_table = BatchTable(self.spark, batch_folder.uri, RECEIPT_SCHEMA)
        if num_committed := receipts_table.next_batch():
            pending_ids_df = pending_ids_df.join(
                receipts_table.read(), list(MESSAGE_ID_COLUMNS), "left_anti"
            )
        for chunk_no, (ids_df, candidates_df) in enumerate(
            self._waves(pending_ids_df, requests_df), start=num_committed
        ):
            # The chunk size bounds the size of this broadcast.
            chunk_df = candidates_df.join(
                F.broadcast(ids_df), list(MESSAGE_ID_COLUMNS), "left_semi"
            )
            receipts_table.append(
                send_requests(chunk_df, self._chat, self._transport), chunk_no
            )
        return receipts_table.read()

    def _waves(
        self, pending_ids_df: DataFrame, requests_df: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield each chunk's message IDs together with the candidate requests to join them to."""
        (max_partition_size,) = (
            pending_ids_df.groupBy("partition_no")
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()
        )
        num_chunks = math.ceil(max_partition_size / self._wave_size)
        if num_chunks <= 1:
            yield from [(pending_ids_df, requests_df)] * num_chunks
            return
        numbered_df = _OFFSET_ORDER.numbered(
            _OFFSET_ORDER.slice(pending_ids_df), "place"
        )
        chunk_ids_df = checkpoint_to_parquet(
            numbered_df.selectExpr(
                *MESSAGE_ID_COLUMNS, f"(place - 1) DIV {self._wave_size} AS wave"
            )
        )
        # Broadcast one offset range per chunk and partition to split the photos by chunk without shuffling or rereading them.
        ranges_df = chunk_ids_df.groupBy("partition_no", "wave").agg(
            F.expr("min(log_offset) a"), F.expr("max(log_offset) z")
        )
        chunked_df = (
            requests_df.join(F.broadcast(ranges_df), "partition_no")
            .filter("log_offset BETWEEN a AND z")
            .drop("a", "z")
        )
        outbox_path = new_scratch_path(self.spark, "outbox")
        chunked_df.write.partitionBy("wave").parquet(outbox_path)
        for chunk_no in range(num_chunks):
            ids_df = chunk_ids_df.filter(f"wave = {chunk_no}").drop("wave")
            yield ids_df, self.spark.read.schema(requests_df.schema).parquet(
                f"{outbox_path}/wave={chunk_no}"
            )


class AlertDeliveryJob(OutputConsumer):
    """Sends every photo alert at least once, in offset order per camera, using a `ChunkedSender`.

    `log` gets one row per message. Alerts that have no photo or that the service permanently rejects go to `quarantine`
    and do not block later alerts. An outage or invalid credentials fail the job, while rate limiting only slows it down.
    Messages are deduplicated and numbered without their photos, which are shuffled only once, to the sending task.
    """

    def __init__(
        self,
        alerts: DataFrame | Feed,
        chat: Chat,
        transport: Transport,
        folder: str,
        wave_size: int = SEND_CHUNK_SIZE,
    ):
        super().__init__(alerts, folder)
        self._sender = ChunkedSender(
            self.spark, chat, transport, f"{folder}/receipts", wave_size
        )
        self._ledger = OffsetLedger(self.spark, f"{folder}/ledger")
        self.log = open_delivery_log(self.spark, folder)
        self.quarantine = BatchTable(
            self.spark,
            f"{folder}/quarantine",
            f"{ENVELOPE_SCHEMA}, reason string, {ALERT_SCHEMA}",
        )

    def consume(self, records_df: DataFrame, batch_id: int) -> None:
        requests_df = records_df.selectExpr(
            *_ALERT_METADATA_COLUMNS,
            "concat(partition_no, '+', log_offset) AS request_id",
            "photo_message.photo.contents AS photo",
            "string(NULL) AS withdraws",
        )

        def deliver_messages(messages_df: DataFrame) -> None:
            receipts_df = self._sender.send(
                messages_df.filter("reason IS NULL").select(*MESSAGE_ID_COLUMNS),
                requests_df,
                batch_id,
            )
            # Refusals are rare, so Parquet predicate pushdown skips most receipt files.
            outcomes_df = messages_df.join(
                receipts_df.filter("refusal IS NOT NULL"),
                list(MESSAGE_ID_COLUMNS),
                "left",
            )
            rejected_df = outcomes_df.select(
                *MESSAGE_ID_COLUMNS, F.coalesce("reason", "refusal").alias("reason")
            ).dropna()
            run_in_parallel(
                self.spark,
                lambda: self._write_log(
                    messages_df, receipts_df.filter("refusal IS NULL"), batch_id
                ),
                lambda: self.quarantine.append(
                    fetch_full_messages(records_df, rejected_df), batch_id
                ),
            )

        self._ledger.take(
            with_rejection_reason(records_df).selectExpr(
                *_ALERT_METADATA_COLUMNS, "reason"
            ),
            batch_id,
            deliver_messages,
        )

    def _write_log(
        self, messages_df: DataFrame, sent_df: DataFrame, batch_id: int
    ) -> None:
        commit_metadata = self.log.last_note(before=batch_id)
        previous_counts = Counter(
            {int(partition): count for partition, count in commit_metadata.items()}
        )
        sliced_df = _OFFSET_ORDER.slice(sent_df)
        batch_counts = Counter(
            dict(sliced_df.groupBy("partition_no").count().collect())
        )
        previous_counts_sql = ", ".join(
            f"{partition}, {count}L" for partition, count in previous_counts.items()
        )
        numbered_df = _OFFSET_ORDER.numbered(sliced_df, "place")
        entries_df = messages_df.join(
            numbered_df, list(MESSAGE_ID_COLUMNS), "left"
        ).selectExpr(
            "*",
            "if(place IS NULL, 'rejected', 'sent') AS status",
            f"place + coalesce(try_element_at(CAST(map({previous_counts_sql}) AS map<int, bigint>), partition_no), 0) AS send_no",
        )
        self.log.append(entries_df, batch_id, note=previous_counts + batch_counts)
