"""Base classes for streaming jobs: checkpointing, query lifecycle and message deduplication."""

from abc import ABC, abstractmethod
from contextlib import nullcontext
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shorelens.session import ROCKSDB_STATE_SETTINGS, overridden
from shorelens.storage.expiry import DeferredCleanup
from shorelens.storage.feed import Feed
from shorelens.storage.tables import BatchTable, KeyedTable
from shorelens.streaming.ledger import OffsetLedger


class StreamJob(ABC):
    """Passes each micro-batch of a stream to `process`.

    The first run starts from the earliest input; a job recreated with the same `folder` resumes from its
    checkpoint. An interrupted batch is replayed with the same ID, so `process` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, source: DataFrame | Feed, folder: str):
        self._feed = Feed.of(source)
        self._source = self._feed.open()
        self._folder = folder
        self._expiry: DeferredCleanup | None = None
        self.spark = self._feed.spark

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def expiring(self, grace_period: timedelta) -> Self:
        """Enable cleanup of the scratch data and superseded runs written from now on, `grace_period` after use."""
        self._expiry = DeferredCleanup(grace_period)
        return self

    def start(self, interval: str | None = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering every `interval`. If None, process the backlog and stop."""
        writer = (
            self._source.writeStream.foreachBatch(self._take)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._folder}/progress")
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def run(self) -> Self:
        """Process all currently available input, then stop."""
        # Python data sources have no trigger that stops after processing a multi-batch backlog.
        query = self.start(interval="0 seconds" if self._feed.tables else None)
        await_completion = (
            query.processAllAvailable if self._feed.tables else query.awaitTermination
        )
        try:
            await_completion()
        finally:
            query.stop()
        return self

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._expiry.batch(batch_id) if self._expiry else nullcontext():
            self.process(self._feed.rows(batch_df), batch_id)


class AggregationJob(StreamJob):
    """A job whose source is a streaming aggregation. `store` writes the rows updated by each batch to `table`."""

    output_mode = "update"
    # Cannot change after the first run; defaults to the session's number of shuffle partitions.
    state_partitions: int | None = None

    def __init__(
        self, aggregated_df: DataFrame, folder: str, table: BatchTable | KeyedTable
    ):
        super().__init__(aggregated_df, folder)
        self.table = table

    @abstractmethod
    def store(self, changes_df: DataFrame, batch_id: int) -> None: ...

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # State is only committed when the batch is evaluated, so a replay with nothing to write still needs an action.
            batch_df.count()
        else:
            self.store(batch_df, batch_id)

    def start(self, interval: str | None = "1 minute") -> StreamingQuery:
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with overridden(self.spark, ROCKSDB_STATE_SETTINGS | partition_conf):
            return super().start(interval)


class TopicJob(StreamJob):
    """A job that passes each message of a topic to `handle` once, no matter how often or how late it is redelivered."""

    def __init__(self, source: DataFrame | Feed, folder: str):
        super().__init__(source, folder)
        self._ledger = OffsetLedger(self.spark, f"{folder}/ledger")

    @abstractmethod
    def handle(self, messages_df: DataFrame, batch_id: int) -> None: ...

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.take(
            batch_df, batch_id, lambda messages_df: self.handle(messages_df, batch_id)
        )
