"""Keyed, partitioned message topics and their Parquet table implementation. See `kafka` for the Kafka one."""

import copy
import itertools
import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple, Protocol, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from shorelens.operators import wire
from shorelens.operators.joins import lookup_join
from shorelens.operators.ordering import KeyedOrdering, sum_before
from shorelens.schemas import (
    DETECTED_ALERT_SCHEMA,
    ENCODED_SCHEMA,
    ENVELOPE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    TRACKING,
)
from shorelens.sources.codec import AvroCodec
from shorelens.sources.registry import SchemaRegistry
from shorelens.storage.feed import MAX_BATCH_BYTES, SHARES_PER_BATCH, Feed, SourceTable
from shorelens.storage.folders import Folder
from shorelens.storage.tables import BATCH_METADATA_FILE, BatchTable

# Lineage columns: the type of job that published an event, and its source record.
ORIGIN_SCHEMA = "producer string, file_name string, row_no bigint"
# Parquet skips data at row group granularity, so smaller slices would not meaningfully reduce the bytes scanned.
MIN_SLICE_BYTES = 128 << 20


class Topic(Protocol):
    codec: AvroCodec | None

    def stream(self) -> Feed:
        """Stream all messages from the earliest offset in bounded batches, with `schemas.ENVELOPE_SCHEMA` columns."""

    def for_producer(self, name: str) -> Self:
        """Return a view of this topic for the named producer. Each producer has its own batch ID sequence."""

    def publish(
        self, records: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> None:
        """Publish new records, ordered by `order_by` within each `message_key`."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append records derived from another topic's messages, preserving their envelope columns."""


class TableTopic(BatchTable):
    """A topic stored as a Parquet table with the columns of `payload_schema`, optionally encoded by a `codec`.

    Multiple producers can write concurrently. Their batches are committed to a single sequence, and the batch metadata
    tracks each producer's progress, which makes writes idempotent. Each producer publishes to its own range of
    `partitions`, allocated starting at `first_partition`, so every (partition, offset) pair is unique.

    Appended rows keep the partition and offset of their source message, so a message has the same ID from the input
    topic through to the chat and the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        payload_schema: str,
        partitions: int = 12,
        first_partition: int = 0,
        codec: AvroCodec | None = None,
    ):
        super().__init__(spark, path, f"{ENVELOPE_SCHEMA}, {payload_schema}")
        self._partitions = partitions
        self._first_partition = first_partition
        self._producer = "default"
        self.codec = codec
        # Batches are immutable, so share boundaries are computed once and reused for every slice.
        self._borders = lru_cache(1)(self._find_borders)

    def stream(
        self,
        max_batch_bytes: int = MAX_BATCH_BYTES,
        min_slice_bytes: int = MIN_SLICE_BYTES,
    ) -> Feed:
        """Stream all messages in order, slicing any batch that exceeds both sizes, such as a producer's backlog."""
        slice_bytes = max(max_batch_bytes, min_slice_bytes)
        table = SourceTable(
            self._folder.uri,
            max_batch_bytes,
            self.read_batches,
            slice_bytes,
            self.read_shares,
        )
        messages = Feed.following(self._spark, table)
        return messages.transform(self.codec.decode) if self.codec else messages

    def read_shares(self, batch_id: int, shares: range) -> DataFrame:
        """Read a slice of a batch. Each partition is split by offset into `SHARES_PER_BATCH` similarly sized shares."""
        predicates = []
        for partition_no, bounds in self._borders(batch_id):
            start, end = (
                bisect_left(bounds, (share,)) for share in (shares.start, shares.stop)
            )
            if start < end:
                offset_range = f"{bounds[start].lowest} AND {bounds[end - 1].highest}"
                predicates.append(
                    f"partition_no = {partition_no} AND log_offset BETWEEN {offset_range}"
                )
        return self.read_batch(batch_id).filter(" OR ".join(predicates) or "false")

    def for_producer(self, name: str) -> Self:
        topic = copy.copy(self)
        topic._producer = name
        return topic

    def publish(
        self, records: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> None:
        progress = self._progress()
        if batch_id <= progress["batch_id"]:
            return
        start_offsets = progress.get("next_offsets", [0] * self._partitions)
        if len(start_offsets) != self._partitions:
            raise ValueError(
                f"The topic was created with {len(start_offsets)} partitions, not {self._partitions}"
            )
        ordering = KeyedOrdering(["lane"], order_by)
        partition_index = F.expr(
            f"int(pmod(xxhash64(message_key), {self._partitions}))"
        )
        sliced_df = ordering.slice(
            self._encoded(records).withColumn("lane", partition_index)
        )

        row_counts = dict(sliced_df.groupBy("lane").count().collect())
        messages = ordering.numbered(sliced_df, "place").withColumns(
            {
                "partition_no": F.col("lane") + self._claim_partitions(),
                "log_offset": F.get(F.lit(start_offsets), "lane") + F.expr("place - 1"),
                "appended_at": F.current_timestamp(),
            }
        )
        next_offsets = [
            start + row_counts.get(index, 0)
            for index, start in enumerate(start_offsets)
        ]
        self._take_turn(messages, {"batch_id": batch_id, "next_offsets": next_offsets})

    def append(self, df: DataFrame, batch_id: int) -> None:
        if batch_id > (progress := self._progress())["batch_id"]:
            self._take_turn(self._encoded(df), progress | {"batch_id": batch_id})

    def just_written(self, batch_id: int) -> DataFrame:
        """Return the messages of this producer's `batch_id` if it is the latest one, otherwise an empty DataFrame."""
        progress = self._progress()
        return self.read_batches(
            [progress["place"]] if progress["batch_id"] == batch_id else []
        )

    def _find_borders(self, batch_id: int) -> list[Row]:
        """Return each partition's offset bounds per non-empty share. Splits are by size, so offset gaps are fine."""
        ordering = KeyedOrdering(["partition_no"], ["log_offset"])
        messages = self.read_batch(batch_id)
        row_size = sum(
            _uncompressed_size(F.col(field.name), field.dataType)
            for field in messages.schema
        )
        sizes = ordering.slice(
            messages.groupBy(*MESSAGE_ID_COLUMNS).agg(F.max(row_size).alias("size"))
        )
        totals = sizes.groupBy("partition_no").agg(F.sum("size").alias("total"))
        return (
            lookup_join(
                ordering.accumulate(sizes, earlier=sum_before("size")),
                totals,
                "partition_no",
            )
            .groupBy(
                "partition_no",
                F.expr(f"earlier * {SHARES_PER_BATCH} DIV total AS share"),
            )
            .agg(
                F.min("log_offset").alias("lowest"),
                F.max("log_offset").alias("highest"),
            )
            .groupBy("partition_no")
            .agg(F.expr("sort_array(collect_list(struct(share, lowest, highest)))"))
            .collect()
        )

    def _encoded(self, df: DataFrame) -> DataFrame:
        return self.codec.encode(df) if self.codec else df

    def _progress(self) -> dict:
        return self.last_note().get(self._producer, {"batch_id": -1})

    def _claim_partitions(self) -> int:
        """Return this producer's first partition. A new producer is allocated the next unclaimed range."""
        claims = self._folder.child("_producers")
        first_partition = self._first_partition
        for slot in itertools.count():
            proposed_claim = json.dumps(
                [self._producer, first_partition, self._partitions]
            )
            owner, first_partition, n_partitions = json.loads(
                claims.settle(str(slot), proposed_claim)
            )
            if owner == self._producer:
                return first_partition
            first_partition += n_partitions

    def _take_turn(self, df: DataFrame, progress: dict) -> None:
        def prepare_commit(staging: Folder) -> str:
            table_batch_id = self.next_batch()
            metadata = self.last_note(before=table_batch_id) | {
                self._producer: progress | {"place": table_batch_id}
            }
            staging.write(
                BATCH_METADATA_FILE, json.dumps(metadata).encode(), replace=True
            )
            return f"batch_id={table_batch_id}"

        with self._folder.staged(prepare_commit) as staging:
            self._write(df, staging.uri)


class EventTopic(TableTopic):
    """The table-backed input topic. Events are stored as framed Avro values alongside the `origin` lineage columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: Callable[[], SchemaRegistry],
        origin: str = ORIGIN_SCHEMA,
        **kwargs,
    ):
        codec = AvroCodec(registry, wire.EVENT_SUBJECT, version_no=1)
        super().__init__(
            spark, path, f"{origin}, {ENCODED_SCHEMA}", codec=codec, **kwargs
        )


class TableTopics(NamedTuple):
    """The three topics that connect the pipeline stages, allowing them to run as separate jobs."""

    events: EventTopic
    alerts: TableTopic
    tracking: TableTopic

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        registry: Callable[[], SchemaRegistry],
        framed: bool = False,
    ) -> "TableTopics":
        """Open the topics. The two output topics store plain columns or, if `framed`, Avro values as on a broker."""
        events_path, *output_paths = paths
        output_specs = [
            (wire.ALERT_SUBJECT, DETECTED_ALERT_SCHEMA),
            (wire.TRACKING_SUBJECT, TRACKING),
        ]
        alerts, tracking = (
            (
                TableTopic(
                    spark, path, ENCODED_SCHEMA, codec=AvroCodec(registry, subject)
                )
                if framed
                else TableTopic(spark, path, schema)
            )
            for path, (subject, schema) in zip(output_paths, output_specs, strict=True)
        )
        return cls(EventTopic(spark, events_path, registry), alerts, tracking)


def _uncompressed_size(value: Column, data_type: DataType) -> Column:
    """Estimate a value's uncompressed size. Do not change the formula: checkpointed share offsets depend on it."""
    if isinstance(data_type, StructType):
        return sum(
            _uncompressed_size(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value)).cast("bigint")
    return F.lit(8)
