"""Kafka-backed topics. Requires Spark's Kafka connector, `spark-sql-kafka-0-10`, on the classpath.

The connector writes at least once, and the broker assigns each duplicate a new offset. A message can therefore carry a
stable id in a header, which consumers use to deduplicate. New events get their ids from an outbox table, and derived
messages inherit the id of their source event.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.operators import wire
from shorelens.operators.ordering import KeyedOrdering
from shorelens.schemas import ENCODED_SCHEMA, MESSAGE_ID_COLUMNS
from shorelens.session import new_scratch_path
from shorelens.sources.codec import AvroCodec
from shorelens.sources.registry import SchemaRegistry
from shorelens.sources.topics import TableTopic
from shorelens.storage.feed import Feed

# Maximum micro-batch size when reading a backlog, and maximum number of messages one task sends per key.
MAX_BATCH_MESSAGES = 1_000_000

ID_HEADER = "shorelens-id"
# When ids are preserved, event partition numbers start at these values, far above the broker's own: the first for
# external producers, the second for the outbox. This avoids collisions with the ids of older output messages.
FIRST_FOREIGN_PARTITION = 1 << 13
FIRST_OUTBOX_PARTITION = 1 << 14

_ID_SCHEMA = "struct<partition_no: int, log_offset: bigint, micros: bigint>"
_ID_JSON_EXPR = (
    "to_json(struct(partition_no, log_offset, unix_micros(appended_at) AS micros))"
)
_HEADERS_EXPR = (
    f"array(struct('{ID_HEADER}' AS key, binary({_ID_JSON_EXPR}) AS value)) AS headers"
)
_ID_FROM_HEADER_EXPR = f"from_json(string(try_element_at(filter(headers, one -> one.key = '{ID_HEADER}'), -1).value), '{_ID_SCHEMA}')"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Writes are at-least-once, since a replayed batch is sent again.

    `options` are passed to the connector and must include `kafka.bootstrap.servers`.

    With `keeps_ids`, a message is read with the partition, offset and timestamp that it had when it was appended or
    published from the `outbox`, so a duplicate looks like an ordinary redelivery. Any other message, including one with
    a malformed header, is identified by its broker partition and offset, with partitions numbered from
    `first_partition`.
    """

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)
    codec: AvroCodec
    keeps_ids: bool = False
    outbox: TableTopic | None = None
    first_partition: int = 0
    wave_size: int = MAX_BATCH_MESSAGES

    def stream(self) -> Feed:
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
        }
        options = {"subscribe": self.name, **defaults, **self.options}
        message_id = F.expr(
            f"struct(partition + {self.first_partition}, offset, unix_micros(timestamp))"
        ).cast(_ID_SCHEMA)
        if self.keeps_ids:
            options["includeHeaders"] = "true"
            header_id = F.expr(_ID_FROM_HEADER_EXPR)
            message_id = F.when(
                header_id.partition_no.isNotNull() & header_id.log_offset.isNotNull(),
                header_id,
            ).otherwise(message_id)
        messages = (
            self.spark.readStream.load(format="kafka", **options)
            .withColumn("place", message_id)
            .selectExpr(
                "place.partition_no",
                "place.log_offset",
                "timestamp_micros(place.micros) AS appended_at",
                "CAST(key AS string) AS message_key",
                "value AS message_value",
            )
        )
        return Feed.of(messages).transform(self.codec.decode)

    def for_producer(self, name: str) -> Self:
        """Scope the outbox, if any, to a producer. The broker assigns unique offsets regardless of the producer."""
        return (
            replace(self, outbox=self.outbox.for_producer(name))
            if self.outbox
            else self
        )

    def publish(
        self, records: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> None:
        if self.outbox:
            self.outbox.publish(records, order_by, batch_id)
            self._send(
                self.outbox.just_written(batch_id), MESSAGE_ID_COLUMNS, _HEADERS_EXPR
            )
        else:
            self._send(self.codec.encode(records), order_by)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        headers = [_HEADERS_EXPR] if self.keeps_ids else []
        self._send(self.codec.encode(rows), MESSAGE_ID_COLUMNS, *headers)

    def _send(
        self, messages: DataFrame, order_by: Sequence[str], *extra_exprs: str
    ) -> None:
        # Offsets follow arrival order, so each key must be sent by a single task. Keyless records are unordered.
        partition_key = F.coalesce("message_key", F.xxhash64(*order_by).cast("string"))
        for chunk in self._waves(messages, order_by):
            ordered = chunk.repartition(partition_key).sortWithinPartitions(*order_by)
            ordered.selectExpr(
                "message_key AS key", "message_value AS value", *extra_exprs
            ).write.save(format="kafka", mode="append", topic=self.name, **self.options)

    def _waves(
        self, messages: DataFrame, order_by: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield chunks to send sequentially, bounding how much of a hot key a task sorts, or resends on retry."""
        key_counts = (
            messages.dropna(subset="message_key").groupBy("message_key").count()
        )
        (max_key_count,) = key_counts.selectExpr("coalesce(max(count), 0)").first()
        if max_key_count <= self.wave_size:
            yield messages
            return
        ordering = KeyedOrdering(["message_key"], order_by)
        scratch_path = new_scratch_path(self.spark, "waves")
        chunk_id = F.expr(
            f"if(message_key IS NULL, 0, (_place - 1) DIV {self.wave_size})"
        )
        numbered = ordering.numbered(ordering.slice(messages), "_place")
        numbered.select(*messages.columns, chunk_id.alias("wave")).write.partitionBy(
            "wave"
        ).parquet(scratch_path)
        for chunk_no in range(math.ceil(max_key_count / self.wave_size)):
            yield self.spark.read.schema(messages.schema).parquet(
                f"{scratch_path}/wave={chunk_no}"
            )


class KafkaTopics(NamedTuple):
    """The pipeline's three topics, with Avro values in the schema registry wire format."""

    events: KafkaTopic
    alerts: KafkaTopic
    tracking: KafkaTopic

    @classmethod
    def connect(
        cls,
        spark: SparkSession,
        names: Sequence[str],
        options: Mapping[str, str],
        registry: Callable[[], SchemaRegistry],
        outbox: str | None = None,
    ) -> "KafkaTopics":
        """Build the topics. With an `outbox`, a folder shared by all event producers, they preserve message ids."""
        subjects = zip(
            names,
            (wire.EVENT_SUBJECT, wire.ALERT_SUBJECT, wire.TRACKING_SUBJECT),
            strict=True,
        )
        events, *outputs = (
            KafkaTopic(
                spark,
                name,
                options,
                AvroCodec(registry, subject),
                keeps_ids=bool(outbox),
            )
            for name, subject in subjects
        )
        if outbox:
            table = TableTopic(
                spark,
                outbox,
                ENCODED_SCHEMA,
                first_partition=FIRST_OUTBOX_PARTITION,
                codec=events.codec,
            )
            events = replace(
                events, outbox=table, first_partition=FIRST_FOREIGN_PARTITION
            )
        return cls(events, *outputs)
