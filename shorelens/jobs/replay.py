"""Replay of quarantined data after an operator has repaired it or its schema has been registered."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions import csv
from shorelens.functions.once import evaluate_once
from shorelens.operators.joins import lookup_join
from shorelens.operators.messages import key_by_camera
from shorelens.operators.spool import BAD_HEADER_CONDITION
from shorelens.operators.wire import decode_events
from shorelens.schemas import (
    ENCODED_SCHEMA,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    MESSAGE_ID_COLUMNS,
)
from shorelens.session import cached, run_in_parallel
from shorelens.sources.registry import SchemaRegistry
from shorelens.sources.topics import ORIGIN_SCHEMA, Topic
from shorelens.storage.folders import Folder
from shorelens.storage.tables import BatchTable, SnapshotTable

# A replayed event gets a new partition and offset in the topic, so the original columns are renamed.
_OLD_POSITION_COLUMNS = {
    "partition_no": "old_partition_no",
    "log_offset": "old_log_offset",
}
_RECORD_KEYS = ["file_name", "row_no"]
_ORIGIN_COLUMNS = [*_RECORD_KEYS, *_OLD_POSITION_COLUMNS.values()]
REPLAYED_ORIGIN_SCHEMA = (
    f"{ORIGIN_SCHEMA}, old_partition_no int, old_log_offset bigint, run_no int"
)


class QuarantineReplay:
    """Stores `records` from malformed files and undecodable `messages`, and publishes each once it parses as an event.

    `topic` is the live pipeline's input topic, to which the replay writes as a separate producer. Each run commits its
    events to `outbox` before publishing that batch, so crashes, reruns and later repairs cannot change or duplicate an
    event. The exception is a broker, which may receive a batch twice if a run is interrupted while sending.
    `remaining` lists the unpublished rows, each with a reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Callable[[], SchemaRegistry],
        topic: Topic,
    ):
        self._spark = spark
        self._registry = registry
        self.records = BatchTable(
            spark,
            f"{folder}/records",
            "file_name string, row_no bigint, raw_record string",
        )
        self.messages = BatchTable(
            spark,
            f"{folder}/messages",
            f"partition_no int, log_offset bigint, message_key string, {ENCODED_SCHEMA}",
        )
        self.outbox = BatchTable(
            spark,
            f"{folder}/outbox",
            f"{REPLAYED_ORIGIN_SCHEMA}, message_key string, {EVENT_SCHEMA}",
        )
        self.topic = topic.for_producer(Folder(spark, folder).identity())
        self._handed_over = Folder(spark, f"{folder}/handed_over")
        self.remaining = SnapshotTable(spark, f"{folder}/remaining")

    def admit(self, records_df: DataFrame, messages_df: DataFrame) -> Self:
        """Append the records and messages quarantined by ingest and detection, skipping those already stored."""
        run_in_parallel(
            self._spark,
            lambda: _append_new_rows(self.records, records_df, _RECORD_KEYS),
            lambda: _append_new_rows(self.messages, messages_df, MESSAGE_ID_COLUMNS),
        )
        return self

    def run(
        self, repairs_df: DataFrame, late_schemas: SchemaRegistry | None = None
    ) -> Self:
        """Publish the rows that now parse as events, given all repairs to date and any late-registered schemas."""
        self._hand_over()
        all_schemas = (
            *(late_schemas.schemas if late_schemas else ()),
            *self._registry().schemas,
        )
        schemas_by_id = {schema.schema_id: schema for schema in all_schemas}
        decoded_df = decode_events(
            self.messages.read(), list(schemas_by_id.values())
        ).withColumnsRenamed(_OLD_POSITION_COLUMNS)
        candidates_df = (
            key_by_camera(apply_repairs(self.records.read(), repairs_df))
            .unionByName(decoded_df, allowMissingColumns=True)
            .select(*_ORIGIN_COLUMNS, "message_key", "status", *EVENT_FIELDS)
        )
        published_df = self.outbox.read().select(
            F.struct(*_ORIGIN_COLUMNS).alias("published")
        )
        batch_id = self.outbox.next_batch()
        with cached(
            candidates_df.join(
                published_df,
                F.struct(*_ORIGIN_COLUMNS) == F.col("published"),
                "left_anti",
            )
        ) as pending_df:
            valid_df = pending_df.filter("status = 'ok'").selectExpr(
                "*", "'replay' AS producer", f"{batch_id + 1} AS run_no"
            )
            self.outbox.append(valid_df, batch_id)
            self._hand_over()
            self.remaining.replace(
                pending_df.filter("status <> 'ok'").selectExpr(
                    *_ORIGIN_COLUMNS, "status AS reason"
                )
            )
        return self

    def _hand_over(self) -> None:
        batch_id = self.outbox.last_batch()
        if batch_id is not None and not self._handed_over.has(str(batch_id)):
            self.topic.publish(
                self.outbox.read_batch(batch_id), _ORIGIN_COLUMNS, batch_id
            )
            self._handed_over.write(str(batch_id), b"")


def decode_replayed_events(
    messages_df: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Decode replayed events as the detector would, from a topic table with the `REPLAYED_ORIGIN_SCHEMA` columns."""
    old_position_exprs = [
        f"{old_col} AS {name}" for name, old_col in _OLD_POSITION_COLUMNS.items()
    ]
    events_df = decode_events(
        messages_df.filter("producer = 'replay'"), registry.schemas
    )
    return events_df.selectExpr(
        *_RECORD_KEYS, *old_position_exprs, "run_no", "message_key", *EVENT_FIELDS
    )


def apply_repairs(records_df: DataFrame, repairs_df: DataFrame) -> DataFrame:
    """Apply the latest repair to each quarantined data record; return its `status` and, if `ok`, its parsed fields.

    A repair for row 0 replaces the header, and a repair past the last row appends a record.
    """
    latest_repairs_df = (
        repairs_df.filter("row_no >= 0")
        .groupBy(*_RECORD_KEYS)
        .agg(F.expr("max(struct(repaired_at, repair_id, new_record)) AS repair"))
    )
    matched_repairs_df = lookup_join(
        latest_repairs_df,
        records_df.filter("row_no = 0").select("file_name"),
        "file_name",
    )
    repaired_df = records_df.join(matched_repairs_df, _RECORD_KEYS, "full").selectExpr(
        *_RECORD_KEYS, "if(repair IS NULL, raw_record, repair.new_record) AS text"
    )
    # Prepend a newline to data records so that a leading byte-order mark is not stripped.
    parsed_df = repaired_df.withColumn(
        "parts", evaluate_once(csv.records(r"if(row_no = 0, text, concat('\n', text))"))
    )
    is_single_valid_record = (F.size("parts") == 1) & csv.has_valid_quoting(
        "get(parts, 0)"
    )
    parsed_df = parsed_df.withColumn(
        "cells",
        evaluate_once(
            F.when(is_single_valid_record, csv.parse_fields("get(parts, 0)"))
        ),
    )

    def get_field(name: str) -> Column:
        return F.expr(
            f"if(status = 'ok', get(cells, int(array_position(header, '{name}')) - 1), NULL)"
        )

    headers_df = parsed_df.filter("row_no = 0").selectExpr(
        "file_name", "cells AS header"
    )
    status_expr = f"""CASE WHEN text IS NULL THEN 'withdrawn'
                      WHEN {BAD_HEADER_CONDITION} THEN 'bad_header'
                      WHEN size(parts) <> 1 THEN 'not_one_record'
                      WHEN cells IS NULL THEN 'bad_quoting'
                      WHEN size(cells) <> size(header) THEN 'field_count'
                      ELSE 'ok' END"""
    return (
        lookup_join(parsed_df.filter("row_no > 0"), headers_df, "file_name")
        .withColumn("status", F.expr(status_expr))
        .select(
            *_RECORD_KEYS,
            "status",
            *(get_field(name).alias(name) for name in EVENT_FIELDS),
        )
    )


def _append_new_rows(table: BatchTable, df: DataFrame, keys: Sequence[str]) -> None:
    new_rows_df = (
        df.select(*table.columns).distinct().join(table.read(), list(keys), "left_anti")
    )
    table.append(new_rows_df, table.next_batch())
