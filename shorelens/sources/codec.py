"""Serialize and deserialize topic records as framed Avro values."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from shorelens.functions.avro import WriterSchema
from shorelens.operators import wire
from shorelens.sources.registry import SchemaRegistry

_ENCODERS = {
    wire.EVENT_SUBJECT: wire.encode_events,
    wire.ALERT_SUBJECT: wire.encode_alerts,
    wire.TRACKING_SUBJECT: wire.encode_tracking,
}
_DECODERS = {
    wire.ALERT_SUBJECT: wire.decode_alerts,
    wire.TRACKING_SUBJECT: wire.decode_tracking,
}


@dataclass(frozen=True)
class AvroCodec:
    """Encodes with one schema version of a `subject`, and decodes any version by resolving fields by name.

    A writer is pinned to `version_no`, by default the latest at its first write, so registering a version does not
    affect running writers. `extra` holds SQL expressions for the fields that its version adds. A reader reloads
    `registry` on every batch.
    """

    registry: Callable[[], SchemaRegistry]
    subject: str
    version_no: int | None = None
    extra: Mapping[str, str] = field(default_factory=dict)

    def encode(self, records: DataFrame) -> DataFrame:
        return _ENCODERS[self.subject](records, self._schema, **self.extra)

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add the decoded record columns, the decode `status` and the writer schema's `version_no`.

        Events pass through unchanged, because the detector deduplicates each batch before decoding it.
        """
        if self.subject not in _DECODERS:
            return messages
        registry = self.registry()
        decoded = _DECODERS[self.subject](messages, registry.schemas)
        return decoded.withColumn("version_no", registry.version_no("schema_id"))

    @cached_property
    def _schema(self) -> WriterSchema:
        return self.registry().find(self.subject, self.version_no)
