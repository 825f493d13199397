"""Encode record columns as framed Avro message values, and decode them back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shorelens.functions.avro import WriterSchema, encode_record, frame_schema_id
from shorelens.functions.avro_reader import decode_record
from shorelens.schemas import EVENT_FIELDS, TRACKING_FIELDS
from shorelens.session import limit_python_batches

EVENT_SUBJECT = "camera-events-value"
TRACKING_SUBJECT = "tracking-value"
IMAGE_SUBJECT = "image-value"
ALERT_SUBJECT = "alerts-value"


def _record(record_name: str, /, **fields) -> dict:
    return {
        "type": "record",
        "name": record_name,
        "fields": [
            {"name": name, "type": avro_type} for name, avro_type in fields.items()
        ],
    }


# The full Avro alert schema. Register it, or the chat connector's schema with these field names, to get a schema id.
ALERT_DEFINITION = _record(
    "ChatMessage",
    messageType="string",
    photoMessage=[
        "null",
        _record(
            "PhotoMessage",
            caption=["null", "string"],
            photo=[
                "null",
                _record(
                    "Attachment", name=["null", "string"], contents=["null", "bytes"]
                ),
            ],
        ),
    ],
)

# Maps the alert's Avro leaf fields to their columns.
_ALERT_FIELD_MAPPING = {
    "messageType": "message_type",
    "photoMessage.caption": "photo_message.caption",
    "photoMessage.photo.name": "photo_message.photo.name",
    "photoMessage.photo.contents": "photo_message.photo.contents",
}
# The fields that each output topic's consumers depend on. Every schema version must keep them.
REQUIRED_FIELDS = {
    ALERT_SUBJECT: tuple(_ALERT_FIELD_MAPPING),
    TRACKING_SUBJECT: TRACKING_FIELDS,
}


def encode_events(
    events: DataFrame, schema: WriterSchema, /, **extra: str
) -> DataFrame:
    """Replace the six event fields with `message_value`. `extra` maps any other schema fields to SQL expressions."""
    value = encode_record(schema, {name: name for name in EVENT_FIELDS} | extra)
    return events.withColumn("message_value", value).drop(*EVENT_FIELDS)


def encode_tracking(
    records: DataFrame, schema: WriterSchema, /, **extra: str
) -> DataFrame:
    """Replace the five tracking fields with `message_value`."""
    value = encode_record(schema, {name: name for name in TRACKING_FIELDS} | extra)
    return records.withColumn("message_value", value).drop(*TRACKING_FIELDS)


def encode_alerts(
    alerts: DataFrame, schema: WriterSchema, /, **extra: str
) -> DataFrame:
    """Replace `message_type` and `photo_message` with `message_value`."""
    struct_mapping = {
        "photoMessage": "photo_message",
        "photoMessage.photo": "photo_message.photo",
    }
    value = encode_record(schema, _ALERT_FIELD_MAPPING | struct_mapping | extra)
    return alerts.withColumn("message_value", value).drop(
        "message_type", "photo_message"
    )


def encode_photos(photos: DataFrame, schema: WriterSchema) -> DataFrame:
    """Replace the `photo` struct with `image_value`, which is null if the photo's name or contents are null."""
    value = encode_record(schema, {"name": "photo.name", "imageData": "photo.contents"})
    return photos.withColumn("image_value", value).drop("photo")


def decode_events(messages: DataFrame, schemas: list[WriterSchema]) -> DataFrame:
    """Add `status`, `schema_id` and the six event fields, which are null unless the status is `ok`."""
    status_expr = _decode_status_expr(
        schemas, texts=EVENT_FIELDS, required=EVENT_FIELDS
    )
    return (
        _decode(messages, schemas, dict.fromkeys(EVENT_FIELDS, "binary"))
        .selectExpr("* EXCEPT (schema_id)", f"{status_expr} AS status", "schema_id")
        .selectExpr(
            "* EXCEPT (record)",
            *(
                f"if(status = 'ok', string(record.{name}), NULL) AS {name}"
                for name in EVENT_FIELDS
            ),
        )
    )


def decode_tracking(messages: DataFrame, schemas: list[WriterSchema]) -> DataFrame:
    """Add `status`, `schema_id` and the five tracking fields. Fields that were not decoded are null."""
    *string_fields, probability_field = TRACKING_FIELDS
    return _decode(
        messages,
        schemas,
        dict.fromkeys(string_fields, "binary") | {probability_field: "float"},
    ).selectExpr(
        "* EXCEPT (record)",
        f"{_decode_status_expr(schemas, string_fields, required=TRACKING_FIELDS)} AS status",
        *(f"string(record.{name}) AS {name}" for name in string_fields),
        f"record.{probability_field}",
    )


def decode_alerts(messages: DataFrame, schemas: list[WriterSchema]) -> DataFrame:
    """Add `status`, `schema_id`, `message_type` and `photo_message`. Fields that were not decoded are null."""
    *string_fields, _ = _ALERT_FIELD_MAPPING
    message_type, caption, name, contents = (
        f"record.`{path}`" for path in _ALERT_FIELD_MAPPING
    )
    photo = f"named_struct('name', string({name}), 'contents', {contents})"
    return _decode(
        messages, schemas, dict.fromkeys(_ALERT_FIELD_MAPPING, "binary")
    ).selectExpr(
        "* EXCEPT (record)",
        f"{_decode_status_expr(schemas, string_fields, required=string_fields[:1])} AS status",
        f"string({message_type}) AS message_type",
        f"named_struct('caption', string({caption}), 'photo', {photo}) AS photo_message",
    )


def _decode_status_expr(
    schemas: list[WriterSchema], texts: Sequence[str], required: Sequence[str]
) -> str:
    known_ids = ", ".join(f"{schema.schema_id}L" for schema in schemas) or "-1"
    has_invalid_utf8 = " OR ".join(
        f"NOT is_valid_utf8(record.`{name}`)" for name in texts
    )
    has_missing_field = " OR ".join(f"record.`{name}` IS NULL" for name in required)
    return f"""CASE WHEN message_value IS NULL THEN 'null_value'
                    WHEN schema_id IS NULL THEN 'bad_frame'
                    WHEN schema_id NOT IN ({known_ids}) THEN 'unknown_schema'
                    WHEN record IS NULL OR {has_invalid_utf8} THEN 'bad_body'
                    WHEN {has_missing_field} THEN 'missing_field'
                    ELSE 'ok' END"""


def _decode(
    messages: DataFrame, schemas: list[WriterSchema], field_types: dict[str, str]
) -> DataFrame:
    limit_python_batches(messages.sparkSession)
    with_schema_id = messages.withColumn("schema_id", frame_schema_id("message_value"))
    return with_schema_id.withColumn(
        "record", decode_record("message_value", "schema_id", schemas, field_types)
    )
