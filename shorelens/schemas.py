"""Schemas for the pipeline's records and stored tables."""

EVENT_FIELDS = (
    "camera_id",
    "location",
    "latitude",
    "longitude",
    "timestamp",
    "source_file",
)
TRACKING_FIELDS = (
    "locationname",
    "latitudelongitude",
    "timestamp",
    "predictionlabel",
    "probability",
)

# The columns that identify a message within its topic.
MESSAGE_ID_COLUMNS = ("partition_no", "log_offset")

# Coordinates and timestamps remain strings from camera to topic; only the search index and reports parse them.
EVENT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)
TRACKING = "locationname string, latitudelongitude string, timestamp string, predictionlabel string, probability float"
ALERT_SCHEMA = "message_type string, photo_message struct<caption: string, photo: struct<name: string, contents: binary>>"
# When writing alerts to a table, the detector adds the columns that the dashboard needs.
DETECTED_ALERT_SCHEMA = f"{ALERT_SCHEMA}, location string, probability float"
ENCODED_SCHEMA = "message_value binary"

# Metadata columns that a topic adds to each record.
ENVELOPE_SCHEMA = (
    "partition_no int, log_offset bigint, appended_at timestamp, message_key string"
)

MODEL_SCHEMA = (
    "model_name string, label_text string, weights array<float>, biases array<float>"
)

TABLE_SCHEMAS = {
    # Historical events. Arrival order is by `received_at`, with the unique `event_id` as tiebreaker.
    "camera_events": f"event_id bigint, received_at timestamp, {EVENT_SCHEMA}",
    # Archive of the CSV files uploaded by cameras, one row per file.
    "spool_files": "file_name string, modified_at timestamp, content string",
    # The three topics. A redelivered message is an exact duplicate row, and offsets may have gaps.
    "event_messages": f"{ENVELOPE_SCHEMA}, {ENCODED_SCHEMA}",
    "tracking_records": f"{ENVELOPE_SCHEMA}, {TRACKING}",
    "alert_records": f"{ENVELOPE_SCHEMA}, {ALERT_SCHEMA}",
    # Avro record schemas as JSON, keyed by the schema id in a framed value's header.
    "writer_schemas": "schema_id bigint, subject string, version_no int, definition string",
    # The photo store, keyed by unique path. `modified_at` is the upload completion time.
    "image_files": "path string, modified_at timestamp, content binary",
    # Pre-decoded images in row-major order with interleaved RGB channels.
    "pixel_frames": "frame_id bigint, height int, width int, pixels array<int>",
    # Linear models in the format read by `models.linear`. Line k of `label_text` is the label of class k.
    "classifier_models": MODEL_SCHEMA,
    # An external network's scores for each photo, in the class order of the `current` model.
    "recorded_scores": "path string, scores array<float>",
    # Human reviews of photos; `true_label` is null if the review was inconclusive.
    "image_reviews": "review_id bigint, path string, reviewed_at timestamp, true_label string",
    # Schemas that were registered only after messages had used their ids.
    "late_schemas": "schema_id bigint, subject string, version_no int, definition string, registered_at timestamp",
    # Manual corrections to records in quarantined files. Row 0 is the header; a null `new_record` deletes the record.
    "spool_repairs": "repair_id bigint, file_name string, row_no bigint, repaired_at timestamp, new_record string",
    # Watch desk incidents, each covering a camera's events in a time range whose end may be null. Open until `closed_at`.
    "incident_cases": (
        "case_id bigint, camera_id string, covers_from timestamp, covers_until timestamp, closed_at timestamp"
    ),
}
