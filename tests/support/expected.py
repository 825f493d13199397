"""Plain Python reference implementations that compute the expected feed and classifier output for a catalog."""

import json
from functools import cache
from typing import NamedTuple

import numpy as np

from shorelens.schemas import EVENT_FIELDS, MESSAGE_ID_COLUMNS
from tests.support.formats import (
    decode_avro_record,
    parse_csv_records,
    decode_jpeg,
    resize_bilinear,
)
from tests.support.rows import read_table

# Relative tolerance for probabilities, since JPEG decoders differ in the least significant bit.
DECODER_TOLERANCE = 0.03


class DetectionResult(NamedTuple):
    outcome: str
    label: str | None = None
    probability: float | None = None


def messages(folder: str, topic: str) -> list[dict]:
    return list(
        {
            (row["partition_no"], row["log_offset"]): row
            for row in read_table(folder, topic)
        }.values()
    )


def pick(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def caption(label: str, event: dict) -> str:
    return f"This {label} has been detected by the camera installed in {event['location']} at {event['timestamp']}"


def is_invalid_header(header: list[str]) -> bool:
    return not set(EVENT_FIELDS) <= set(header) or len(set(header)) < len(header)


def get_file_error(content: str) -> str | None:
    records = [values for _, values in parse_csv_records(content)]
    if None in records:
        return "bad_quoting"
    if not records or is_invalid_header(records[0]):
        return "bad_header"
    return (
        "field_count"
        if any(len(values) != len(records[0]) for values in records)
        else None
    )


def read_spooled_events(
    folder: str, suffixes: tuple[str, ...] = (".csv",)
) -> list[dict]:
    events = []
    for file in read_table(folder, "spool_files"):
        if (
            file["file_name"].endswith(suffixes)
            and get_file_error(file["content"]) is None
        ):
            header, *records = (
                values for _, values in parse_csv_records(file["content"])
            )
            for row_no, values in enumerate(records, start=1):
                fields = pick(dict(zip(header, values)), *EVENT_FIELDS)
                events.append(
                    {"file_name": file["file_name"], "row_no": row_no, **fields}
                )
    return events


def decode_messages(folder: str, registry_table: str = "writer_schemas") -> list[dict]:
    schemas_by_id = {
        row["schema_id"]: json.loads(row["definition"])
        for row in read_table(folder, registry_table)
    }

    def decode_value(value: bytes | None) -> dict:
        if value is None or len(value) < 5 or value[0] != 0:
            return {
                "status": "null_value" if value is None else "bad_frame",
                "schema_id": None,
            }
        schema_id = int.from_bytes(value[1:5])
        if schema_id not in schemas_by_id:
            return {"status": "unknown_schema", "schema_id": schema_id}
        record = decode_avro_record(schemas_by_id[schema_id], value[5:])
        if record is None or any(record.get(name) is None for name in EVENT_FIELDS):
            return {
                "status": "bad_body" if record is None else "missing_field",
                "schema_id": schema_id,
            }
        return {"status": "ok", "schema_id": schema_id, **pick(record, *EVENT_FIELDS)}

    return [
        pick(row, *MESSAGE_ID_COLUMNS, "message_key")
        | dict.fromkeys(EVENT_FIELDS)
        | decode_value(row["message_value"])
        for row in messages(folder, "event_messages")
    ]


@cache
def photos(folder: str) -> dict[str, bytes | None]:
    return {file["path"]: file["content"] for file in read_table(folder, "image_files")}


@cache
def pictures(folder: str) -> dict[str, np.ndarray]:
    """Return the pixels of each decodable image file, keyed by path."""
    decoded = {path: decode_jpeg(content) for path, content in photos(folder).items()}
    return {path: pixels for path, pixels in decoded.items() if pixels is not None}


@cache
def model(folder: str, name: str = "current") -> dict:
    row = next(
        row
        for row in read_table(folder, "classifier_models")
        if row["model_name"] == name
    )
    return row | {"labels": dict(enumerate(row["label_text"].splitlines()))}


@cache
def scores(folder: str, name: str = "current") -> dict[str, np.ndarray]:
    weights = np.reshape(model(folder, name)["weights"], (-1, 192))
    biases = model(folder, name)["biases"]
    scores_by_path = {}
    for path, pixels in pictures(folder).items():
        features = (
            (resize_bilinear(pixels) - 117)
            .reshape(8, 28, 8, 28, 3)
            .mean(axis=(1, 3))
            .ravel()
        )
        exp_logits = np.exp(weights @ features + biases)
        scores_by_path[path] = exp_logits / exp_logits.sum()
    return scores_by_path


def classify_photo(folder: str, path: str, name: str = "current") -> DetectionResult:
    if path not in pictures(folder):
        return DetectionResult("undecodable" if path in photos(folder) else "missing")
    vector = scores(folder, name)[path]
    label = model(folder, name)["labels"].get(vector.argmax())
    if label is None:
        return DetectionResult("no_prediction")
    return DetectionResult(
        "alert" if label == "speedboat" else "tracked", label, 100 * float(vector.max())
    )


@cache
def recorded(folder: str) -> dict[str, tuple[str, list[float]]]:
    """Return the label and score vector of each valid recorded prediction, keyed by path."""
    labels, predictions = model(folder)["labels"], {}
    for row in read_table(folder, "recorded_scores"):
        vector = row["scores"]
        if (
            vector
            and None not in vector
            and not np.isnan(vector).any()
            and np.argmax(vector) in labels
        ):
            predictions[row["path"]] = labels[np.argmax(vector)], vector
    return predictions


def get_true_labels(reviews: list[dict]) -> dict[str, str]:
    sorted_reviews = sorted(
        reviews, key=lambda review: (review["reviewed_at"], review["review_id"])
    )
    return {
        review["path"]: review["true_label"]
        for review in sorted_reviews
        if review["true_label"] is not None
    }
