"""Message keying, deduplication, offset filtering, and the detector's alert and tracking records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shorelens.functions.geo import format_geo_point, parse_geo_point
from shorelens.functions.times import parse_time
from shorelens.operators.joins import bloom_semi_join
from shorelens.schemas import MESSAGE_ID_COLUMNS

# Offset sets are stored as bitmaps of 64-bit words. These expressions give an offset's word index and bit mask.
OFFSET_WORD_EXPR = "shiftright(log_offset, 6)"
OFFSET_BIT_EXPR = "shiftleft(1L, int(log_offset & 63))"
OFFSET_BITMAP_SCHEMA = "partition_no int, word bigint, bits bigint"


def key_by_camera(events: DataFrame) -> DataFrame:
    """Key events by camera, so each camera's messages stay in one partition and in order in every topic."""
    return events.withColumn("message_key", F.col("camera_id"))


def deduplicate_messages(messages: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per message in a topic, with its partition, offset and `columns`.

    Redeliveries are exact duplicates, so a plain `distinct` is enough: it uses hash aggregation, combines map-side,
    and shuffles only the requested columns.
    """
    return messages.select(*MESSAGE_ID_COLUMNS, *columns).distinct()


def fetch_full_messages(messages: DataFrame, selected: DataFrame) -> DataFrame:
    """Join each `selected` message to one copy of its row in `messages`. Only matching rows are shuffled, and once."""
    message_id = F.struct(*MESSAGE_ID_COLUMNS)
    return (
        bloom_semi_join(messages, message_id, selected.select(message_id))
        .dropDuplicates(MESSAGE_ID_COLUMNS)
        .join(selected, list(MESSAGE_ID_COLUMNS))
    )


def build_offset_bitmap(messages: DataFrame) -> DataFrame:
    """Return the offsets of `messages` as a bitmap with schema `OFFSET_BITMAP_SCHEMA`."""
    grouped = messages.groupBy("partition_no", F.expr(f"{OFFSET_WORD_EXPR} AS word"))
    return grouped.agg(F.expr(f"bit_or({OFFSET_BIT_EXPR}) AS bits"))


def filter_by_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    return (
        _join_offset_bitmap(messages, offsets)
        .filter(f"bits & {OFFSET_BIT_EXPR} <> 0")
        .select(*messages.columns)
    )


def exclude_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    return (
        _join_offset_bitmap(messages, offsets)
        .filter(f"coalesce(bits, 0) & {OFFSET_BIT_EXPR} = 0")
        .select(*messages.columns)
    )


def _join_offset_bitmap(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    return messages.withColumn("word", F.expr(OFFSET_WORD_EXPR)).join(
        offsets, ["partition_no", "word"], "left"
    )


def alert_caption(label: str, location: str, timestamp: str) -> Column:
    return F.expr(
        f"concat('This ', {label}, ' has been detected by the camera installed in ', {location}, ' at ', {timestamp})"
    )


def with_alert(events: DataFrame) -> DataFrame:
    """Add the photo alert to events with a `label` and their original `image_bytes`. The label is the photo name."""
    photo = F.expr("named_struct('name', label, 'contents', image_bytes) AS photo")
    caption = alert_caption("label", "location", "timestamp").alias("caption")
    return events.withColumns(
        {"message_type": F.lit("PHOTO"), "photo_message": F.struct(caption, photo)}
    )


def with_tracking_record(events: DataFrame) -> DataFrame:
    """Add the remaining tracking fields to events with a `label` and `probability`, without parsing or validation."""
    return events.withColumns(
        {
            "locationname": F.col("location"),
            "latitudelongitude": format_geo_point("latitude", "longitude"),
            "predictionlabel": F.col("label"),
        }
    )


def with_typed_fields(tracking: DataFrame) -> DataFrame:
    """Add `lat`, `lon` and `event_time` to tracking records. Each is null if its source string is invalid."""
    parsed = tracking.withColumns(
        {
            "point": parse_geo_point("latitudelongitude"),
            "event_time": parse_time("timestamp"),
        }
    )
    return parsed.selectExpr("* EXCEPT (point)", "point.lat", "point.lon")
