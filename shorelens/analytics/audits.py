"""Completeness audits that check every offset, event and image is accounted for."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.times import utc_date
from shorelens.operators import spool
from shorelens.operators.joins import lookup_join
from shorelens.operators.messages import OFFSET_BIT_EXPR, OFFSET_WORD_EXPR
from shorelens.operators.routing import is_on_watch_list
from shorelens.schemas import MESSAGE_ID_COLUMNS
from shorelens.session import checkpoint


def audit_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report redeliveries, offset gaps and the most frequent key for each partition of the given topics."""
    partition_keys = ["topic", "partition_no"]
    topic_dfs = [
        df.select(F.lit(name).alias("topic"), *MESSAGE_ID_COLUMNS, "message_key")
        for name, df in topics.items()
    ]
    messages = reduce(DataFrame.union, topic_dfs)

    # Count gaps with an offset bitmap to avoid sorting each partition: a run starts at a set bit after an unset one.
    bitmap_words = messages.groupBy(
        *partition_keys, F.expr(f"{OFFSET_WORD_EXPR} AS word")
    ).agg(
        F.expr(f"bit_or({OFFSET_BIT_EXPR}) AS bits"),
        F.expr("count(*) AS n_rows"),
        F.expr("min(log_offset) AS first_offset"),
        F.expr("max(log_offset) AS last_offset"),
    )
    # A run spanning two words is counted in both. Emit each word to both of its boundaries to correct for this.
    by_boundary = bitmap_words.selectExpr(
        "*", "explode(array(word, word + 1)) AS border"
    ).groupBy(*partition_keys, "border")
    run_count_sql = "sum(if(border = word, bit_count(bits & ~shiftleft(bits, 1)), 0))"
    spans_boundary_sql = "sum(bit_get(bits, if(border = word, 0, 63))) = 2"
    offset_bounds = [
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) AS last_offset"),
    ]
    offset_stats = (
        by_boundary.agg(
            F.expr("sum(if(border = word, n_rows, 0)) AS n_rows"),
            F.expr(f"{run_count_sql} - int({spans_boundary_sql}) AS n_runs"),
            *offset_bounds,
        )
        .groupBy(*partition_keys)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            *offset_bounds,
            F.expr("sum(n_runs) - 1 AS n_gaps"),
        )
    )

    top_key_sql = "min(struct(-count AS inverse, message_key)) FILTER (WHERE message_key IS NOT NULL)"
    key_stats = (
        messages.groupBy(*partition_keys, "message_key")
        .agg(F.expr("count(DISTINCT log_offset) AS count"))
        .groupBy(*partition_keys)
        .agg(
            F.expr("sum(count) AS n_messages"),
            F.expr("sum(if(message_key IS NULL, count, 0)) AS n_keyless"),
            F.expr(f"{top_key_sql} AS busiest"),
        )
    )
    return offset_stats.join(key_stats, partition_keys).selectExpr(
        *partition_keys,
        "n_rows",
        "n_messages",
        "first_offset",
        "last_offset",
        "n_gaps",
        "n_keyless",
        "busiest.message_key AS top_key",
        "coalesce(-busiest.inverse, 0) AS top_key_messages",
    )


def reconcile_events(
    events: DataFrame, files: DataFrame, scored: DataFrame
) -> DataFrame:
    """Count events by outcome per camera and day. `scored` has a `label` (null if rejected) for each scored `path`.

    `n_image_late` counts events that a live run would have dropped because the image arrived after the event.
    """
    files_with_labels = files.join(
        scored.selectExpr("path", "label", "true AS is_scored"), "path", "left"
    )
    outcomes = ("unscored", "rejected", "alerts", "tracked")
    file_outcomes = files_with_labels.withColumn(
        "suspicious", is_on_watch_list("label")
    ).selectExpr(
        "path AS source_file",
        "modified_at",
        """CASE WHEN is_scored IS NULL THEN 'unscored'
                WHEN label IS NULL THEN 'rejected'
                WHEN suspicious THEN 'alerts'
                ELSE 'tracked' END AS outcome""",
    )
    return (
        lookup_join(events, file_outcomes, "source_file", how="left")
        .groupBy("camera_id", utc_date("received_at").alias("day"))
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("count_if(outcome IS NULL) AS n_missing"),
            *(
                F.expr(f"count_if(outcome = '{outcome}') AS n_{outcome}")
                for outcome in outcomes
            ),
            F.expr("count_if(modified_at > received_at) AS n_image_late"),
        )
    )


def find_orphan_images(files: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Return stored files that are not referenced by the `source_file` of any event in `feeds`."""
    referenced_paths = reduce(
        DataFrame.union, [events.selectExpr("source_file AS path") for events in feeds]
    ).distinct()
    file_sizes = files.selectExpr(
        "path", "modified_at", "bigint(length(content)) AS size_bytes"
    )
    return file_sizes.join(referenced_paths, "path", "left_anti")


def schema_usage(decoded: DataFrame) -> DataFrame:
    """Count messages and distinct cameras per day, writer schema and decoding status.

    This shows when an old schema version can be retired, and whether new firmware is sending undecodable messages.
    """
    by_day = decoded.groupBy(
        utc_date("appended_at").alias("day"), "schema_id", "status"
    )
    return by_day.agg(
        F.expr("count(*) AS n_messages"),
        F.expr("count(DISTINCT message_key) AS n_cameras"),
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Return valid CSV files that duplicate an earlier upload under another name, so their events are published twice."""
    validated_files = spool.validate_files(
        files.withColumn("digest", F.sha2("content", 256))
    )
    uploads = checkpoint(spool.dispositions(validated_files).filter("n_events > 0"))
    originals = uploads.groupBy("digest").agg(
        F.expr("min(struct(modified_at, file_name)) AS original")
    )
    return (
        lookup_join(uploads, originals, "digest")
        .filter("file_name <> original.file_name")
        .selectExpr(
            "file_name",
            "modified_at",
            "original.file_name AS original_name",
            "n_events",
        )
    )
