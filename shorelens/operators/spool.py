"""Validate incoming CSV files, given as rows of (`file_name`, `content`), and parse them into events.

A whole file is rejected if its quoting is malformed, if its header lacks an event field or has a duplicate name, or if
a record's field count differs from the header's. Each file is validated within its own row, without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions import csv
from shorelens.functions.once import evaluate_once
from shorelens.schemas import EVENT_FIELDS
from shorelens.session import get_task_count

# Matches the full name of a file that is ready to be read. In-progress uploads have a different suffix.
FILE_PATTERN = r".*\.csv"
KEY_FIELD = "camera_id"

_EVENT_FIELDS_ARRAY_EXPR = f"array({', '.join(map(repr, EVENT_FIELDS))})"
BAD_HEADER_CONDITION = f"""header IS NULL OR size(array_except({_EVENT_FIELDS_ARRAY_EXPR}, header)) > 0
                     OR size(array_distinct(header)) < size(header)"""


def filter_csv_files(files: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    return files.filter(F.col("file_name").rlike(rf"(?s)\A(?:{pattern})\z"))


def extract_header_schemas(files: DataFrame) -> DataFrame:
    """Return one row per column in each file's header. All columns are strings; types are not inferred."""
    headers = filter_csv_files(files).select(
        "file_name", csv.first_record("content").alias("header")
    )
    column_names = F.when(
        F.expr("header <> ''") & csv.has_valid_quoting("header"),
        csv.parse_fields("header"),
    )
    return headers.select(
        "file_name", F.posexplode(column_names).alias("position", "column_name")
    ).selectExpr(
        "file_name",
        "position + 1 AS column_no",
        "column_name",
        "'string' AS data_type",
        f"array_contains({_EVENT_FIELDS_ARRAY_EXPR}, column_name) AS is_event_field",
        f"column_name = '{KEY_FIELD}' AS is_key",
    )


def validate_files(files: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    """Replace each CSV file's content with its `records`, `header` and `size_bytes`, and add its `fault`, if any."""
    has_bad_quoting = ~csv.has_valid_quoting(
        "coalesce(try_element_at(records, -1), '')"
    )
    fault = (
        F.when(F.col("ends_broken"), "bad_quoting")
        .when(F.col("has_bad_header"), "bad_header")
        .when(~csv.all_have_field_count("records", "size(header)"), "field_count")
    )
    return (
        filter_csv_files(files, pattern)
        .withColumn("size_bytes", F.expr("bigint(octet_length(content))"))
        .withColumn("records", evaluate_once(csv.records("content")))
        .drop("content")
        .withColumn("header", evaluate_once(csv.parse_fields("get(records, 0)")))
        .withColumns(
            {
                "ends_broken": has_bad_quoting,
                "has_bad_header": F.expr(BAD_HEADER_CONDITION),
            }
        )
        .withColumn("fault", evaluate_once(fault))
    )


def events(validated: DataFrame, large_file_bytes: int | None = None) -> DataFrame:
    """Return one row per data record in the valid files, with event fields matched by name and a 1-based `row_no`.

    Splitting a file into records cannot be parallelised. If `large_file_bytes` is set, the records of larger files are
    then repartitioned across all tasks; `validated` is read twice in that case, so it should be cached.
    """
    field_indices = f"transform({_EVENT_FIELDS_ARRAY_EXPR}, name -> int(array_position(header, name)) - 1)"
    records = (
        validated.selectExpr(
            "*",
            f"{field_indices} AS places",
            "if(fault IS NULL, records, NULL) AS sound_records",
        )
        .selectExpr(
            "* EXCEPT (records, sound_records)",
            "posexplode(sound_records) AS (position, record)",
        )
        .filter("position > 0")
    )
    if large_file_bytes is not None:
        is_large = F.expr(f"size_bytes > {large_file_bytes}")
        records = records.filter(~is_large).union(
            records.filter(is_large).repartition(get_task_count(validated.sparkSession))
        )
    return (
        records.withColumns(
            {
                "row_no": F.expr("bigint(position)"),
                "cells": csv.split_raw_fields("record"),
            }
        )
        .withColumns(
            {
                name: csv.unquote(f"cells[places[{index}]]")
                for index, name in enumerate(EVENT_FIELDS)
            }
        )
        .drop(
            "header",
            "ends_broken",
            "has_bad_header",
            "fault",
            "size_bytes",
            "places",
            "position",
            "record",
            "cells",
        )
    )


def dispositions(validated: DataFrame) -> DataFrame:
    """Add each file's destination `folder`, the `reason` if it was rejected, and `n_events`."""
    return validated.selectExpr(
        "* EXCEPT (records, header, ends_broken, has_bad_header, fault)",
        "if(fault IS NULL, 'finished', 'error') AS folder",
        "fault AS reason",
        "if(fault IS NULL, size(records) - 1, 0L) AS n_events",
    )


def get_quarantined_records(validated: DataFrame) -> DataFrame:
    """Return every raw record of the rejected files with its `problem`, if any. The header is row 0."""
    quarantined_expr = "CASE WHEN fault IS NULL THEN NULL WHEN size(records) = 0 THEN array('') ELSE records END"
    records = validated.selectExpr(
        "file_name",
        "has_bad_header",
        "size(header) AS width",
        "if(ends_broken, size(records) - 1, -1) AS broken_row",
        f"{quarantined_expr} AS kept",
    ).selectExpr("* EXCEPT (kept)", "posexplode(kept) AS (row_no, raw_record)")
    n_fields = F.when(F.expr("raw_record = ''"), 0).when(
        F.expr("row_no <> broken_row"), F.size(csv.split_raw_fields("raw_record"))
    )
    return records.withColumn("n_fields", n_fields).selectExpr(
        "file_name",
        "bigint(row_no) AS row_no",
        "raw_record",
        "n_fields",
        """CASE WHEN row_no = broken_row THEN 'bad_quoting'
                WHEN row_no = 0 AND has_bad_header THEN 'bad_header'
                WHEN n_fields < width THEN 'too_few_fields'
                WHEN n_fields > width THEN 'too_many_fields' END AS problem""",
    )
