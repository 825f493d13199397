"""Tables loaded incrementally from the tracking topic, one UTC week of `appended_at` at a time.

A redelivered message keeps its original `appended_at`, so each message belongs to exactly one week. A load first
records its offsets in a write-ahead log and is then committed atomically, exactly once. Reruns process only offsets
that are not in the log, so they pick up the rest of a partial week as well as late-arriving messages.
"""

from abc import ABC, abstractmethod
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions.times import parse_time, utc_date, utc_week_start
from shorelens.operators.messages import (
    OFFSET_BITMAP_SCHEMA,
    deduplicate_messages,
    build_offset_bitmap,
    exclude_offsets,
    with_typed_fields,
    filter_by_offsets,
)
from shorelens.schemas import TRACKING_FIELDS
from shorelens.storage.tables import BatchTable, AggregateTable

TYPED_RECORD_SCHEMA = (
    "partition_no int, log_offset bigint, locationname string, predictionlabel string, probability float,"
    " position struct<lat: double, lon: double>, event_time timestamp, load_week date, event_date string"
)
DAILY_TOTALS_SCHEMA = (
    "day date, locationname string, predictionlabel string, n_records bigint, sum_probability double,"
    " max_probability float, first_load date, last_load date"
)
_MEASURE_AGGREGATIONS = {
    "n_records": "sum",
    "sum_probability": "sum",
    "max_probability": "max",
    "first_load": "min",
    "last_load": "max",
}


class WeeklyLoadTable(ABC):
    def __init__(
        self, spark: SparkSession, path: str, table: BatchTable | AggregateTable
    ):
        self.table = table
        self._loads = BatchTable(spark, f"{path}/loads", OFFSET_BITMAP_SCHEMA)

    @abstractmethod
    def _apply(self, records_df: DataFrame, week_start: date, load_no: int) -> None: ...

    def load(self, records_df: DataFrame, until: date | None = None) -> Self:
        """Load the messages in `records_df` that have not been loaded yet, oldest week first.

        If `until` is set, only weeks that have ended by that date are loaded. To recover from an interrupted run, pass
        at least the same records again.
        """
        load_no = self._loads.last_batch() or 0
        new_df = records_df
        if load_no:
            if not self.table.has(load_no):
                self._complete(records_df, load_no)
            loaded_offsets_df = (
                self._loads.read()
                .groupBy("partition_no", "word")
                .agg(F.bit_or("bits").alias("bits"))
            )
            new_df = exclude_offsets(records_df, loaded_offsets_df)
        for (week_start,) in sorted(
            new_df.select(utc_week_start("appended_at")).distinct().collect()
        ):
            if until is None or week_start + timedelta(weeks=1) <= until:
                load_no += 1
                self._loads.append(
                    build_offset_bitmap(_filter_to_week(new_df, week_start)),
                    load_no,
                    note={"monday": week_start.isoformat()},
                )
                self._apply(_filter_to_week(new_df, week_start), week_start, load_no)
        return self

    def _complete(self, records_df: DataFrame, load_no: int) -> None:
        week_start = date.fromisoformat(self._loads.last_note()["monday"])
        self._apply(
            filter_by_offsets(
                _filter_to_week(records_df, week_start), self._loads.read_batch(load_no)
            ),
            week_start,
            load_no,
        )


def _filter_to_week(records_df: DataFrame, week_start: date) -> DataFrame:
    start, end = (
        f"TIMESTAMP '{day}T00:00:00Z'"
        for day in (week_start, week_start + timedelta(weeks=1))
    )
    return records_df.filter(f"appended_at >= {start} AND appended_at < {end}")


class TypedTrackingTable(WeeklyLoadTable):
    """Tracking messages with typed fields, partitioned by `event_date` so that late records land in the right day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, BatchTable(spark, f"{path}/table", TYPED_RECORD_SCHEMA)
        )

    def summary(self) -> DataFrame:
        """Return row counts, load week count and time range per date. Invalid timestamps fall under `unknown`."""
        by_date = self.table.read().groupBy("event_date")
        return by_date.agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(position) AS n_positions"),
            F.expr("count(DISTINCT load_week) AS n_loads"),
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
        )

    def _apply(self, records_df: DataFrame, week_start: date, load_no: int) -> None:
        typed_df = with_typed_fields(
            deduplicate_messages(records_df, *TRACKING_FIELDS)
        ).withColumns(
            {
                "position": F.expr("if(lat IS NULL, NULL, struct(lat, lon))"),
                "load_week": F.lit(week_start),
                "event_date": F.coalesce(
                    utc_date("event_time").cast("string"), F.lit("unknown")
                ),
            }
        )
        self.table.append(
            typed_df.hint("rebalance", "event_date"), load_no, split_by=["event_date"]
        )


class DailyRollup(WeeklyLoadTable):
    """Aggregates tracking messages by event date, location and label."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            AggregateTable(
                spark, f"{path}/table", DAILY_TOTALS_SCHEMA, _MEASURE_AGGREGATIONS
            ),
        )

    def totals(self) -> DataFrame:
        totals_df = self.table.read().withColumn(
            "sum_probability", F.expr("sum_probability / n_records")
        )
        return totals_df.withColumnRenamed("sum_probability", "mean_probability")

    def _apply(self, records_df: DataFrame, week_start: date, load_no: int) -> None:
        event_time = parse_time("timestamp").alias("event_time")
        increments_df = (
            deduplicate_messages(
                records_df, event_time, "locationname", "predictionlabel", "probability"
            )
            .filter("event_time IS NOT NULL")
            .groupBy(
                utc_date("event_time").alias("day"), "locationname", "predictionlabel"
            )
            .agg(
                F.expr("count(*) AS n_records"),
                F.expr("sum(probability) AS sum_probability"),
                F.expr("max(probability) AS max_probability"),
            )
            .selectExpr(
                "*",
                f"DATE '{week_start}' AS first_load",
                f"DATE '{week_start}' AS last_load",
            )
        )
        self.table.add(increments_df, load_no)
