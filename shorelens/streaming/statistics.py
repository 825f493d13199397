"""Streaming aggregations that keep dashboard metrics up to date."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.times import parse_time, utc_hour_start
from shorelens.schemas import MESSAGE_ID_COLUMNS
from shorelens.storage.feed import Feed
from shorelens.storage.tables import AggregateTable
from shorelens.streaming.detection import DetectionOutputs
from shorelens.streaming.job import StreamJob, TopicJob

HOURLY_TOTALS_SCHEMA = (
    "hour_start timestamp, locationname string, predictionlabel string,"
    " n_records bigint, min_probability float, sum_probability double, max_probability float"
)
OUTCOME_TOTALS_SCHEMA = (
    "hour_start timestamp, location string, outcome string, label string,"
    " n_records bigint, min_probability float, sum_probability double, max_probability float"
)
_MEASURE_AGGREGATIONS = {
    "n_records": "sum",
    "min_probability": "min",
    "sum_probability": "sum",
    "max_probability": "max",
}


class HourlyStatisticsJob(TopicJob):
    """Aggregates record counts and probabilities by event-time hour, location and label.

    Camera data can arrive days late, so hourly windows are never finalized. Totals are therefore merged incrementally
    into a table rather than held in streaming state, and the cost of a batch depends only on its own rows.
    """

    def __init__(self, records: DataFrame | Feed, folder: str):
        required_columns = [
            *MESSAGE_ID_COLUMNS,
            "timestamp",
            "locationname",
            "predictionlabel",
            "probability",
        ]
        super().__init__(
            records.transform(lambda df: df.select(required_columns)), folder
        )
        self.totals = AggregateTable(
            self.spark, f"{folder}/totals", HOURLY_TOTALS_SCHEMA, _MEASURE_AGGREGATIONS
        )

    def handle(self, messages: DataFrame, batch_id: int) -> None:
        events_df = messages.withColumn("event_time", parse_time("timestamp")).filter(
            "event_time IS NOT NULL"
        )
        self.totals.add(
            _aggregate_hourly_totals(
                events_df, "event_time", "locationname", "predictionlabel"
            ),
            batch_id,
        )

    def statistics(self) -> DataFrame:
        return _with_mean_probability(self.totals.read())


class DetectionMonitorJob(StreamJob):
    """Counts all messages received by a detector, by arrival hour, location, outcome and label.

    The job depends only on the detector's output tables and topics. Framed (wire-format) topics, such as those on a
    broker, lack the arrival time and the alert location, and may contain duplicates. Their messages are therefore
    counted from the prediction log, and the topics are only used to confirm arrival.
    """

    def __init__(self, detection: DetectionOutputs, folder: str):
        def build_feed(
            table,
            outcome: str,
            location: str = "NULL",
            label: str = "NULL",
            probability: str = "NULL",
        ) -> Feed:
            string_exprs = {"outcome": outcome, "location": location, "label": label}
            select_exprs = [
                f"string({expr}) AS {name}" for name, expr in string_exprs.items()
            ]
            select_exprs += ["appended_at", f"float({probability}) AS probability"]
            return table.stream().transform(
                lambda df: df.selectExpr(select_exprs).dropna(subset="outcome")
            )

        self._is_framed = detection.is_framed
        feeds = [
            build_feed(detection.unreadable, "'unreadable'"),
            build_feed(detection.dropped, "'missing'", "location"),
            build_feed(detection.rejects, "reason", "location"),
        ]
        if self._is_framed:
            feeds += [
                build_feed(
                    detection.log, "outcome", "location", "label", "probability"
                ),
                build_feed(
                    detection.alerts, "'arrived'", label="photo_message.photo.name"
                ),
                build_feed(detection.tracking, "'arrived'", label="predictionlabel"),
            ]
        else:
            feeds += [
                build_feed(
                    detection.log,
                    "nullif(stage, 'started')",
                    "location",
                    "label",
                    "probability",
                ),
                build_feed(
                    detection.alerts,
                    "'alert'",
                    "location",
                    "photo_message.photo.name",
                    "probability",
                ),
                build_feed(
                    detection.tracking,
                    "'tracked'",
                    "locationname",
                    "predictionlabel",
                    "probability",
                ),
            ]
        super().__init__(reduce(Feed.union, feeds), folder)
        self.totals = AggregateTable(
            self.spark, f"{folder}/totals", OUTCOME_TOTALS_SCHEMA, _MEASURE_AGGREGATIONS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(
            _aggregate_hourly_totals(
                batch_df, "appended_at", "location", "outcome", "label"
            ),
            batch_id,
        )

    def statistics(self) -> DataFrame:
        final_outcomes_df = self.totals.read().filter(
            "outcome NOT IN ('matched', 'arrived')"
        )
        return _with_mean_probability(final_outcomes_df).withColumnRenamed(
            "n_records", "n_messages"
        )

    def unrouted(self) -> DataFrame:
        """Return count mismatches between the prediction log and the two topics (by label only for framed topics).

        A persistently positive `n_open` means the detector is stuck; a negative one means a broker received duplicates.
        """
        group_keys = (
            ["label"] if self._is_framed else ["hour_start", "location", "label"]
        )
        is_logged = "outcome <> 'arrived'" if self._is_framed else "outcome = 'matched'"
        grouped = self.totals.read().dropna(subset="label").groupBy(group_keys)
        return grouped.agg(
            F.expr(f"sum(if({is_logged}, 1, -1) * n_records) AS n_open")
        ).filter("n_open <> 0")


def _aggregate_hourly_totals(
    df: DataFrame, time_column: str, *group_keys: str
) -> DataFrame:
    return df.groupBy(utc_hour_start(time_column).alias("hour_start"), *group_keys).agg(
        F.expr("count(*) AS n_records"),
        F.expr("min(probability) AS min_probability"),
        F.expr("sum(probability) AS sum_probability"),
        F.expr("max(probability) AS max_probability"),
    )


def _with_mean_probability(totals_df: DataFrame) -> DataFrame:
    mean_df = totals_df.withColumn(
        "sum_probability", F.expr("sum_probability / n_records")
    )
    return mean_df.withColumnRenamed("sum_probability", "mean_probability")
