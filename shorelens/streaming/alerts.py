"""Streaming jobs on the alerts topic: surge detection, incident sessionization and chat rate limiting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.times import to_micros, time_slot
from shorelens.operators.cooldown import throttle
from shorelens.operators.joins import lookup_join
from shorelens.operators.messages import fetch_full_messages
from shorelens.schemas import ALERT_SCHEMA, ENVELOPE_SCHEMA, MESSAGE_ID_COLUMNS
from shorelens.session import cached
from shorelens.sources.topics import TableTopic
from shorelens.storage.feed import Feed
from shorelens.storage.tables import AggregateTable, KeyedTable
from shorelens.streaming.job import StreamJob, TopicJob
from shorelens.streaming.ledger import OffsetLedger

# Time columns lead the sort key, so data skipping limits each batch to the recent part of each table.
PERIOD_COUNT_SCHEMA = (
    "period_start timestamp, period_end timestamp, camera_id string, n_alerts bigint"
)
BURST_SCHEMA = "slot bigint, camera_id string, photo string, first_at timestamp, last_at timestamp, n_alerts bigint"
INCIDENT_SCHEMA = "ended_at timestamp, camera_id string, started_at timestamp, n_alerts bigint, n_photos bigint"


class AlertSurgeJob(TopicJob):
    """Counts alerts per camera over sliding windows and stores windows with at least `min_alerts` in `surges`.

    Counts for all windows are also stored, because a late alert can still push a window over the threshold.
    """

    def __init__(
        self,
        alerts: DataFrame | Feed,
        folder: str,
        min_alerts: int = 5,
        window_duration: str = "30 minutes",
        slide_duration: str = "10 minutes",
    ):
        super().__init__(_select_keyed_alerts(alerts, "message_key"), folder)
        self._min_alerts = min_alerts
        self._period = F.window("appended_at", window_duration, slide_duration)
        self._periods = AggregateTable(
            self.spark, f"{folder}/periods", PERIOD_COUNT_SCHEMA, {"n_alerts": "sum"}
        )
        self._surges = AggregateTable(
            self.spark, f"{folder}/surges", PERIOD_COUNT_SCHEMA, {"n_alerts": "max"}
        )

    def handle(self, messages: DataFrame, batch_id: int) -> None:
        counts = messages.groupBy("message_key", self._period).count()
        updates = counts.select(
            "window.start", "window.end", "message_key", "count"
        ).toDF(*self._periods.columns)
        self._periods.add(updates, batch_id)
        if self._periods.last_batch(before=batch_id) is not None:
            bounds = updates.selectExpr(
                "min(unix_micros(period_start))", "max(unix_micros(period_start))"
            ).first()
            in_range = F.col("period_start").between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
            )
            totals = self._periods.read(
                before=batch_id + 1, among=updates.select("camera_id")
            ).filter(in_range)
            updates = totals.join(updates, self._periods.keys, "left_semi")
        self._surges.add(updates.filter(f"n_alerts >= {self._min_alerts}"), batch_id)

    def surges(self) -> DataFrame:
        return self._surges.read().select(
            "camera_id", "period_start", "period_end", "n_alerts"
        )


class AlertIncidentJob(TopicJob):
    """Sessionizes each camera's alerts into `incidents`. Inactivity of at least `gap` starts a new incident.

    Alerts are pre-aggregated into bursts: one row per camera, distinct photo and time slot. Slots are `gap` long, so
    a slot never spans two incidents. Each batch recomputes only the incidents that each camera's earliest new alert
    could affect, so a late alert can still extend or merge existing incidents.
    """

    def __init__(
        self,
        alerts: DataFrame | Feed,
        folder: str,
        gap: timedelta = timedelta(minutes=15),
    ):
        photo_hash_expr = (
            "sha2(nullif(photo_message.photo.contents, X''), 256) AS photo"
        )
        super().__init__(
            _select_keyed_alerts(alerts, "message_key AS camera_id", photo_hash_expr),
            folder,
        )
        self._gap = gap
        aggregations = {"first_at": "min", "last_at": "max", "n_alerts": "sum"}
        self._bursts = AggregateTable(
            self.spark, f"{folder}/bursts", BURST_SCHEMA, aggregations
        )
        self._incidents = KeyedTable(
            self.spark,
            f"{folder}/incidents",
            INCIDENT_SCHEMA,
            keys=["ended_at", "camera_id"],
        )

    def handle(self, messages: DataFrame, batch_id: int) -> None:
        bursts = messages.groupBy(
            "camera_id", time_slot("appended_at", self._gap).alias("slot"), "photo"
        ).agg(
            F.expr("min(appended_at) AS first_at"),
            F.expr("max(appended_at) AS last_at"),
            F.expr("count(*) AS n_alerts"),
        )
        self._bursts.add(bursts, batch_id)
        if self._incidents.last_batch(before=batch_id) is None:
            self._incidents.change(
                self._fold(self._bursts.read(before=batch_id + 1)), batch_id
            )
            return

        gap_us = to_micros(self._gap)
        min_since_expr = "coalesce(min(unix_micros(since)), 0)"
        first_alerts = messages.groupBy("camera_id").agg(
            F.expr("min(appended_at) AS since")
        )
        cutoff_us = first_alerts.selectExpr(min_since_expr).first()[0] - gap_us
        cameras = messages.select("camera_id")
        recent = self._incidents.read(before=batch_id, among=cameras).filter(
            f"ended_at > timestamp_micros({cutoff_us})"
        )
        stale = lookup_join(recent, first_alerts, "camera_id").filter(
            f"unix_micros(ended_at) > unix_micros(since) - {gap_us}"
        )
        rebuild_from = (
            first_alerts.union(stale.select("camera_id", "started_at"))
            .groupBy("camera_id")
            .agg(F.expr("min(since) since"))
        )
        first_slot = rebuild_from.selectExpr(min_since_expr).first()[0] // gap_us
        recent_bursts = self._bursts.read(before=batch_id + 1, among=cameras).filter(
            f"slot >= {first_slot}"
        )
        with cached(
            self._fold(
                lookup_join(recent_bursts, rebuild_from, "camera_id").filter(
                    "first_at >= since"
                )
            )
        ) as rebuilt:
            self._incidents.change(rebuilt, batch_id, removed=stale)

    def incidents(self) -> DataFrame:
        return self._incidents.read().select(
            "camera_id", "started_at", "ended_at", "n_alerts", "n_photos"
        )

    def _fold(self, bursts: DataFrame) -> DataFrame:
        # The window functions see one row per slot, so partition size is bounded by time range, not alert volume.
        window_spec = "(PARTITION BY camera_id ORDER BY slot)"
        within_gap = f"unix_micros(first_at) - unix_micros(lag(last_at) OVER {window_spec}) < {to_micros(self._gap)}"
        incident_starts = (
            bursts.groupBy("camera_id", "slot")
            .agg(F.expr("min(first_at) AS first_at"), F.expr("max(last_at) AS last_at"))
            .selectExpr(
                "camera_id", "slot", f"if({within_gap}, NULL, first_at) AS opened_at"
            )
            .selectExpr(
                "camera_id", "slot", f"max(opened_at) OVER {window_spec} AS started_at"
            )
        )
        return (
            lookup_join(bursts, incident_starts, "camera_id", "slot")
            .groupBy("camera_id", "started_at")
            .agg(
                F.expr("max(last_at) AS ended_at"),
                F.expr("sum(n_alerts) AS n_alerts"),
                F.expr("count(DISTINCT photo) AS n_photos"),
            )
        )


class AlertCooldownJob(StreamJob):
    """Emits at most one alert per camera in any `period` to the `passed` topic. Null-key alerts are never throttled.

    Batches must arrive in time order, as they do from a live topic; order within a batch does not matter. An alert
    older than its camera's last emitted alert is suppressed and counted against that alert.
    """

    def __init__(
        self,
        alerts: DataFrame | Feed,
        folder: str,
        period: timedelta = timedelta(minutes=10),
    ):
        super().__init__(alerts, folder)
        self._period = period
        self._ledger = OffsetLedger(self.spark, f"{folder}/ledger")
        self._waits = AggregateTable(
            self.spark,
            f"{folder}/waits",
            f"{ENVELOPE_SCHEMA}, n_held bigint",
            {"n_held": "sum"},
        )
        self.passed = TableTopic(self.spark, f"{folder}/passed", ALERT_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def apply_cooldown(messages: DataFrame) -> None:
            with cached(self._decide(messages, batch_id)) as decisions:
                self._waits.add(decisions, batch_id)
                ids_to_emit = decisions.select(*MESSAGE_ID_COLUMNS).join(
                    messages, list(MESSAGE_ID_COLUMNS), "left_semi"
                )
                self.passed.append(fetch_full_messages(batch_df, ids_to_emit), batch_id)

        self._ledger.take(
            batch_df.select(*MESSAGE_ID_COLUMNS, "message_key", "appended_at"),
            batch_id,
            apply_cooldown,
        )

    def passes(self) -> DataFrame:
        """Return each emitted alert with the number of alerts it has suppressed so far."""
        return self._waits.read().select(
            *MESSAGE_ID_COLUMNS, "message_key", "appended_at", "n_held"
        )

    def _decide(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Return the alerts to emit from this batch, plus previously emitted alerts that suppress any of its messages."""
        keyed = messages.filter("message_key IS NOT NULL")
        decisions = messages.filter("message_key IS NULL").selectExpr(
            "*", "0L AS n_held"
        )
        if self._waits.last_batch(before=batch_id) is not None:
            joined = lookup_join(
                keyed, self._last_passes(keyed, batch_id), "message_key", how="left"
            )
            in_cooldown = f"unix_micros(appended_at) - unix_micros(last_pass.appended_at) < {to_micros(self._period)}"
            suppressed_counts = joined.filter(in_cooldown).groupBy("last_pass").count()
            decisions = decisions.unionByName(
                suppressed_counts.selectExpr("last_pass.*", "count AS n_held")
            )
            keyed = joined.filter(f"({in_cooldown}) IS NOT TRUE")
        return decisions.unionByName(throttle(keyed, self._period))

    def _last_passes(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Return each camera's last emitted alert, if it is recent enough to suppress any of `messages`."""
        cutoff_us = messages.selectExpr(
            f"coalesce(min(unix_micros(appended_at)), 0) - {to_micros(self._period)}"
        ).first()[0]
        recent = self._waits.read(before=batch_id).filter(
            f"appended_at > timestamp_micros({cutoff_us})"
        )
        last_emitted = F.expr(
            "max(struct(appended_at, partition_no, log_offset, message_key)) AS last_pass"
        )
        return recent.groupBy("message_key").agg(last_emitted)


def _select_keyed_alerts(alerts: DataFrame | Feed, *columns: str) -> DataFrame | Feed:
    select_exprs = [*MESSAGE_ID_COLUMNS, "appended_at", *columns]
    return alerts.transform(
        lambda df: df.filter("message_key IS NOT NULL").selectExpr(select_exprs)
    )
