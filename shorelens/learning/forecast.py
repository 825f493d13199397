"""Forecast each location's tracked traffic for the coming week."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.times import utc_date
from shorelens.operators.messages import deduplicate_messages
from shorelens.session import checkpoint

# Half-life of the exponential decay that weights past days in each weekday's baseline.
HALF_LIFE_DAYS = 28
# Cap daily counts at this many Poisson standard deviations above the expected count, so spikes do not skew forecasts.
SPIKE_DEVIATIONS = 3


def forecast_week(records: DataFrame, first_day: date) -> DataFrame:
    """Forecast message counts per location for the seven days starting at `first_day`, using only earlier days.

    A single location has too few messages to estimate weekly seasonality, so the forecast is the coast-wide baseline
    for that weekday multiplied by the location's historical share. The result also includes the actual counts for each
    day and for the same day of the previous week.
    """
    start_date = f"DATE '{first_day}'"
    messages = deduplicate_messages(
        records, "locationname", utc_date("appended_at").alias("day")
    )
    daily_counts = checkpoint(
        messages.groupBy("locationname", "day").agg(F.expr("count(*) AS n"))
    )
    history = daily_counts.filter(f"day < {start_date}")
    coast_totals = history.groupBy("day").agg(F.expr("sum(n) AS n_coast"))

    decay_weight = f"ceil(1e6 * pow(0.5, datediff(last_day, day) / {HALF_LIFE_DAYS}))"
    weighted_median = f"percentile(n_coast, 0.5, {decay_weight})"
    weekday_medians = ", ".join(
        f"coalesce({weighted_median} FILTER (WHERE pmod(datediff(day, {start_date}), 7) = {offset}), {weighted_median}, 0D)"
        for offset in range(7)
    )
    totals_with_last_day = coast_totals.withColumn(
        "last_day", history.selectExpr("max(day)").scalar()
    )
    baseline_totals = totals_with_last_day.selectExpr(f"array({weekday_medians})")
    location_shares = (
        history.join(coast_totals, "day")
        .withColumn("n_history", history.selectExpr("sum(n)").scalar())
        .selectExpr(
            "*",
            "n_coast / n_history * sum(n) OVER (PARTITION BY locationname) AS expected",
        )
        .groupBy("locationname")
        .agg(
            F.expr(
                f"sum(least(n, expected + {SPIKE_DEVIATIONS} * sqrt(expected)) / n_history) AS share"
            )
        )
    )
    actual_counts = (
        daily_counts.selectExpr(
            "locationname",
            "stack(2, day, n, 0L, day + 7, 0L, n) AS (day, n_actual, n_week_before)",
        )
        .groupBy("locationname", "day")
        .agg(
            F.expr("sum(n_actual) AS n_actual"),
            F.expr("sum(n_week_before) AS n_week_before"),
        )
    )
    return (
        location_shares.withColumn("totals", baseline_totals.scalar())
        .selectExpr(
            "locationname", "share", "posexplode(totals) AS (days_ahead, total)"
        )
        .selectExpr(
            "locationname",
            f"{start_date} + days_ahead AS day",
            "share * total AS forecast",
        )
        .join(actual_counts, ["locationname", "day"], "left")
        .fillna(0, ["n_actual", "n_week_before"])
    )
