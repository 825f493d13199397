"""Dashboard panels computed from the tracking topic. Redelivered messages are deduplicated.

Every panel first aggregates messages into counts. Window functions then run over those counts, so a window partition
holds at most one row per label, day or hour, regardless of the location's traffic volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.geo import distance_km, geohash
from shorelens.functions.times import HOUR, time_slot, utc_date
from shorelens.operators.messages import deduplicate_messages, with_typed_fields
from shorelens.session import checkpoint, get_task_count


def statistics_cube(records: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Compute counts and probability statistics for every combination of label, location, day and map cell.

    `dims` names each row's grouping set, which distinguishes a rolled-up dimension from an invalid time or position.
    """
    dimensions = ("label", "location", "day", "cell")
    cell_sql = f"struct(int(floor({cells_per_degree} * lat)) AS lat, int(floor({cells_per_degree} * lon)) AS lon)"
    messages = deduplicate_messages(
        with_typed_fields(records),
        F.expr("predictionlabel AS label"),
        F.expr("locationname AS location"),
        utc_date("event_time").alias("day"),
        F.expr(f"{cell_sql} AS cell"),
        "probability",
    )
    # The cube expands each input row 16 times, so pre-aggregate to the finest grain first.
    pre_aggregated = messages.groupBy(*dimensions).agg(
        F.expr("count(*) AS n"),
        F.expr("min(probability) AS lowest"),
        F.expr("sum(probability) AS total"),
        F.expr("max(probability) AS highest"),
    )
    grouped_dims_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in dimensions
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.expr(
                f"coalesce(nullif(concat_ws('+', {grouped_dims_sql}), ''), 'all') AS dims"
            ),
            F.expr("sum(n) AS n_records"),
            F.expr("min(lowest) AS min_probability"),
            F.expr("sum(total) / sum(n) AS mean_probability"),
            F.expr("max(highest) AS max_probability"),
        )
        .selectExpr(
            "dims",
            *dimensions[:-1],
            "cell.lat AS cell_lat",
            "cell.lon AS cell_lon",
            f"* EXCEPT (dims, {', '.join(dimensions)})",
        )
    )


def hourly_histogram(records: DataFrame) -> DataFrame:
    """Count messages per label and event-time hour, zero-filling empty hours and adding a rolling 24-hour total."""
    # A faulty clock can create a gap of centuries, so each block of hours is gap-filled and summed independently.
    block_hours, lookback_hours = 1000, 23
    hour = time_slot("event_time", HOUR).alias("hour")
    hourly_counts = checkpoint(
        deduplicate_messages(
            with_typed_fields(records), "predictionlabel", hour, "probability"
        )
        .dropna(subset="hour")
        .groupBy("predictionlabel", "hour")
        .agg(F.expr("count(*) AS n"), F.expr("avg(probability) AS mean_probability"))
    )
    rolling_sum_sql = f"sum(n_records) OVER (PARTITION BY predictionlabel, start ORDER BY hour ROWS {lookback_hours} PRECEDING)"
    return (
        hourly_counts.groupBy("predictionlabel")
        .agg(F.expr("min(hour) AS first"), F.expr("max(hour) AS last"))
        .selectExpr("*", f"explode(sequence(first, last, {block_hours})) AS start")
        .repartition(get_task_count(records.sparkSession), "predictionlabel", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start - {lookback_hours}, least(start + {block_hours - 1}, last))) AS hour",
        )
        .join(hourly_counts, ["predictionlabel", "hour"], "left")
        .selectExpr(
            "*",
            "coalesce(n, 0) AS n_records",
            "timestamp_seconds(hour * 3600) AS hour_start",
        )
        .withColumn("n_last_24h", F.expr(rolling_sum_sql))
        .filter("hour >= start")
        .select(
            "predictionlabel",
            "hour_start",
            "n_records",
            "mean_probability",
            "n_last_24h",
        )
    )


def geohash_grid(
    records: DataFrame, precisions: Sequence[int] = (3, 5, 7)
) -> DataFrame:
    """Build the heat map: count, centroid and most frequent label per geohash cell, at each of the `precisions`."""
    sum_aggs = [F.expr(f"sum({name}) AS {name}") for name in ("n", "lat", "lon")]
    prefixes_sql = ", ".join(f"left(finest, {precision})" for precision in precisions)
    return (
        deduplicate_messages(
            with_typed_fields(records).dropna(subset="lat"),
            "lat",
            "lon",
            "predictionlabel",
        )
        # Most cameras are stationary, so aggregate by position before computing the more expensive geohash.
        .groupBy("lat", "lon", "predictionlabel")
        .agg(F.expr("count(*) AS n"))
        .withColumn("finest", geohash("lat", "lon", max(precisions)))
        .withColumns({"lat": F.expr("n * lat"), "lon": F.expr("n * lon")})
        .selectExpr("*", f"explode(array({prefixes_sql})) AS geohash")
        .groupBy("geohash", "predictionlabel")
        .agg(*sum_aggs)
        .groupBy("geohash")
        .agg(
            F.expr("length(geohash) AS zoom"),
            F.expr("sum(n) AS n_records"),
            F.expr("sum(lat) / sum(n) AS centre_lat"),
            F.expr("sum(lon) / sum(n) AS centre_lon"),
            F.expr("min(struct(-n, predictionlabel)).predictionlabel AS top_label"),
        )
    )


def top_labels(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most frequent labels per location, plus one null-label row that aggregates the rest."""
    rank_sql = "row_number() OVER (PARTITION BY locationname ORDER BY n_records DESC, predictionlabel)"
    return (
        label_counts(records)
        .selectExpr("*", f"least({rank_sql}, {top_n + 1}) AS rank_no")
        .groupBy(
            "locationname",
            "rank_no",
            F.expr(f"if(rank_no > {top_n}, NULL, predictionlabel) AS predictionlabel"),
        )
        .agg(F.expr("sum(n_records) AS n_records"))
        .selectExpr(
            "*", "n_records / sum(n_records) OVER (PARTITION BY locationname) AS share"
        )
    )


def probability_histogram(records: DataFrame) -> DataFrame:
    """Count each label's messages in ten equal-width probability buckets. The last bucket includes 100."""
    bucket = F.expr("least(int(floor(probability / 10)), 9) * 10 AS band")
    return (
        deduplicate_messages(
            records.filter("probability BETWEEN 0 AND 100"), "predictionlabel", bucket
        )
        .groupBy("predictionlabel", "band")
        .count()
        .selectExpr("*", "explode(sequence(0, 90, 10)) AS band_start")
        .groupBy("predictionlabel", "band_start")
        .agg(
            F.expr("sum(if(band = band_start, count, 0)) AS n_records"),
            F.expr(
                "sum(if(band <= band_start, count, 0)) / sum(count) AS cumulative_share"
            ),
        )
    )


def location_summaries(records: DataFrame) -> DataFrame:
    """Return each location's record count, distinct label and camera counts, bounding box and latest sighting."""
    sighting_sql = "struct(event_time, partition_no, log_offset, predictionlabel)"
    bbox_specs = [
        (f"{agg_func}_{axis}", agg_func, axis)
        for axis in ("lat", "lon")
        for agg_func in ("min", "max")
    ]
    group_keys = ("locationname", "predictionlabel", "message_key")
    return (
        deduplicate_messages(
            with_typed_fields(records), *group_keys, "lat", "lon", "event_time"
        )
        # Two distinct counts expand their input threefold, so pre-aggregate the messages first.
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"max({sighting_sql}) FILTER (WHERE event_time IS NOT NULL) AS latest"
            ),
            *(
                F.expr(f"{agg_func}({axis}) AS {name}")
                for name, agg_func, axis in bbox_specs
            ),
        )
        .groupBy("locationname")
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("count(DISTINCT predictionlabel) AS n_labels"),
            F.expr("count(DISTINCT message_key) AS n_cameras"),
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func, _ in bbox_specs
            ),
            F.expr("max(latest).event_time AS last_time"),
            F.expr("max(latest).predictionlabel AS last_label"),
        )
    )


@dataclass(frozen=True)
class SightingFilter:
    """Search criteria for sightings: labels, minimum probability, inclusive UTC date range and radius around a point."""

    labels: Sequence[str]
    min_probability: float
    first_day: date
    last_day: date
    lat: float
    lon: float
    radius_km: float
    page_size: int = 100


def search(records: DataFrame, criteria: SightingFilter) -> DataFrame:
    """Return the first page of matching sightings, newest first, with the total hit count on each row."""
    candidates = records.filter(F.col("predictionlabel").isin(list(criteria.labels)))
    matches = (
        with_typed_fields(
            candidates.filter(f"probability >= {criteria.min_probability}")
        )
        .withColumn(
            "distance_km",
            distance_km("lat", "lon", f"{criteria.lat}D", f"{criteria.lon}D"),
        )
        .filter(f"distance_km <= {criteria.radius_km}")
        .filter(utc_date("event_time").between(criteria.first_day, criteria.last_day))
    )
    hits = deduplicate_messages(
        matches,
        "locationname",
        "predictionlabel",
        "probability",
        "event_time",
        "distance_km",
    )
    page = hits.orderBy(F.desc("event_time"), "partition_no", "log_offset").limit(
        criteria.page_size
    )
    sorted_hits_sql = (
        "sort_array(collect_list(struct(-unix_micros(event_time) AS age, *)))"
    )
    return (
        page.selectExpr(f"posexplode({sorted_hits_sql}) AS (position, hit)")
        .select(
            F.expr("position + 1 AS rank_no"),
            "hit.*",
            hits.selectExpr("count(*)").scalar().alias("total_hits"),
        )
        .drop("age")
    )


def label_counts(records: DataFrame) -> DataFrame:
    """Count deduplicated messages per location and label, as `n_records`."""
    grouped = deduplicate_messages(records, "locationname", "predictionlabel").groupBy(
        "locationname", "predictionlabel"
    )
    return grouped.agg(F.expr("count(*) AS n_records"))
