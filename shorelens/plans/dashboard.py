"""Dashboard queries over the tracking topic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shorelens.analytics import anomalies, dashboard, estimates
from shorelens.jobs.weekly_loads import DailyRollup
from shorelens.plans.inputs import CUTOFF, MAX_BATCH_BYTES
from shorelens.session import new_scratch_path
from shorelens.sources.catalog import Catalog
from shorelens.storage.tables import SnapshotTable
from shorelens.streaming.statistics import HourlyStatisticsJob

SAVED_SEARCH = dashboard.SightingFilter(
    labels=("trawler", "ferry", "sloop"),
    min_probability=50,
    first_day=date(2024, 2, 12),
    last_day=date(2024, 2, 25),
    lat=41.2,
    lon=-33.6,
    radius_km=10,
)


def tracking_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of count and probability statistics by label, location, day and map cell."""
    statistics = dashboard.statistics_cube(_read_tracking_records(spark, data_dir))
    return SnapshotTable(spark, new_scratch_path(spark, "statistics")).replace(
        statistics
    )


def tracking_hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracked events per label and hour, including empty hours, with a rolling daily total."""
    return dashboard.hourly_histogram(_read_tracking_records(spark, data_dir))


def tracking_geohash_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tracked events into a geohash heat map at three zoom levels."""
    return dashboard.geohash_grid(_read_tracking_records(spark, data_dir))


def top_labels_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent labels at each location, with the rest grouped into one bucket."""
    return dashboard.top_labels(_read_tracking_records(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of classifier confidence for each tracked label, in 10% buckets."""
    return dashboard.probability_histogram(_read_tracking_records(spark, data_dir))


def approx_probability_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of classifier confidence for each tracked label."""
    return estimates.probability_percentiles(_read_tracking_records(spark, data_dir))


def tracking_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 records that match the saved search."""
    return dashboard.search(_read_tracking_records(spark, data_dir), SAVED_SEARCH)


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each location's event volume, label diversity, bounding box and latest sighting."""
    return dashboard.location_summaries(_read_tracking_records(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a location's traffic far exceeded that of the preceding week."""
    return anomalies.detect_traffic_spikes(_read_tracking_records(spark, data_dir))


def unusual_labels_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the labels that are overrepresented at a location relative to all locations."""
    return anomalies.find_overrepresented_labels(
        _read_tracking_records(spark, data_dir)
    )


def label_drift_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each camera's label distribution, which can indicate a fogged lens or a misaligned camera."""
    return anomalies.compute_label_drift(
        _read_tracking_records(spark, data_dir), CUTOFF
    )


def daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each week's records, including late arrivals, into the daily totals table."""
    return (
        DailyRollup(spark, new_scratch_path(spark, "daily-totals"))
        .load(_read_tracking_records(spark, data_dir))
        .totals()
    )


def stream_hourly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracking topic into hourly statistics per location and label."""
    records = Catalog(spark, data_dir).stream("tracking_records", MAX_BATCH_BYTES)
    return (
        HourlyStatisticsJob(records, new_scratch_path(spark, "hourly-statistics"))
        .run()
        .statistics()
    )


def _read_tracking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).table("tracking_records")
