"""Approximate capacity metrics from mergeable sketches, which keep shuffle size per task independent of input size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.times import utc_date
from shorelens.operators.messages import deduplicate_messages

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 kB.
_LOG_REGISTERS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 64


def distinct_images(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct files and cameras per UTC day, per week and overall, in a single scan."""
    # Hash the values first because the HLL sketch ignores empty strings.
    daily_sketches = events.groupBy(utc_date("received_at").alias("day")).agg(
        F.expr("count(*) AS n_events"),
        F.expr(f"hll_sketch_agg(xxhash64(source_file), {_LOG_REGISTERS}) AS images"),
        F.expr(f"hll_sketch_agg(xxhash64(camera_id), {_LOG_REGISTERS}) AS cameras"),
    )
    return (
        daily_sketches.selectExpr(
            "*",
            "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (grain, period)",
        )
        .groupBy("grain", "period")
        .agg(
            F.expr("coalesce(period, min(day)) AS period_start"),
            F.expr("sum(n_events) AS n_events"),
            F.expr("hll_sketch_estimate(hll_union_agg(images)) AS approx_images"),
            F.expr("hll_sketch_estimate(hll_union_agg(cameras)) AS approx_cameras"),
        )
        .drop("period")
    )


def probability_percentiles(
    records: DataFrame, percentiles: tuple[int, ...] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate probability percentiles for each tracked label, as columns `p05`, `p50` and so on."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentiles_sql = f"approx_percentile(double(probability), array({fractions_sql}), {_QUANTILE_ACCURACY})"
    return (
        deduplicate_messages(
            records.filter("NOT isnan(probability)"), "predictionlabel", "probability"
        )
        .groupBy("predictionlabel")
        .agg(F.expr("count(*) AS n_records"), F.expr(f"{percentiles_sql} AS estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(
                f"estimates[{index}] AS p{percentile:02}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_images(events: DataFrame, min_share: float = 0.0004) -> DataFrame:
    """Return files referenced by at least `min_share` of events, with possible false positives above half that share."""
    # With m counters the error is at most 3.5 / m of all events; choose m to make that a quarter of `min_share`.
    n_counters = math.ceil(3.5 / (min_share / 4))
    sketches = events.groupBy(
        F.expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS})")
    ).agg(
        F.expr(f"approx_top_k_accumulate(source_file, {n_counters}) AS sketch"),
        F.expr("count(*) AS n_events"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {math.ceil(2 / min_share)})"
    return (
        # The key is always true. In a global aggregation, Spark 4.1 fails to combine sketches if a partition is empty.
        sketches.groupBy(F.expr("n_events > 0"))
        .agg(F.expr(f"{top_k_sql} AS leaders"), F.expr("sum(n_events) AS total_events"))
        .selectExpr("inline(leaders) AS (source_file, approx_events)", "total_events")
        .filter(f"approx_events >= {0.75 * min_share}D * total_events")
    )
