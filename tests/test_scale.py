"""Tests for query plan properties that only matter on large or skewed data, checked on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame

from shorelens.operators import spool
from shorelens.operators.joins import lookup_join, bloom_semi_join, bloom_anti_join
from shorelens.operators.ordering import (
    KeyedOrdering,
    last_before,
    max_before,
    sum_before,
)
from shorelens.plans import alerts, dashboard, detection, feeds, health, images
from shorelens.session import overridden
from shorelens.sources.catalog import Catalog
from shorelens.sources.images import ImageTable
from shorelens.storage.tables import BatchTable
from tests.support.rows import assert_same_rows, rows_of

# Thresholds are scaled down so the test data exceeds them by as much as production data exceeds the defaults.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_hot_key_is_split_into_slices_and_matches_plain_window(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN NULL ELSE string(id % 50) END AS key"
    df = spark.range(6000).selectExpr(
        "id",
        key_expr,
        "0 AS time",
        "if(id % 700 < 9, xxhash64(id) % 100, NULL) AS value",
    )
    ordering = KeyedOrdering(["key"], ["time", "id"])
    with overridden(spark, LARGE_SCALE_CONF):
        sliced_df = ordering.slice(df)
    assert (
        max(size for _, size in sliced_df.groupBy("_slice").count().collect())
        < 6000 / 8
    )

    result_df = ordering.accumulate(
        sliced_df, a=sum_before("value"), b=max_before("value"), c=last_before("value")
    )
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    window_exprs = [
        f"coalesce(sum(value) {window}, 0) a",
        f"max(value) {window} b",
        f"last(value, true) {window} c",
    ]
    assert_same_rows(
        result_df.drop("_slice"), rows_of(df.selectExpr("*", *window_exprs))
    )


def test_skew_join_optimization_applies_against_aggregated_table(spark, plan_of):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    with overridden(spark, LARGE_SCALE_CONF):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_photos_are_decoded_and_scored_once_and_pixels_are_not_shuffled(
    spark, tiny_dir, plan_of
):
    downstream_plan, scoring_plan = plan_of(images.score_images(spark, tiny_dir)).split(
        "ArrowEvalPython"
    )
    assert (
        "Exchange" not in downstream_plan
        and scoring_plan.count("UDF(content")
        + scoring_plan.count("decode_jpeg(content")
        == 1
    )


@pytest.mark.parametrize(
    ("wanted", "max_broadcast_bytes", "fetched", "is_shuffled"),
    [(10, 1000, 10, False), (60, 1000, 60, True), (10, 100, 10, True)],
)
def test_fetches_only_requested_photos(
    spark, plan_of, wanted, max_broadcast_bytes, fetched, is_shuffled
):
    store = ImageTable(
        lambda: spark.range(100).selectExpr("string(id) path", "X'00' content"),
        max_broadcast_bytes,
    )
    with overridden(spark, LARGE_SCALE_CONF):
        files_df = store.fetch(spark.range(wanted).selectExpr("string(id) AS path"))
        assert (files_df.count(), "hashpartitioning(path" in plan_of(files_df)) == (
            fetched,
            is_shuffled,
        )


def count_binary_exchanges(formatted_plan: str) -> int:
    inputs = re.findall(r"\) Exchange\nInput.*", formatted_plan)
    return sum(
        bool(re.search(r"\b(content|image_bytes|photo|photo_message)#|\bfirst#", line))
        for line in inputs
    )


def test_alert_photos_are_pruned_and_then_shuffled_once(spark, tiny_dir, plan_of):
    with overridden(spark, LARGE_SCALE_CONF):
        plan = plan_of(detection.alert_messages(spark, tiny_dir), "formatted")
    assert count_binary_exchanges(plan) == 1 and "BroadcastHashJoin LeftSemi" in plan


@pytest.mark.parametrize(
    ("query", "wanted"),
    [(feeds.alert_delivery_job, [0, 1, 1]), (alerts.stream_alert_cooldown, [1])],
)
def test_streamed_photos_are_shuffled_at_most_once_per_write(
    spark, tiny_dir, plan_of, monkeypatch, query, wanted
):
    def spy_write(table, df, *args):
        written_dfs.append(df)
        return original_write(table, df, *args)

    written_dfs = []
    original_write = BatchTable._write
    monkeypatch.setattr(BatchTable, "_write", spy_write)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query(spark, tiny_dir)
    assert (
        sorted(count_binary_exchanges(plan_of(df, "formatted")) for df in written_dfs)
        == wanted
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    matched_df = bloom_semi_join(df, "id", keys_df)
    assert keys_df.subtract(matched_df).isEmpty() and matched_df.count() < 10_100
    assert matched_df.count() + bloom_anti_join(df, "id", keys_df).count() == 100_000


def test_downstream_filters_do_not_duplicate_parsing(spark, tiny_dir, plan_of):
    validated_df = spool.validate_files(Catalog(spark, tiny_dir).table("spool_files"))
    for df in (
        spool.events(validated_df).filter("camera_id <> ''"),
        spool.get_quarantined_records(validated_df),
    ):
        assert plan_of(df).count("regexp_extract_all(content") == 1
    assert (
        plan_of(
            feeds.decode_event_messages(spark, tiny_dir).filter("status = 'ok'")
        ).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        detection.filter_existing_images,
        health.event_reconciliation,
        health.topic_offset_audit,
    ],
)
def test_unused_binary_columns_are_pruned_from_scans(spark, tiny_dir, plan_of, query):
    schemas = re.findall("ReadSchema: .*", plan_of(query(spark, tiny_dir), "formatted"))
    assert schemas and not any("binary" in schema for schema in schemas)


def test_search_predicates_are_pushed_down(spark, tiny_dir, plan_of):
    pushed_filters = re.findall(
        "PushedFilters: .*",
        plan_of(dashboard.tracking_search(spark, tiny_dir), "formatted"),
    )
    assert pushed_filters and all(
        "In(predictionlabel" in line and "GreaterThanOrEqual(probability" in line
        for line in pushed_filters
    )
