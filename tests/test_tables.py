from datetime import date
from types import SimpleNamespace

import pytest

from shorelens.jobs.audit_trail import write_audit_trail
from shorelens.jobs.weekly_loads import DailyRollup, TypedTrackingTable
from shorelens.plans.inputs import recorded_predictions
from shorelens.plans.sql import load_statements
from shorelens.session import overridden, get_scratch_root
from shorelens.sources.catalog import Catalog
from shorelens.sources.topics import TableTopic
from shorelens.storage.tables import (
    BatchTable,
    AggregateTable,
    KeyedTable,
    SnapshotTable,
    UpsertTable,
)
from tests.support.crashes import crash_before_commit
from tests.support.rows import assert_same_rows, time_at, run_sql

KEY_VALUE_SCHEMA = "key int, value int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        f"VALUES {', '.join(map(str, rows))} AS pairs (key, value)"
    )


def collect_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_failed_replace_leaves_snapshot_unchanged(spark, pairs, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/a b%20/table")
    table.replace(pairs((1, 1)))
    with crash_before_commit("table"):
        table.replace(pairs((2, 2)))
    assert collect_sorted_rows(table) == [(1, 1)]
    table.replace(table.read().union(pairs((3, 3))))
    assert collect_sorted_rows(table) == [(1, 1), (3, 3)]


def test_batch_append_is_atomic_and_idempotent(spark, pairs, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    with crash_before_commit("table"):
        table.append(pairs((1, 1)), 0)
    assert collect_sorted_rows(table) == []
    for batch_id in (0, 0, 1):
        table.append(pairs((1, batch_id)), batch_id)
    assert collect_sorted_rows(table) == [(1, 0), (1, 1)]
    assert table.read_batches([0]).count() == 1 and table.read_batches([]).isEmpty()


def test_later_batches_upsert_rows_by_key(spark, pairs, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key="key")
    table.append(pairs((1, 9), (2, 9)), 9)
    table.append(pairs((2, 1), (3, 1)), 10)
    assert collect_sorted_rows(table) == [(1, 9), (2, 1), (3, 1)]


def test_upsert_handles_sparse_updates_and_null_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key="key")
    for batch_id, step in enumerate([1, 50, 500]):
        table.append(
            spark.range(0, 5000, step).selectExpr(
                "nullif(id, 0) AS key", f"{step} AS value"
            ),
            batch_id,
        )
    rows = table.read().collect()
    expected = {
        key or None: max(step for step in (1, 50, 500) if key % step == 0)
        for key in range(5000)
    }
    assert len(rows) == 5000 and dict(rows) == expected


def test_key_filter_is_pushed_down_below_the_aggregation(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    for batch_id in range(2):
        table.change(pairs((1, batch_id), (2, batch_id)), batch_id)
    filtered_df = table.read(among=pairs((1, 0)).select("key"))
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert filtered_df.collect() == [(1, 1)] and plan.index("max_by") < plan.index(
        "Join LeftSemi"
    )


def test_non_compacting_batch_writes_only_its_own_rows_regardless_of_history(
    spark, pairs, tmp_path
):
    table = AggregateTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, {"value": "sum"})
    assert collect_sorted_rows(table) == []
    for batch_id in [*range(30), 29, 7]:
        table.add(pairs((-1, 1), (batch_id, 5)), batch_id)
    assert collect_sorted_rows(table) == [(-1, 30), *((key, 5) for key in range(30))]
    rows_per_batch = dict(
        spark.read.parquet(str(tmp_path)).groupBy("batch_id").count().collect()
    )
    assert rows_per_batch == {
        batch_id: 9 if batch_id % 8 == 7 else 2 for batch_id in range(30)
    }
    assert len(table.superseded()) == 21 and table.read(before=10).count() == 11
    with pytest.raises(ValueError, match="too late"):
        table.add(pairs((1, 1)), -1)


def test_upserts_and_deletes_persist_across_compaction_levels(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(AggregateTable, "RUNS_PER_FOLD", 2)
    table, expected = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"]),
        {},
    )
    for batch_id, (upsert_key, delete_key) in enumerate(
        [(1, 9), (2, 9), (1, 1), (3, 9), (4, 2), (5, 3), (2, 4), (6, 1)]
    ):
        table.change(
            pairs((upsert_key, batch_id)), batch_id, removed=pairs((delete_key, 0))
        )
        expected = {
            key: value for key, value in expected.items() if key != delete_key
        } | {upsert_key: batch_id}
        assert collect_sorted_rows(table) == sorted(expected.items())
    assert spark.read.parquet(f"{tmp_path}/batch_id=7").count() == len(expected)


def test_offsets_are_contiguous_across_batches(spark, tmp_path):
    topic = TableTopic(spark, str(tmp_path), "id bigint", partitions=2)
    for batch_id in (0, 1, 1):
        records_df = spark.range(50 * batch_id, 50 * batch_id + 50).selectExpr(
            "id", "'c' AS message_key"
        )
        topic.publish(records_df, ["id"], batch_id)
    assert sorted(topic.read().select("log_offset", "id").collect()) == [
        (offset, offset) for offset in range(100)
    ]


@pytest.mark.parametrize(
    ("name", "kind", "result"),
    [
        ("typed_tracking_table", TypedTrackingTable, TypedTrackingTable.summary),
        ("daily_rollup_merge", DailyRollup, DailyRollup.totals),
    ],
)
def test_weekly_loads_update_incomplete_weeks_and_resume_after_a_crash(
    spark, awkward_dir, tmp_path, name, kind, result
):
    records_df = Catalog(spark, awkward_dir).table("tracking_records")
    path = f"{tmp_path}/table"
    assert (
        len(
            kind(spark, path)
            .load(records_df, until=date(2024, 2, 18))
            .table.batch_ids()
        )
        == 2
    )
    kind(spark, path).load(
        records_df.filter(records_df["appended_at"] < time_at(days=8))
    )
    with crash_before_commit("table"):
        kind(spark, path).load(records_df.filter("log_offset % 2 = 0"))
    assert_same_rows(
        result(kind(spark, path).load(records_df).load(records_df)),
        run_sql(awkward_dir, load_statements()[name]),
    )


def test_audit_trail_reports_counts_per_stage(spark, awkward_dir, tmp_path):
    catalog = Catalog(spark, awkward_dir)
    events_df = catalog.table("camera_events")
    files_df = catalog.table("image_files")
    trail = write_audit_trail(
        events_df, files_df, recorded_predictions(catalog), str(tmp_path)
    )
    counts = dict(trail.entries.groupBy("stage").count().collect())
    assert counts == {"started": trail.n_started, "matched": trail.n_matched}


def test_scratch_root_requires_a_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_overridden_settings_are_restored(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "example.setting": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("example.setting", None),
    ) == ("4", None)
