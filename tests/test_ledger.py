"""Tests that the offset ledger deduplicates a topic's messages and scans each micro-batch only once."""

import pytest
from pyspark.sql import DataFrame

from shorelens.streaming.ledger import OffsetLedger
from tests.support.passes import with_row_counter


def make_messages_df(spark, partition_offsets: list[tuple]) -> DataFrame:
    rows = [(*partition_offset, None) for partition_offset in partition_offsets]
    return spark.createDataFrame(
        rows, "partition_no int, log_offset bigint, message_key string"
    )


def get_handled_offsets(
    ledger: OffsetLedger, batch_df: DataFrame, batch_id: int
) -> list[tuple]:
    handled = []
    ledger.take(
        batch_df, batch_id, lambda messages_df: handled.extend(messages_df.collect())
    )
    return sorted((row[:2] for row in handled), key=repr)


@pytest.mark.parametrize("first", [20, 15], ids=["all new", "some redelivered"])
def test_subsequent_batch_is_scanned_once(spark, tmp_path, first):
    ledger = OffsetLedger(spark, str(tmp_path))
    row_counter = spark.sparkContext.accumulator(0)
    ledger.record(make_messages_df(spark, [(0, offset) for offset in range(20)]), 0)
    batch_df = with_row_counter(
        make_messages_df(spark, [(0, offset) for offset in range(first, 90)]),
        row_counter,
    )
    assert get_handled_offsets(ledger, batch_df, 1) == [
        (0, offset) for offset in range(20, 90)
    ]
    assert row_counter.value == 90 - first


def test_batch_above_high_water_mark_skips_ledger_join(spark, tmp_path, capsys):
    ledger = OffsetLedger(spark, str(tmp_path))
    ledger.record(make_messages_df(spark, [(0, 62), (1, 700)]), 0)
    ledger.take(
        make_messages_df(spark, [(0, 63), (0, 700), (1, 701), (2, 0)]),
        1,
        lambda messages_df: messages_df.explain(),
    )
    plan = capsys.readouterr().out
    assert "InMemoryTableScan" in plan and "Join" not in plan


def test_handles_duplicates_gaps_nulls_and_empty_batches(spark, tmp_path):
    ledger = OffsetLedger(spark, str(tmp_path))
    batches = [
        (
            [(0, 63), (1, 64), (2, -1), (0, None), (None, 5)],
            [(0, 63), (0, None), (1, 64), (2, -1), (None, 5)],
        ),
        ([], []),
        ([(0, 63), (0, 64)], [(0, 64)]),
        ([(1, 64), (2, -1)], []),
        ([(0, 5), (0, 5), (1, 63)], [(0, 5), (1, 63)]),
        ([(0, 65), (0, None)], [(0, 65)]),
    ]
    for batch_id, (offsets, expected) in enumerate(batches):
        assert (
            get_handled_offsets(ledger, make_messages_df(spark, offsets), batch_id)
            == expected
        )
    assert (
        get_handled_offsets(
            OffsetLedger(spark, str(tmp_path)),
            make_messages_df(spark, offsets),
            batch_id,
        )
        == expected
    )
