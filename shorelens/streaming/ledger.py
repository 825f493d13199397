"""Track the offsets a job has processed in a bitmap, using one bit per message.

A message can be redelivered at any time, so no watermark can bound this state, and `dropDuplicates` would keep a state
row per message forever. Offsets are nearly consecutive, so each row here packs 64 of them into one bitmap word.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.operators.messages import (
    OFFSET_BITMAP_SCHEMA,
    OFFSET_WORD_EXPR,
    build_offset_bitmap,
    exclude_offsets,
)
from shorelens.session import cached, run_in_parallel
from shorelens.storage.feed import Transform
from shorelens.storage.tables import AggregateTable

_IN_RANGE_PREDICATE = "partition_no = {0} AND word BETWEEN {1} AND {2}"
# A batch usually starts in the bitmap word where the previous batch ended, but at a higher bit.
_ENDS_BEFORE_RANGE_PREDICATE = (
    "partition_no = {0} AND word = {1} AND shiftrightunsigned(bits, {3}) = 0"
)


class OffsetLedger:
    def __init__(self, spark: SparkSession, path: str):
        self._table = AggregateTable(
            spark, path, OFFSET_BITMAP_SCHEMA, {"bits": "bit_or"}
        )

    def take(
        self, df: DataFrame, batch_id: int, handler: Callable[[DataFrame], None]
    ) -> None:
        """Pass the `unseen` messages to `handler` and record their offsets. `df` is shuffled, so exclude photos from it."""
        with self.unseen(df, batch_id) as messages_df:
            run_in_parallel(
                df.sparkSession,
                lambda: handler(messages_df),
                lambda: self.record(messages_df, batch_id),
            )

    @contextmanager
    def unseen(
        self, df: DataFrame, batch_id: int, decode: Transform | None = None
    ) -> Iterator[DataFrame]:
        """Yield the deduplicated messages that no earlier batch recorded, cached until the context exits.

        `df` is read once. `decode` may change any message column except the partition and offset.
        """
        with cached(decode(df.distinct()) if decode else df.distinct()) as messages_df:
            if self._table.last_batch(before=batch_id) is None:
                yield messages_df
            elif (recorded_df := self._recorded_near(messages_df, batch_id)).isEmpty():
                # Spark optimizes away a join with a relation known to be empty, so there is nothing more to cache.
                yield exclude_offsets(messages_df, recorded_df.limit(0))
            else:
                with cached(
                    exclude_offsets(messages_df, recorded_df)
                ) as new_messages_df:
                    messages_df.unpersist()
                    yield new_messages_df

    def record(self, messages_df: DataFrame, batch_id: int) -> None:
        self._table.add(build_offset_bitmap(messages_df), batch_id)

    def _recorded_near(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier batches' bitmap words that may overlap `messages_df`; empty if all offsets have only advanced."""
        bound_exprs = (
            f"min({OFFSET_WORD_EXPR})",
            f"max({OFFSET_WORD_EXPR})",
            "min(log_offset) & 63",
        )
        partition_bounds = (
            messages_df.groupBy("partition_no").agg(*map(F.expr, bound_exprs)).collect()
        )
        # A live batch covers a narrow offset range per partition, so Parquet predicate pushdown skips the rest of the ledger.
        in_range = " OR ".join(
            _IN_RANGE_PREDICATE.format(*bounds) for bounds in partition_bounds
        )
        ends_before_range = " OR ".join(
            _ENDS_BEFORE_RANGE_PREDICATE.format(*bounds) for bounds in partition_bounds
        )
        return self._table.read(before=batch_id).filter(
            f"({in_range}) AND NOT ({ends_before_range})"
            if partition_bounds
            else "false"
        )
