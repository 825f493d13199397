"""Inputs for streaming jobs: Spark streams, and batch tables read incrementally in order.

Spark's file source would list a table's full history on every trigger and split a backlog at arbitrary file boundaries.
This source uses batch IDs as offsets instead. Each trigger only checks whether the next batches exist and admits whole
batches up to a size limit, which preserves table order. The stream carries only these ranges; the rows are read with
regular Parquet scans. If the table supports ordered slicing, an oversized batch is divided into `SHARES_PER_BATCH`
fractions, called shares, and admitted a few shares at a time.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from shorelens.storage.files import folder_bytes

MAX_BATCH_BYTES = 4 << 30
# With many tiny batches, listing overhead outweighs the cost of reading the data.
MAX_BATCHES_PER_TRIGGER = 1000
# Progress within a batch is checkpointed in shares so a job can restart with a different size limit. Never change this.
SHARES_PER_BATCH = 1024

Transform = Callable[[DataFrame], DataFrame]


class SourceTable(NamedTuple):
    """A folder of batches with consecutive IDs starting at 0.

    A batch larger than `max_batch_bytes` is admitted alone. One larger than `slice_bytes` is sliced via `read_shares`.
    """

    uri: str
    max_batch_bytes: int
    read: Callable[[Iterable[int]], DataFrame]
    slice_bytes: int | None = None
    read_shares: Callable[[int, range], DataFrame] | None = None

    def between(self, start: int, end: int) -> DataFrame:
        """Read the rows between two positions, where a position is `batch_id * SHARES_PER_BATCH + share`."""
        batch_id, share = divmod(start, SHARES_PER_BATCH)
        if share or end % SHARES_PER_BATCH:
            return self.read_shares(batch_id, range(share, share + end - start))
        return self.read(range(batch_id, end // SHARES_PER_BATCH))


@dataclass(frozen=True)
class Feed:
    """A union of streams and tables, each with its own chain of transforms.

    Transforms are reapplied for every micro-batch, so they can depend on mutable state such as a schema registry.
    """

    spark: SparkSession
    streams: tuple[tuple[DataFrame, tuple[Transform, ...]], ...] = ()
    tables: tuple[tuple[SourceTable, tuple[Transform, ...]], ...] = ()

    @classmethod
    def of(cls, source: "Feed | DataFrame") -> "Feed":
        return (
            source
            if isinstance(source, Feed)
            else cls(source.sparkSession, streams=((source, ()),))
        )

    @classmethod
    def following(cls, spark: SparkSession, table: SourceTable) -> "Feed":
        return cls(spark, tables=((table, ()),))

    def transform(self, func: Transform) -> "Feed":
        extended = (
            tuple((source, (*funcs, func)) for source, funcs in group)
            for group in (self.streams, self.tables)
        )
        return Feed(self.spark, *extended)

    def union(self, other: "Feed") -> "Feed":
        return Feed(
            self.spark, self.streams + other.streams, self.tables + other.tables
        )

    def open(self) -> DataFrame:
        """Combine all sources into one streaming DataFrame. Pass its micro-batches to `rows` to get the data."""
        streams = [stream for stream, _ in self.streams]
        if self.tables:
            self.spark.dataSource.register(_BatchRangeDataSource)
            limits = json.dumps(
                [
                    (table.uri, table.max_batch_bytes, table.slice_bytes)
                    for table, _ in self.tables
                ]
            )
            streams.append(
                self.spark.readStream.load(
                    format=_BatchRangeDataSource.name(), limits=limits
                )
            )
        if len(streams) == 1:
            return streams[0]
        tagged = (
            stream.select(F.struct("*").alias(f"stream_{index}"))
            for index, stream in enumerate(streams)
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)

    def rows(self, batch: DataFrame) -> DataFrame:
        def select_stream(index: int) -> DataFrame:
            is_only_stream = len(self.streams) + bool(self.tables) == 1
            return (
                batch
                if is_only_stream
                else batch.dropna(subset=f"stream_{index}").select(f"stream_{index}.*")
            )

        inputs = [
            (select_stream(index), funcs)
            for index, (_, funcs) in enumerate(self.streams)
        ]
        if self.tables:
            ranges = {
                index: bounds
                for index, *bounds in select_stream(len(self.streams)).collect()
            }
            for index, (table, funcs) in enumerate(self.tables):
                inputs.append((table.between(*ranges.get(index, (0, 0))), funcs))
        return reduce(
            DataFrame.union,
            (reduce(DataFrame.transform, funcs, df) for df, funcs in inputs),
        )


class _BatchRangeDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "shorelens_batch_ranges"

    def schema(self) -> str:
        return "table_no int, first bigint, end bigint"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _BatchRangeReader(json.loads(self.options["limits"]))


class _BatchRangeReader(SimpleDataSourceStreamReader):
    """Emits batch ranges. An offset holds each table's first batch not fully admitted and its admitted share count."""

    def __init__(self, limits: list[tuple[str, int, int | None]]):
        self._limits = limits

    def initialOffset(self) -> dict:
        return {"next": [0] * len(self._limits)}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        positions = _offset_to_positions(start)
        next_positions = [
            _advance(position, *limit)
            for position, limit in zip(positions, self._limits, strict=True)
        ]
        batch_ids, shares = zip(
            *(divmod(position, SHARES_PER_BATCH) for position in next_positions)
        )
        end = (
            start
            if next_positions == positions
            else {"next": list(batch_ids), "shares": list(shares)}
        )
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        ranges = enumerate(zip(_offset_to_positions(start), _offset_to_positions(end)))
        return iter(
            [
                (table_no, first, stop)
                for table_no, (first, stop) in ranges
                if first < stop
            ]
        )


def _offset_to_positions(offset: dict) -> list[int]:
    shares = offset.get("shares") or repeat(0)
    return [
        batch_id * SHARES_PER_BATCH + share
        for batch_id, share in zip(offset["next"], shares)
    ]


def _advance(position: int, uri: str, max_bytes: int, slice_bytes: int | None) -> int:
    """Return the position after the next slice of an oversized batch, or after the next range of whole batches."""
    batch_id, share = divmod(position, SHARES_PER_BATCH)
    batch_bytes = slice_bytes and folder_bytes(f"{uri}/batch_id={batch_id}")
    if share or batch_bytes and batch_bytes > slice_bytes:
        return position + min(
            max(SHARES_PER_BATCH * slice_bytes // batch_bytes, 1),
            SHARES_PER_BATCH - share,
        )
    return _find_range_end(batch_id, uri, max_bytes) * SHARES_PER_BATCH


def _find_range_end(first_batch_id: int, uri: str, max_bytes: int) -> int:
    """Return the exclusive end of the range of batches to admit, starting at `first_batch_id`."""
    total_bytes = 0
    for batch_id in range(first_batch_id, first_batch_id + MAX_BATCHES_PER_TRIGGER):
        batch_bytes = folder_bytes(f"{uri}/batch_id={batch_id}")
        if (
            batch_bytes is None
            or batch_id > first_batch_id
            and total_bytes + batch_bytes > max_bytes
        ):
            return batch_id
        total_bytes += batch_bytes
    return first_batch_id + MAX_BATCHES_PER_TRIGGER
