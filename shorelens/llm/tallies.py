"""Sum counts by key when key cardinality is close to the number of words in the corpus.

Shuffling these counts as Spark rows costs about 25 bytes each. Instead, tasks pre-aggregate and emit one compressed
columnar block per target shard, at 3 to 5 bytes per key. Shards are assigned by hashing the full key, so a frequent
word or phrase takes one row per block and causes no skew.

If every task wrote a block for every shard, blocks would get smaller and more numerous as the corpus grows. A task
therefore writes to at most `MAX_FAN_OUT` targets. With more shards, keys are shuffled in several hops, each of which
narrows their shard range.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shorelens.llm.batches import to_bytes_list
from shorelens.llm.hash_arrays import downcast_unsigned, shard_for_keys
from shorelens.llm.words import hash_rows

BLOCK_SCHEMA = "shard long, widths binary, planes binary"
MAX_FAN_OUT = 256
# A task aggregates after buffering this many new rows, and flushes if the result fills at least half the buffer.
BUFFER_ROWS = 1 << 21

_BLOCK_COLUMNS = ["shard", "widths", "planes"]
# Minimum row count at which entropy coding each byte plane separately is worthwhile.
_MIN_ROWS_FOR_PLANE_CODING = 512


class KeyedCounts(NamedTuple):
    """Equal-length unsigned integer arrays, split into key columns and count columns."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    @property
    def size(self) -> int:
        return len(self.keys[0])


def to_blocks(
    parts: Iterable[KeyedCounts], n_shards: int, sender: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts and partition them into `BLOCK_SCHEMA` rows. `sender` defaults to the task's partition id."""
    return _partition_into_blocks(
        parts,
        n_shards,
        _shard_spans_per_hop(n_shards)[0],
        TaskContext.get().partitionId() if sender is None else sender,
    )


def reduce_shards(
    blocks: DataFrame,
    n_shards: int,
    shape: tuple[int, int],
    finalize: Callable[[int, KeyedCounts], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Call `finalize` with each shard's id and its aggregated counts, sorted by ascending key hash.

    `shape` is (number of key columns, number of count columns). Returns the `BLOCK_SCHEMA` rows that `finalize` emits.
    """
    n_keys, n_counts = shape

    def reduce_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        empty = KeyedCounts(
            *([np.zeros(0, np.uint8)] * count for count in (n_keys, n_counts))
        )
        (sums,) = list(
            _partial_aggregate(_decode_blocks(batches, n_keys), math.inf)
        ) or [empty]
        yield from finalize(key[0].as_py(), sums)

    for span in _shard_spans_per_hop(n_shards)[1:]:
        blocks = _shuffle_hop(blocks, n_keys, n_shards, span)
    all_shards = blocks.sparkSession.range(n_shards, numPartitions=1).toDF("shard")
    return (
        blocks.unionByName(all_shards, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(reduce_shard, BLOCK_SCHEMA)
    )


def _shard_spans_per_hop(n_shards: int) -> list[int]:
    """Return the size of the shard ranges that each hop partitions by. The last is always 1."""
    n_hops = max(1, math.ceil(math.log2(n_shards) / math.log2(MAX_FAN_OUT)))
    return [
        math.ceil(n_shards ** (1 / n_hops)) ** remaining_hops
        for remaining_hops in reversed(range(n_hops))
    ]


def _shuffle_hop(blocks: DataFrame, n_keys: int, n_shards: int, span: int) -> DataFrame:
    def repartition_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _partition_into_blocks(
            _decode_blocks(batches, n_keys), n_shards, span, sender=key[0].as_py()
        )

    return blocks.groupBy("shard").applyInArrow(repartition_blocks, BLOCK_SCHEMA)


def _partition_into_blocks(
    parts: Iterable[KeyedCounts], n_shards: int, span: int, sender: int
) -> Iterator[pa.RecordBatch]:
    """Emit one block per range of `span` shards on each flush. `sender` selects the target shard within the range."""
    compressor = zstandard.ZstdCompressor(level=1)
    for partial_sums in _partial_aggregate(parts, send_at=BUFFER_ROWS // 2):
        range_ids = shard_for_keys(hash_rows(partial_sums.keys), n_shards) // span
        order = np.argsort(partial_sums.keys[0])
        order = order[np.argsort(range_ids[order], kind="stable")]
        range_ids, first_key, *other_columns = (
            column[order]
            for column in (range_ids, *partial_sums.keys, *partial_sums.counts)
        )
        starts = np.flatnonzero(
            np.concatenate([[True], range_ids[1:] != range_ids[:-1]])
        )
        deltas = np.diff(first_key, prepend=first_key.dtype.type(0))
        deltas[starts] = first_key[starts]

        # Split each column into byte planes, least significant first, which compress far better than interleaved bytes.
        columns = [downcast_unsigned(column) for column in (deltas, *other_columns)]
        planes = np.vstack(
            [
                column.view(np.uint8).reshape(-1, column.itemsize).T.copy()
                for column in columns
            ]
        )
        blocks = [
            _compress_planes(compressor, planes[:, start:end])
            for start, end in pairwise([*starts, partial_sums.size])
        ]
        base_shards = range_ids[starts].astype(np.int64) * span
        target_shards = base_shards + sender % np.minimum(span, n_shards - base_shards)
        widths = [bytes(column.itemsize for column in columns)] * len(blocks)
        yield pa.record_batch(
            [
                target_shards,
                *(pa.array(values, pa.binary()) for values in (widths, blocks)),
            ],
            _BLOCK_COLUMNS,
        )


def _compress_planes(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    if planes.shape[1] < _MIN_ROWS_FOR_PLANE_CODING:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    compressed = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*compressed, stream.flush()])


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], n_keys: int
) -> Iterator[KeyedCounts]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for widths, block in zip(
            *(to_bytes_list(batch[name].drop_null()) for name in _BLOCK_COLUMNS[1:])
        ):
            planes = np.frombuffer(decompress(block), np.uint8).reshape(sum(widths), -1)
            deltas, *other_columns = (
                planes[start:end].T.copy().view(f"u{end - start}").ravel()
                for start, end in pairwise(accumulate(widths, initial=0))
            )
            yield KeyedCounts(
                [
                    downcast_unsigned(np.cumsum(deltas, dtype=np.uint64)),
                    *other_columns[: n_keys - 1],
                ],
                other_columns[n_keys - 1 :],
            )


def _partial_aggregate(
    parts: Iterable[KeyedCounts], send_at: float
) -> Iterator[KeyedCounts]:
    buffer, pending_rows = [], 0
    for part in (part for part in parts if part.size):
        buffer.append(part)
        pending_rows += part.size
        if pending_rows >= BUFFER_ROWS:
            buffer, pending_rows = [_sum_by_key(buffer)], 0
            if buffer[0].size >= send_at:
                yield buffer.pop()
    if buffer:
        yield _sum_by_key(buffer) if pending_rows else buffer[0]


def _sum_by_key(parts: list[KeyedCounts]) -> KeyedCounts:
    keys = [np.concatenate(column) for column in zip(*(part.keys for part in parts))]
    hashes = hash_rows(keys)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    unique_indices = order[starts]
    counts = (
        np.concatenate(column)[order]
        for column in zip(*(part.counts for part in parts))
    )
    return KeyedCounts(
        [column[unique_indices] for column in keys],
        [
            downcast_unsigned(np.add.reduceat(column, starts, dtype=np.uint64))
            for column in counts
        ],
    )
