"""Distributed lookups against sharded hash tables that are too large for a single worker.

Texts are split into small batches, identified by the `lot` column. Each batch requests the distinct keys it needs, and
the requests are shuffled to tasks that memory-map one shard at a time. The matching rows are then cogrouped with the
batch's texts. A hot key is shuffled once per batch rather than once per occurrence.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.functions.tensors import as_lists
from shorelens.llm.batches import text_bytes
from shorelens.llm.hash_arrays import ShardedHashTable, shard_for_keys
from shorelens.session import checkpoint_to_parquet, get_task_count

# A batch's lookup results use about 25 times as much memory as its texts.
LOOKUP_BATCH_BYTES = 4 << 20

_REQUEST_SCHEMA = "lot long, table_no int, key long, shard int"
_RESPONSE_SCHEMA = "lot long, table_no int, key long, row array<long>"


class LookupTable(Protocol):
    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the row of values for each key, or zeros for a missing key."""


def map_with_lookups(
    docs: DataFrame,
    base_dir: str,
    table_shapes: Mapping[str, tuple[int, int]],
    extract_keys: Callable[[pa.Array], Mapping[str, np.ndarray]],
    compute: Callable[[pa.Array, Mapping[str, LookupTable]], pa.Array],
    return_type: str,
) -> DataFrame:
    """Apply `compute` to each row's text, returning `doc_id` and the result as `value`.

    `table_shapes` maps the name of each table in `base_dir` to its shard count and row width. `compute` receives a
    batch of texts and prefetched subsets of those tables, covering the keys that `extract_keys` returns for that batch.
    """
    (total_bytes,) = docs.select(F.sum(F.length(text_bytes()) + 16)).first()
    n_batches = max(
        get_task_count(docs.sparkSession), (total_bytes or 0) // LOOKUP_BATCH_BYTES
    )
    # Assign batches by row position so that duplicate rows don't cause skew, and checkpoint to keep the assignment stable.
    batch_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(n_batches)
    ).alias("lot")
    texts = checkpoint_to_parquet(
        docs.select(batch_id, "doc_id", text_bytes().alias("text"))
    )

    def build_requests(text_batch: pa.Table) -> pa.Table:
        keys_by_table = extract_keys(text_batch["text"].combine_chunks())
        parts = []
        for table_no, (name, (n_shards, _)) in enumerate(table_shapes.items()):
            keys = pa.array(keys_by_table[name]).unique().to_numpy()
            routing_columns = {
                "lot": np.full(len(keys), text_batch["lot"][0].as_py()),
                "table_no": np.full(len(keys), table_no, "i4"),
            }
            parts.append(
                pa.table(
                    {
                        **routing_columns,
                        "key": keys.view(np.int64),
                        "shard": np.int32(shard_for_keys(keys, n_shards)),
                    }
                )
            )
        return pa.concat_tables(parts)

    def lookup_partition(
        request_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = [
            ShardedHashTable(f"{base_dir}/{name}", *shape, max_open=1)
            for name, shape in table_shapes.items()
        ]
        for request_batch in request_batches:
            for table_no in request_batch["table_no"].unique():
                table_requests = request_batch.filter(
                    pc.equal(request_batch["table_no"], table_no)
                ).drop_columns("shard")
                rows = (
                    tables[table_no.as_py()]
                    .get(table_requests["key"].to_numpy().view(np.uint64))
                    .view(np.int64)
                )
                yield table_requests.append_column("row", as_lists(rows)).filter(
                    rows.any(axis=1)
                )

    def compute_batch(text_batch: pa.Table, found: pa.Table) -> pa.Table:
        tables = {
            name: _PrefetchedLookup(
                found.filter(pc.equal(found["table_no"], table_no)), width
            )
            for table_no, (name, (_, width)) in enumerate(table_shapes.items())
        }
        return pa.table(
            {
                "doc_id": text_batch["doc_id"],
                "value": compute(text_batch["text"].combine_chunks(), tables),
            }
        )

    requests = (
        texts.drop("doc_id")
        .groupBy("lot")
        .applyInArrow(build_requests, _REQUEST_SCHEMA)
    )
    # Unlike a repartition, a rebalance splits skewed partitions, such as the shard of a key that every batch requests.
    requests_by_shard = requests.hint(
        "rebalance", "table_no", "shard"
    ).sortWithinPartitions("table_no", "shard")
    cogrouped = texts.groupBy("lot").cogroup(
        requests_by_shard.mapInArrow(lookup_partition, _RESPONSE_SCHEMA).groupBy("lot")
    )
    return cogrouped.applyInArrow(
        compute_batch,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, value {return_type}",
    )


class _PrefetchedLookup:
    def __init__(self, found: pa.Table, width: int):
        self._keys = found["key"].combine_chunks()
        values = found["row"].combine_chunks().flatten().to_numpy()
        # Append a row of zeros as the default for missing keys.
        self._rows = np.append(values, [0] * width).view(np.uint64).reshape(-1, width)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._rows[
            pc.index_in(keys.view(np.int64), self._keys).fill_null(-1).to_numpy()
        ]
