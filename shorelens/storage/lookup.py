"""Tables optimized for key lookups: a batch reads little more than the requested keys, regardless of table size."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shorelens.operators.joins import estimate_broadcast_size, only_named
from shorelens.session import checkpoint
from shorelens.storage.tables import AggregateTable, UpsertTable


class BucketedTable(AggregateTable):
    """An aggregate table whose runs are hash-partitioned into buckets by the first key column.

    Passing values of that column to `read(among=...)` prunes the scan to the matching buckets. The bucket count scales
    with the size of the run, so the cost of looking up a key is independent of run size.
    """

    ROWS_PER_BUCKET = 50_000

    def __init__(
        self, spark: SparkSession, path: str, schema: str, measures: Mapping[str, str]
    ):
        super().__init__(spark, path, schema, measures)
        # Runs are immutable, so their listings can be cached.
        self._layout = lru_cache(self._read_layout)
        self._counted: dict[DataFrame, int | None] = {}

    def add(
        self,
        changes: DataFrame,
        batch_id: int,
        note: dict | None = None,
        n_rows: int | None = None,
    ) -> None:
        """Merge `changes` into the table. Passing `n_rows` avoids a count unless earlier runs are also compacted."""
        self._counted = {changes: n_rows}
        super().add(changes, batch_id, note)

    def _write(self, df: DataFrame, uri: str, split_by: Sequence[str] = ()) -> dict:
        n_rows = self._counted.get(df) or df.count()
        n_buckets = 2 ** math.ceil(math.log2(max(n_rows / self.ROWS_PER_BUCKET, 1)))
        bucketed_df = df.selectExpr(*self._as_declared).withColumn(
            "bucket", self._bucket(n_buckets)
        )
        # Unlike repartition, the rebalance hint splits a bucket that is skewed by a hot key.
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(uri)
        return {"n_buckets": n_buckets}

    def _parts(self, runs: Iterable[int], among: DataFrame | None = None) -> list[str]:
        layouts = {run: self._layout(run) for run in runs} if among is not None else {}
        max_buckets = max((n_buckets for n_buckets, _ in layouts.values()), default=1)
        if max_buckets == 1 or among.columns != self.keys[:1]:
            return super()._parts(runs)
        # The collect is bounded by `max_buckets`. Bucket counts are powers of two, so a modulo maps these to any run.
        key_buckets = [
            bucket
            for (bucket,) in among.select(self._bucket(max_buckets))
            .distinct()
            .collect()
        ]
        return [
            f"batch_id={run}/bucket={bucket}"
            for run, (n_buckets, existing_buckets) in layouts.items()
            for bucket in sorted(
                existing_buckets
                & {key_bucket % n_buckets for key_bucket in key_buckets}
            )
        ]

    def _read_layout(self, run: int) -> tuple[int, set[int]]:
        return self.note(run)["n_buckets"], set(
            self._folder.child(f"batch_id={run}").numbered("bucket")
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(n_buckets))


class BlobTable:
    """A table with a unique `key` and one large column, `blob`. Later batches upsert rows by key.

    Blobs are written once, by the tasks that hold them, and never shuffled or rewritten. The other columns and each
    blob's file path are also indexed in a `BucketedTable`, so a lookup opens only the files that it needs.
    """

    # Target file size. A lookup reads at least one whole file.
    FILE_BYTES = 32 << 20

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, blob: str
    ):
        self._key, self._blob = key, blob
        fields = StructType.fromDDL(schema)
        self._columns = fields.names
        index_schema = StructType(
            [field for field in fields if field.name != blob]
        ).add("stored_in", "string")
        measures = {name: "newest" for name in index_schema.names if name != key}
        self._files = UpsertTable(
            spark, f"{path}/files", f"{schema}, has_blob boolean", key
        )
        self.index = BucketedTable(
            spark, f"{path}/index", index_schema.toDDL(), measures
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        sizes = [size or 0 for (size,) in df.select(F.length(self._blob)).take(200)]
        self._files.rows_per_file = math.ceil(
            self.FILE_BYTES * len(sizes) / (sum(sizes) + 100 * len(sizes) + 1)
        )
        n_rows = self._store(
            df.withColumn("has_blob", F.isnotnull(self._blob)), batch_id
        )
        self.index.add(
            _with_blob_location(self._files.read_batch(batch_id)),
            batch_id,
            n_rows=n_rows,
        )

    def read(self) -> DataFrame:
        return self._files.read().drop("has_blob")

    def find(
        self, keys: DataFrame, before: int | None = None, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Look up the rows matching `keys`, optionally as they were `before` a batch and projected to `columns`."""
        columns = columns or self._columns
        drop_cols = set(self._columns) - {self._key, *columns}
        # Checkpoint the index entries, as they are reused to locate files, filter rows and supply rows without a blob.
        entries = checkpoint(
            self.index.read(before, among=keys)
            .join(keys, self._key, "left_semi")
            .drop(*drop_cols)
        )
        locations = entries.select(self._key, "stored_in").dropna()
        size_by_file = dict(
            locations.groupBy("stored_in")
            .agg(estimate_broadcast_size(locations))
            .collect()
        )
        blob_df = only_named(
            _with_blob_location(self._files.read_parts(size_by_file)),
            locations,
            size=sum(size_by_file.values()),
        )
        return blob_df.unionByName(
            entries.filter("stored_in IS NULL"), allowMissingColumns=True
        ).select(*columns)

    def _store(self, df: DataFrame, batch_id: int) -> int | None:
        """Write a batch's files and return the observed row count, or None if an earlier attempt already wrote them."""
        if self._files.has(batch_id):
            return None
        observation = Observation()
        self._files.append(
            df.observe(observation, F.count("*").alias("n_rows")), batch_id
        )
        return observation.get.get("n_rows")


def _with_blob_location(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "stored_in",
        F.expr("if(has_blob, substring_index(_metadata.file_path, '/', -2), NULL)"),
    )
