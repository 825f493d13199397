"""Parquet tables with idempotent writes, so a job can retry after a crash without losing or duplicating rows.

Every write creates a new numbered directory, committed by an atomic rename. Nothing is overwritten, so readers and
downstream streams never see a partial write. Each table supports one writer at a time.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shorelens.operators.joins import bloom_semi_join, bloom_anti_join
from shorelens.storage import expiry
from shorelens.storage.feed import MAX_BATCH_BYTES, Feed, SourceTable
from shorelens.storage.folders import Folder

BATCH_METADATA_FILE = "_note.json"


class SnapshotTable:
    """A table that a batch job fully replaces on each run. The highest `version=N` directory is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return bool(self._folder.numbered("version"))

    def replace(self, df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as the current version and return a DataFrame that reads the written files."""
        version_dir = self._folder.next_version()
        with self._folder.staged(version_dir) as staging:
            df.write.partitionBy(*split_by).parquet(staging.uri)
        return self._spark.read.schema(df.schema).parquet(
            f"{self._folder.uri}/{version_dir}"
        )

    def read(self) -> DataFrame:
        versions = self._folder.numbered("version")
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self._folder.uri}")
        return self._spark.read.parquet(f"{self._folder.uri}/version={versions[-1]}")


class _BatchFolders:
    """Base class for tables of `batch_id=N` directories. Optional metadata is committed atomically with each batch."""

    # Maximum number of rows per output file; 0 means no limit.
    rows_per_file = 0

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path).create()
        self._schema = schema
        fields = StructType.fromDDL(schema)
        self.columns = fields.names
        self._as_declared = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in fields
        ]
        self._newest: int | None = None
        self._written: set[int] = set()

    def batch_ids(self) -> list[int]:
        return self._folder.numbered("batch_id")

    def has(self, batch_id: int) -> bool:
        return self._folder.has(f"batch_id={batch_id}")

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the highest committed batch ID, considering only IDs below `before` if given.

        The latest ID is cached after the first listing. Batches from other writers are found by probing the next ID.
        """
        latest_id = (
            max(self.batch_ids(), default=None)
            if self._newest is None
            else self._newest
        )
        while latest_id is not None and self.has(latest_id + 1):
            latest_id += 1
        self._newest = latest_id
        if latest_id is None or before is None or latest_id < before:
            return latest_id
        if self.has(before - 1):
            return before - 1
        return max(
            (batch_id for batch_id in self.batch_ids() if batch_id < before),
            default=None,
        )

    def next_batch(self) -> int:
        return 0 if (last_id := self.last_batch()) is None else last_id + 1

    def note(self, batch_id: int) -> dict:
        return json.loads(
            self._folder.read(f"batch_id={batch_id}/{BATCH_METADATA_FILE}")
        )

    def last_note(self, before: int | None = None) -> dict:
        """Return the metadata of `last_batch`, or an empty dict if there is no such batch."""
        return (
            {} if (last_id := self.last_batch(before)) is None else self.note(last_id)
        )

    def give_up(self, batch_id: int) -> None:
        """Schedule a batch to be emptied by the job's `DeferredCleanup`, if any, provided this instance wrote it."""
        if batch_id in self._written:
            self._written.remove(batch_id)
            expiry.give_up(self._folder.child(f"batch_id={batch_id}").empty)

    def _commit(
        self,
        df: DataFrame,
        batch_id: int,
        split_by: Sequence[str] = (),
        note: dict | None = None,
    ) -> None:
        with self._folder.staged(f"batch_id={batch_id}") as staging:
            layout = self._write(df, staging.uri, split_by)
            if note is not None:
                staging.write(
                    BATCH_METADATA_FILE, json.dumps({**note, **layout}).encode()
                )
        self._written.add(batch_id)
        if self._newest is not None:
            self._newest = max(self._newest, batch_id)

    def _write(self, df: DataFrame, uri: str, split_by: Sequence[str] = ()) -> dict:
        """Write a batch's files and return the layout details to store in its metadata."""
        writer = df.selectExpr(*self._as_declared).write.option(
            "maxRecordsPerFile", self.rows_per_file
        )
        writer.partitionBy(*split_by).parquet(uri)
        return {}

    def _scan(self, subpaths: Iterable[str]) -> DataFrame:
        """Read the given directories or files, including `batch_id`, without listing the rest of the table."""
        schema = f"{self._schema}, batch_id bigint"
        paths = [f"{self._folder.uri}/{subpath}" for subpath in subpaths]
        reader = self._spark.read.schema(schema).option("basePath", self._folder.uri)
        return reader.parquet(*paths).select(*self.columns, "batch_id")


class BatchTable(_BatchFolders):
    """An append-only table written in whole batches. Appending an already committed batch is a no-op."""

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        split_by: Sequence[str] = (),
        note: dict | None = None,
    ) -> None:
        if not self.has(batch_id):
            self._commit(df, batch_id, split_by, note)

    def with_batch_ids(self) -> DataFrame:
        """Read all rows, including the `batch_id` partition column."""
        return self._spark.read.schema(f"{self._schema}, batch_id bigint").parquet(
            self._folder.uri
        )

    def read(self) -> DataFrame:
        return self.with_batch_ids().drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder.uri}/batch_id={batch_id}"
        )

    def read_parts(self, subpaths: Iterable[str]) -> DataFrame:
        """Read the given directories or files, relative to the table root."""
        return self._scan(subpaths).drop("batch_id")

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        return self.read_parts(f"batch_id={batch_id}" for batch_id in batch_ids)

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> Feed:
        """Stream existing and future batches in order, reading as many whole batches at a time as fit the limit."""
        return Feed.following(
            self._spark,
            SourceTable(self._folder.uri, max_batch_bytes, self.read_batches),
        )

    def stream_after(self, other: "BatchTable") -> Feed:
        """Stream batches in order, emitting each once `other`, which is written later, commits the same batch ID."""
        return Feed.following(
            self._spark,
            SourceTable(other._folder.uri, MAX_BATCH_BYTES, self.read_batches),
        )


class UpsertTable(BatchTable):
    """A merge-on-read batch table that returns the row with the highest `version` (default: batch ID) per key.

    Writes only append the new rows. Reads shuffle a hash of each key, and shuffle full rows only for keys that may
    have duplicates. This suits very large tables with infrequent updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        version: str = "batch_id",
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._version = version

    def read(self) -> DataFrame:
        df = self.with_batch_ids()
        if len(self.batch_ids()) < 2:
            return df.drop("batch_id")
        key_hash = F.xxhash64(self._key)
        duplicate_hashes = (
            df.groupBy(key_hash.alias("code"))
            .count()
            .filter("count > 1")
            .select("code")
        )
        versions = bloom_semi_join(df, key_hash, duplicate_hashes).groupBy(self._key)
        latest_df = versions.agg(
            F.max_by(F.struct(*self.columns), self._version).alias("row")
        ).select("row.*")
        return (
            bloom_anti_join(df, key_hash, duplicate_hashes)
            .drop("batch_id")
            .unionByName(latest_df)
        )


class AggregateTable(_BatchFolders):
    """An LSM-style table of frequently updated aggregates. A batch writes only its own rows unless it compacts.

    `aggregations` maps each non-key column to the function that merges its partial values, such as `sum` or `max`.
    Each batch adds a run of partial aggregates, and runs are merged on read. Every `RUNS_PER_FOLD` runs at one level
    are compacted into one run at the next, so write and read amplification are logarithmic. Compacted runs are sorted
    by key, so a filter on the first key skips most historical data. Replaying a batch is a no-op.
    """

    RUNS_PER_FOLD = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        aggregations: Mapping[str, str],
    ):
        super().__init__(spark, path, schema)
        self.keys = [name for name in self.columns if name not in aggregations]
        self._totals = [
            F.expr(
                f"max_by({name}, batch_id) AS {name}"
                if agg_func == "newest"
                else f"{agg_func}({name}) AS {name}"
            )
            for name, agg_func in aggregations.items()
        ]

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the merged aggregates, using only batches with an ID below `before` if given.

        `among` holds values of one key column, used as a Bloom filter to drop nearly all other rows before merging.
        Joining on the result would not prune them early, because Spark applies the join only after shuffling all runs.
        """
        runs = self._runs(before)
        df = self._scan(self._parts(runs, among))
        if among is not None:
            df = bloom_semi_join(df, among.columns[0], among)
        return self._folded(df) if len(runs) > 1 else df.drop("batch_id")

    def add(self, updates: DataFrame, batch_id: int, note: dict | None = None) -> None:
        """Merge `updates` into the table, compacting runs as needed. Expects one row per key."""
        if self.has(batch_id):
            return
        if (last_id := self.last_batch()) is not None and batch_id < last_id:
            raise ValueError(
                f"Batch {batch_id} comes too late: {self._folder.uri} already holds batch {last_id}"
            )
        runs, runs_to_compact, level = self._runs(before=batch_id), {}, 0
        while list(runs.values()).count(level) == self.RUNS_PER_FOLD - 1:
            runs_to_compact |= {
                run: runs.pop(run)
                for run, run_level in list(runs.items())
                if run_level == level
            }
            level += 1
        if runs_to_compact:
            batch_df = updates.selectExpr(
                *self._as_declared, f"{batch_id}L AS batch_id"
            )
            updates = self._folded(
                self._scan(self._parts(runs_to_compact)).union(batch_df),
                is_whole=not runs,
            )
            updates = updates.repartitionByRange(*self.keys).sortWithinPartitions(
                *self.keys
            )
        self._commit(
            updates, batch_id, note={**(note or {}), "runs": runs | {batch_id: level}}
        )
        for run in runs_to_compact:
            self.give_up(run)

    def superseded(self) -> list[str]:
        """Return the batch directories with no live rows. A retention job may empty them once their readers finish."""
        runs = self._runs()
        return [
            f"{self._folder.uri}/batch_id={batch_id}"
            for batch_id in self.batch_ids()
            if batch_id not in runs
        ]

    def _runs(self, before: int | None = None) -> dict[int, int]:
        """Return a mapping from the batch ID of each live run to its compaction level."""
        return {
            int(run): level
            for run, level in self.last_note(before).get("runs", {}).items()
        }

    def _parts(self, runs: Iterable[int], among: DataFrame | None = None) -> list[str]:
        return [f"batch_id={run}" for run in runs]

    def _folded(self, df: DataFrame, is_whole: bool = True) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self._totals).select(*self.columns)


class KeyedTable(AggregateTable):
    """An aggregate table that supports upserts and deletes by key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        schema = f"{schema}, is_removed boolean"
        value_columns = [
            name for name in StructType.fromDDL(schema).names if name not in keys
        ]
        super().__init__(spark, path, schema, dict.fromkeys(value_columns, "newest"))

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        return super().read(before, among).filter("NOT is_removed").drop("is_removed")

    def change(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key, and delete the keys in `removed` that are not in `df`."""
        changes = df.withColumn("is_removed", F.lit(False)).selectExpr(
            *self._as_declared
        )
        if removed is not None:
            deletes = (
                removed.select(*self.keys)
                .subtract(changes.select(*self.keys))
                .withColumn("is_removed", F.lit(True))
            )
            changes = changes.unionByName(deletes, allowMissingColumns=True)
        self.add(changes, batch_id)

    def _folded(self, df: DataFrame, is_whole: bool = True) -> DataFrame:
        # Tombstones are only needed while an older run may still contain the deleted row.
        return super()._folded(df).filter("NOT is_removed" if is_whole else "true")
