"""Spark session setup, shared scratch space, and caching and checkpointing helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shorelens.storage.expiry import give_up
from shorelens.storage.folders import Folder

# Keep streaming state on executor disks instead of the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For short-lived caches that are read only a few times, compression and tiny partitions cost more than they save.
_TEMP_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Arrow batch size for Python workers. Each worker holds a few copies of a batch, and there is one worker per core.
PYTHON_BATCH_BYTES = 4 << 20
_PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed photos are expensive to process, so split even small tables across the cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Every micro-batch reuses several hundred generated classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. Results do not depend on session settings, including the time zone."""
    builder = SparkSession.builder.appName("shorelens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """The scratch folder named by `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    context = spark.sparkContext
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if scratch_root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="shorelens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory URI in shared scratch space. A path created within a batch is scoped to that batch."""
    folder = Folder(spark, f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}")
    give_up(folder.remove)
    return folder.uri


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work that is far more compute-intensive than its input size suggests."""
    # With dynamic allocation a cluster may start with few executors, so also use shuffle partitions as a size hint.
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")) // 8,
    )


def limit_python_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `PYTHON_BATCH_BYTES` instead of 64 MB, unless a limit is already set.

    The setting is not restored, because Spark reads it only at execution time. A row over the limit is still sent whole.
    """
    if spark.conf.get(_PYTHON_BATCH_SETTING, None) is None:
        spark.conf.set(_PYTHON_BATCH_SETTING, str(PYTHON_BATCH_BYTES))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared scratch space, so that the data survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` by writing to Parquet and reading it back, for use in iterative algorithms.

    A regular checkpoint keeps its plan's size estimate. Joins multiply those estimates, so in a loop they soon grow
    to millions of digits and query planning hangs. Reading from Parquet resets the estimate to the actual size.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        with overridden(rows.sparkSession, _TEMP_CACHE_SETTINGS):
            # A noop write materializes the cache like count(), but without the shuffle and final aggregation stage.
            rows.persist().select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and wait for all of them to finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
