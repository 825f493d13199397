"""List arbitrarily large folders as a DataFrame.

Spark's built-in file listing is held in memory in one process, and skips empty files and names that start with `_` or
`.`. This module loads entries a page at a time, and lists subfolders breadth-first, in parallel on the executors.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shorelens.session import cached, get_task_count, new_scratch_path
from shorelens.storage.files import FileEntry, list_folder
from shorelens.storage.folders import Folder

FILE_SCHEMA = "file_name string, modified_ns bigint, size_bytes bigint"
ENTRIES_PER_PAGE = 50_000

_ENTRY_SCHEMA = f"{FILE_SCHEMA}, is_folder boolean"


@contextmanager
def listed(
    spark: SparkSession, folder: str, recursive: bool = False
) -> Iterator[DataFrame]:
    """Yield the files in `folder` as `FILE_SCHEMA` rows with relative names. Use them only inside the `with` block."""
    root = Folder(spark, folder)
    with ExitStack() as stack:
        levels = [stack.enter_context(cached(_list_top_level(spark, root)))]
        while (
            recursive and not (subfolders := levels[-1].filter("is_folder")).isEmpty()
        ):
            prefixes = subfolders.selectExpr("file_name || '/' AS prefix").repartition(
                get_task_count(spark), "prefix"
            )
            levels.append(
                stack.enter_context(cached(_list_prefixes(prefixes, root.uri)))
            )
        yield reduce(DataFrame.union, levels).filter("NOT is_folder").drop("is_folder")


def _list_top_level(spark: SparkSession, root: Folder) -> DataFrame:
    if root.uri.startswith("file:"):
        return _list_prefixes(
            spark.range(1, numPartitions=1).selectExpr("'' AS prefix"), root.uri
        )
    # Tasks cannot paginate a remote listing, so use the Hadoop client on the driver, which can.
    scratch_uri = Folder(spark, new_scratch_path(spark, "listing")).create().uri
    for page in _to_record_batches(root.entries()):
        spark.createDataFrame(pa.table(page)).coalesce(1).write.parquet(
            scratch_uri, mode="append"
        )
    return spark.read.schema(_ENTRY_SCHEMA).parquet(scratch_uri)


def _list_prefixes(prefixes: DataFrame, root: str) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            FileEntry(prefix + name, *metadata)
            for batch in batches
            for prefix in batch["prefix"].to_pylist()
            for name, *metadata in list_folder(f"{root}/{prefix}")
        )

    return prefixes.mapInArrow(list_partition, _ENTRY_SCHEMA)


def _to_record_batches(entries: Iterable[FileEntry]) -> Iterator[pa.RecordBatch]:
    for page in batched(entries, ENTRIES_PER_PAGE):
        yield pa.record_batch(dict(zip(FileEntry._fields, zip(*page))))
