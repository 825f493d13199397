"""Image stores: a plain table for batch jobs, and an indexed table or a folder of image files for streaming."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions.paths import is_under_root, resolve_path
from shorelens.operators.joins import MAX_BROADCAST_BYTES, only_named
from shorelens.session import get_task_count
from shorelens.storage.files import read_file_content
from shorelens.storage.folders import Folder
from shorelens.storage.lookup import BlobTable

PHOTO = "path string, modified_at timestamp, modified_ns bigint, size_bytes bigint, load_no bigint, content binary"


class ImageStore(Protocol):
    def fetch(self, paths: DataFrame) -> DataFrame:
        """Return (`path`, `content`) for each stored file that exactly matches one of the distinct `paths`."""


@dataclass(frozen=True)
class ImageTable:
    """Photos stored in a (`path`, `content`) table. Every fetch is a full scan, so it suits a few large batches.

    For many small batches, import it into a `PhotoTable`. A DataFrame's file listing is fixed at creation, so `read` is
    called on every fetch to pick up new uploads.
    """

    read: Callable[[], DataFrame]
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def fetch(self, paths: DataFrame) -> DataFrame:
        return only_named(
            self.read().select("path", "content"), paths, self.max_broadcast_bytes
        )


class PhotoTable(BlobTable):
    """Photos ingested by `streaming.photos`. A fetch reads only the files that contain the requested photos.

    `load_no` is the sequence number of the batch that stored each photo.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PHOTO, key="path", blob="content")

    def fetch(self, paths: DataFrame) -> DataFrame:
        return self.find(paths, columns=("path", "content"))


@dataclass(frozen=True)
class ImageFolder:
    """Photos stored as files under `folder`, which events refer to as `root`. Executors read only the requested files.

    Camera paths are untrusted input. To prevent path traversal, a path outside `root`, or one with `..`, `.` or `//`,
    is never opened and is treated as missing.
    """

    folder: str
    root: str

    def fetch(self, paths: DataFrame) -> DataFrame:
        spark = paths.sparkSession
        root = self.root.rstrip("/")
        is_safe = (
            is_under_root("path", root)
            & (resolve_path("path", root) == F.col("path"))
            & ~F.col("path").contains("\0")
        )
        content = read_file_content(
            Folder(spark, self.folder).uri, f"substr(path, {len(root) + 2})"
        )
        # Set the partition count explicitly: paths are tiny compared to their files, so input size is a poor guide.
        partitioned = paths.filter(is_safe).repartition(get_task_count(spark), "path")
        return partitioned.withColumn("content", content).dropna(subset="content")
