"""Folder operations through the Hadoop FileSystem API, using Spark's own configuration."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession

from shorelens.storage.files import FileEntry


class Folder:
    """A handle to a folder that may not exist yet. Intended for a few small control files, never for data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(path)
        self._system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(location).toString()

    def create(self) -> "Folder":
        self._system.mkdirs(self._entry(""))
        return self

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def numbered(self, prefix: str) -> list[int]:
        """Return N for every entry named `prefix=N`, in ascending order."""
        if not self.has(""):
            return []
        # Fetch the listing as a single string to avoid several Py4J calls per entry.
        apache = self._spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._entry(""))
        )
        listing = apache.commons.lang3.ArrayUtils.toString(paths).replace(self.uri, "")
        return sorted(map(int, re.findall(rf"/{prefix}=(\d+)[,}}]", listing)))

    def entries(self) -> Iterator[FileEntry]:
        """Yield the folder's direct children, using a paginated listing on remote storage."""
        statuses = self._system.listStatusIterator(self._entry(""))
        while statuses.hasNext():
            status = statuses.next()
            size = status.getLen()
            yield FileEntry(
                status.getPath().getName(),
                status.getModificationTime() * 10**6,
                size,
                status.isDirectory(),
            )

    def next_version(self) -> str:
        """Return the `version=N` name that follows the highest existing version."""
        return f"version={max(self.numbered('version'), default=0) + 1}"

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes, replace: bool = False) -> None:
        """Write a file, failing if it already exists unless `replace` is set."""
        stream = self._system.create(self._entry(name), replace)
        try:
            stream.write(content)
        finally:
            stream.close()

    def settle(self, name: str, value: str) -> str:
        """Store `value` under `name` if absent and return the stored value. The first writer wins, even in a race."""
        if not self.has(name):
            with suppress(FileExistsError), self.staged(name) as staging:
                staging.write("value", value.encode())
        return self.read(f"{name}/value").decode()

    def identity(self) -> str:
        """Return a unique ID for this folder that stays the same if the folder is moved."""
        return self.settle("_identity", uuid.uuid4().hex)

    @contextmanager
    def staged(self, name: str | Callable[["Folder"], str]) -> Iterator["Folder"]:
        """Yield a hidden staging folder, then commit it as `name` with a single rename.

        The commit is atomic for readers, and output from failed attempts stays hidden from Spark. For concurrent
        writers, pass `name` as a function of the staging folder; it is called again after each commit conflict.
        """
        staging_name = f"_staging-{uuid.uuid4().hex}"
        staging = self.child(staging_name)
        yield staging
        while not self._reveal(staging_name, name(staging) if callable(name) else name):
            if not callable(name):
                raise FileExistsError(
                    f"Could not commit {self.uri}/{name}; is another job writing there?"
                )

    def remove(self) -> None:
        """Delete the folder recursively. Use only via `expiry.give_up`, from the code that created the folder."""
        self._system.delete(self._entry(""), True)

    def empty(self) -> None:
        """Like `remove`, but keep the empty folder as a marker."""
        for entry in list(self.entries()):
            self._system.delete(self._entry(entry.file_name), True)

    def _reveal(self, staging_name: str, name: str) -> bool:
        if self.has(name) or not self._system.rename(
            self._entry(staging_name), self._entry(name)
        ):
            if not self.has(name):
                raise OSError(f"Could not rename {self.uri}/{staging_name} to {name}")
            return False
        # If another writer created the target just before the rename, Hadoop has moved the staging folder inside it.
        if lost_race := self.has(f"{name}/{staging_name}"):
            self._system.rename(
                self._entry(f"{name}/{staging_name}"), self._entry(staging_name)
            )
        return not lost_race

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")
