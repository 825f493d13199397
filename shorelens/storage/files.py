"""Listing, reading and moving many single files from inside tasks.

Folders are full addresses such as `file:/data` or `s3a://bucket/data`, as `Folder.uri` gives them. File names are
plain text: nothing in them is unescaped or taken as a pattern.
"""

import errno
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Requests that one task keeps in flight against remote storage, to hide its latency.
REMOTE_READ_CONCURRENCY = 8
# Whole files that one task holds in memory at a time.
FILES_PER_BATCH = 64


class FileEntry(NamedTuple):
    file_name: str
    modified_ns: int
    size_bytes: int
    is_folder: bool


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system that holds `folder`, and the folder's path within it."""
    address = (
        f"file:{folder}"
        if folder.startswith("/")
        else re.sub("^s3[an]:", "s3:", folder)
    )
    system, path = fs.FileSystem.from_uri(quote(address, safe=":/@"))
    return system, path.rstrip("/")


def list_folder(folder: str) -> Iterator[FileEntry]:
    """The files and folders directly in `folder`, empty and hidden ones included. A mounted one is read bit by bit.

    Links to folders are not followed, and a name that is no valid UTF-8 is left out.
    """
    system, root = resolve_filesystem(folder)
    if not isinstance(system, fs.LocalFileSystem):
        for info in system.get_file_info(fs.FileSelector(root, allow_not_found=True)):
            yield FileEntry(
                info.base_name, info.mtime_ns or 0, info.size or 0, not info.is_file
            )
        return
    # The folder, or any entry, may be moved away while it is being listed.
    with suppress(FileNotFoundError), os.scandir(root) as entries:
        for entry in entries:
            with suppress(FileNotFoundError, UnicodeEncodeError):
                if entry.name.encode() and (
                    entry.is_file() or entry.is_dir(follow_symlinks=False)
                ):
                    status = entry.stat()
                    yield FileEntry(
                        entry.name, status.st_mtime_ns, status.st_size, entry.is_dir()
                    )


def folder_bytes(folder: str) -> int | None:
    """The size of the files directly in `folder`, or None if there is no such folder."""
    system, root = resolve_filesystem(folder)
    if system.get_file_info(root).type != fs.FileType.Directory:
        return None
    return sum(entry.size_bytes for entry in list_folder(folder) if not entry.is_folder)


def read_file(system: fs.FileSystem, path: str) -> bytes | None:
    """A file's bytes, or None if there is no such file or the storage finds its name too long.

    Other storage errors are raised, so that an outage is retried and not mistaken for missing files.
    """
    try:
        if not system.get_file_info(path).is_file:
            return None
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG or "KeyTooLong" in str(error):
            return None
        raise
    with system.open_input_file(path) as file:
        return file.read()


def read_file_content(folder: str, name: str) -> Column:
    """The bytes of the file that column `name` names within `folder`; null if there is no such file."""

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        system, root = resolve_filesystem(folder)
        with ThreadPoolExecutor(REMOTE_READ_CONCURRENCY) as pool:
            each = map if isinstance(system, fs.LocalFileSystem) else pool.map
            for names in batches:
                for start in range(0, len(names), FILES_PER_BATCH):
                    paths = [
                        _join_path(root, found)
                        for found in names.slice(start, FILES_PER_BATCH).to_pylist()
                    ]
                    yield pa.array(each(partial(read_file, system), paths), pa.binary())

    return read_files.asNondeterministic()(F.expr(name))


def move_files(moves: DataFrame, folder: str, spare: str) -> None:
    """Move each `file_name` from `folder` into its `destination`, a folder on the same file system.

    A file that is gone, or whose time is no longer `modified_ns`, was moved by an earlier attempt and is skipped.
    No file is ever replaced: where the name is taken, the file goes into the destination's subfolder `spare`.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = resolve_filesystem(folder)
        # The clients of a remote file system agree on a time only to the second.
        unit = 1 if isinstance(system, fs.LocalFileSystem) else 10**9
        for batch in batches:
            for name, modified_ns, destination in zip(*batch.to_pydict().values()):
                source = system.get_file_info(_join_path(root, name))
                if not source.is_file or source.mtime_ns // unit != modified_ns // unit:
                    continue
                parent = resolve_filesystem(destination)[1]
                while (
                    system.get_file_info(f"{parent}/{name}").type
                    != fs.FileType.NotFound
                ):
                    parent = f"{parent}/{spare}"
                system.create_dir(parent)
                system.move(source.path, f"{parent}/{name}")
        return iter(())

    moving = moves.select("file_name", "modified_ns", "destination").mapInArrow(
        move, "done boolean"
    )
    moving.write.format("noop").mode("append").save()


def _join_path(root: str, name: str) -> str:
    if ".." in name.split("/"):
        raise ValueError(f"The file name {name!r} leads out of {root}")
    return f"{root}/{name}"
