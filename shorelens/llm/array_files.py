"""A file format for named NumPy arrays that one task writes and other tasks memory-map.

A file starts with a 4-byte little-endian header length, followed by a JSON header listing each array's name, dtype and
shape. The raw array data follows in the same order, with each array aligned to 8 bytes.
"""

import json
import math
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from shorelens.storage.files import resolve_filesystem


def write_arrays(directory: str, name: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write the arrays to a staging file and then rename it, so that a failed task leaves no partial output."""
    filesystem, root = resolve_filesystem(directory)
    filesystem.create_dir(root)
    header = json.dumps(
        [[key, array.dtype.str, array.shape] for key, array in arrays.items()]
    ).encode()
    staging_path = f"{root}/_staging-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(staging_path, compression=None) as file:
        file.write(len(header).to_bytes(4, "little") + header)
        for array in arrays.values():
            file.write(bytes(-file.tell() % 8))
            file.write(pa.py_buffer(array.ravel()))
    filesystem.move(staging_path, f"{root}/{name}")


def read_arrays(directory: str, name: str) -> dict[str, np.ndarray]:
    """Read a file's arrays, memory-mapping them on a locally mounted filesystem and downloading them otherwise."""
    filesystem, root = resolve_filesystem(directory)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with open_file(f"{root}/{name}") as file:
        buffer = file.read_buffer()
    offset = 4 + int.from_bytes(buffer[:4].to_pybytes(), "little")
    arrays = {}
    for key, dtype, shape in json.loads(buffer[4:offset].to_pybytes()):
        offset += -offset % 8
        arrays[key] = np.frombuffer(buffer, dtype, math.prod(shape), offset).reshape(
            shape
        )
        offset += arrays[key].nbytes
    return arrays
