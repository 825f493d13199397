"""Memoization of expensive functions over byte strings, within a fixed memory budget per worker."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from shorelens.llm.batches import (
    to_bytes_list,
    build_binary_array,
    flatten_binary_array,
)

_ROW_BITS = np.uint64(32)
_ROW_MASK = np.uint64((1 << 32) - 1)


class BatchMemoizer:
    """Cache the results of `function`, which maps one binary array to another, and call it only for cache misses.

    Lookup cost scales with the number of keys requested rather than the cache size. Keys are located by hash and then
    compared in full, so a collision costs time but never returns a wrong value. When the cache exceeds `max_bytes`,
    the newest half is evicted, since the keys seen first tend to be the most frequent.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._function = function
        self._max_bytes = max_bytes
        self._keys = _BinaryBuffer()
        self._values = _BinaryBuffer()
        # Sorted entries, each packing a key's hash into the high bits and its row index into the low bits.
        self._index = np.zeros(0, np.uint64)

    @property
    def nbytes(self) -> int:
        return self._keys.nbytes + self._values.nbytes + self._index.nbytes

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the values for `keys`, which must be distinct."""
        while len(self._index) and self.nbytes > self._max_bytes:
            self._keep_first(len(self._index) // 2)
        hashes = (
            np.fromiter(map(xxh32_intdigest, to_bytes_list(keys)), np.uint64, len(keys))
            << _ROW_BITS
        )
        rows = self._find(keys, hashes)
        if len(misses := np.flatnonzero(rows < 0)):
            rows[misses] = self._add(keys.take(misses), hashes[misses])
        return self._values.take(rows)

    def _find(self, keys: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 for a cache miss."""
        rows = np.full(len(keys), -1)
        if len(self._index):
            sort_order = np.argsort(hashes)
            rows[sort_order] = (
                self._index.take(
                    np.searchsorted(self._index, hashes[sort_order]), mode="clip"
                )
                & _ROW_MASK
            )
            rows[
                pc.not_equal(self._keys.take(rows), keys).to_numpy(zero_copy_only=False)
            ] = -1
        return rows

    def _add(self, keys: pa.Array, hashes: np.ndarray) -> np.ndarray:
        self._values.extend(self._function(keys))
        self._keys.extend(keys)
        rows = np.arange(
            len(self._index), len(self._index) + len(keys), dtype=np.uint64
        )
        entries = np.sort(hashes | rows)
        self._index = np.insert(
            self._index, np.searchsorted(self._index, entries), entries
        )
        return rows

    def _keep_first(self, count: int) -> None:
        self._index = self._index[self._index & _ROW_MASK < count]
        self._keys.keep_first(count)
        self._values.keep_first(count)


class _BinaryBuffer:
    """A column of byte strings that, unlike an Arrow array, can be extended and truncated in place."""

    def __init__(self):
        self._content = bytearray()
        self._borders = bytearray(np.int64(0).tobytes())

    @property
    def nbytes(self) -> int:
        return len(self._content) + len(self._borders)

    def take(self, rows: np.ndarray) -> pa.Array:
        return build_binary_array(
            np.frombuffer(self._content, np.uint8),
            np.frombuffer(self._borders, np.int64),
        ).take(rows)

    def extend(self, values: pa.Array) -> None:
        content, offsets = flatten_binary_array(values)
        self._borders += (offsets[1:] + len(self._content)).tobytes()
        self._content += content.tobytes()

    def keep_first(self, count: int) -> None:
        del self._borders[8 * (count + 1) :]
        del self._content[int(np.frombuffer(self._borders, np.int64)[-1]) :]
