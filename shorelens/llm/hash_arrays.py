"""A hash table from 64-bit hashes to rows of counts, stored as sorted arrays in memory-mapped shard files."""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shorelens.llm.array_files import read_arrays
from shorelens.llm.words import hash_rows

# Maximum number of shard files mapped at once per folder. Linux allows about 65,000 memory maps per process.
MAX_OPEN_SHARDS = 2048
_KEYS_PER_BUCKET = 16


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def shard_for_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return downcast_unsigned(keys % np.uint64(n_shards))


def shard_file(shard: int) -> str:
    return f"shard-{shard:07d}.hashes"


def build_shard_arrays(
    keys: np.ndarray, values: Sequence[np.ndarray], kept_bits: int
) -> dict[str, np.ndarray]:
    """Build the arrays for one shard from its distinct keys, sorted ascending, and their value columns.

    A bucket directory encodes the leading bits of each key, and the next `kept_bits` (32 or 64) are stored. With 32,
    about one lookup in 300 million is a false positive that returns another key's row, regardless of table size.
    Value rows have low cardinality, so they are dictionary-encoded.
    """
    bucket_bits = max(1, (len(keys) // _KEYS_PER_BUCKET).bit_length())
    buckets, remainders = _split(keys, bucket_bits, kept_bits)
    _, first_indices, codes = np.unique(
        hash_rows(values), return_index=True, return_inverse=True
    )
    return {
        "directory": downcast_unsigned(
            np.searchsorted(buckets, np.arange((1 << bucket_bits) + 1))
        ),
        "remainders": remainders,
        "codes": downcast_unsigned(codes),
        "rows": downcast_unsigned(
            np.stack([column[first_indices] for column in values], axis=1)
        ),
    }


class ShardedHashTable:
    """A read-only table over the shards in one folder, with `width` values per row. Shards are opened lazily."""

    def __init__(
        self, folder: str, n_shards: int, width: int, max_open: int = MAX_OPEN_SHARDS
    ):
        self._n_shards = n_shards
        self._width = width
        self._shard = lru_cache(max_open)(
            lambda shard: read_arrays(folder, shard_file(shard))
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value row for each key, or zeros if the key is missing."""
        encoded_keys = pa.array(keys).dictionary_encode()
        distinct_keys = encoded_keys.dictionary.to_numpy()
        shards = shard_for_keys(distinct_keys, self._n_shards)
        order = np.argsort(shards, kind="stable")
        rows = np.zeros((len(distinct_keys), self._width), np.uint64)
        for key_indices in (
            np.split(order, np.flatnonzero(np.diff(shards[order])) + 1)
            if len(order)
            else []
        ):
            arrays = self._shard(int(shards[key_indices[0]]))
            found, positions = _search_shard(
                arrays["directory"], arrays["remainders"], distinct_keys[key_indices]
            )
            rows[key_indices[found]] = arrays["rows"].take(
                arrays["codes"][positions], axis=0
            )
        return rows.take(encoded_keys.indices.to_numpy(), axis=0)


def _split(
    keys: np.ndarray, bucket_bits: int, kept_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    remainders = (keys << np.uint64(bucket_bits)) >> np.uint64(64 - kept_bits)
    return (keys >> np.uint64(64 - bucket_bits)).view(np.int64), remainders.astype(
        f"<u{kept_bits // 8}"
    )


def _search_shard(
    directory: np.ndarray, remainders: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search each key's bucket and return the indices of the keys found and their positions in the shard."""
    buckets, targets = _split(
        keys, (len(directory) - 1).bit_length() - 1, 8 * remainders.itemsize
    )
    positions = directory[buckets].astype(np.int64)
    last_positions = directory[buckets + 1].astype(np.int64) - 1
    candidates = np.flatnonzero(positions <= last_positions)
    positions = positions[candidates]
    last_positions = last_positions[candidates]
    targets = targets[candidates]
    for power in reversed(
        range(int((last_positions - positions).max(initial=0)).bit_length())
    ):
        steps = np.minimum(last_positions - positions, 1 << power)
        positions += steps * (remainders[positions + steps] <= targets)
    is_found = remainders[positions] == targets
    return candidates[is_found], positions[is_found]
