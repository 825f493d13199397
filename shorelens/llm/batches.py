"""Helpers for running NumPy code over text inside Spark tasks, in chunks of bounded byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input text, and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 1 << 20


class WorkerSingleton[T]:
    """A value built lazily once per Python worker and reused across its tasks. `build` is broadcast."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of `text_bytes` in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _text_slices(texts, chunk_bytes):
                yield func(texts[chunk])

    # Spark would duplicate a deterministic UDF call into every filter on its result.
    return apply_in_chunks.asNondeterministic()(text_bytes())


def chunk_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their `text` column."""
    for batch in batches:
        for chunk in _text_slices(batch["text"], CHUNK_BYTES):
            yield batch[chunk]


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `costs` into consecutive slices, each totalling less than `limit` excluding its last element."""
    prefix_sums = np.cumsum(costs, dtype=np.int64) - costs
    starts = np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of every element."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`, split at the given byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    # Add a fixed per-row overhead, since even an empty text uses some memory.
    return bounded_slices(pc.binary_length(texts).to_numpy() + 256, limit)
