"""Preprocessing of decoded images into model input tensors.

A tensor of the default size takes 600 kB, far more than most image files. Tensors are therefore built in small batches
inside the task that consumes them, and only the consumer's output is returned to Spark.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shorelens.session import limit_python_batches

# Takes a batch of float32 tensors and returns one value per tensor.
TensorConsumer = Callable[[np.ndarray], pa.Array]

# Target size of each consumer input batch (eight default-size tensors) and of each result batch returned to Spark.
BATCH_BYTES = 5 << 20


@dataclass(frozen=True)
class Preprocessing:
    """Model input specification: RGB at a fixed size, normalized as `(value - mean) / scale`.

    `mean` and `scale` are either a scalar for all channels or three values for R, G and B.
    Resizing is bilinear, without half-pixel centers, antialiasing or cropping: output index d samples the input at
    d * input_size / output_size.
    """

    height: int = 224
    width: int = 224
    mean: float | tuple[float, ...] = 117.0
    scale: float | tuple[float, ...] = 1.0

    def __post_init__(self):
        if self.height < 1 or self.width < 1 or not np.all(self.scale):
            raise ValueError(f"{self} needs a positive size and a scale other than 0")
        if not {np.size(self.mean), np.size(self.scale)} <= {1, 3}:
            raise ValueError(
                f"{self} needs one or three values each for its mean and its scale"
            )

    @property
    def size(self) -> tuple[int, int]:
        return self.height, self.width

    @property
    def shape(self) -> tuple[int, ...]:
        return self.height, self.width, 3

    def converter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that converts non-null images to tensors, caching the sample points per image size."""
        cached_sample_points = lru_cache(sample_points)
        top_rows_buffer = np.empty((self.height, self.width * 3), np.float32)
        mean, scale = (
            np.resize(np.float32(values), self.width * 3)
            for values in (self.mean, self.scale)
        )

        @lru_cache
        def get_column_samples(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            left, right, weight = sample_points(width, self.width)
            return *(
                (3 * indexes[:, None] + np.arange(3)).ravel()
                for indexes in (left, right)
            ), weight.repeat(3)

        def fill_tensor(
            tensor: np.ndarray, size: tuple[int, int], pixels: np.ndarray
        ) -> None:
            (top, _, y_weight), (left, right, x_weight) = cached_sample_points(
                size[0], self.height
            ), get_column_samples(size[1])
            scanlines = pixels.reshape(len(pixels), -1)
            rows = scanlines.take(left, axis=1).astype(np.float32)
            rows += (scanlines.take(right, axis=1) - rows) * x_weight
            rows = (rows - mean) / scale
            # Only the vertical interpolation touches the full tensor, so it is done in place.
            np.diff(rows, axis=0, append=rows[-1:]).take(
                top, axis=0, out=tensor, mode="clip"
            )
            tensor *= y_weight[:, None]
            tensor += rows.take(top, axis=0, out=top_rows_buffer, mode="clip")

        def convert(images: pa.Array) -> np.ndarray:
            tensors = np.empty((len(images), *top_rows_buffer.shape), np.float32)
            for tensor, (size, pixels) in zip(
                tensors, iter_sampled_pixels(images, self.size)
            ):
                fill_tensor(tensor, size, pixels)
            return tensors.reshape(-1, *self.shape)

        return convert


def kept_indexes(size: int, target: int) -> np.ndarray:
    """Return the source indexes kept for a resize: all if `size <= 2 * target`, otherwise two per output index."""
    if size <= 2 * target:
        return np.arange(size)
    return ((np.arange(target) * size // target)[:, None] + (0, 1)).ravel()


def sample_points(size: int, target: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per output index, the two positions in `kept_indexes` to interpolate and the weight of the second."""
    source_index, remainder = np.divmod(np.arange(target) * size, target)
    lower = source_index if size <= 2 * target else 2 * np.arange(target)
    return (
        lower,
        np.minimum(lower + 1, size - 1),
        (remainder / target).astype(np.float32),
    )


def iter_sampled_pixels(
    images: pa.Array, target: tuple[int, int]
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield each image's (height, width) and its pixels at `kept_indexes`, with shape (rows, columns, 3)."""
    sizes = zip(images.field("height").to_pylist(), images.field("width").to_pylist())
    for size, pixels in zip(sizes, images.field("pixels")):
        is_list = isinstance(pixels, pa.ListScalar)
        values = (
            pixels.values.to_numpy()
            if is_list
            else np.frombuffer(pixels.as_buffer(), np.uint8)
        )
        n_rows = min(size[0], 2 * target[0])
        n_cols = min(size[1], 2 * target[1])
        if len(values) > 3 * n_rows * n_cols:
            values = values.reshape(*size, 3)[np.ix_(*map(kept_indexes, size, target))]
        yield size, values.reshape(n_rows, n_cols, 3)


def map_tensors(
    image_col: str,
    preprocessing: Preprocessing,
    consumer_factory: Callable[[], TensorConsumer],
    return_ddl: str,
) -> Column:
    """Convert each image to a tensor and apply a consumer to it. Null images yield null.

    An image is a struct of `height`, `width` and `pixels` (binary or array). `pixels` holds either the full image or
    only the pixels needed for this resize. `consumer_factory` is called once per task.
    """
    limit_python_batches(SparkSession.active())
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)
    batch_size = max(1, BATCH_BYTES // (4 * math.prod(preprocessing.shape)))

    @F.arrow_udf(result_type)
    def consume_tensors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = preprocessing.converter()
        consume = consumer_factory()

        def process_batch(images: pa.Array) -> pa.Array:
            if images.null_count == 0:
                return consume(convert(images)).cast(arrow_type)
            if images.null_count == len(images):
                return pa.nulls(len(images), arrow_type)
            valid_mask = images.is_valid().to_numpy(zero_copy_only=False)
            return process_batch(images.drop_null()).take(
                pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask)
            )

        for images in batches:
            results, buffered_bytes = [], 0
            for start in range(0, len(images), batch_size):
                results.append(process_batch(images.slice(start, batch_size)))
                buffered_bytes += results[-1].nbytes
                if buffered_bytes >= BATCH_BYTES or start + batch_size >= len(images):
                    yield pa.concat_arrays(results)
                    results, buffered_bytes = [], 0

    # Mark as nondeterministic, or the optimizer inlines the UDF into downstream filters and runs the model twice.
    return consume_tensors.asNondeterministic()(F.expr(image_col))


def to_flat_tensor(
    image_col: str, preprocessing: Preprocessing = Preprocessing()
) -> Column:
    """Return an image's tensor as a flat `array<float>` in row-major order, with interleaved R, G and B channels."""
    return map_tensors(image_col, preprocessing, lambda: as_lists, "array<float>")


def as_lists(values: np.ndarray) -> pa.Array:
    """Convert an ndarray to an Arrow list array, with one flattened list per entry along the first axis."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * math.prod(values.shape[1:])
    return pa.ListArray.from_arrays(offsets, values.ravel())
