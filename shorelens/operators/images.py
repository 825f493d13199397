"""Join events to image files, and convert files and raw frames to pixels and tensors."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shorelens.functions.jpeg import decode_for_resize, decode_jpeg, decode_rows
from shorelens.functions.once import evaluate_once
from shorelens.functions.paths import is_under_root, resolve_path
from shorelens.functions.tensors import (
    Preprocessing,
    as_lists,
    map_tensors,
    to_flat_tensor,
)
from shorelens.operators.joins import lookup_join
from shorelens.session import limit_python_batches


def filter_events_with_files(events: DataFrame, files: DataFrame) -> DataFrame:
    """Return the events whose `source_file` exactly matches a file's `path`, regardless of the file's content."""
    matched = lookup_join(
        events, files.selectExpr("path AS source_file"), "source_file", how="left_semi"
    )
    return matched.select(*events.columns)


def attach_bytes(events: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Join each event to its file's content as `image_bytes`. Pass `how="left"` to keep events without a file."""
    # Force a new shuffle if the events were just joined on this key; otherwise Spark cannot split a skewed partition.
    events = events.withColumn("source_file", evaluate_once(F.col("source_file")))
    return lookup_join(
        events,
        files.selectExpr("path AS source_file", "content AS image_bytes"),
        "source_file",
        how=how,
    )


def check_paths(events: DataFrame, root: str) -> DataFrame:
    """Add `resolved_path`, resolved lexically from `source_file`, and `allowed`, true if it is under `root`."""
    resolved = events.withColumn("resolved_path", resolve_path("source_file", root))
    return resolved.withColumn("allowed", is_under_root("resolved_path", root))


def with_decoded_image(
    files: DataFrame, preprocessing: Preprocessing | None = None
) -> DataFrame:
    """Decode `content` into a `picture` column, which is null unless the content is a complete JPEG.

    If `preprocessing` is given, only the pixels it samples are kept. The resulting tensor is identical, and an image of
    any size then uses no more memory than that tensor.
    """
    spark = files.sparkSession
    limit_python_batches(spark)
    decoded_image = (
        decode_for_resize(spark, "content", *preprocessing.size)
        if preprocessing
        else decode_jpeg(spark, "content")
    )
    return files.withColumn("picture", decoded_image)


def decode_image_strips(
    files: DataFrame, max_strip_bytes: int = 256 << 20
) -> DataFrame:
    """Decode each valid file of any size into horizontal strips, each holding the `pixels` from image row `top` on.

    A strip contains as many complete pixel rows as fit in `max_strip_bytes`, and at least one. Each strip requires a
    separate decoding pass from the start of the file.
    """
    spark = files.sparkSession
    rows_per_strip = f"greatest({max_strip_bytes} DIV (3 * picture.width), 1)"
    validated = files.withColumn(
        "picture", evaluate_once(decode_jpeg(spark, "content", max_bytes=0))
    )
    strips = validated.withColumn(
        "top",
        F.expr(f"explode(sequence(0, picture.height - 1, int({rows_per_strip})))"),
    )
    pixels = decode_rows(spark, "content", "top", f"top + {rows_per_strip}")[
        "pixels"
    ].alias("pixels")
    return strips.select("path", "picture.height", "picture.width", "top", pixels)


def filter_valid_frames(frames: DataFrame) -> DataFrame:
    """Keep the raw frames with exactly `height` x `width` x 3 non-null `pixels`, and add a `picture` struct."""
    # array_contains returns null only if the value is absent and the array contains a null.
    has_no_null = "array_contains(pixels, bigint(array_min(pixels)) - 1) IS NOT NULL"
    is_valid = f"height > 0 AND width > 0 AND size(pixels) = 3D * height * width AND {has_no_null}"
    return frames.filter(is_valid).withColumn(
        "picture", F.struct("height", "width", "pixels")
    )


def normalize(
    pixels_col: str,
    mean: float = Preprocessing.mean,
    scale: float = Preprocessing.scale,
) -> Column:
    """Compute `(value - mean) / scale` for each array element, as 32-bit floats and without clipping."""
    return F.expr(
        f"transform({pixels_col}, value -> float((value - ({float(mean)}D)) / {float(scale)}D))"
    )


def with_tensor(
    images: DataFrame, preprocessing: Preprocessing = Preprocessing()
) -> DataFrame:
    """Add the full `tensor` for each `picture`. `map_tensors` is much faster for steps that only consume the tensor."""
    return images.withColumn("tensor", to_flat_tensor("picture", preprocessing))


def channel_ranges(
    image_col: str, preprocessing: Preprocessing = Preprocessing()
) -> Column:
    """Compute the value count, mean, minimum, maximum and main diagonal for each channel of an image's tensor."""

    def compute_stats(tensors: np.ndarray) -> dict[str, np.ndarray]:
        batch_size, height, width, channels = tensors.shape
        return {
            "n_values": np.full((batch_size, channels), height * width),
            "mean_value": tensors.sum(axis=1).sum(axis=1, dtype=np.float64)
            / (height * width),
            "min_value": tensors.min(axis=1).min(axis=1),
            "max_value": tensors.max(axis=1).max(axis=1),
            "diagonal": tensors.diagonal(axis1=1, axis2=2),
        }

    stats_schema = "n_values bigint, mean_value double, min_value float, max_value float, diagonal array<float>"
    return _per_channel_stats(image_col, preprocessing, compute_stats, stats_schema)


def channel_moments(
    image_col: str, preprocessing: Preprocessing, probe_x: int, probe_y: int
) -> Column:
    """Compute the mean, mean square, first x and y moments and probe value for each channel of an image's tensor."""

    def compute_stats(tensors: np.ndarray) -> dict[str, np.ndarray]:
        planes = tensors.transpose(0, 3, 1, 2).astype(np.float64, order="C")
        *_, height, width = planes.shape
        row_sums = planes.sum(axis=3)
        column_sums = planes.sum(axis=2)
        return {
            "mean_value": row_sums.sum(axis=2) / (height * width),
            "mean_square": np.einsum("ncyx,ncyx->nc", planes, planes)
            / (height * width),
            "x_moment": column_sums @ np.arange(width) / (height * width),
            "y_moment": row_sums @ np.arange(height) / (height * width),
            "probe_value": planes[..., probe_y, probe_x],
        }

    stats_schema = "mean_value double, mean_square double, x_moment double, y_moment double, probe_value double"
    return _per_channel_stats(image_col, preprocessing, compute_stats, stats_schema)


def _per_channel_stats(
    image_col: str,
    preprocessing: Preprocessing,
    compute_stats: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    stats_schema: str,
) -> Column:
    """Build an array of three channel structs per image. `compute_stats` returns arrays of shape (images, 3, ...)."""

    def process_batch(tensors: np.ndarray) -> pa.Array:
        stats = {
            name: np.concatenate(values)
            for name, values in compute_stats(tensors).items()
        }
        columns = [
            pa.array(values) if values.ndim == 1 else as_lists(values)
            for values in stats.values()
        ]
        structs = pa.StructArray.from_arrays(columns, list(stats))
        return pa.ListArray.from_arrays(
            np.arange(0, len(structs) + 1, 3, dtype=np.int32), structs
        )

    return map_tensors(
        image_col,
        preprocessing,
        lambda: process_batch,
        f"array<struct<{stats_schema}>>",
    )
