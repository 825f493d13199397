"""Classification stages for the photo store: decoding, preprocessing, scoring and labelling.

Tensors are large, so queries that produce them return summary statistics instead. Downstream stages get the full
tensor from `operators.images.with_tensor` or, within the same task, from `functions.tensors.map_tensors`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions.tensors import Preprocessing
from shorelens.jobs.photo_store import PredictionTable, classify_store, describe_tensors
from shorelens.models.base import build_label_table
from shorelens.operators import images, inference
from shorelens.plans.inputs import CUTOFF
from shorelens.session import new_scratch_path
from shorelens.sources.catalog import Catalog
from shorelens.storage.tables import SnapshotTable


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored file to RGB pixels or flag it as undecodable. Pixels too large for a Spark value are null."""
    decoded = images.with_decoded_image(Catalog(spark, data_dir).table("image_files"))
    return decoded.selectExpr("path", "picture IS NOT NULL AS decodable", "picture.*")


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each valid frame to 224 x 224 and return per-channel statistics."""
    frames = images.filter_valid_frames(Catalog(spark, data_dir).table("pixel_frames"))
    moments = images.channel_moments(
        "picture", Preprocessing(mean=0), probe_x=101, probe_y=131
    )
    return _explode_channels(frames, "frame_id", moments)


def normalize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the pixel values of each valid frame as the model expects."""
    frames = images.filter_valid_frames(Catalog(spark, data_dir).table("pixel_frames"))
    return frames.select(
        "frame_id", "height", "width", images.normalize("pixels").alias("normalized")
    )


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored image to a tensor and return per-channel statistics. Undecodable files go to a rejects table."""
    rejects = SnapshotTable(spark, new_scratch_path(spark, "image-rejects"))
    tensor_stats = describe_tensors(
        Catalog(spark, data_dir).table("image_files"), Preprocessing(), rejects
    )
    return _explode_channels(tensor_stats, "path", F.col("channel_ranges"))


def score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's full score vector for each decodable image."""
    catalog = Catalog(spark, data_dir)
    scored = inference.with_scores(
        catalog.table("image_files"), catalog.model()
    ).dropna(subset="scores")
    return scored.selectExpr("path", "size(scores) AS n_scores", "scores")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's labels, one row per class id."""
    return build_label_table(Catalog(spark, data_dir).table("classifier_models"))


def classify_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every file in the photo store with its top class and that class's probability as a percentage."""
    catalog = Catalog(spark, data_dir)
    return classify_store(
        catalog.table("image_files"),
        catalog.model(),
        new_scratch_path(spark, "classified"),
    )


def top_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top class id, label and probability (as a percentage) for each recorded score vector."""
    catalog = Catalog(spark, data_dir)
    predictions = inference.with_prediction(
        catalog.table("recorded_scores"), catalog.model().labels
    )
    return predictions.select("path", "status", "label_id", "label", "probability")


def top_five_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each photo's top five classes, to show where speedboat was a close runner-up."""
    catalog = Catalog(spark, data_dir)
    return inference.get_top_classes(
        catalog.table("recorded_scores"), catalog.model().labels, 5
    )


def reclassify_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current model's labels for pre-cutoff photos, then upsert the candidate model's labels for all photos."""
    catalog = Catalog(spark, data_dir)
    files = catalog.table("image_files")
    table = PredictionTable(spark, new_scratch_path(spark, "predictions"))
    table.merge(
        files.filter(F.col("modified_at") < CUTOFF), catalog.model("current"), "current"
    )
    return table.merge(files, catalog.model("candidate"), "candidate")


def _explode_channels(rows: DataFrame, key: str, channel_stats: Column) -> DataFrame:
    return rows.select(
        key, F.posexplode(channel_stats).alias("channel", "measures")
    ).select(key, "channel", "measures.*")
