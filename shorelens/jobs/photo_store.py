"""Photo store jobs: path validation, image checks, classification and model rollout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions.tensors import Preprocessing
from shorelens.models.base import Model
from shorelens.operators.images import channel_ranges, check_paths, with_decoded_image
from shorelens.operators.inference import classify
from shorelens.operators.routing import is_on_watch_list
from shorelens.session import cached, checkpoint, run_in_parallel
from shorelens.storage.tables import SnapshotTable


def validate_paths(
    events_df: DataFrame, root: str, rejects_table: SnapshotTable
) -> DataFrame:
    """Write events with a path outside `root` to `rejects_table`; return each distinct path with its `allowed` flag."""
    rejects_table.replace(
        check_paths(events_df, root).filter("NOT allowed").drop("allowed")
    )
    paths_df = events_df.groupBy("source_file").agg(F.expr("count(*) AS n_events"))
    return check_paths(paths_df, root).select(
        "source_file", "resolved_path", "allowed", "n_events"
    )


def describe_tensors(
    files_df: DataFrame, preprocessing: Preprocessing, rejects_table: SnapshotTable
) -> DataFrame:
    """Return each file's `path` and the `channel_ranges` of its tensor; write undecodable files to `rejects_table`."""
    ranges = channel_ranges("picture", preprocessing).alias("channel_ranges")
    stats_df = checkpoint(
        with_decoded_image(files_df, preprocessing).select("path", ranges)
    )
    rejects_table.replace(
        stats_df.filter("channel_ranges IS NULL").selectExpr(
            "path", "'undecodable' AS reason"
        )
    )
    return stats_df.dropna()


def classify_store(files_df: DataFrame, model: Model, output_dir: str) -> DataFrame:
    """Write labelled files to `predictions` and the rest, with a `reason`, to `rejects`; return the union of both."""
    spark = files_df.sparkSession
    with cached(
        classify(files_df, model).select(
            "path", "status", "label_id", "label", "probability"
        )
    ) as classified_df:
        unlabelled_df = classified_df.filter("status <> 'ok'").withColumnRenamed(
            "status", "reason"
        )
        predictions_df, rejects_df = run_in_parallel(
            spark,
            lambda: SnapshotTable(spark, f"{output_dir}/predictions").replace(
                classified_df.filter("status = 'ok'")
            ),
            lambda: SnapshotTable(spark, f"{output_dir}/rejects").replace(
                unlabelled_df
            ),
        )
    return predictions_df.unionByName(rejects_df.withColumnRenamed("reason", "status"))


class PredictionTable:
    """Stores each photo's current label, the model that produced it and the action taken by the last merge."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, files_df: DataFrame, model: Model, model_name: str) -> DataFrame:
        """Classify `files_df`, upsert the predictions by path and return the updated table.

        New paths are marked `inserted` and changed labels `relabelled`; both set `new_alert` if the label is on the
        watch list. All other rows retain their stored prediction and are marked `kept`, except that rows written by
        the same model are left unchanged, which makes the merge idempotent.
        """
        predictions_df = classify(files_df, model).filter("status = 'ok'")
        updates_df = predictions_df.select(
            "path",
            F.lit("inserted").alias("action"),
            F.lit(model_name).alias("model_name"),
            "label",
            "probability",
            F.expr("string(NULL) AS previous_label"),
            is_on_watch_list("label").alias("new_alert"),
        )
        if not self._table.exists():
            return self._table.replace(updates_df)

        old, new = F.col("old"), F.col("new")
        merged_row = (
            F.when(old.isNull(), new)
            .when(
                new["label"] != old["label"],
                _with_fields(new, action="relabelled", previous_label=old["label"]),
            )
            .when(old["model_name"] == model_name, old)
            .otherwise(
                _with_fields(old, action="kept", previous_label=None, new_alert=False)
            )
        )
        existing_df = self.read().selectExpr("path", "struct(* EXCEPT (path)) AS old")
        joined_df = existing_df.join(
            updates_df.selectExpr("path", "struct(* EXCEPT (path)) AS new"),
            "path",
            "full",
        )
        return self._table.replace(
            joined_df.select("path", merged_row.alias("row")).select("path", "row.*")
        )


def _with_fields(row: Column, **fields) -> Column:
    for name, value in fields.items():
        row = row.withField(name, F.lit(value))
    return row
