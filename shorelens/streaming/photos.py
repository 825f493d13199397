"""Load photos into the photo table from the cameras' upload folder or from a plain table of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.sources.images import PhotoTable
from shorelens.streaming.job import StreamJob
from shorelens.streaming.watching import FolderWatchJob


class PhotoIngestJob(FolderWatchJob):
    """Stores every file under `uploads`, which events refer to as `path_prefix`, in `photos`. Files are never modified.

    A file is new if no row matches its path, modification time and size. A partially written upload or a reused file
    name is therefore ingested again and replaces its row. `limits` are the batch size limits of `FolderWatchJob`.

    Every poll lists the entire folder, so choose the interval accordingly and archive old uploads periodically.
    """

    recursive = True

    def __init__(
        self, spark: SparkSession, uploads: str, path_prefix: str, folder: str, **limits
    ):
        super().__init__(spark, uploads, folder, **limits)
        self._path = F.concat(F.lit(f"{path_prefix.rstrip('/')}/"), "file_name")
        self.photos = PhotoTable(spark, f"{folder}/photos")

    def waiting(self, files_df: DataFrame) -> DataFrame:
        with_path_df = files_df.withColumn("path", self._path)
        return with_path_df.join(
            self.photos.index.read(), ["path", "modified_ns", "size_bytes"], "left_anti"
        )

    def handle(self, files_df: DataFrame, page_no: int) -> None:
        modified_at = F.timestamp_millis(
            F.floor(F.col("modified_ns").cast("decimal(19)") / 10**6).cast("long")
        )
        metadata_columns = {
            "path": self._path,
            "modified_at": modified_at,
            "load_no": F.lit(page_no),
        }
        self.photos.append(files_df.withColumns(metadata_columns), page_no)


class PhotoImportJob(StreamJob):
    """Copies a stream of (`path`, `modified_at`, `content`) rows with unique paths to `photos` without a shuffle.

    This scans a plain table once, whereas running detection directly on that table would scan it for every batch.
    """

    def __init__(self, files_df: DataFrame, folder: str):
        super().__init__(files_df, folder)
        self.photos = PhotoTable(self.spark, f"{folder}/photos")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_exprs = [
            "1000 * unix_micros(modified_at) modified_ns",
            "length(content) size_bytes",
            f"{batch_id} load_no",
        ]
        self.photos.append(batch_df.selectExpr("*", *metadata_exprs), batch_id)
