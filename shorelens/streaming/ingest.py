"""Ingest CSV files from the drop folder into the input topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.operators import spool
from shorelens.operators.joins import lookup_join
from shorelens.operators.messages import key_by_camera
from shorelens.schemas import EVENT_SCHEMA
from shorelens.session import cached, run_in_parallel, checkpoint_to_parquet
from shorelens.sources.listing import listed
from shorelens.sources.spool import SpoolFolders
from shorelens.sources.topics import ORIGIN_SCHEMA, TableTopic, Topic
from shorelens.storage.files import move_files
from shorelens.storage.folders import Folder
from shorelens.storage.tables import BatchTable
from shorelens.streaming.watching import FolderWatchJob

DISPOSITION_SCHEMA = "file_name string, modified_ns bigint, folder string, reason string, n_events bigint, size_bytes bigint"
QUARANTINE_SCHEMA = (
    "file_name string, row_no bigint, raw_record string, n_fields int, problem string"
)
SPOOLED_EVENT_SCHEMA = f"{ORIGIN_SCHEMA}, {EVENT_SCHEMA}"

LARGE_FILE_BYTES = 4 << 20


class SpoolRoutingJob(FolderWatchJob):
    """Moves each incoming CSV file to the finished or error folder, and logs the reason in `dispositions`.

    The drop folder itself acts as the queue, so file names can be reused. A file is moved only after all output derived
    from it is committed. Files whose names do not match `pattern` are ignored. `limits` are the batch size limits of
    `FolderWatchJob`.
    """

    # When events are published to a broker, this also bounds the data handled by a single camera's sender.
    default_batch_bytes = 1 << 30

    def __init__(
        self,
        spark: SparkSession,
        folders: SpoolFolders,
        folder: str,
        pattern: str = spool.FILE_PATTERN,
        **limits,
    ):
        super().__init__(spark, folders.input, folder, **limits)
        self._pattern = pattern
        self._finished, self._error = (
            Folder(spark, path).create().uri
            for path in (folders.finished, folders.error)
        )
        self.dispositions = BatchTable(
            spark, f"{folder}/dispositions", DISPOSITION_SCHEMA
        )

    def waiting(self, files_df: DataFrame) -> DataFrame:
        return spool.filter_csv_files(files_df, self._pattern)

    def handle(self, files_df: DataFrame, page_no: int) -> None:
        text_files_df = files_df.selectExpr(
            "file_name", "modified_ns", "CAST(content AS string)"
        )
        with cached(spool.validate_files(text_files_df, pattern=".*")) as validated_df:
            run_in_parallel(self.spark, *self._writes(validated_df, page_no))
        destination = F.when(F.expr("folder = 'finished'"), self._finished).otherwise(
            self._error
        )
        moves_df = self.dispositions.read_batch(page_no).withColumn(
            "destination", destination
        )
        move_files(moves_df, self._watched, spare=f"batch-{page_no}")

    def report(self) -> DataFrame:
        """Return the current location of every file, whether already processed or still in the input folder."""
        with listed(self.spark, self._watched) as files_df:
            pending_df = checkpoint_to_parquet(files_df).selectExpr(
                "*", "'input' AS folder", "string(NULL) AS reason", "0L AS n_events"
            )
        return self.dispositions.read().unionByName(pending_df).drop("modified_ns")

    def _writes(
        self, validated_df: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        return [
            lambda: self.dispositions.append(spool.dispositions(validated_df), batch_id)
        ]


class SpoolIngestJob(SpoolRoutingJob):
    """Also publishes events from valid files to `topic`, keyed by camera, and writes invalid files to `quarantine`."""

    def __init__(
        self,
        spark: SparkSession,
        folders: SpoolFolders,
        folder: str,
        topic: Topic | None = None,
        **watching,
    ):
        super().__init__(spark, folders, folder, **watching)
        self.topic = (topic or get_default_topic(spark, folder)).for_producer(
            Folder(spark, folder).identity()
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def _writes(
        self, validated_df: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        arrival_order = ["modified_ns", "file_name", "row_no"]
        events_df = key_by_camera(
            spool.events(validated_df, LARGE_FILE_BYTES)
        ).withColumn("producer", F.lit("ingest"))
        return [
            lambda: self.topic.publish(events_df, arrival_order, batch_id),
            lambda: self.quarantine.append(
                spool.get_quarantined_records(validated_df), batch_id
            ),
            *super()._writes(validated_df, batch_id),
        ]


def get_default_topic(spark: SparkSession, folder: str) -> TableTopic:
    """Return the topic that the ingest job in `folder` uses when none is provided. It stores events as plain columns."""
    return TableTopic(spark, f"{folder}/events", SPOOLED_EVENT_SCHEMA)


def read_quarantined_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records quarantined by the ingest job in `folder`, with file names made unique for use in repairs.

    A name already used by an earlier invalid file becomes `batch-N/name`, as it does in the error folder.
    """
    records_df = BatchTable(
        spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
    ).with_batch_ids()
    first_batches_df = (
        records_df.filter("row_no = 0")
        .groupBy("file_name")
        .agg(F.min("batch_id").alias("first"))
    )
    unique_name = F.expr(
        "if(batch_id = first, file_name, concat('batch-', batch_id, '/', file_name))"
    )
    return (
        lookup_join(records_df, first_batches_df, "file_name")
        .withColumn("file_name", unique_name)
        .drop("batch_id", "first")
    )
