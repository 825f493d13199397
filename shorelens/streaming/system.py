"""End-to-end pipeline that turns incoming CSV files into chat alerts and search documents."""

from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shorelens.operators.detection import Detector
from shorelens.operators.spool import FILE_PATTERN
from shorelens.schemas import MESSAGE_ID_COLUMNS
from shorelens.session import run_in_parallel
from shorelens.sinks.chat import Chat, Transport
from shorelens.sinks.search import SearchService, document_id
from shorelens.sources.spool import SpoolFolders
from shorelens.streaming.delivery import AlertDeliveryJob
from shorelens.streaming.detection import DetectionJob, DetectionOutputs
from shorelens.streaming.indexing import SearchIndexJob
from shorelens.streaming.ingest import SpoolIngestJob
from shorelens.streaming.job import StreamJob


class CoastWatch:
    """Runs the ingest, detection, delivery and indexing jobs, connected by topic tables under `folder`.

    Each job tracks its own progress, so slow chat delivery does not block the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        spool: SpoolFolders,
        detector: Detector,
        chat: Chat,
        transport: Transport,
        folder: str,
        search_service: SearchService | None = None,
        pattern: str = FILE_PATTERN,
    ):
        self._spark = spark
        self.ingest = SpoolIngestJob(spark, spool, f"{folder}/ingest", pattern=pattern)
        self.detection = DetectionJob(
            self.ingest.topic.stream(), detector, f"{folder}/detection"
        )
        self.delivery = AlertDeliveryJob(
            self.detection.alerts.stream(), chat, transport, f"{folder}/delivery"
        )
        self.indexing = SearchIndexJob(
            self.detection.tracking.stream(),
            f"{folder}/indexing",
            service=search_service,
        )

    @property
    def jobs(self) -> list[StreamJob]:
        return [self.ingest, self.detection, self.delivery, self.indexing]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        return [job.start(interval) for job in self.jobs]

    def run(self) -> Self:
        """Process all currently available files end to end, then stop."""
        self.ingest.run()
        self.detection.run()
        run_in_parallel(self._spark, self.delivery.run, self.indexing.run)
        return self

    def arrivals(self) -> DataFrame:
        """Return the records delivered to the chat or the search index, with their source file and row."""
        chat_df = (
            self.delivery.log.read()
            .filter("status = 'sent'")
            .withColumn("doc_id", document_id())
            .selectExpr(
                "doc_id", "photo_name AS label", "'chat' AS destination", "caption"
            )
        )
        index_df = self.indexing.index.read().selectExpr(
            "doc_id",
            "predictionlabel AS label",
            "'index' AS destination",
            "probability",
            "lat",
            "lon",
            "event_time",
        )
        lineage_df = self.ingest.topic.read().select(
            document_id().alias("doc_id"),
            "file_name",
            "row_no",
            "camera_id",
            "location",
        )
        return lineage_df.join(
            chat_df.unionByName(index_df, allowMissingColumns=True), "doc_id"
        ).drop("doc_id")


def with_outcome(
    messages: DataFrame,
    detection: DetectionOutputs,
    delivery: AlertDeliveryJob,
    indexing: SearchIndexJob,
) -> DataFrame:
    """Add each input message's final `outcome` and `label`, looked up in the stages' output tables.

    The `outcome` is `missing`, `rejected`, `chat` or `index`, or null for a message that is still in flight.
    """
    quarantined_df = delivery.quarantine.read().select(
        document_id(), "photo_message.photo.name"
    )
    dfs_by_outcome = {
        "missing": detection.dropped.read().select(document_id(), F.lit(None)),
        "rejected": detection.rejects.read()
        .select(document_id(), F.lit(None))
        .union(quarantined_df),
        "chat": delivery.log.read()
        .filter("status = 'sent'")
        .select(document_id(), "photo_name"),
        "index": indexing.index.read().select("doc_id", "predictionlabel"),
    }
    tagged_dfs = (
        df.select(F.lit(outcome), "*").toDF("outcome", "doc_id", "label")
        for outcome, df in dfs_by_outcome.items()
    )
    outcomes_df = reduce(DataFrame.union, tagged_dfs)
    return (
        messages.withColumn("doc_id", document_id())
        .join(outcomes_df, "doc_id", "left")
        .drop("doc_id")
    )


def get_deliveries_by_schema_version(
    delivery: AlertDeliveryJob, indexing: SearchIndexJob
) -> DataFrame:
    """Return the records delivered to the chat and the index from framed topics, with their writer schema version."""
    sent_df = delivery.versions().join(
        delivery.log.read().filter("status = 'sent'"), list(MESSAGE_ID_COLUMNS)
    )
    chat_df = sent_df.selectExpr(
        "'chat' AS destination",
        *MESSAGE_ID_COLUMNS,
        "version_no",
        "caption",
        "photo_sha256",
    )
    indexed_df = (
        indexing.versions()
        .withColumn("doc_id", document_id())
        .join(indexing.index.read(), "doc_id")
    )
    search_df = indexed_df.drop("doc_id").withColumn("destination", F.lit("index"))
    return chat_df.unionByName(search_df, allowMissingColumns=True)


def summarize_file_outcomes(
    ingest: SpoolIngestJob,
    detection: DetectionOutputs,
    delivery: AlertDeliveryJob,
    indexing: SearchIndexJob,
) -> DataFrame:
    """Return each input file's `folder` and its current event counts by outcome, from the stages' output tables."""
    count_columns = {
        "missing": "n_missing",
        "rejected": "n_rejected",
        "chat": "n_delivered",
        "index": "n_indexed",
    }
    count_exprs = (
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in count_columns.items()
    )
    counts_df = (
        with_outcome(ingest.topic.read(), detection, delivery, indexing)
        .groupBy("file_name", F.lit("finished").alias("folder"))
        .agg(F.count("*").alias("n_published"), *count_exprs)
    )
    files_df = ingest.report().select("file_name", "folder").distinct()
    return files_df.join(counts_df, ["file_name", "folder"], "left").fillna(0)
