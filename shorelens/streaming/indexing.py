"""Load messages from the tracking topic into the search index."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shorelens.operators.messages import deduplicate_messages
from shorelens.schemas import TRACKING_FIELDS
from shorelens.session import run_in_parallel
from shorelens.sinks.search import (
    DOCUMENT_SCHEMA,
    INDEX_NAME,
    SearchService,
    with_document_fields,
    build_typed_requests,
)
from shorelens.storage.feed import Feed
from shorelens.storage.tables import BatchTable, UpsertTable
from shorelens.streaming.consumer import OutputConsumer

QUALITY_SCHEMA = "n_documents bigint, n_invalid_time bigint, n_invalid_position bigint"
_QUALITY_COUNT_EXPRS = (
    "count(*) AS n_documents",
    "count_if(event_time IS NULL) AS n_invalid_time",
    "count_if(lat IS NULL) AS n_invalid_position",
)


class IndexOutputs:
    """The output tables of the indexing job in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.index = UpsertTable(
            spark, f"{folder}/index", DOCUMENT_SCHEMA, key="doc_id"
        )
        self.quality = BatchTable(spark, f"{folder}/quality", QUALITY_SCHEMA)
        self.rejects = BatchTable(
            spark, f"{folder}/rejects", "doc_id string, reason string"
        )

    def finished(self) -> Feed:
        """Stream each batch's documents once its rejects are committed, i.e. the service has responded to all of them."""
        return self.index.stream_after(self.rejects)


class SearchIndexJob(OutputConsumer, IndexOutputs):
    """Upserts one typed document per tracking message into the `index` table, and into `service` if one is provided.

    Document IDs are derived from the message's partition and offset, so replaying any part of the topic is idempotent.
    Invalid values never drop a message; `quality` counts each batch's documents with an invalid time or position.
    `rejects` lists the documents that are in the table but not in the service: those it permanently rejected, and those
    built from a stored record that contains only nulls.
    """

    def __init__(
        self,
        records: DataFrame | Feed,
        folder: str,
        name: str = INDEX_NAME,
        service: SearchService | None = None,
    ):
        OutputConsumer.__init__(self, records, folder)
        IndexOutputs.__init__(self, self.spark, folder)
        self._name = name
        self._service = service

    def consume(self, records_df: DataFrame, batch_id: int) -> None:
        metrics_df = self._store(
            with_document_fields(
                deduplicate_messages(records_df, *TRACKING_FIELDS), self._name
            ),
            batch_id,
        )
        documents_df = self.index.read_batch(batch_id)
        rejects_df = documents_df.filter("predictionlabel IS NULL").selectExpr(
            "doc_id", "'unreadable' AS reason"
        )
        if self._service:
            readable_df = documents_df.dropna(subset="predictionlabel")
            rejects_df = rejects_df.union(
                self._service.load(build_typed_requests(readable_df, self._name))
            )
        run_in_parallel(
            self.spark,
            lambda: self.quality.append(metrics_df, batch_id),
            lambda: self.rejects.append(rejects_df, batch_id),
        )

    def _store(self, documents_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to the index and return its `QUALITY_SCHEMA` metrics. Only a replay has to read the batch back."""
        if self.index.has(batch_id):
            return self.index.read_batch(batch_id).selectExpr(*_QUALITY_COUNT_EXPRS)
        observation = Observation()
        output_df = documents_df.select(*self.index.columns)
        self.index.append(
            output_df.observe(observation, *map(F.expr, _QUALITY_COUNT_EXPRS)), batch_id
        )
        return self.spark.range(1, numPartitions=1).withColumns(
            {name: F.lit(count) for name, count in observation.get.items()}
        )
