"""Base consumer for the delivery and indexing jobs. Output topic values may be encoded with any schema version."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from shorelens.schemas import ENCODED_SCHEMA, MESSAGE_ID_COLUMNS
from shorelens.session import cached, run_in_parallel
from shorelens.storage.feed import Feed
from shorelens.storage.tables import BatchTable
from shorelens.streaming.job import StreamJob

_MESSAGE_ID_SCHEMA = "partition_no int, log_offset bigint"


class OutputConsumer(StreamJob):
    """Passes an output topic's records to `consume`. Undecodable values are dead-lettered without failing the job."""

    def __init__(self, messages: DataFrame | Feed, folder: str):
        super().__init__(messages, folder)
        self._unreadable = BatchTable(
            self.spark,
            f"{folder}/unreadable",
            f"{_MESSAGE_ID_SCHEMA}, reason string, {ENCODED_SCHEMA}",
        )
        self._versions = BatchTable(
            self.spark, f"{folder}/versions", f"{_MESSAGE_ID_SCHEMA}, version_no int"
        )

    @abstractmethod
    def consume(self, records: DataFrame, batch_id: int) -> None: ...

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if "message_value" not in batch_df.columns:
            self.consume(batch_df, batch_id)
            return
        pruned_df = batch_df.selectExpr(
            "* EXCEPT (message_value)",
            "if(status = 'ok', NULL, message_value) AS message_value",
        )
        with cached(pruned_df) as decoded_df:
            valid_df = decoded_df.filter("status = 'ok'")
            invalid_df = decoded_df.filter("status <> 'ok'").selectExpr(
                *MESSAGE_ID_COLUMNS, "status AS reason", "message_value"
            )
            run_in_parallel(
                self.spark,
                lambda: self.consume(
                    valid_df.drop("status", "schema_id", "version_no", "message_value"),
                    batch_id,
                ),
                lambda: self._unreadable.append(invalid_df.distinct(), batch_id),
                lambda: self._versions.append(valid_df, batch_id),
            )

    def unreadable(self) -> DataFrame:
        """Return the messages that could not be decoded, with their raw bytes and the failure `reason`."""
        return self._unreadable.read().distinct()

    def versions(self) -> DataFrame:
        """Return the writer schema `version_no` of each decoded message, to tell when a version can be retired."""
        return self._versions.read().distinct()
