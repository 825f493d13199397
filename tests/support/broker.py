"""A test double for the Kafka connector, which is not installed."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

_KAFKA_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
_HEADERS_TYPE = "array<struct<key: string, value: binary>>"


class FakeBroker:
    """Fake Kafka broker that stores each topic as a Parquet directory with the connector's schema.

    Every topic has a single partition. `writes` records the DataFrames sent to the broker.
    """

    def __init__(
        self, spark: SparkSession, root_dir: Path, monkeypatch: pytest.MonkeyPatch
    ):
        def fake_save(writer, **options):
            if options.get("format") != "kafka":
                return original_save(writer, **options)
            return self.receive(options["topic"], writer._df)

        def fake_load(reader, **options):
            if options.get("format") != "kafka":
                return original_load(reader, **options)
            schema = (
                f"{_KAFKA_SCHEMA}, headers {_HEADERS_TYPE}"
                if options.get("includeHeaders") == "true"
                else _KAFKA_SCHEMA
            )
            return reader.schema(schema).parquet(self._folder(options["subscribe"]))

        self._spark = spark
        self._home = root_dir
        self.writes: list[DataFrame] = []
        original_save = DataFrameWriter.save
        original_load = DataStreamReader.load
        monkeypatch.setattr(DataFrameWriter, "save", fake_save)
        monkeypatch.setattr(DataStreamReader, "load", fake_load)

    def log(self, topic: str) -> DataFrame:
        return self._spark.read.schema(
            f"{_KAFKA_SCHEMA}, headers {_HEADERS_TYPE}"
        ).parquet(self._folder(topic))

    def receive(self, topic: str, messages_df: DataFrame) -> None:
        self.writes.append(messages_df)
        messages_df.coalesce(1).selectExpr(
            "binary(key) AS key",
            "value",
            "0 AS partition",
            f"{self.log(topic).count()} + monotonically_increasing_id() AS offset",
            "now() AS timestamp",
            (
                "headers"
                if "headers" in messages_df.columns
                else f"CAST(NULL AS {_HEADERS_TYPE}) AS headers"
            ),
        ).write.parquet(self._folder(topic), mode="append")

    def _folder(self, topic: str) -> str:
        (self._home / topic).mkdir(exist_ok=True)
        return str(self._home / topic)
