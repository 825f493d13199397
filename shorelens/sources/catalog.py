"""A catalog of tables in one folder, each stored as a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from shorelens.models.linear import LinearModel
from shorelens.schemas import TABLE_SCHEMAS
from shorelens.sources.images import ImageTable
from shorelens.sources.registry import SchemaRegistry


class Catalog:
    """Reads tables using the schemas declared in `schemas.TABLE_SCHEMAS`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def stream(self, name: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Read a table's existing and new files as a stream.

        File order is not guaranteed. If a job needs ordered rows, leave `max_batch_bytes` unset so that the backlog
        arrives as a single micro-batch, which the job can sort.
        """
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")

    def images(self) -> ImageTable:
        return ImageTable(lambda: self.table("image_files"))

    def model(self, name: str = "current") -> LinearModel:
        return LinearModel.from_table(self.table("classifier_models"), name)

    def registry(self) -> SchemaRegistry:
        return SchemaRegistry(self.table("writer_schemas"))
