"""Schema registry for the Avro writer schemas of topic values."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions.avro import WriterSchema, leaf_field_types
from shorelens.operators.wire import REQUIRED_FIELDS
from shorelens.schemas import TABLE_SCHEMAS

# The registry is serialized into every decoding task, so its size is capped.
MAX_SCHEMAS = 20_000


class SchemaRegistry:
    """An in-memory snapshot of a (`schema_id`, `subject`, `version_no`, `definition`) table."""

    def __init__(self, table: DataFrame):
        self._rows = table.take(MAX_SCHEMAS + 1)
        if len(self._rows) > MAX_SCHEMAS:
            raise ValueError(
                f"The registry has over {MAX_SCHEMAS} schemas; filter it to the subjects in use"
            )

    @property
    def schemas(self) -> list[WriterSchema]:
        return [
            WriterSchema(row.schema_id, json.loads(row.definition))
            for row in self._rows
        ]

    def versions(self, subject: str) -> list[int]:
        return sorted(row.version_no for row in self._rows if row.subject == subject)

    def version_no(self, schema_id_col: str) -> Column:
        """Map a schema id column to the version number within its subject, or null for an unknown id."""
        map_entries = ", ".join(
            f"{row.schema_id}L, {row.version_no}" for row in self._rows
        )
        return F.expr(
            f"try_element_at(CAST(map({map_entries}) AS map<bigint, int>), {schema_id_col})"
        )

    def find(self, subject: str, version_no: int | None = None) -> WriterSchema:
        """Return the given schema version of a subject, or the latest by default."""
        matches = [
            row
            for row in self._rows
            if row.subject == subject and version_no in (None, row.version_no)
        ]
        if not matches:
            raise LookupError(
                f"The registry has no schema for subject {subject!r}, version {version_no or 'latest'}"
            )
        latest = max(matches, key=lambda row: (row.version_no, row.schema_id))
        return WriterSchema(latest.schema_id, json.loads(latest.definition))


class RegistryTable:
    """A Parquet-backed registry that accepts new schemas while jobs run. Each call returns a fresh snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def __call__(self) -> SchemaRegistry:
        return SchemaRegistry(
            self._spark.read.schema(TABLE_SCHEMAS["writer_schemas"]).parquet(self._path)
        )

    def register(self, subject: str, definition: dict) -> int:
        """Register `definition` as the subject's next version, unless it already exists, and return its version number.

        Fields may be added or reordered. Dropping a field that running readers require, or changing its type, is
        rejected as incompatible. The table must be a folder, and concurrent registration is not supported.
        """
        registry = self()
        new_types = leaf_field_types(definition)
        existing = {
            version: registry.find(subject, version).definition
            for version in registry.versions(subject)
        }
        if matching_versions := [
            version
            for version, registered in existing.items()
            if registered == definition
        ]:
            return matching_versions[-1]
        expected_types = new_types | (
            leaf_field_types(existing[max(existing)]) if existing else {}
        )
        if incompatible := [
            name
            for name in REQUIRED_FIELDS.get(subject, ())
            if new_types.get(name, "") != expected_types.get(name)
        ]:
            raise ValueError(
                f"Readers of {subject} need these fields, with their present types: {', '.join(incompatible)}"
            )

        schema_id = (
            max((schema.schema_id for schema in registry.schemas), default=0) + 1
        )
        version_no = max(existing, default=0) + 1
        row = dict(
            schema_id=schema_id,
            subject=subject,
            version_no=version_no,
            definition=json.dumps(definition),
        )
        new_row_df = self._spark.createDataFrame(
            pa.Table.from_pylist([row]), TABLE_SCHEMAS["writer_schemas"]
        )
        new_row_df.coalesce(1).write.parquet(self._path, mode="append")
        return version_no
