"""Helpers for reading, writing and comparing small test datasets."""

import math
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shorelens.schemas import TABLE_SCHEMAS

START_TIME = datetime(2024, 2, 5, tzinfo=UTC)


def time_at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def read_table(folder: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def append_to_table(folder: str | Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a catalog table as a new Parquet file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def run_sql(folder: str | Path, sql: str) -> list[dict]:
    """Run a DuckDB query against a catalog, treating missing tables as empty."""
    with duckdb.connect() as connection:
        for table_name, ddl in TABLE_SCHEMAS.items():
            path = Path(folder, f"{table_name}.parquet")
            table = (
                pq.read_table(path)
                if path.exists()
                else to_arrow_schema(StructType.fromDDL(ddl)).empty_table()
            )
            connection.register(table_name, table)
        return pa.table(connection.sql(sql)).to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. `tolerance` is the relative and absolute tolerance for floats."""
    actual = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    values = [
        value.timestamp().hex() if isinstance(value, datetime) else value
        for _, value in sorted(row.items())
    ]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [value for value in values if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual + expected)
            and (repr(actual) == repr(expected))
        )
    return actual == expected
