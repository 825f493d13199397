"""Vectorized decoding of framed Avro values with mixed writer schemas.

Values in an Arrow batch that share a schema are decoded together, field by field, avoiding per-row Python overhead.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shorelens.functions.avro import FRAME_HEADER_BYTES, WriterSchema

_FIXED_SIZES = {"null": 0, "boolean": 1, "double": 8}
_ARROW_TYPES = {"binary": pa.binary(), "float": pa.float32(), "bigint": pa.int64()}


def decode_record(
    value: str,
    schema_id: str,
    schemas: Sequence[WriterSchema],
    field_types: Mapping[str, str],
) -> Column:
    """Decode the requested fields into a struct, or null if the schema is unknown or the record is malformed.

    `field_types` maps field names (`outer.inner` in nested records) to `binary`, `float` or `bigint`. Strings and enum
    symbols are returned as bytes. A field that is missing from the writer schema, or has a different type, is null.
    """
    definitions = {schema.schema_id: schema.definition for schema in schemas}
    arrow_types = {
        path: _ARROW_TYPES[sql_type] for path, sql_type in field_types.items()
    }

    @F.arrow_udf(
        ", ".join(f"`{path}` {sql_type}" for path, sql_type in field_types.items())
    )
    def decode_avro(values: pa.Array, schema_ids: pa.Array) -> pa.Array:
        ids = schema_ids.fill_null(-1).to_numpy()
        reader = _BatchReader(values, np.isin(ids, list(definitions)), arrow_types)
        for writer_schema_id in np.unique(ids[reader.intact]):
            reader.read(
                definitions[writer_schema_id],
                np.flatnonzero(ids == writer_schema_id),
                "",
            )
        return reader.result()

    # Mark as nondeterministic so the optimizer does not inline the UDF into later filters and decode every value twice.
    return decode_avro.asNondeterministic()(F.expr(value), F.expr(schema_id))


class _BatchReader:
    """Batch decoder with one cursor per value. Methods take the ascending indexes of the `rows` to advance."""

    def __init__(
        self,
        values: pa.Array,
        valid_mask: np.ndarray,
        arrow_types: Mapping[str, pa.DataType],
    ):
        values = values.cast(pa.large_binary())
        _, offsets_buffer, self._buffer = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        self._bytes = np.frombuffer(self._buffer or b"", np.uint8)
        self._position = offsets[:-1] + FRAME_HEADER_BYTES
        self._end = offsets[1:]
        self._found = {
            path: [(np.empty(0, np.int64), pa.array([], arrow_type))]
            for path, arrow_type in arrow_types.items()
        }
        self._kinds = arrow_types
        self._named_types = {}
        self.intact = valid_mask

    def read(self, kind: str | list | dict, rows: np.ndarray, path: str) -> None:
        if isinstance(kind, dict) and "name" in kind:
            self._named_types[kind["name"].rpartition(".")[2]] = kind
        match kind:
            case "string" | "bytes":
                self._keep(path, *self._slices(*self._longs(rows)))
            case "int" | "long":
                rows, numbers = self._longs(rows)
                self._keep(path, rows, pa.array(numbers))
            case "float":
                rows, starts = self._advance(rows, 4)
                self._keep(
                    path,
                    rows,
                    pa.array(
                        self._bytes[starts[:, None] + np.arange(4)].view("<f4").ravel()
                    ),
                )
            case "null" | "boolean" | "double":
                self._advance(rows, _FIXED_SIZES[kind])
            case [*branches]:
                rows, branch_indexes = self._choices(rows, len(branches))
                for index, branch in enumerate(branches):
                    self.read(branch, rows[branch_indexes == index], path)
            case {"type": "enum", "symbols": symbols}:
                rows, symbol_indexes = self._choices(rows, len(symbols))
                self._keep(
                    path, rows, pa.array(symbols, pa.binary()).take(symbol_indexes)
                )
            case {"type": "record", "fields": fields}:
                for field in fields:
                    self.read(
                        field["type"],
                        rows[self.intact[rows]],
                        f"{path}.{field['name']}".lstrip("."),
                    )
            case {"type": "fixed", "size": size}:
                self._keep(path, *self._slices(rows, size))
            case {"type": "array", "items": item_type}:
                self._skip_blocks([item_type], rows)
            case {"type": "map", "values": item_type}:
                self._skip_blocks(["string", item_type], rows)
            case {"type": base_type}:
                self.read(base_type, rows, path)
            case str(name) if len(rows):
                self.read(self._named_types[name.rpartition(".")[2]], rows, path)

    def result(self) -> pa.Array:
        columns = []
        for chunks in self._found.values():
            rows = np.concatenate([rows for rows, _ in chunks])
            take_indexes = np.full(len(self.intact), -1)
            take_indexes[rows] = np.arange(len(rows))
            columns.append(
                pa.concat_arrays([values for _, values in chunks]).take(
                    pa.array(take_indexes, mask=take_indexes < 0)
                )
            )
        return pa.StructArray.from_arrays(
            columns, list(self._found), mask=pa.array(~self.intact)
        )

    def _keep(self, path: str, rows: np.ndarray, values: pa.Array) -> None:
        if self._kinds.get(path) == values.type:
            self._found[path].append((rows, values))

    def _advance(
        self, rows: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursors by `sizes` bytes. Return the rows that stay in bounds and their start offsets."""
        starts = self._position[rows]
        sizes = np.broadcast_to(sizes, rows.shape)
        in_bounds = (sizes >= 0) & (sizes <= self._end[rows] - starts)
        self.intact[rows[~in_bounds]] = False
        self._position[rows[in_bounds]] += sizes[in_bounds]
        return rows[in_bounds], starts[in_bounds]

    def _longs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zigzag = np.zeros(len(self.intact), np.uint64)
        pending_rows = rows
        for shift in range(0, 70, 7):
            pending_rows, starts = self._advance(pending_rows, 1)
            zigzag[pending_rows] |= (self._bytes[starts] & 127).astype(
                np.uint64
            ) << np.uint64(shift)
            pending_rows = pending_rows[self._bytes[starts] > 127]
            if len(pending_rows) == 0:
                break
        self.intact[pending_rows] = False
        rows = rows[self.intact[rows]]
        return rows, (zigzag[rows] >> 1).astype(np.int64) ^ -(zigzag[rows] & 1).astype(
            np.int64
        )

    def _choices(self, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        rows, indexes = self._longs(rows)
        in_range = (indexes >= 0) & (indexes < count)
        self.intact[rows[~in_range]] = False
        return rows[in_range], indexes[in_range]

    def _skip_blocks(self, item_types: list, rows: np.ndarray) -> None:
        """Skip an array or map, which is encoded as count-prefixed blocks terminated by an empty block."""
        remaining_items = np.zeros(len(self.intact), np.int64)
        while True:
            block_start_rows, counts = self._longs(rows[remaining_items[rows] == 0])
            remaining_items[block_start_rows] = counts.clip(0)
            # A negative count is followed by the block's size in bytes.
            self._advance(*self._longs(block_start_rows[counts < 0]))
            rows = np.setdiff1d(rows[self.intact[rows]], block_start_rows[counts == 0])
            active_rows = rows[remaining_items[rows] > 0]
            starts = self._position[active_rows]
            for item_type in item_types:
                self.read(item_type, active_rows[self.intact[active_rows]], "[]")
            # Zero-byte items do not advance the cursor, so the whole block can be skipped at once.
            remaining_items[active_rows] = np.where(
                self._position[active_rows] > starts,
                remaining_items[active_rows] - 1,
                0,
            )
            if len(rows) == 0:
                return

    def _slices(
        self, rows: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, pa.Array]:
        rows, starts = self._advance(rows, sizes)
        # Split the batch buffer at the start and end of every slice; the odd-indexed segments are the requested slices.
        offsets = np.concatenate(
            [[0], np.column_stack([starts, self._position[rows]]).ravel()]
        )
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            2 * len(rows),
            [None, pa.py_buffer(offsets), self._buffer],
        )
        return rows, segments.take(np.arange(1, len(segments), 2)).cast(pa.binary())
