"""Avro encoding in the schema registry wire format: a zero magic byte, a 4-byte big-endian schema id, then one record.

Spark's `to_avro` and `from_avro` need an extra package and take one schema per column, but a topic mixes versions.
This module compiles a schema into built-in SQL expressions for encoding; see `avro_reader` for decoding.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_HEADER_BYTES = 5


@dataclass(frozen=True)
class WriterSchema:
    """A parsed Avro record schema and its schema registry id."""

    schema_id: int
    definition: dict


def leaf_field_types(avro_type: str | list | dict, path: str = "") -> dict[str, str]:
    """Map the dotted path of each leaf field in a schema to its type, ignoring nullability."""
    match avro_type:
        case ["null", value_type] | [value_type, "null"]:
            return leaf_field_types(value_type, path)
        case {"type": "record", "fields": fields}:
            nested_types = (
                leaf_field_types(field["type"], f"{path}.{field['name']}")
                for field in fields
            )
            return {
                name: leaf_type
                for types in nested_types
                for name, leaf_type in types.items()
            }
        case {"type": base_type}:
            return leaf_field_types(
                "string" if base_type == "enum" else base_type, path
            )
    return {path.removeprefix("."): str(avro_type)}


def frame_schema_id(value: str) -> Column:
    """Extract the schema id from a value's header, or return null if the value is not framed."""
    is_framed = (
        f"length({value}) >= {FRAME_HEADER_BYTES} AND substr({value}, 1, 1) = X'00'"
    )
    return F.expr(
        f"CASE WHEN {is_framed} THEN CAST(conv(hex(substr({value}, 2, 4)), 16, 10) AS bigint) END"
    )


def encode_record(schema: WriterSchema, field_exprs: Mapping[str, str]) -> Column:
    """Encode the SQL expressions in `field_exprs` as a framed Avro record, in schema field order.

    Nested fields are keyed as `outer.inner`. An optional field without an expression is encoded as null.
    The result is null if any required value is null.
    """
    header = f"X'00{schema.schema_id:08X}'"
    return F.expr(
        f"concat({header}, {_encode_fields(schema.definition, '', field_exprs)})"
    )


def _encode_fields(
    record_schema: dict, prefix: str, field_exprs: Mapping[str, str]
) -> str:
    parts = ["X''"]
    for field in record_schema["fields"]:
        path = prefix + field["name"]
        avro_type = field["type"]
        if path in field_exprs:
            parts.append(_encode_value(avro_type, field_exprs[path], path, field_exprs))
        elif isinstance(avro_type, list) and "null" in avro_type:
            parts.append(_encode_union_index(avro_type.index("null")))
        else:
            raise ValueError(f"No value is given for the required Avro field {path}")
    return f"concat({', '.join(parts)})"


def _encode_value(
    avro_type: str | list | dict, value: str, path: str, field_exprs: Mapping[str, str]
) -> str:
    match avro_type:
        case "string" | "bytes":
            return f"concat({_encode_varint(f'(2L * octet_length({value}))')}, CAST({value} AS binary))"
        case "int" | "long":
            return _encode_varint(
                f"(shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63))"
            )
        case "float":
            bits = (
                f"int(reflect('java.lang.Float', 'floatToRawIntBits', float({value})))"
            )
            # Spark cannot reverse binary values, so round-trip through Latin-1, where each byte is one character.
            big_endian = (
                f"decode(unhex(lpad(hex({bits} & 4294967295), 8, '0')), 'ISO-8859-1')"
            )
            return f"CASE WHEN {value} IS NOT NULL THEN encode(reverse({big_endian}), 'ISO-8859-1') END"
        case ["null", value_type] | [value_type, "null"]:
            non_null_expr = f"concat({_encode_union_index(avro_type.index(value_type))}, {_encode_value(value_type, value, path, field_exprs)})"
            return f"if({value} IS NULL, {_encode_union_index(avro_type.index('null'))}, {non_null_expr})"
        case {"type": "record"}:
            return _encode_fields(avro_type, f"{path}.", field_exprs)
        case {"type": "enum", "symbols": symbols}:
            cases = " ".join(
                f"WHEN '{symbol}' THEN {_encode_union_index(index)}"
                for index, symbol in enumerate(symbols)
            )
            return f"CASE {value} {cases} END"
        case {"type": base_type}:
            return _encode_value(base_type, value, path, field_exprs)
    raise ValueError(
        f"The Avro field {path} has the type {avro_type!r}, which cannot be written"
    )


def _encode_union_index(index: int) -> str:
    return _encode_varint(f"{2 * index}L")


def _encode_varint(unsigned: str) -> str:
    """Build SQL for a varint: 7 bits per byte, low bits first, with the continuation bit set on all but the last."""
    shifted_values = f"filter(transform(sequence(0, 63, 7), shift -> shiftrightunsigned({unsigned}, shift)), rest -> rest <> 0)"
    byte_expr = "unhex(hex(if(rest BETWEEN 0 AND 127, rest, rest & 127 | 128)))"
    multi_byte_expr = f"aggregate({shifted_values}, X'', (encoded, rest) -> concat(encoded, {byte_expr}))"
    return f"if({unsigned} & -128 = 0, binary(chr({unsigned})), {multi_byte_expr})"
