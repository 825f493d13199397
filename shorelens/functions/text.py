"""Line splitting and normalization for free text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text_col: str) -> Column:
    """Split text on LF or CRLF. Empty lines are kept, but a trailing newline does not add one."""
    return F.expr(
        rf"regexp_extract_all({text_col}, r'\G(?!\z)([^\n]*?)(?:\r?\n|\z)', 1)"
    )


def normalize_location(location_col: str) -> Column:
    """Normalize a location name: trim spaces, apply Unicode NFC and convert to lowercase."""

    @F.arrow_udf("string")
    def compose_and_lower(texts: pa.Array) -> pa.Array:
        # Spark has no Unicode normalization. Cardinality is low, so convert each distinct value once per batch.
        encoded = texts.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", text).lower()
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, texts.type).take(encoded.indices)

    return compose_and_lower(F.expr(f"trim({location_col})"))
