"""Strict RFC 4180 CSV parsing with regular expressions.

Spark's CSV reader tolerates malformed quoting and binds columns by position. Neither suits camera files: each file
has its own header, and a single error quarantines the whole file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?>{_QUOTED_FIELD_PATTERN}|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_NEXT_RECORD_PATTERN = (
    rf"(?s)\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_RECORD_PATTERN}(?=\r?\n|\z)|.++)"
)


def records(content: str) -> Column:
    """Split file content into raw records, dropping line terminators, empty lines and the byte-order mark.

    A record with malformed quoting has no reliable end, so it consumes the remaining text and is always the last.
    """
    return F.expr(f"regexp_extract_all({content}, r'{_NEXT_RECORD_PATTERN}', 1)")


def first_record(content: str) -> Column:
    """Return the first raw record without parsing the rest, or an empty string if the file has none."""
    return F.expr(f"regexp_extract({content}, r'{_NEXT_RECORD_PATTERN}', 1)")


def has_valid_quoting(record: str) -> Column:
    """Return false for an unclosed quote, a quote inside an unquoted field, or text after a closing quote."""
    return F.expr(
        rf"""NOT contains({record}, '"') OR {record} RLIKE r'\A{_RECORD_PATTERN}\z'"""
    )


def split_raw_fields(record: str) -> Column:
    """Split a record into raw fields, preserving their quotes. Assumes valid quoting."""
    return F.expr(_split_raw_fields_sql(record))


def parse_fields(record: str) -> Column:
    """Parse a record into unquoted field values. Assumes valid quoting."""
    return F.expr(
        f"transform({_split_raw_fields_sql(record)}, field -> {_unquote_sql('field')})"
    )


def unquote(field: str) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    return F.expr(_unquote_sql(field))


def all_have_field_count(raw_records: str, expected_count: str) -> Column:
    """Check that every record has `expected_count` fields. Assumes valid quoting."""
    unquoted_count = "octet_length(record) - octet_length(replace(record, ',')) + 1"
    field_count = f"""if(contains(record, '"'), size({_split_raw_fields_sql("record")}), {unquoted_count})"""
    return F.expr(f"forall({raw_records}, record -> {field_count} = {expected_count})")


def _split_raw_fields_sql(record: str) -> str:
    quote_aware_split = rf"""regexp_extract_all({record} || ',', r'\G({_QUOTED_FIELD_PATTERN}|[^",]*+),', 1)"""
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _unquote_sql(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
