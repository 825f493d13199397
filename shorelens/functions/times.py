"""Camera timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The ISO 8601 datetime and UTC offset formats accepted by the search index.
_DATETIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,3})?"
)
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_time(text_col: str) -> Column:
    """Parse a camera timestamp string, returning null if it is invalid.

    Accepts `yyyy-MM-ddTHH:mm:ss` with up to three fractional digits and an optional `Z`, `+HH:MM` or `-HH:MM` offset
    (default UTC), or 13-digit epoch milliseconds. Leading and trailing characters are not allowed.
    """
    offset_minutes = f"try_cast(substr({text_col}, -5, 2) AS bigint) * 60 + try_cast(right({text_col}, 2) AS bigint)"
    return F.expr(rf"""CASE
        WHEN {text_col} RLIKE r'{_DATETIME_PATTERN}Z\z' THEN try_cast({text_col} AS timestamp_ltz)
        WHEN {text_col} RLIKE r'{_DATETIME_PATTERN}\z' THEN try_cast({text_col} || 'Z' AS timestamp_ltz)
        WHEN {text_col} RLIKE r'{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN timestamp_micros(
            unix_micros(try_cast(left({text_col}, length({text_col}) - 6) || 'Z' AS timestamp_ltz))
            - if(substr({text_col}, -6, 1) = '-', -60000000, 60000000) * ({offset_minutes}))
        WHEN {text_col} RLIKE r'^\d{{13}}\z' THEN timestamp_millis(try_cast({text_col} AS bigint))
    END""")


def time_slot_sql(time_col: str, interval: timedelta) -> str:
    """Return the SQL expression for `time_slot`. Uses integer arithmetic so that slot boundaries are exact."""
    return f"((unix_micros({time_col}) - pmod(unix_micros({time_col}), {to_micros(interval)})) DIV {to_micros(interval)})"


def time_slot(time_col: str, interval: timedelta) -> Column:
    """Return the index of the fixed-length interval that contains a timestamp, counted from the epoch."""
    return F.expr(time_slot_sql(time_col, interval))


def utc_date(time_col: str) -> Column:
    return F.expr(f"date_from_unix_date({time_slot_sql(time_col, DAY)})")


def utc_week_start(time_col: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(time_col), "week")


def utc_hour_start(time_col: str) -> Column:
    return F.expr(f"timestamp_seconds({time_slot_sql(time_col, HOUR)} * 3600)")


def utc_hour_of_day(time_col: str) -> Column:
    return F.expr(f"CAST(pmod({time_slot_sql(time_col, HOUR)}, 24) AS int)")


def elapsed_units(
    start_col: str, end_col: str, unit: timedelta = timedelta(microseconds=1)
) -> Column:
    """Return the number of units from `start_col` to `end_col`, rounded down. Negative if the end is earlier."""
    diff_micros = f"(unix_micros({end_col}) - unix_micros({start_col}))"
    return F.expr(
        f"({diff_micros} - pmod({diff_micros}, {to_micros(unit)})) DIV {to_micros(unit)}"
    )
