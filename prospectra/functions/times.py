"""UTC day and hour truncation and strict date parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prospectra.functions.expressions import ColumnOrName
from prospectra.functions.text import extract_full_match

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, or return null if it is invalid."""
    return extract_full_match(text, _DATE).try_cast("date")


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, or return null if it is invalid."""
    return F.concat(extract_full_match(text, f"{_DATE} {_TIME}"), F.lit("Z")).try_cast(
        "timestamp"
    )


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, including its UTC offset."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ssXXX")
