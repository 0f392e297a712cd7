"""Timestamp helpers. The library uses TIMESTAMP_NTZ, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_PARTS = ("year", "month", "day", "hour")

# Accepted timestamp formats: a date, optionally followed by a time and an optional UTC offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_OFFSET_PATTERN = r"Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}({_TIME_PATTERN}({_OFFSET_PATTERN})?)?\z"


def parse_posting_time(text: Column) -> Column:
    """Parse an ISO-style string into a UTC timestamp, returning null if it is invalid.

    The time defaults to midnight and the offset to UTC. Other formats are rejected because they
    can be ambiguous: '03/07/2024' could be in March or July.
    """
    iso_text = F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text)
    offset = F.coalesce(
        F.regexp_substr(iso_text, F.lit(r"[+-]\d\d:\d\d\z")), F.lit("00:00")
    )
    # The cast parses the local time, ignores the offset and returns null for nonexistent dates.
    return iso_text.try_cast("timestamp_ntz") - offset.cast("interval hour to minute")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the year, month (1-12), day of month and hour (0-23) columns, keyed by name."""
    parts = (
        F.year(timestamp),
        F.month(timestamp),
        F.dayofmonth(timestamp),
        F.hour(timestamp),
    )
    return dict(zip(CALENDAR_PARTS, parts))
