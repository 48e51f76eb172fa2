"""Strict date parsing and formatting for the catalogue. Invalid values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    expr,
    extract,
    hour,
    lit,
    minute,
    timestamp_add,
    unix_date,
    unix_micros,
    when,
)

_DATE_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = rf"\A{_DATE_REGEX}\z"
_UTC_TIME_PATTERN = (
    rf"\A{_DATE_REGEX}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{3}})?Z\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]+\z"

UTC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def _parse_timestamp_if_matches(text: Column, pattern: str) -> Column:
    # The cast alone would accept padding, short fields, trailing text and the year 0.
    return when(text.rlike(rf"\A(?!0000){pattern}"), text).try_cast("timestamp_ntz")


def parse_day(text: Column) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format as a timestamp at midnight."""
    return _parse_timestamp_if_matches(text, DATE_PATTERN)


def parse_epoch_millis(text: Column) -> Column:
    """Parse a string of epoch milliseconds as a timestamp within the years 1 to 9999."""
    millis = when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")
    valid_millis = when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    return timestamp_add("MILLISECOND", valid_millis, _epoch())


def parse_instant(text: Column) -> Column:
    """Parse a timestamp in either export format: epoch milliseconds or ISO 8601 UTC with a Z suffix."""
    return coalesce(
        _parse_timestamp_if_matches(text, _UTC_TIME_PATTERN), parse_epoch_millis(text)
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return epoch microseconds. Avoids `timestamp_diff`, which is affected by session time zone DST gaps."""
    minutes = (
        unix_date(timestamp.cast("date")).cast("long") * 24 + hour(timestamp)
    ) * 60 + minute(timestamp)
    return minutes * 60_000_000 + (extract(lit("SECOND"), timestamp) * 1_000_000).cast(
        "long"
    )


def to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC `timestamp_ntz`, regardless of the session time zone."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())


def utc_now() -> Column:
    return to_utc(current_timestamp())


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids `date_trunc`, which is affected by session time zone DST gaps."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def _epoch() -> Column:
    return expr("timestamp_ntz'1970-01-01 00:00:00'")
