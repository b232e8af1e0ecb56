"""Event time parsing and UTC calendar arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# The three supported event time formats. Years outside 1970 to 2099 are treated as invalid.
_YEAR_PATTERN = "(?:19[7-9][0-9]|20[0-9]{2})"
_MONTH_PATTERN = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_TIME_OF_DAY_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"
_PLAIN_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY_PATTERN}\z"
)
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}T{_TIME_OF_DAY_PATTERN}Z\z"
)
_LOG_TIMESTAMP_PATTERN = rf"\A[0-9]{{2}}/(?:{_MONTH_PATTERN})/{_YEAR_PATTERN}:{_TIME_OF_DAY_PATTERN} {_UTC_OFFSET_PATTERN}\z"


def plain_time(text: Column) -> Column:
    """Parse ``2025-03-09 17:05:00`` as UTC; null for any other format or an invalid date."""
    return when(
        text.rlike(_PLAIN_TIMESTAMP_PATTERN),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def iso_time(text: Column) -> Column:
    """Parse ``2025-03-09T17:05:00Z``; null for any other format or an invalid date."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def log_time(text: Column) -> Column:
    """Parse ``09/Mar/2025:17:05:00 +0100``; null for any other format or an invalid date.

    The components are rearranged for a plain cast, which is several times faster than parsing
    with a format string.
    """
    day = text.substr(1, 2)
    year = text.substr(8, 4)
    time_of_day = text.substr(13, 8)
    month = find_in_set(text.substr(4, 3), lit(_MONTH_PATTERN.replace("|", ",")))
    local_time_text = concat(
        concat_ws("-", year, month, day), lit(" "), time_of_day, lit("Z")
    )
    offset = text.substr(22, 5).try_cast("int")
    offset_seconds = (offset / 100).cast("int") * SECONDS_PER_HOUR + offset % 100 * 60
    timestamp = timestamp_seconds(
        unix_seconds(local_time_text.try_cast("timestamp")) - offset_seconds
    )
    return when(text.rlike(_LOG_TIMESTAMP_PATTERN), timestamp)


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return trunc(day, "week")


def day_start(day: date) -> Column:
    """Return midnight UTC on the given date as a timestamp literal."""
    return lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def is_late(
    event_time: Column, received_at: Column, grace_seconds: int = SECONDS_PER_HOUR
) -> Column:
    """Check whether the lag between event time and ingestion exceeds the grace period."""
    return (
        unix_micros(received_at) - unix_micros(event_time) > grace_seconds * 1_000_000
    )
