"""Parse access logs in Combined Log Format:

``ip - user [time] "method url protocol" status bytes "referrer" "agent"``
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from feedwell.functions.numbers import int_value
from feedwell.functions.text import split_part
from feedwell.functions.times import log_time
from feedwell.functions.urls import extract_path
from feedwell.operators.frames import with_columns_computed_once

# Matches a well-formed line. The only capture group spans the timestamp through the byte count.
_LOG_LINE_PATTERN = (
    r'\A[^ ]+ [^ ]+ [^ ]+ \[([^\]]+\] "[A-Z]+ [^ "]+ [^ "]+" [^ ]+ [^ ]+)'
    r' "[^"]*" "[^"]*"\z'
)


def parse_event_time(line: Column) -> Column:
    """Parse the event time from a log line, returning null if the line is malformed."""
    return log_time(substring_index(regexp_extract(line, _LOG_LINE_PATTERN, 1), "]", 1))


def split_lines(logs: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the fields of ``log`` as strings, all null for a malformed line.

    The regex runs once per line. A matching line has its delimiters in known positions, so each
    field is extracted with byte-level substring operations, and only if it is used downstream.
    """
    line, request = col("log"), col("_request")
    well_formed = coalesce(request != "", lit(False))
    fields = {
        "ip": substring_index(line, " ", 1),
        "customer_id": nullif(split_part(line, " ", 3), lit("-")),
        "timestamp": substring_index(request, "]", 1),
        "method": substring_index(split_part(request, " ", -5), '"', -1),
        "url": split_part(request, " ", -4),
        "status": split_part(request, " ", -2),
        "bytes": substring_index(request, " ", -1),
        "referrer": split_part(line, '"', -4),
        "agent": split_part(line, '"', -2),
    }
    return with_columns_computed_once(
        logs, _request=regexp_extract(line, _LOG_LINE_PATTERN, 1)
    ).select(
        *logs.columns,
        well_formed.alias("well_formed"),
        *[when(well_formed, value).alias(name) for name, value in fields.items()],
    )


def parse_lines(logs: DataFrame) -> DataFrame:
    """Like ``split_lines``, with numeric ``status`` and ``bytes``, plus ``event_time`` and ``path``."""
    raw_fields = split_lines(logs).withColumnRenamed("status", "_status")
    typed = with_columns_computed_once(
        raw_fields,
        event_time=log_time(col("timestamp")),
        status=int_value(col("_status")),
    )
    return typed.drop("_status").withColumns(
        {
            "bytes": int_value(col("bytes")).cast("bigint"),
            "path": extract_path(col("url")),
        }
    )


def hits(logs: DataFrame, containing: str | None = None) -> DataFrame:
    """Return the parsed lines that have a valid event time and status. Supports streaming.

    Pass ``containing`` to filter lines by substring first, which avoids the cost of parsing the
    rest.
    """
    if containing is not None:
        logs = logs.where(col("log").contains(containing))
    return parse_lines(logs).where(
        col("event_time").isNotNull() & col("status").isNotNull()
    )


def is_signed_in() -> Column:
    """Return whether a hit has a customer ID."""
    return col("customer_id").isNotNull()


def is_successful() -> Column:
    """Return whether a hit has a success (2xx) or redirect (3xx) status."""
    return col("status").between(200, 399)


def is_client_error() -> Column:
    """Return whether a hit has a client error (4xx) status."""
    return col("status").between(400, 499)


def is_server_error() -> Column:
    """Return whether a hit has a server error (5xx) status."""
    return col("status").between(500, 599)
