"""Extract paths and query parameters from access log URLs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    substring_index,
    try_url_decode,
    when,
)

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def extract_path(url: Column) -> Column:
    """Return the URL without its query string."""
    return substring_index(url, "?", 1)


def extract_section(path: Column) -> Column:
    """Return the first path segment, e.g. ``/product`` for ``/product/P1``."""
    return substring_index(path, "/", 2)


def extract_query_param(url: Column, name: str) -> Column:
    """Return the undecoded value of the first ``name=value`` parameter; empty if it is missing."""
    return regexp_extract(url, rf"(?s)\A[^?]*+\?(?:.*?&)??{re.escape(name)}=([^&]*)", 1)


def form_decode(value: Column) -> Column:
    """Decode ``+`` and ``%XX``; null for a malformed escape or invalid UTF-8.

    Spark's decoder silently replaces invalid bytes with U+FFFD. They are detected by decoding
    a copy in which every U+FFFD from the original input has been masked.
    """
    masked = regexp_replace(value, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    has_malformed_escape = value.rlike("%(?![0-9A-Fa-f]{2})")
    has_invalid_utf8 = try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return when(~has_malformed_escape & ~has_invalid_utf8, try_url_decode(value))
