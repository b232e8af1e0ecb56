"""String helpers for lines, file names and tag lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
)

# The lookbehind avoids rescanning a long run of inner whitespace once per character.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"(?U)\S")


def normalize_newlines(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def split_on_newlines(text: Column) -> Column:
    """Split the text into lines on LF, CRLF or CR."""
    return split(normalize_newlines(text), "\n")


def split_part(text: Column, separator: str, part_number: int) -> Column:
    """Return the n-th delimited part (1-based; negative numbers count from the end).

    Works on bytes without building an array, so it is much cheaper than ``split``. The text must
    have at least that many parts.
    """
    return substring_index(
        substring_index(text, separator, part_number),
        separator,
        -1 if part_number > 0 else 1,
    )


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the part of a path before the last slash; empty if there is no slash."""
    return regexp_extract(path, "(?s)(.*)/", 1)


def distinct_tags(hashtags: Column) -> Column:
    """Lowercase and deduplicate a post's hashtags, dropping null and empty values."""
    return array_distinct(transform(F.filter(hashtags, lambda tag: tag != ""), lower))
