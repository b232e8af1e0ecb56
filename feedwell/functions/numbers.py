"""Validation and parsing of numeric strings.

Spark's casts accept values that the feed rules reject (``'1d'``, hexadecimal floats) and reject
values they accept (``'12.75'`` as an integer), so a regex validates and the cast only converts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring_index, try_divide, when

# A plain decimal with no exponent, optionally surrounded by ASCII whitespace.
PLAIN_DECIMAL_PATTERN = r"\A\s*[+-]?[0-9]+(?:\.[0-9]*)?\s*\z"
# A decimal with an optional exponent, NaN or infinity (case-insensitive).
NUMBER_PATTERN = (
    r"(?i)\A\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?"
    r"|nan|[+-]?inf(?:inity)?)\s*\z"
)


def int_value(text: Column) -> Column:
    """Truncate a plain decimal toward zero; null for other input or on 32-bit overflow."""
    return when(
        text.rlike(PLAIN_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def is_number(text: Column) -> Column:
    """Check whether the text is a floating-point literal, including NaN and infinity."""
    return text.rlike(NUMBER_PATTERN)


def to_count(text: Column) -> Column:
    """Convert an already validated plain decimal to a bigint, truncating toward zero."""
    return substring_index(text, ".", 1).try_cast("bigint")


def to_double(text: Column) -> Column:
    """Convert an already validated number to the nearest double."""
    return text.try_cast("double")


def is_finite(value: Column) -> Column:
    """Check that the value is not NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0 so they do not propagate through sums."""
    return when(is_finite(value), value).otherwise(0.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
