"""Filtered lookups with row limits, run individually or batched over many thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, shiftright

from feedwell.operators.ranking import top_k_per_group
from feedwell.operators.skew import skew_join

_VALUE_BITS = 32


class NotFound(LookupError):
    """Raised when a search matches no rows."""


def where_equal(df: DataFrame, field: str, value: str) -> DataFrame:
    """Return rows where ``field`` equals ``value`` exactly, including case and whitespace."""
    return df.where(col(field) == lit(value))


def where_above(df: DataFrame, field: str, threshold: int) -> DataFrame:
    """Return rows where the numeric ``field`` is strictly greater than ``threshold``."""
    return df.where(col(field) > threshold)


def check_limit(limit: int) -> None:
    """Raise ``ValueError`` if ``limit`` is less than 1."""
    if limit < 1:
        raise ValueError(f"the limit must be at least 1, not {limit}")


def limit_by_id(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, ordered by ``_id`` to make the result deterministic."""
    check_limit(limit)
    return df.orderBy("_id").limit(limit)


def require_match(result: DataFrame, description: str) -> DataFrame:
    """Return a search result, or raise ``NotFound`` if it is empty."""
    if result.isEmpty():
        raise NotFound(f"found no {description}")
    return result


def _ancestor_spans(value: Column) -> Column:
    """Explode a 32-bit value into its path in a binary tree where node n has children 2n, 2n + 1.

    A value exceeds a threshold if and only if it branches right where their paths diverge. Values
    are therefore indexed by their odd nodes, and thresholds look up the right siblings of their
    even nodes, so each matching pair joins on exactly one node. This turns an inequality join
    into an equi-join whose sides can be pre-aggregated.
    """
    leaf = value.cast("bigint") + (2 ** (_VALUE_BITS - 1) + 2**_VALUE_BITS)
    return explode(array(*[shiftright(leaf, level) for level in range(_VALUE_BITS)]))


def _index_by_span(df: DataFrame, field: str) -> DataFrame:
    return df.withColumn("_span", _ancestor_spans(col(field))).where(
        col("_span") % 2 == 1
    )


def _spans_above(thresholds: DataFrame) -> DataFrame:
    spans = thresholds.withColumn("_span", _ancestor_spans(col("threshold")))
    return spans.where(col("_span") % 2 == 0).withColumn("_span", col("_span") + 1)


def count_above(df: DataFrame, field: str, thresholds: DataFrame) -> DataFrame:
    """Count the rows above each distinct ``threshold`` as ``matches``, omitting zero counts."""
    per_value = df.groupBy(field).count()
    per_span = (
        _index_by_span(per_value, field)
        .groupBy("_span")
        .agg(F.sum("count").alias("count"))
    )
    joined = skew_join(_spans_above(thresholds), per_span, ["_span"])
    return joined.groupBy("threshold").agg(F.sum("count").alias("matches"))


def first_above(
    df: DataFrame,
    field: str,
    thresholds: DataFrame,
    limit: int,
    max_thresholds: int | None = None,
) -> DataFrame:
    """Return the first rows by ``_id`` above each distinct ``threshold``, with their ``position``.

    Passing ``max_thresholds``, an upper bound on the threshold count, may skip hot key detection.
    """
    per_value = top_k_per_group(df, [field], ["_id"], limit)
    per_span = top_k_per_group(
        _index_by_span(per_value, field), ["_span"], ["_id"], limit
    )
    joined = skew_join(
        _spans_above(thresholds), per_span, ["_span"], row_count=max_thresholds
    )
    return top_k_per_group(joined.drop("_span"), ["threshold"], ["_id"], limit)
