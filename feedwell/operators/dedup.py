"""Skew-resistant deduplication.

A window partitioned by the key would send all of its duplicates to one task. Using an aggregate
instead means each input partition shuffles only one row per key. Null keys compare as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, min_by, struct


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_kept")
    )
    return deduplicated.select(*keys, "_kept.*").select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``. Supports streaming in update mode."""
    return _deduplicate(df, keys, order, min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Supports streaming in update mode."""
    return _deduplicate(df, keys, order, max_by)


def find_duplicate_ids(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the ID, a struct of the ``order`` columns, of every row except the first per key.

    The ``order`` columns must uniquely identify a row. Joining on that ID rather than the key
    distributes the duplicates of a hot key across all tasks. No other columns are read.
    """
    row_ids = df.select(*keys, struct(*order).alias("_copy"))
    first_ids = row_ids.groupBy(*keys).agg(F.min("_copy").alias("_copy"))
    return row_ids.select("_copy").join(first_ids, "_copy", "left_anti")


def mark_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag: str = "is_duplicate",
    copies: DataFrame | None = None,
) -> DataFrame:
    """Flag every row except the first per key. The ``order`` columns must uniquely identify a row.

    By default, rows are joined to the first row ID of each key, which suits narrow rows. For wide
    rows, pass the materialised result of ``find_duplicate_ids`` as ``copies``; it is much smaller.
    """
    row_id = struct(*order)
    if copies is not None:
        joined = df.join(copies, row_id == col("_copy"), "left")
        return joined.withColumn(flag, isnotnull("_copy")).drop("_copy")
    first_ids = df.groupBy(*keys).agg(F.min(row_id).alias("_winner")).select("_winner")
    joined = df.join(first_ids, row_id == col("_winner"), "left")
    return joined.withColumn(flag, col("_winner").isNull()).drop("_winner")
