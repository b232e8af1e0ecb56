"""Detect hot keys and salt them to mitigate data skew in joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedwell.operators.frames import is_broadcastable
from feedwell.session import get_shuffle_partitions

# Keys with a row count at or below this session setting are not worth salting.
HOT_KEY_ROWS_CONF = "spark.feedwell.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

SALT = "_salt"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count a key must exceed to be considered hot, regardless of table size."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have more rows than the average shuffle partition.

    By definition, there are fewer hot keys than shuffle partitions, regardless of table size. Keys
    are identified by hash; a collision only causes a regular key to be treated as hot. ``salts``
    holds each key's salt count, proportional to its size, totaling at most four per partition.
    """

    salts: Mapping[int, int]
    ways: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        weight: Column | None = None,
    ) -> HotKeys:
        """Detect hot keys by counting rows per key. A small enough ``row_count`` skips the scan.

        If ``weight`` is given, each row counts as that many rows.
        """
        spark = df.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        threshold = get_hot_key_threshold(spark)
        if row_count is not None and row_count <= threshold:
            return cls({}, num_partitions)
        count_expr = F.count("*") if weight is None else F.sum(weight)
        key_counts = df.groupBy(xxhash64(*keys).alias("hash")).agg(
            count_expr.alias("count")
        )
        avg_partition_rows = key_counts.agg(F.sum("count") / num_partitions).scalar()
        hot_keys = key_counts.where(
            col("count") > greatest(avg_partition_rows, lit(threshold))
        )
        salt_estimates = hot_keys.select(
            "hash", 2 * col("count") / avg_partition_rows
        ).collect()
        return cls(
            {
                key: min(2 ** math.ceil(math.log2(n)), num_partitions)
                for key, n in salt_estimates
            },
            num_partitions,
        )

    def __bool__(self) -> bool:
        return bool(self.salts)

    @property
    def copies(self) -> int:
        """Upper bound on the rows that ``replicate`` adds to a table with one row per key."""
        return sum(self.salts.values())

    def contains(self, keys: Sequence[str]) -> Column:
        """Check whether a row's key is hot."""
        return xxhash64(*keys).isin(list(self.salts))

    def _salt_count(self, keys: Sequence[str]) -> Column:
        count_expr = lit(1)
        for salt_count in set(self.salts.values()):
            hashes = [key for key, count in self.salts.items() if count == salt_count]
            count_expr = when(xxhash64(*keys).isin(hashes), salt_count).otherwise(
                count_expr
            )
        return count_expr

    def salt(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Distribute each hot key's rows over its salt values, deterministically across retries."""
        salt_value = pmod(F.hash(*df.columns), self._salt_count(keys))
        return df.withColumn(SALT, when(self.contains(keys), salt_value).otherwise(0))

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each hot key's rows once per salt value."""
        return df.withColumn(
            SALT, explode(sequence(lit(0), self._salt_count(keys) - 1))
        )

    def join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting the hot keys of ``left``."""
        if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
            raise TypeError(
                f"{keys} would hash differently, as their types differ between sides"
            )
        if not self:
            return left.join(right, list(keys), how)
        joined = self.salt(left, keys).join(
            self.replicate(right, keys), [*keys, SALT], how
        )
        return joined.drop(SALT)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Detect the hot keys of ``left`` and salt them when joining to ``right``.

    ``left`` is evaluated twice, unless ``row_count``, an upper bound, rules out hot keys.
    """
    return HotKeys.find(left, keys, row_count).join(left, right, keys, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_count: int,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join to a narrow lookup table of known size, by broadcast if small, else by ``skew_join``."""
    if is_broadcastable(lookup_count):
        return df.join(broadcast(lookup_df), list(keys), how)
    return skew_join(df, lookup_df, keys, how, row_count)
