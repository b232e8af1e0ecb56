"""Small DataFrame helpers."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

MOST_BROADCAST_ROWS = 100_000


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_entries(entries: Mapping[object, Column], key: str, value: str) -> Column:
    """Explode a mapping into one row per entry, with columns named by ``key`` and ``value``."""
    pairs = [struct(lit(k).alias(key), v.alias(value)) for k, v in entries.items()]
    return inline(array(*pairs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Sum all non-key columns per key across DataFrames, using 0 where one has no rows for a key.

    Replaces a chain of outer joins with a single shuffle. Partial aggregation avoids key skew.
    """
    unioned = union_all(dfs)
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in unioned.drop(key).columns
    ]
    return unioned.groupBy(key).agg(*sums)


def single_row(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    literals = [lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*literals)


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parse results, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that uses it, but cannot do so across
    a generator. Passing the results through a single-row generator therefore prevents
    re-evaluation. Filters on other columns are still pushed down to the scan.
    """
    temp_names = {name: f"_held_{name}" for name in columns}
    computed = rows.withColumns(
        {temp_names[name]: column for name, column in columns.items()}
    )
    results = struct(*[col(temp_names[name]).alias(name) for name in columns])
    return computed.select("*", inline(array(results))).drop(*temp_names.values())


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions to use the cluster, before expensive per-row work.

    A scan with at least half as many partitions as there are cores is never shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() < num_cores
        else rows
    )


def is_broadcastable(row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast threshold for narrow rows."""
    return row_count <= MOST_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the threshold."""
    return broadcast(rows) if is_broadcastable(row_count) else rows


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left side's keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def flatten(rows: DataFrame) -> DataFrame:
    """Flatten rows for display: join arrays with commas and expand structs into their fields."""
    columns = []
    for field in rows.schema:
        if isinstance(field.dataType, ArrayType):
            columns.append(array_join(field.name, ",").alias(field.name))
        elif isinstance(field.dataType, StructType):
            columns.append(col(f"{field.name}.*"))
        else:
            columns.append(col(field.name))
    return rows.select(*columns)
