"""Global and per-group top-k selection, and quantile scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number, when

from feedwell.operators.frames import explode_entries
from feedwell.operators.ordered import OrderedGroups
from feedwell.session import checkpoint, run_with_row_count


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with their ``position``. The limit is applied before ranking."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``position``, for a small ``k``.

    Spark applies the limit to each input partition before the shuffle, so a hot group shuffles at
    most ``k`` rows per partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def get_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest ``k`` for which Spark applies a window group limit before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def bottom_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: Column
) -> DataFrame:
    """Like ``top_k_per_group`` in ascending order, but ``k`` can be any size and vary by group."""
    ranked = OrderedGroups.of(df, keys, order_by).numbered("position").rows
    return ranked.where(col("position") <= k).withColumn(
        "position", col("position").try_cast("int")
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` for each measure. Measures must be non-null exact numerics.

    A score is ``1 + floor(levels * lower / total)``, where ``lower`` counts the rows with a smaller
    value, so ties get the same score. Only the quantile boundaries are computed, using a cumulative
    count over the distinct values; the input rows are never sorted.
    """
    df, row_count = run_with_row_count(checkpoint, df)
    decimal_measures = {
        name: value.cast("decimal(38,6)") for name, value in measures.items()
    }
    unpivoted = df.select(explode_entries(decimal_measures, "measure", "value"))
    value_counts = unpivoted.groupBy("measure", "value").count()
    ordered = OrderedGroups.of(
        value_counts, ["measure"], ["value"], row_count=row_count
    )

    def to_quantile(count_expr: str) -> Column:
        return expr(f"{levels} * ({count_expr}) div {max(row_count, 1)}")

    cumulative = ordered.running_total("through", col("count")).rows
    steps = cumulative.withColumn(
        "rise", to_quantile("through") - to_quantile("through - count")
    )
    scores = {name: lit(1) for name in measures}
    for step in steps.where(col("rise") > 0).collect():
        scores[step.measure] += when(
            measures[step.measure] > step.value, step.rise
        ).otherwise(0)
    return df.withColumns(scores)
