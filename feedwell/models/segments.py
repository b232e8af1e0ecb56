"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
)

from feedwell.functions.times import SECONDS_PER_DAY, period_number
from feedwell.session import checkpoint, run_with_metrics, side_by_side

_MIN_STDDEV = 1e-9


def segment_customers(
    purchases: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each customer's idle days, purchase count, revenue and ``segment``.

    The three features are standardised, the last two on a log scale. K-means can converge to a
    poor local optimum, so the best of ``num_runs`` runs is used. Segments are numbered in
    descending order of revenue.
    """
    totals = purchases.groupBy("customer_id").agg(
        F.max(period_number(col("event_time"), SECONDS_PER_DAY)).alias("last_day"),
        count("*").alias("purchases"),
        F.sum("total_amount").alias("revenue"),
    )
    features = [col("last_day"), log("purchases"), log("revenue")]
    customers, stats = run_with_metrics(
        checkpoint,
        totals,
        last_day=F.max("last_day"),
        means=array(*map(avg, features)),
        spreads=array(*map(stddev_pop, features)),
    )
    idle_days = (
        (lit(stats["last_day"]) - col("last_day")).cast("int").alias("idle_days")
    )
    output_columns = ["customer_id", idle_days, "purchases", "revenue"]
    scaled = [
        (feature - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)
        for feature, mean, stddev in zip(
            features, stats["means"], stats["spreads"], strict=True
        )
    ]
    points = customers.withColumn("features", array_to_vector(array(*scaled)))

    # MLlib fails if it finds fewer than k distinct initial centroids.
    k = points.select("features").distinct().limit(num_segments).count()
    if k < 2:
        return customers.select(*output_columns, lit(1).alias("segment"))
    estimators = (
        KMeans(k=k, initSteps=k, seed=seed, maxIter=30, tol=0.01)
        for seed in range(num_runs)
    )
    fit_tasks = [partial(estimator.fit, points) for estimator in estimators]
    best_model = min(
        side_by_side(points.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    revenues = [centroid[-1] for centroid in best_model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(revenues)), key=lambda cluster: -revenues[cluster]
    )
    segment = array_position(lit(clusters_by_revenue), col("prediction")).cast("int")
    return best_model.transform(points).select(
        *output_columns, segment.alias("segment")
    )
