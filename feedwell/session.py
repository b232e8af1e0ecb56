"""SparkSession setup and helpers for checkpointing, caching, metrics and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# These settings can only be applied at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single pipeline run exceeds the default codegen cache size of 100 classes. Disabling
    # per-session class loaders also lets streaming and batch jobs share generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Not needed for job correctness, but without them JSON type reports skip values with duplicate keys.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings``, applying recommended defaults to unset keys."""
    builder = SparkSession.builder.appName("feedwell")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. A lock serializes overrides across threads."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jconf.filesMaxPartitionBytes()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedwell-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/feedwell/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet for column pruning and accurate size stats."""
    spark = rows.sparkSession
    path = new_folder(spark, "spill")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_with_metrics[T](
    action: Callable[[DataFrame], T], rows: DataFrame, **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Run an action and return its result with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return action(rows.observe(observation, *metric_exprs)), observation.get


def run_with_row_count[T](
    action: Callable[[DataFrame], T], rows: DataFrame
) -> tuple[T, int]:
    """Run an action and return its result with the row count observed in the same pass."""
    result, metrics = run_with_metrics(action, rows, row_count=count("*"))
    return result, metrics["row_count"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def side_by_side[T](spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run a few independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure, so no write is left running.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
