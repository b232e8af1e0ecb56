"""The topic that carries all feeds as unkeyed UTF-8 JSON, backed by Kafka or a folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from feedwell.session import get_shuffle_partitions
from feedwell.sources.tables import Table

MESSAGE_SCHEMA = (
    "partition_no bigint, msg_offset bigint, produced_at timestamp, value binary"
)

# Limit micro-batch size so each batch of a backlog fits in the cluster's cache.
FILES_PER_BATCH = 2000
MESSAGES_PER_BATCH = 100_000_000

# monotonically_increasing_id() starts each partition's IDs at a multiple of this value.
_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for use without a broker."""

    spark: SparkSession
    path: str
    max_files_per_batch: int = FILES_PER_BATCH

    def publish(self, df: DataFrame, load: str) -> None:
        """Publish each row's ``value``. Republishing a load is a no-op.

        Existing partition and offset columns are preserved; otherwise each task writes its own
        topic partition, with offsets starting at 0. Extra columns are stored alongside the value.
        """
        defaults = {
            "partition_no": xxhash64(lit(load), spark_partition_id()),
            "msg_offset": monotonically_increasing_id() % _ROWS_PER_TASK,
            "produced_at": current_timestamp(),
        }
        missing = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        encoded_df = df.withColumns({**missing, "value": col("value").cast("binary")})
        Table(self.spark, self.path).append(encoded_df, load)

    def read(self, *extra_columns: str) -> DataFrame:
        """Read all published messages, with any extra columns given as DDL."""
        schema = ", ".join([MESSAGE_SCHEMA, *extra_columns])
        return Table(self.spark, self.path, schema).read()

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest offset."""
        return Table(self.spark, self.path, MESSAGE_SCHEMA).stream(
            self.max_files_per_batch
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, df: DataFrame, load: str) -> None:
        """Publish each row's ``value``. Delivery is at-least-once, as loads are not tracked."""
        values_df = df.select(col("value").cast("binary"))
        values_df.write.save(format="kafka", **self._options(topic=self.name))

    def read(self) -> DataFrame:
        """Read all messages still retained by the broker."""
        return from_kafka(self.spark.read.load(format="kafka", **self.reader_options()))

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest offset."""
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.reader_options())
        )

    def reader_options(self) -> dict[str, str]:
        """Return the connector's read options, which split large Kafka partitions across tasks."""
        min_partitions = str(get_shuffle_partitions(self.spark))
        return self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=min_partitions,
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


type Topic = FolderTopic | KafkaTopic


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``MESSAGE_SCHEMA``."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("produced_at"),
        "value",
    )


def open_topic(spark: SparkSession, uri: str, batch_size: int | None = None) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic.

    ``batch_size`` limits each micro-batch, in messages for Kafka and in files for a folder.
    """
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(spark, uri.rstrip("/"), batch_size or FILES_PER_BATCH)
    options = {"maxOffsetsPerTrigger": str(batch_size or MESSAGES_PER_BATCH)}
    return KafkaTopic(spark, parts.netloc, parts.path.strip("/"), options)
