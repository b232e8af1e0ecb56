"""A compacted archive of the raw tables, partitioned by feed and ingestion date."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedwell.functions.times import day_start, utc_date
from feedwell.operators.frames import union_all
from feedwell.sources import folders
from feedwell.sources.lake import Lake

_PARTITION_COLUMNS = ("feed", "day")


@dataclass(frozen=True)
class RawArchive:
    """Archive of a lake's raw tables at ``path``. Fields outside a row's own feed are null."""

    lake: Lake
    path: str

    def write(self, day: date | None = None) -> None:
        """Archive one UTC day, or all days. Only partitions that receive rows are overwritten.

        Rebalancing writes one file for a small partition and evenly sized files for a large one.
        """
        df = self._raw_rows()
        if day is not None:
            start = day_start(day)
            end = day_start(day + timedelta(days=1))
            df = df.where((col("received_at") >= start) & (col("received_at") < end))
        writer = df.hint("rebalance", *_PARTITION_COLUMNS).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=_PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        """Read the archived rows. Filters on ``feed`` and ``day`` use partition pruning."""
        reader = self.lake.spark.read.schema(self._raw_rows().schema)
        return reader.parquet(folders.literal(self.path))

    def inventory(self) -> DataFrame:
        """Return the record count, id range and file count for each feed and day."""
        per_file = self.read().groupBy(*_PARTITION_COLUMNS, "_metadata.file_path")
        file_stats = per_file.agg(
            count("*").alias("records"),
            F.min("_id").alias("min_id"),
            F.max("_id").alias("max_id"),
        )
        return file_stats.groupBy(*_PARTITION_COLUMNS).agg(
            F.sum("records").alias("records"),
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
            count("*").alias("files"),
        )

    def _raw_rows(self) -> DataFrame:
        feeds = self.lake.raw_feeds().items()
        df = union_all(raw.withColumn("feed", lit(feed.name)) for feed, raw in feeds)
        return df.withColumn("day", utc_date(col("received_at")))
