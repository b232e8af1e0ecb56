"""Publish records from landing files to the topic.

A changed file is republished in full, including previously published records. A manifest of file
versions prevents unchanged files from being published twice.
"""

import logging
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from feedwell.functions.json_text import to_json
from feedwell.operators.frames import broadcast_if_small, union_all
from feedwell.operators.messages import encode_record
from feedwell.operators.ordered import OrderedGroups
from feedwell.operators.records import parse_file_records, filter_readable
from feedwell.plans import notices as watcher
from feedwell.session import (
    cached,
    checkpoint,
    run_with_row_count,
    get_shuffle_partitions,
    side_by_side,
    get_max_partition_bytes,
)
from feedwell.sources.files import LandingFolders
from feedwell.sources.lake import Lake, RawFeeds
from feedwell.sources.tables import Table
from feedwell.sources.topic import Topic

log = logging.getLogger(__name__)

_FILE_VERSION_KEY = ["path", "modified_at"]
_MANIFEST_SCHEMA = "path string, modified_at timestamp, run_no int, records bigint"
_INTENT_SCHEMA = "event_id bigint, path string, modified_at timestamp, file_size bigint"


@dataclass(frozen=True)
class _PublishBatch:
    """The file versions to publish in a single run."""

    name: str
    files: DataFrame
    count: int
    oldest_micros: int
    largest_bytes: int | None

    def reading_tasks(self) -> int | None:
        """Return a task count that keeps each task within the maximum partition size.

        Returns None unless the files are known to be small. By default, Spark estimates the cost
        of opening a file in megabytes, so it packs only a few small files into each task.
        """
        spark = self.files.sparkSession
        files_per_task = (
            get_max_partition_bytes(spark) // self.largest_bytes
            if self.largest_bytes
            else 0
        )
        if not files_per_task:
            return None
        return max(
            math.ceil(self.count / files_per_task), get_shuffle_partitions(spark)
        )


type _Reader = Callable[[_PublishBatch], DataFrame]


@dataclass(frozen=True)
class Publisher:
    """Publishes to ``topic`` and tracks the manifest and unreadable files in ``lake``."""

    topic: Topic
    lake: Lake

    def manifest(self) -> Table:
        """Return the manifest table: one row per published file version, with its record count."""
        return self.lake.state.table("landing_manifest", _MANIFEST_SCHEMA)

    def publish(self, records: DataFrame, load: str) -> None:
        """Publish records and report any unreadable files."""
        with cached(records):
            self._send(records, load)

    def publish_notices(self, notices: DataFrame, load: str) -> None:
        """Publish the file content from each watcher notice for a new or modified file."""
        self.publish(_rebalance_records(watcher.select_notices_to_read(notices)), load)

    def publish_gained_lines(self, notices: DataFrame, load: str) -> None:
        """Publish only the lines added in each version of a log file."""
        lines = watcher.get_new_log_lines(notices)
        self.topic.publish(lines.withColumn("value", to_json("log")).drop("log"), load)

    def ingest_folders(self, landing: LandingFolders, run_no: int | None = None) -> int:
        """Publish files whose current version is not in the manifest and return the file count."""

        def read_batch(batch: _PublishBatch) -> DataFrame:
            recent_landing = replace(landing, since_micros=batch.oldest_micros)
            files = broadcast_if_small(batch.files, batch.count)
            records = recent_landing.records(files, batch.reading_tasks())
            if landing.spool:
                return records
            return assign_delivery_partitions(
                records, batch.files, batch.count, batch.name
            )

        # Listing does not open files, so coalesce to avoid scheduling many tiny tasks.
        versions = landing.versions().coalesce(get_shuffle_partitions(landing.spark))
        return self._ingest(versions, read_batch, run_no)

    def ingest_notices(self, notices: DataFrame, run_no: int | None = None) -> int:
        """Publish each file version missing from the manifest, using its latest notice."""
        deliveries = watcher.filter_deliveries(notices)

        def read_batch(batch: _PublishBatch) -> DataFrame:
            min_modified_at = timestamp_micros(lit(batch.oldest_micros))
            recent_deliveries = deliveries.where(col("modified_at") >= min_modified_at)
            event_ids = broadcast_if_small(batch.files.select("event_id"), batch.count)
            return _rebalance_records(
                recent_deliveries.join(event_ids, "event_id", "left_semi")
            )

        versions = deliveries.groupBy(*_FILE_VERSION_KEY).agg(
            F.max("event_id").alias("event_id")
        )
        return self._ingest(versions, read_batch, run_no)

    def _ingest(self, versions: DataFrame, reader: _Reader, run_no: int | None) -> int:
        """Write new versions to the intent log, publish them, then commit them to the manifest.

        A failed run leaves an uncommitted intent. The next run completes that exact load first,
        so no version is lost and, on a folder-backed topic, none is published twice.
        """
        committed = self.manifest().loads()
        current_run = len(committed) + 1 if run_no is None else run_no
        if uncommitted := set(self._intents().loads()) - set(committed):
            return self._finish(min(uncommitted), reader, current_run) + self._ingest(
                versions, reader, run_no
            )
        new_versions = versions.join(
            self.manifest().read_loads(committed), _FILE_VERSION_KEY, "left_anti"
        )
        pending, count = run_with_row_count(
            checkpoint, self._intents().conformed(new_versions).hint("rebalance")
        )
        if not count:
            return 0
        # The load name must be unique because other publishers may write to the same topic.
        load = f"files-{len(committed) + 1:08d}-{uuid.uuid4().hex}"
        self._intents().append(pending, load)
        return self._finish(load, reader, current_run)

    def _finish(self, load: str, reader: _Reader, run_no: int) -> int:
        pending = self._intents().read_loads([load])
        count, oldest_micros, largest_bytes = pending.agg(
            F.count("*"), unix_micros(F.min("modified_at")), F.max("file_size")
        ).first()
        with cached(
            reader(_PublishBatch(load, pending, count, oldest_micros, largest_bytes))
        ) as records:
            record_counts = records.groupBy("event_id").agg(
                F.count("value").alias("records")
            )
            # Checkpointing materializes the cache, so the writes below do not reparse the files.
            file_stats = checkpoint(pending.join(record_counts, "event_id", "left"))
            # A non-empty file yields at least one row unless it was deleted or rewritten.
            missing_files = file_stats.where(isnull("records") & (col("file_size") > 0))
            self._send(
                records, load, missing_files.withColumn("problem", lit("missing"))
            )
            entries = file_stats.select(
                *_FILE_VERSION_KEY, lit(run_no).alias("run_no"), "records"
            )
            self.manifest().append(entries.fillna({"records": 0}), load)
        log.info("published %d file versions in load %s", count, load)
        return count

    def _intents(self) -> Table:
        return self.lake.state.table("landing_intents", _INTENT_SCHEMA)

    def _send(
        self, records: DataFrame, load: str, *unreadable_files: DataFrame
    ) -> None:
        writes = [
            partial(self.topic.publish, to_messages(records), load),
            partial(
                report_unreadable,
                union_all([records, *unreadable_files]),
                self.lake,
                load,
            ),
        ]
        side_by_side(records.sparkSession, writes)


def _rebalance_records(files: DataFrame) -> DataFrame:
    """Parse files into records and rebalance to even out partitions from large and small files."""
    return parse_file_records(files).hint("rebalance")


def assign_delivery_partitions(
    records: DataFrame, files: DataFrame, count: int, load: str
) -> DataFrame:
    """Add a ``partition_no`` for each file in the load, ordered by modification time and path.

    Numbering starts from a hash of the load name because other publishers may share the topic.
    """
    base_partition = shiftright(xxhash64(lit(load)), 1).alias("first")
    versions = files.select("event_id", *_FILE_VERSION_KEY, base_partition)
    ordered = OrderedGroups.of(
        versions, ["first"], ["modified_at", "path"], row_count=count
    )
    partition_no = (col("first") + col("rank")).alias("partition_no")
    partitions = ordered.numbered("rank").rows.select("event_id", partition_no)
    return records.join(broadcast_if_small(partitions, count), "event_id")


def to_messages(records: DataFrame) -> DataFrame:
    """Convert records to messages, with one partition per delivery and offsets in file order."""
    partition_col = "partition_no" if "partition_no" in records.columns else "event_id"
    messages = filter_readable(records).select(
        partition_col, "place", "file_name", "value"
    )
    return messages.toDF("partition_no", "msg_offset", "file_name", "value")


def report_unreadable(records: DataFrame, lake: Lake, load: str) -> None:
    """Record the load's unreadable files in the lake and log their count."""
    unreadable = records.where(isnotnull("problem")).select(
        "event_id", *_FILE_VERSION_KEY, "problem"
    )
    write = partial(lake.unreadable_files().replace_load, load=load)
    if unreadable_count := run_with_row_count(write, unreadable.hint("rebalance"))[1]:
        log.warning("skipped %d unreadable files in load %s", unreadable_count, load)


def build_replay_messages(raw: RawFeeds) -> DataFrame:
    """Encode each raw row as a message ``value`` that routes back to the same feed, ID and fields.

    ``null_fields`` counts the fields serialized as explicit nulls.
    """
    return union_all(
        df.select(
            lit(feed.name).alias("feed"),
            "_id",
            encode_record(feed).alias("value"),
            sum(isnull(name).cast("int") for name in feed.fields.names).alias(
                "null_fields"
            ),
        )
        for feed, df in raw.items()
    )
