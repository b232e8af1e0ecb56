"""Batch and streaming readers for landing folders.

Every file is splittable across tasks, regardless of format or size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, unix_micros, xxhash64

from feedwell.feeds import WATCHED_FILES, Feed
from feedwell.operators.frames import union_all
from feedwell.operators.pieces import JSON_SEPARATOR, numbered, parse_piece_records
from feedwell.operators.records import to_log_fields, extract_record_fields

SPOOL_SEPARATOR = "~"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class LandingFolders:
    """Recursive reader for the files under ``folders`` that match ``names`` (case-sensitive).

    Each row identifies its source file by ``event_id``, ``file_name``, ``path``, ``modified_at``
    and ``file_size``. In ``spool`` mode, each delivery is a separate file named
    ``<event id>~<file name>``. Otherwise files are overwritten in place, and the event id is a
    hash of the path and modification time.

    Files modified before ``since_micros`` (epoch microseconds) are not opened.
    """

    spark: SparkSession
    folders: Sequence[str]
    names: Sequence[str] = WATCHED_FILES
    spool: bool = False
    streaming: bool = False
    max_files_per_batch: int | None = None
    since_micros: int | None = None

    def versions(self) -> DataFrame:
        """Return one metadata row per non-empty file, without opening any files."""
        return self._scan("binaryFile", _BINARY_FILE_SCHEMA, self.names)

    def pieces(self) -> DataFrame:
        """Read the files as ``piece`` rows with ``split_start``, for ``parse_piece_records``."""
        piece = col("value").alias("piece")
        split_start = col("_metadata.file_block_start").alias("split_start")
        json_names = [name for name in self.names if name.endswith(".json")]
        text_names = [name for name in self.names if name.endswith((".csv", ".txt"))]
        return union_all(
            self._scan("text", "value string", names, piece, split_start, **options)
            for names, options in (
                (json_names, {"lineSep": JSON_SEPARATOR}),
                (text_names, {}),
            )
            if names
        )

    def records(
        self, files_df: DataFrame | None = None, max_tasks: int | None = None
    ) -> DataFrame:
        """Return each record as a JSON ``value``, plus a ``problem`` row per unreadable file.

        ``files_df`` restricts parsing to a subset of ``versions``. ``max_tasks`` coalesces the
        input so that small splits share a task.
        """
        pieces_df = numbered(
            self.pieces().coalesce(max_tasks) if max_tasks else self.pieces()
        )
        if files_df is None:
            return parse_piece_records(pieces_df, self.versions())
        selected_df = pieces_df.join(
            files_df.select("event_id"), "event_id", "left_semi"
        )
        return parse_piece_records(selected_df, files_df)

    def fields(self, feed: Feed) -> DataFrame:
        """Parse a feed's files into its raw schema, preserving invalid values."""
        feed_source = replace(self, names=[feed.file_name])
        if feed.file_name.endswith(".txt"):
            return to_log_fields(
                feed_source.pieces().withColumnRenamed("piece", "line")
            )
        return extract_record_fields(feed_source.records(), feed)

    def _origin(self) -> list[Column]:
        path = col("_metadata.file_path")
        name = col("_metadata.file_name")
        modified_at = col("_metadata.file_modification_time")
        event_id = xxhash64(path, modified_at)
        if self.spool:
            event_id = substring_index(name, SPOOL_SEPARATOR, 1).cast("bigint")
            name = substring_index(name, SPOOL_SEPARATOR, -1)
        return [
            event_id.alias("event_id"),
            name.alias("file_name"),
            path.alias("path"),
            modified_at.alias("modified_at"),
            col("_metadata.file_size"),
        ]

    def _scan(
        self,
        source: str,
        schema: str,
        names: Sequence[str],
        *columns: Column,
        **options: str,
    ) -> DataFrame:
        prefix = f"*[0-9]{SPOOL_SEPARATOR}" if self.spool else ""
        reader = (self.spark.readStream if self.streaming else self.spark.read).options(
            pathGlobFilter=f"{prefix}{{{','.join(names)}}}",
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
            **options,
        )
        if self.max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        scans = (reader.load(folder, source, schema) for folder in self.folders)
        df = union_all(scan.select(*self._origin(), *columns) for scan in scans)
        if self.since_micros is None:
            return df
        return df.where(unix_micros("modified_at") >= self.since_micros)
