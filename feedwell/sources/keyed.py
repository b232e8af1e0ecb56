"""Upserts on plain Parquet, with cost proportional to the amount of changed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from feedwell.operators.dedup import keep_last
from feedwell.operators.frames import null_safe_join
from feedwell.sources import folders
from feedwell.sources.tables import Zone, create_empty_df

TOMBSTONE = "_removed"

# Session config for the target bucket size, i.e. how much data a single-key lookup scans.
BUCKET_BYTES_CONF = "spark.feedwell.bucketBytes"
DEFAULT_BUCKET_BYTES = 1 << 26

_MAX_BUCKETS = 1 << 14
_BUCKET = "_bucket"


class _Layout(NamedTuple):
    """Paths to each bucket's latest snapshot and to the change sets committed since."""

    bucket_count: int
    buckets: dict[int, str]
    changes: list[str]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned change set folders.

    Earlier versions are immutable, and a folder is only visible once committed. A failed write
    therefore leaves the table unchanged, and replaying a version is a no-op.

    After ``snapshot_every`` versions, or sooner if they are large, the changes are compacted into
    buckets hashed on ``bucket_by``, a subset of the key (the full key by default). Only changed
    buckets are rewritten, and key lookups scan only the matching buckets. The bucket count
    doubles as the table grows.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    bucket_by: tuple[str, ...] = ()
    snapshot_every: int = 25

    @classmethod
    def within(
        cls,
        zone: Zone,
        name: str,
        schema: str,
        key: tuple[str, ...],
        bucket_by: tuple[str, ...] = (),
    ) -> KeyedTable:
        """Return the named keyed table in a zone's folder."""
        return cls(
            zone.spark, f"{zone.folder.rstrip('/')}/{name}", schema, key, bucket_by
        )

    def merge(self, changes_df: DataFrame, version: int) -> None:
        """Upsert rows, one per key. A true ``TOMBSTONE`` column deletes the key."""
        latest = self.version()
        if latest is not None and version < latest:
            raise ValueError(
                f"{self.path} is at version {latest} and cannot go back to {version}"
            )
        if version != latest:
            self._commit(changes_df, version, "changes")

    def merge_load(self, changes_df: DataFrame, load: str) -> None:
        """Merge a named load as the next version, unless any earlier version already merged it."""
        if not self.has_load(load):
            latest = self.version()
            self._commit(
                changes_df, 0 if latest is None else latest + 1, f"changes-{load}"
            )

    def version(self) -> int | None:
        """Return the latest committed version, if any."""
        return max(map(_parse_version, self._names()), default=None)

    def has_load(self, load: str) -> bool:
        """Return whether the named load has been merged."""
        return any(
            name.partition("-")[2] == f"changes-{load}" for name in self._names()
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table's state prior to version ``before``.

        ``matching``, a DataFrame of the ``bucket_by`` columns, restricts the read to those keys.
        """
        layout = self._layout(before)
        df = self._merged(self._buckets_of(layout, matching), layout.changes, matching)
        return df.where(~col(TOMBSTONE)).drop(TOMBSTONE, "_version")

    def _names(self) -> list[str]:
        return folders.list_committed_subfolders(self.spark, self.path)

    def _layout(self, before: int | None = None) -> _Layout:
        names = [
            name
            for name in self._names()
            if before is None or _parse_version(name) < before
        ]
        snapshots = [name for name in names if _parse_bucket_count(name)]
        num_buckets = _parse_bucket_count(snapshots[-1]) if snapshots else 1
        bucket_paths: dict[int, str] = {}
        for name in reversed(snapshots):
            if (
                _parse_bucket_count(name) == num_buckets
                and len(bucket_paths) < num_buckets
            ):
                for folder in folders.partitions(
                    self.spark, f"{self.path}/{name}", _BUCKET
                ):
                    bucket_paths.setdefault(int(folder.rpartition("=")[2]), folder)
        uncompacted = names[names.index(snapshots[-1]) + 1 :] if snapshots else names
        return _Layout(
            num_buckets, bucket_paths, [f"{self.path}/{name}" for name in uncompacted]
        )

    def _bucket(self, num_buckets: int) -> Column:
        fields = StructType.fromDDL(self.schema)
        columns = [
            col(name).cast(fields[name].dataType) for name in self.bucket_by or self.key
        ]
        return pmod(xxhash64(*columns), lit(num_buckets))

    def _buckets_of(self, layout: _Layout, keys_df: DataFrame | None) -> list[str]:
        if keys_df is None or layout.bucket_count == 1:
            return list(layout.buckets.values())
        bucket_rows = (
            keys_df.select(self._bucket(layout.bucket_count)).distinct().collect()
        )
        return [
            layout.buckets[bucket]
            for (bucket,) in bucket_rows
            if bucket in layout.buckets
        ]

    def _scan(
        self, paths: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {TOMBSTONE} boolean, _version bigint"
        if not paths:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*map(folders.literal, paths))
        if matching is None:
            return df
        return null_safe_join(df, matching, matching.columns, "left_semi")

    def _merged(
        self,
        buckets: Sequence[str],
        changes: Sequence[str],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key, keeping new tombstones so emptied buckets get written."""
        base = self._scan(buckets, matching).where(~col(TOMBSTONE))
        if not changes:
            return base
        delta = self._scan(changes, matching)
        if changes[1:]:
            delta = keep_last(delta, self.key, ["_version"])
        if not buckets:
            return delta
        return null_safe_join(
            base, delta.select(*self.key), self.key, "left_anti"
        ).union(delta)

    def _commit(self, df: DataFrame, version: int, suffix: str) -> None:
        tombstone = (
            col(TOMBSTONE) if TOMBSTONE in df.columns else lit(False).alias(TOMBSTONE)
        )
        columns = [
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema)
        ]
        output_df = df.select(
            *columns, tombstone, lit(version).cast("bigint").alias("_version")
        )
        output_df.write.parquet(
            f"{self.path}/{version:012d}-{suffix}", mode="overwrite"
        )

        layout = self._layout()
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_CONF, str(DEFAULT_BUCKET_BYTES))
        )
        delta_in_buckets = folders.size(self.spark, layout.changes) / bucket_bytes
        if len(layout.changes) > self.snapshot_every or delta_in_buckets > max(
            layout.bucket_count / 4, 1
        ):
            total_in_buckets = (
                delta_in_buckets
                + folders.size(self.spark, layout.buckets.values()) / bucket_bytes
            )
            num_buckets = max(
                layout.bucket_count,
                min(1 << int(total_in_buckets).bit_length(), _MAX_BUCKETS),
            )
            self._snapshot(layout, version, num_buckets)

    def _snapshot(self, layout: _Layout, version: int, num_buckets: int) -> None:
        changes_df = (
            self._scan(layout.changes) if num_buckets == layout.bucket_count else None
        )
        df = self._merged(self._buckets_of(layout, changes_df), layout.changes)
        bucketed_df = df.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
            "rebalance", _BUCKET
        )
        folder = f"{self.path}/{version:012d}-of{num_buckets}-snapshot"
        bucketed_df.write.parquet(folder, mode="overwrite", partitionBy=_BUCKET)


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


def _parse_bucket_count(folder_name: str) -> int:
    """Return the bucket count in a snapshot folder's name, or 0 for a change set folder."""
    tag = folder_name.split("-")[1]
    return int(tag.removeprefix("of")) if tag.startswith("of") else 0
