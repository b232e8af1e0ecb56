"""Data lake zones and their tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from feedwell.feeds import FEEDS, Feed
from feedwell.operators import validation
from feedwell.sources.keyed import KeyedTable
from feedwell.sources.mergeable import as_mergeable
from feedwell.sources.tables import (
    ConnectorTable,
    ConnectorZone,
    Table,
    Zone,
    create_empty_df,
)

type AnyZone = Zone | ConnectorZone
type AnyTable = Table | ConnectorTable
type RawFeeds = dict[Feed, DataFrame]

GOVERNANCE_SCHEMA = "KPI_name string, KPI_value double"
DEAD_LETTER_SCHEMA = (
    "partition_no bigint, msg_offset bigint, produced_at timestamp, value binary, reason string,"
    " recovered boolean"
)
UNREADABLE_FILE_SCHEMA = (
    "event_id bigint, path string, modified_at timestamp, problem string"
)

_METADATA_SCHEMA = (
    "partition_no bigint, msg_offset bigint, element_no int, extra string"
)


def raw_schema(feed: Feed) -> str:
    """Return a feed's raw table DDL. Only rows from the topic have a partition and offset."""
    return (
        f"_id string, {feed.fields.toDDL()}, received_at timestamp, {_METADATA_SCHEMA}"
    )


@cache
def _staging_schema(spark: SparkSession, feed: Feed) -> str:
    typed_df = validation.cast_numeric_fields(
        feed.prepare(create_empty_df(spark, raw_schema(feed))), feed
    )
    schema = typed_df.select(*validation.staged_columns(feed)).schema.toNullable()
    return f"{schema.toDDL()}, version string"


@dataclass(frozen=True)
class Lake:
    """A data lake with zones for raw, valid and invalid records and for data quality metrics.

    ``state`` persists job state between runs and is always file-based.
    """

    raw_zone: AnyZone
    staging_zone: AnyZone
    quarantine_zone: AnyZone
    governance_zone: AnyZone
    state: Zone

    @classmethod
    def at(cls, spark: SparkSession, root: str, raw_folder: str | None = None) -> Lake:
        """Return a Parquet lake under ``root``. ``raw_folder`` overrides the raw zone's path."""
        return cls(
            raw_zone=Zone(spark, raw_folder or f"{root}/raw"),
            staging_zone=Zone(spark, f"{root}/staging"),
            quarantine_zone=Zone(spark, f"{root}/quarantine"),
            governance_zone=Zone(spark, f"{root}/governance"),
            state=Zone(spark, f"{root}/state"),
        )

    @classmethod
    def in_store(
        cls, spark: SparkSession, root: str, format: str, options: Mapping[str, str]
    ) -> Lake:
        """Return a lake backed by a Spark connector, with only job state under ``root``.

        ``{zone}`` and ``{table}`` in option values are replaced with the zone and table names.
        """

        def build_zone(name: str) -> ConnectorZone:
            zone_options = {
                key: value.replace("{zone}", name) for key, value in options.items()
            }
            return ConnectorZone(spark, format, zone_options)

        zones = map(build_zone, ("raw", "staging", "quarantine", "governance"))
        return cls(*zones, state=Zone(spark, f"{root}/state"))

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the lake."""
        return self.state.spark

    def raw(self, feed: Feed, *extra_columns: str) -> AnyTable:
        """Return a feed's append-only raw table, with any extra columns given as DDL."""
        return self.raw_zone.table(
            feed.raw_table, ", ".join([raw_schema(feed), *extra_columns])
        )

    def raw_feeds(self) -> RawFeeds:
        """Read all raw tables, keyed by feed."""
        return {feed: self.raw(feed).read() for feed in FEEDS}

    def dead_letters(self) -> AnyTable:
        """Return the table of rejected messages, with their payloads and rejection reasons."""
        return self.quarantine_zone.table("dead_letters", DEAD_LETTER_SCHEMA)

    def unreadable_files(self) -> AnyTable:
        """Return the table of corrupt landing files that produced no records."""
        return self.quarantine_zone.table("unreadable_files", UNREADABLE_FILE_SCHEMA)

    def staging(self, feed: Feed, *extra_columns: str) -> AnyTable:
        """Return a feed's table of valid, typed and versioned rows, shared by all jobs."""
        columns = [_staging_schema(self.spark, feed), *extra_columns]
        return _curated_table(self.staging_zone, f"{feed.name}_cleaned", feed, columns)

    def quarantine(self, feed: Feed) -> AnyTable:
        """Return a feed's table of invalid rows (raw values and violations), shared by all jobs."""
        raw_ddl = f"_id string, {feed.fields.toDDL()}, {_METADATA_SCHEMA}"
        columns = [raw_ddl, "violations array<string>"]
        return _curated_table(
            self.quarantine_zone, f"{feed.name}_invalid", feed, columns
        )

    def derived(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...],
        bucket_by: tuple[str, ...] = (),
    ) -> KeyedTable:
        """Return a job-maintained table in staging, or in ``state`` if staging uses a connector."""
        zone = self.staging_zone if isinstance(self.staging_zone, Zone) else self.state
        return KeyedTable.within(zone, name, schema, key, bucket_by)

    def governance(self) -> AnyTable:
        """Return the governance table, which holds one reliability KPI per feed."""
        return self.governance_zone.table("fiability", GOVERNANCE_SCHEMA)


def _curated_table(
    zone: AnyZone, name: str, feed: Feed, columns: list[str]
) -> AnyTable:
    """Return a curated table, mergeable only for deduplicated feeds since only they delete rows."""
    if not feed.dedup_key:
        return zone.table(name, ", ".join(columns))
    table = zone.table(name, ", ".join([*columns, f"{validation.LOAD_NO} int"]))
    return as_mergeable(
        table, (*feed.dedup_key, *validation.IDENTITY_COLUMNS), feed.dedup_key
    )
