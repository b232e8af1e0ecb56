"""A data folder containing the raw tables, topic, file watcher events and search log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedwell.feeds import FEEDS, LOGS, TRANSACTIONS, Feed
from feedwell.operators import access_log, validation
from feedwell.session import new_folder
from feedwell.sources.lake import Lake, RawFeeds, raw_schema
from feedwell.sources.tables import Table, Zone
from feedwell.sources.topic import FolderTopic

NOTICE_SCHEMA = "event_id bigint, path string, event_type string, modified_at timestamp, content string"
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, route string, term string,"
    " row_limit int, min_clicks int"
)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the Parquet tables of a data folder, with their declared schemas."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, schema: str | None = None) -> Table:
        return Zone(self.spark, str(self.folder)).table(name, schema)

    def notices(self) -> DataFrame:
        """Read the file watcher events, each with the file's content at event time."""
        return self._table("landing_files", NOTICE_SCHEMA).read()

    def topic(self) -> FolderTopic:
        """Return the topic shared by all feeds."""
        return FolderTopic(self.spark, self._table("topic_messages").path)

    def requests(self) -> DataFrame:
        """Read the search service's request log."""
        return self._table("search_requests", REQUEST_SCHEMA).read()

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw table."""
        return self._table(feed.raw_table, raw_schema(feed)).read()

    def raw_stream(self, feed: Feed) -> DataFrame:
        """Read a feed's raw table as a stream."""
        return self._table(feed.raw_table, raw_schema(feed)).stream()

    def raw_feeds(self) -> RawFeeds:
        """Read all raw tables, keyed by feed."""
        return {feed: self.raw(feed) for feed in FEEDS}

    def clean(self, feed: Feed, *columns: str) -> DataFrame:
        """Return a feed's valid, typed rows with the given columns (all by default)."""
        return validation.clean_rows(self.raw(feed), feed, *columns)

    def purchases(self) -> DataFrame:
        """Return the valid, completed transactions that have a date."""
        return validation.purchases(self.raw(TRANSACTIONS))

    def hits(self, containing: str | None = None) -> DataFrame:
        """Return the parseable access log requests, optionally filtering lines by substring."""
        return access_log.hits(self.raw(LOGS), containing)

    def new_lake(self) -> Lake:
        """Create an empty lake in the shared folder that uses this dataset as its raw zone."""
        return Lake.at(
            self.spark, new_folder(self.spark, "lake"), raw_folder=str(self.folder)
        )

    def new_topic(self) -> FolderTopic:
        """Create an empty topic in the shared folder."""
        return FolderTopic(self.spark, new_folder(self.spark, "topic"))

    def empty_lake(self) -> Lake:
        """Create a lake in the shared folder with every zone empty, including raw."""
        return Lake.at(self.spark, new_folder(self.spark, "lake"))
