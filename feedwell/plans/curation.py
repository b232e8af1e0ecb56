"""Curate raw tables into staging tables, quarantine tables and reliability KPIs."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedwell.feeds import FEEDS, Feed
from feedwell.functions.json_text import to_json
from feedwell.functions.times import day_start
from feedwell.operators import validation
from feedwell.operators.dedup import find_duplicate_ids
from feedwell.operators.frames import broadcast_if_small, is_broadcastable
from feedwell.operators.ranking import top_k
from feedwell.plans.governance import FeedCounts, record_reliability, feed_counts_to_df
from feedwell.session import cached, checkpoint, run_with_row_count, side_by_side
from feedwell.sources.lake import AnyTable, Lake
from feedwell.sources.tables import Table

log = logging.getLogger(__name__)

INVALID_ROWS_SHOWN = 20

_JOURNAL_SCHEMA = "feed string, clean_rows bigint, invalid_rows bigint, run_date date"
_EXAMPLE_SCHEMA = (
    "feed string, position int, _id string, invalid_rows bigint, record string"
)


def get_invalid_examples(
    invalid: DataFrame, feed: Feed, known_count: int | None = None
) -> DataFrame:
    """Return a feed's first invalid rows by ``_id`` as JSON, with the total invalid count."""
    count = (
        invalid.agg(F.count("*")).scalar() if known_count is None else lit(known_count)
    )
    return top_k(invalid, ["_id"], INVALID_ROWS_SHOWN).select(
        lit(feed.name).alias("feed"),
        "position",
        "_id",
        count.cast("bigint").alias("invalid_rows"),
        to_json(*feed.fields.names).alias("record"),
    )


def validate_full_rows(
    raw: DataFrame, feed: Feed, order: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return validated rows with all columns, and whether reading them shuffles field values.

    Duplicates are found using only keys and ids. If their ids can be broadcast, no field values
    are shuffled.
    """
    if not feed.dedup_key:
        return validation.validate_rows(raw, feed), False
    duplicate_ids, count = run_with_row_count(
        checkpoint, find_duplicate_ids(raw, feed.dedup_key, order)
    )
    validated = validation.validate_rows(
        raw, feed, order, broadcast_if_small(duplicate_ids, count)
    )
    return validated, not is_broadcastable(count)


@dataclass(frozen=True)
class Curation:
    """A single curation run over a lake.

    Attributes:
        run_date: Determines the version of the staged rows.
        order: Sort columns for deduplication; the first row for each key is kept.
        received_before: If set, rows stored on or after that UTC day are left for a later run.
        keep_old_quarantine: Leave a quarantine table unchanged if the run finds no invalid rows.
            By default it is emptied, so that each raw row is in exactly one table.
    """

    lake: Lake
    run_date: date
    order: Sequence[str] = validation.ID_ORDER
    received_before: date | None = None
    keep_old_quarantine: bool = False

    def run(
        self, feeds: Sequence[Feed] = FEEDS, resume: bool = False
    ) -> list[FeedCounts]:
        """Curate the feeds concurrently, leaving only this run's KPIs in the governance table.

        Each feed is recorded in a journal once all its tables are written. With ``resume``, feeds
        completed by an interrupted run with the same date are skipped.
        """
        completed = self._finished_feeds() if resume else {}
        # Open the raw tables first, so a missing one fails the run before anything is cleared.
        raw_by_feed = {
            feed: self._raw(feed) for feed in feeds if feed.name not in completed
        }
        if not completed:
            for table in (
                self._journal(),
                self.lake.governance(),
                self.invalid_report(),
            ):
                table.clear()
        tasks = [
            partial(self._run_feed, feed, raw) for feed, raw in raw_by_feed.items()
        ]
        completed |= {
            counts.feed: counts for counts in side_by_side(self.lake.spark, tasks)
        }
        return [completed[feed.name] for feed in feeds]

    def curate(self, feed: Feed) -> FeedCounts:
        """Overwrite one feed's staging and quarantine tables, then publish its KPI.

        The KPI is published last, so it never describes data that has not been written.
        """
        return self._split(feed, self._raw(feed))

    def refresh(self, feed: Feed) -> FeedCounts:
        """Like ``curate``, but also refresh the feed's examples in the invalid report."""
        return self._run_feed(feed, self._raw(feed), is_cleared=False)

    def stage(self, feed: Feed) -> DataFrame:
        """Overwrite only a feed's staging table, and return it."""
        columns = validation.staged_columns(feed)
        clean = validation.clean_rows(self._raw(feed), feed, *columns, order=self.order)
        self.lake.staging(feed).overwrite(
            validation.with_staging_version(clean, feed, self.run_date)
        )
        return self.lake.staging(feed).read()

    def quarantine(self, feed: Feed) -> DataFrame:
        """Overwrite only a feed's quarantine table, and return it."""
        self._replace_quarantine(
            feed, validation.validate_rows(self._raw(feed), feed, self.order)
        )
        return self.lake.quarantine(feed).read()

    def invalid_report(self) -> AnyTable:
        """Return the table of invalid counts and examples per feed, as of the last full run."""
        return self.lake.governance_zone.table("invalid_report", _EXAMPLE_SCHEMA)

    def _raw(self, feed: Feed) -> DataFrame:
        raw = self.lake.raw(feed).read()
        if self.received_before is None:
            return raw
        return raw.where(col("received_at") < day_start(self.received_before))

    def _split(self, feed: Feed, raw: DataFrame) -> FeedCounts:
        validated, is_shuffled = validate_full_rows(raw, feed, self.order)
        # Cache only to avoid a second shuffle; a second scan is cheaper than caching.
        with cached(validated) if is_shuffled else nullcontext():
            staged = validation.to_staging_rows(validated, feed, self.run_date)
            writes = [
                partial(_overwrite_and_count, self.lake.staging(feed), staged),
                partial(self._replace_quarantine, feed, validated),
            ]
            counts = FeedCounts(feed.name, *side_by_side(self.lake.spark, writes))
        record_reliability(self.lake, counts)
        log.info(
            "%s: %d clean, %d invalid",
            feed.name,
            counts.clean_rows,
            counts.invalid_rows,
        )
        return counts

    def _replace_quarantine(self, feed: Feed, validated: DataFrame) -> int:
        invalid = validation.to_quarantine_rows(validated, feed)
        if self.keep_old_quarantine and invalid.isEmpty():
            return 0
        return _overwrite_and_count(self.lake.quarantine(feed), invalid)

    def _run_feed(
        self, feed: Feed, raw: DataFrame, is_cleared: bool = True
    ) -> FeedCounts:
        counts = self._split(feed, raw)
        if counts.invalid_rows or not is_cleared:
            examples = get_invalid_examples(
                self.lake.quarantine(feed).read(), feed, counts.invalid_rows
            )
            self.invalid_report().replace_load(examples, feed.name)
        entry = feed_counts_to_df(self.lake.spark, [counts]).withColumn(
            "run_date", lit(self.run_date)
        )
        self._journal().replace_load(entry, feed.name)
        return counts

    def _journal(self) -> Table:
        return self.lake.state.table("curation_journal", _JOURNAL_SCHEMA)

    def _finished_feeds(self) -> dict[str, FeedCounts]:
        entries = (
            self._journal().read_or_empty().where(col("run_date") == lit(self.run_date))
        )
        return {
            entry.feed: FeedCounts(*entry)
            for entry in entries.drop("run_date").collect()
        }


def _overwrite_and_count(table: AnyTable, rows: DataFrame) -> int:
    return run_with_row_count(table.overwrite, rows)[1]
