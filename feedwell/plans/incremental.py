"""Update tables incrementally from newly received rows. Numbered loads may arrive out of order."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, lit

from feedwell.feeds import ADS, Feed
from feedwell.operators import validation
from feedwell.operators.dedup import keep_first, keep_last
from feedwell.operators.frames import union_all
from feedwell.operators.validation import DUPLICATE, IDENTITY_COLUMNS, LOAD_NO
from feedwell.plans.governance import refresh_kpi
from feedwell.session import checkpoint
from feedwell.sources.keyed import TOMBSTONE, KeyedTable
from feedwell.sources.lake import Lake

# Row sources. If a row appears in several, the lowest value takes precedence.
_STAGED, _QUARANTINED, _NEW = range(3)

_LATEST_METRICS_SCHEMA = (
    "ad_id string, campaign_id string, _id string, reported_at timestamp, impressions bigint,"
    " clicks bigint, conversions bigint, spend double, currency string"
)


@dataclass(frozen=True)
class IncrementalCuration:
    """Merges loads into the staging and quarantine tables of a deduplicated feed.

    After any sequence of loads, with or without an initial full run, the tables match a full run
    over all rows. To ensure this, a load is validated together with the first existing row for
    each of its keys, which is either staged or, if invalid, quarantined.
    """

    lake: Lake
    feed: Feed
    run_date: date

    def merge(self, load: DataFrame, load_no: int, update_kpi: bool = True) -> None:
        """Merge rows newly added to the raw table. Merging the same load again is a no-op.

        Refreshing the feed's KPI counts both tables, so consider skipping it for frequent small
        loads.
        """
        feed, load_name = self.feed, f"load{load_no}"
        staging = self.lake.staging(feed)
        quarantine = self.lake.quarantine(feed)
        if staging.has_load(load_name):
            return
        candidates = self._contenders(load.withColumn(LOAD_NO, lit(load_no)))
        validated = checkpoint(validation.validate_rows(candidates, feed))

        source = col("place")
        is_clean = col("is_clean")
        is_duplicate = array_contains("violations", DUPLICATE)
        invalid = validated.where(is_duplicate | (~is_clean & (source != _QUARANTINED)))
        staging_changes = validation.cast_numeric_fields(
            validated.where(is_clean != (source == _STAGED)), feed
        )
        version = lit(validation.staging_version(self.run_date))
        # Quarantine superseded rows before deleting them from staging, so a failure loses no data.
        quarantine.merge(invalid.withColumn(TOMBSTONE, lit(False)), load_name)
        staging.merge(
            staging_changes.withColumns({"version": version, TOMBSTONE: ~is_clean}),
            load_name,
        )
        if update_kpi:
            refresh_kpi(self.lake, feed)

    def _contenders(self, load: DataFrame) -> DataFrame:
        """Return the load's rows and each key's first existing row, once each, with raw values."""
        feed = self.feed
        keys = load.select(*self.feed.dedup_key).distinct()
        invalid = self.lake.quarantine(feed).read_matching(keys)
        rows_by_source = {
            _STAGED: validation.restore_raw_values(
                self.lake.staging(feed).read_matching(keys), feed
            ),
            _QUARANTINED: invalid.where(~array_contains("violations", DUPLICATE)),
            _NEW: load,
        }
        candidates = union_all(
            df.withColumn("place", lit(source)) for source, df in rows_by_source.items()
        )
        return checkpoint(keep_first(candidates, IDENTITY_COLUMNS, ["place"]))


def latest_ad_metrics(lake: Lake) -> KeyedTable:
    """Return the table of the latest valid metrics for each ad and campaign."""
    return lake.derived("ad_campaign_latest", _LATEST_METRICS_SCHEMA, ADS.dedup_key)


def upsert_ad_metrics(lake: Lake, load: DataFrame, load_no: int) -> None:
    """Upsert the valid reports from a load of raw ads, keeping the latest by event time.

    The highest ``_id`` breaks ties. Merging the same load again is a no-op.
    """
    table = latest_ad_metrics(lake)
    if table.has_load(str(load_no)):
        return
    order = ("reported_at", "_id")
    valid = validation.filter_with_event_time(
        validation.cast_numeric_fields(validation.filter_valid_rows(load, ADS), ADS),
        ADS,
    )
    reports = valid.withColumns({"reported_at": col("event_time"), "is_new": lit(True)})
    existing = table.read(matching=load.select(*table.key).distinct())
    latest = keep_last(union_all([reports, existing]), table.key, order)
    table.merge_load(latest.where("is_new"), str(load_no))
