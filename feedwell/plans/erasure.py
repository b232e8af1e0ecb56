"""Delete personal data from a lake in response to data subject erasure requests."""

import logging
import string
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, get, isnull, lit, split, translate, trim

from feedwell.feeds import LOGS, POSTS, TRANSACTIONS, Feed
from feedwell.operators.frames import broadcast_if_small, single_row, union_all
from feedwell.plans.curation import Curation
from feedwell.session import (
    checkpoint,
    run_with_row_count,
    run_with_metrics,
    side_by_side,
)
from feedwell.sources.lake import AnyTable

log = logging.getLogger(__name__)

PERSONAL_DATA_FEEDS = (TRANSACTIONS, POSTS, LOGS)

type Ids = Iterable[str] | DataFrame


@dataclass(frozen=True)
class ErasureCounts:
    """The number of a feed's records erased from each zone."""

    feed: str
    erased_staged: int
    erased_quarantined: int


def _normalize_subject_id(subject_id: Column) -> Column:
    return translate(trim(subject_id), string.ascii_uppercase, string.ascii_lowercase)


def _subject_id(feed: Feed) -> Column:
    """Return a row's data subject id. For log lines, even malformed ones, use the third field."""
    if feed is LOGS:
        return get(split("log", " ", 4), 2)
    return col("user_id" if feed is POSTS else "customer_id")


def _delete_raw_rows(raw: AnyTable, people: DataFrame, join_condition: Column) -> int:
    """Rewrite a raw table without the subjects' rows, counting deletions in the same pass."""

    def write_unmatched_rows(joined: DataFrame) -> None:
        raw.rewrite(joined.where(isnull("_person")).drop("_person"))

    joined = raw.read_all_columns().join(people, join_condition, "left")
    return run_with_metrics(write_unmatched_rows, joined, removed=count("_person"))[1][
        "removed"
    ]


def _erase_feed(curation: Curation, feed: Feed, people: DataFrame) -> ErasureCounts:
    lake = curation.lake
    join_condition = _normalize_subject_id(_subject_id(feed)) == col("_person")

    def read_subject_rows(table: AnyTable) -> DataFrame:
        return table.read_or_empty().join(people, join_condition, "left_semi")

    zones = {"staged": lake.staging(feed), "quarantined": lake.quarantine(feed)}
    matched = union_all(
        read_subject_rows(table).select(lit(1).alias(zone))
        for zone, table in zones.items()
    )
    curated_counts = matched.agg(*map(count, zones)).first()
    # A curated match implies a raw match, so search the raw table only if there are none.
    if any(curated_counts) or read_subject_rows(lake.raw(feed)).count():
        deleted_count = _delete_raw_rows(lake.raw(feed), people, join_condition)
        curation.refresh(feed)
        log.info("%s: erased %d raw rows", feed.name, deleted_count)
    return ErasureCounts(feed.name, *curated_counts)


def erase_personal_data(
    curation: Curation, customer_ids: Ids = (), user_ids: Ids = ()
) -> DataFrame:
    """Delete the customers' transactions and log lines and the users' posts; return the counts.

    Pass ids as a list or a single-column DataFrame. Matching ignores ASCII case and surrounding
    spaces. Each affected raw table is rewritten and curated again, which leaves no old files
    behind and allows a discarded duplicate to replace an erased post. Feeds with no matches are
    unchanged. Stop the lake's streams first; the topic and derived tables are not covered.
    """
    spark = curation.lake.spark

    def build_subject_lookup(ids: Ids) -> DataFrame:
        if not isinstance(ids, DataFrame):
            ids = spark.createDataFrame(pa.table({"id": pa.array(ids, pa.string())}))
        subjects = ids.select(
            _normalize_subject_id(ids[0].cast("string")).alias("_person")
        ).distinct()
        return broadcast_if_small(*run_with_row_count(checkpoint, subjects))

    subjects_by_feed = dict.fromkeys(
        (TRANSACTIONS, LOGS), build_subject_lookup(customer_ids)
    ) | {POSTS: build_subject_lookup(user_ids)}
    tasks = [
        partial(_erase_feed, curation, feed, subjects_by_feed[feed])
        for feed in PERSONAL_DATA_FEEDS
    ]
    counts = union_all(
        single_row(spark, **asdict(result)) for result in side_by_side(spark, tasks)
    )
    return counts.withColumns(
        {name: col(name).cast("bigint") for name in counts.columns[1:]}
    )
