"""Streaming validation, deduplication and reliability metrics."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from feedwell.feeds import FEEDS, POSTS, Feed
from feedwell.functions.json_text import to_json
from feedwell.operators import messages, validation
from feedwell.operators.dedup import keep_first
from feedwell.operators.frames import union_all
from feedwell.plans.governance import FeedCounts, record_reliability, feed_counts_to_df
from feedwell.session import cached, checkpoint, run_with_metrics, side_by_side
from feedwell.sources.keyed import TOMBSTONE, KeyedTable
from feedwell.sources.lake import AnyTable, Lake
from feedwell.streaming.job import Batch, StreamJob, create_upsert_job

_FIRST_POST_SCHEMA = (
    "post_id string, _id string, user_id string, timestamp string, text string,"
    " hashtags array<string>, reactions struct<likes: double, shares: double, comments: double>,"
    " received_at timestamp"
)
_FIRST_ARRIVAL_SCHEMA = (
    "feed string, record_key string, first struct<produced_at: timestamp, partition_no: bigint,"
    " msg_offset: bigint, is_valid: boolean>"
)
_ROW_COUNTS_SCHEMA = "feed string, clean_rows bigint, invalid_rows bigint"


def curate_topic(
    topic: DataFrame, lake: Lake, feed: Feed, run_date: date | None = None
) -> StreamJob:
    """Validate a feed's messages and write them directly to its staging and quarantine tables.

    Rows are versioned by ``run_date``, which defaults to the date the batch runs. Staging is
    append-only, so the feed must not require deduplication. Messages that a full run has already
    written to either table are skipped.
    """
    if feed.dedup_key:
        raise ValueError(
            f"{feed.name} is deduplicated and cannot be staged by appending"
        )
    decoded_df = messages.with_record_ids(messages.select_feed_messages(topic, feed))
    raw_df = decoded_df.withColumns(
        {
            "_id": col("record_id"),
            messages.ELEMENT_NO: lit(None).cast("int"),
            messages.EXTRA: messages.undeclared_fields((feed,)),
        }
    ).select(*validation.IDENTITY_COLUMNS, *feed.fields.names, messages.EXTRA)
    staging = lake.staging(feed)
    quarantine = lake.quarantine(feed)

    def process_batch(batch: Batch) -> None:
        validated_df = _exclude_already_loaded([staging, quarantine], batch)
        staging_df = validation.to_staging_rows(
            validated_df, feed, run_date or date.today()
        )
        write_tasks = [
            partial(staging.append, staging_df, batch.load),
            partial(
                quarantine.append,
                validation.to_quarantine_rows(validated_df, feed),
                batch.load,
            ),
        ]
        side_by_side(validated_df.sparkSession, write_tasks)

    return StreamJob(
        f"curate_{feed.name}",
        lake,
        validation.validate_rows(raw_df, feed),
        process_batch,
    )


def _exclude_already_loaded(tables: list[AnyTable], batch: Batch) -> DataFrame:
    """Drop rows already written by another load, scanning only the batch's offset range."""
    batch_df, offset_range = run_with_metrics(
        checkpoint, batch.rows, low=F.min("msg_offset"), high=F.max("msg_offset")
    )
    in_offset_range = col("msg_offset").between(
        lit(offset_range["low"]), lit(offset_range["high"])
    )
    # Ignore partial output from a failed attempt at this batch, as it is about to be overwritten.
    is_other_load = ~input_file_name().contains(batch.load)
    existing_dfs = [
        table.read().where(in_offset_range).where(is_other_load)
        for table in tables
        if table.exists()
    ]
    if not existing_dfs:
        return batch_df
    loaded_positions = union_all(
        df.select(*messages.POSITION_COLUMNS) for df in existing_dfs
    )
    return checkpoint(
        batch_df.join(loaded_positions, list(messages.POSITION_COLUMNS), "left_anti")
    )


def get_first_posts_table(lake: Lake) -> KeyedTable:
    """Return the table of posts whose earliest received record was valid."""
    return lake.derived("first_posts", _FIRST_POST_SCHEMA, POSTS.dedup_key)


def dedup_posts(posts: DataFrame, lake: Lake) -> StreamJob:
    """Deduplicate posts, staging the earliest received record of each if it is valid.

    State is retained indefinitely for every post. Aggregating instead of using ``dropDuplicates``
    makes the result independent of batch boundaries and reduces hot keys before the shuffle.
    """
    order_columns = ("received_at", *validation.IDENTITY_COLUMNS)
    earliest_df = keep_first(
        posts.where(isnotnull("post_id")), POSTS.dedup_key, order_columns
    )
    validated_df = earliest_df.withColumn(TOMBSTONE, ~validation.meets_rules(POSTS))
    return create_upsert_job(
        "dedup_posts",
        lake,
        validation.cast_numeric_fields(validated_df, POSTS),
        get_first_posts_table(lake),
    )


def _get_running_totals_table(lake: Lake) -> KeyedTable:
    return KeyedTable.within(lake.state, "topic_tallies", _ROW_COUNTS_SCHEMA, ("feed",))


def get_live_row_counts(lake: Lake) -> list[FeedCounts]:
    """Return the row counts used for the metrics that ``track_reliability`` last published."""
    return [
        FeedCounts(*row) for row in _get_running_totals_table(lake).read().collect()
    ]


def track_reliability(topic: DataFrame, lake: Lake) -> StreamJob:
    """Update the governance table incrementally, deduplicating to the earliest message per key.

    A narrow state table stores the first arrival of every key. Each batch looks up only its own
    keys and adds its count deltas to the previous batch's totals.
    """
    totals_table = _get_running_totals_table(lake)
    key_columns = ("feed", "record_key")
    first_arrivals = KeyedTable.within(
        lake.state, "first_arrivals", _FIRST_ARRIVAL_SCHEMA, key_columns
    )

    def process_batch(batch: Batch) -> None:
        key_stats = batch.rows.groupBy(*key_columns).agg(
            count("*").alias("arrived"),
            count_if("is_valid").alias("valid"),
            F.min(struct(*messages.ARRIVAL_COLUMNS, "is_valid")).alias("first"),
        )
        with cached(key_stats):
            existing_df = first_arrivals.read(
                before=batch.number, matching=key_stats.select(*key_columns)
            )
            joined_df = key_stats.join(
                existing_df.withColumnRenamed("first", "known"),
                list(key_columns),
                "left",
            )
            new_first_arrivals = joined_df.where(
                isnotnull("record_key") & _is_earliest_arrival()
            )
            new_totals = _sum_counts_by_feed(
                _compute_count_deltas(joined_df), totals_table.read(before=batch.number)
            )
            merge_tasks = [
                partial(first_arrivals.merge, new_first_arrivals, batch.number),
                partial(totals_table.merge, new_totals, batch.number),
            ]
            side_by_side(key_stats.sparkSession, merge_tasks)
        publish_tasks = [
            partial(record_reliability, lake, counts)
            for counts in get_live_row_counts(lake)
        ]
        side_by_side(lake.spark, publish_tasks)

    return StreamJob("track_reliability", lake, _verdicts(topic), process_batch)


def _verdicts(topic: DataFrame) -> DataFrame:
    """Return each accepted message's validation result and its deduplication key, if any."""
    keyed_feeds = [feed for feed in FEEDS if feed.dedup_key]
    key_exprs = [
        when(col("feed") == feed.name, to_json(*feed.dedup_key)) for feed in keyed_feeds
    ]
    return messages.with_feed_fields(messages.filter_accepted(topic)).select(
        "feed",
        coalesce(*key_exprs).alias("record_key"),
        validation.meets_feed_rules().alias("is_valid"),
        *messages.ARRIVAL_COLUMNS,
    )


def _is_earliest_arrival() -> Column:
    """Check whether a key is new or its ``first`` message in this batch precedes ``known``."""
    return isnull("known") | (col("first") < col("known"))


def _compute_count_deltas(key_stats: DataFrame) -> DataFrame:
    """Compute each key's change to its feed's counts, subtracting any superseded clean record."""
    previous_clean_count = coalesce(col("known.is_valid").cast("int"), lit(0))
    clean_delta = (
        when(isnull("record_key"), col("valid"))
        .when(
            _is_earliest_arrival(),
            col("first.is_valid").cast("int") - previous_clean_count,
        )
        .otherwise(0)
    )
    invalid_delta = col("arrived") - clean_delta
    return key_stats.select(
        "feed", clean_delta.alias("clean_rows"), invalid_delta.alias("invalid_rows")
    )


def _sum_counts_by_feed(*count_dfs: DataFrame) -> DataFrame:
    """Sum the counts into one row per feed, including feeds with no messages."""
    zero_counts = feed_counts_to_df(
        count_dfs[0].sparkSession, [FeedCounts(feed.name, 0, 0) for feed in FEEDS]
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean_rows", "invalid_rows")]
    return union_all([*count_dfs, zero_counts]).groupBy("feed").agg(*sum_exprs)
