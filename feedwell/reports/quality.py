"""Raw feed data quality reports: rule failures, duplicates, profiles, arrival health and samples."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnull,
    lead,
    least,
    length,
    lit,
    octet_length,
    row_number,
    sequence,
    sha2,
    try_divide,
    unhex,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from feedwell.feeds import Feed
from feedwell.functions.json_text import to_json
from feedwell.functions.numbers import is_number, safe_ratio
from feedwell.functions.times import is_late, utc_date
from feedwell.operators.frames import (
    with_columns_computed_once,
    alias_columns,
    explode_entries,
    single_row,
    union_all,
)
from feedwell.operators.ranking import top_k_per_group
from feedwell.operators.validation import validate_rows, to_quarantine_rows
from feedwell.plans.curation import get_invalid_examples
from feedwell.plans.governance import reliability_ratio, validation_counts
from feedwell.session import checkpoint, side_by_side
from feedwell.sources.lake import RawFeeds


def report_per_feed(
    raw_feeds: RawFeeds, report_fn: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each raw feed and union the results with a leading ``feed`` column."""
    return union_all(
        report_fn(df, feed).select(lit(feed.name).alias("feed"), "*")
        for feed, df in raw_feeds.items()
    )


def _filter_feeds_with_rules(raw_feeds: RawFeeds) -> RawFeeds:
    return {feed: df for feed, df in raw_feeds.items() if feed.rules}


def quality_counts(raw_feeds: RawFeeds) -> DataFrame:
    """Count clean and invalid rows per feed without writing any output."""
    return report_per_feed(
        raw_feeds, lambda df, feed: validate_rows(df, feed).agg(*validation_counts())
    )


def invalid_report(raw_feeds: RawFeeds) -> DataFrame:
    """Return each feed's invalid row count and its first invalid records in full."""

    def get_examples(feed: Feed) -> DataFrame:
        return get_invalid_examples(
            checkpoint(to_quarantine_rows(validate_rows(raw_feeds[feed], feed), feed)),
            feed,
        )

    spark = next(iter(raw_feeds.values())).sparkSession
    return union_all(
        side_by_side(
            spark,
            [
                partial(get_examples, feed)
                for feed in _filter_feeds_with_rules(raw_feeds)
            ],
        )
    )


def rule_failures(raw_feeds: RawFeeds) -> DataFrame:
    """Count, per feed and rule, the rows that fail the rule and those that fail only that rule."""
    # This aggregate has at most one row per feed and combination of violated rules.
    violation_counts = report_per_feed(
        _filter_feeds_with_rules(raw_feeds),
        lambda df, feed: validate_rows(df, feed).groupBy("violations").count(),
    ).withColumn("raw_rows", F.sum("count").over(Window.partitionBy("feed")))
    single_violation_count = when(F.size("violations") == 1, col("count")).otherwise(0)
    failures = violation_counts.withColumn("violation", explode("violations"))
    return failures.groupBy("feed", "violation").agg(
        F.sum("count").alias("failed_rows"),
        F.sum(single_violation_count).alias("sole_rows"),
        (F.sum("count") / F.max("raw_rows")).alias("failed_share"),
    )


def daily_reliability(raw_feeds: RawFeeds) -> DataFrame:
    """Compute each feed's daily and rolling seven-day reliability by arrival date."""
    day = utc_date(col("received_at")).alias("day")
    validated = report_per_feed(
        raw_feeds, lambda df, feed: validate_rows(df, feed).select(day, "is_clean")
    )
    daily_counts = validated.groupBy("feed", "day").agg(*validation_counts())
    rolling_window = (
        Window.partitionBy("feed").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    clean_7d, invalid_7d = (
        F.sum(name).over(rolling_window) for name in ("clean_rows", "invalid_rows")
    )
    return daily_counts.withColumns(
        {
            "kpi_value": reliability_ratio(),
            "kpi_7d": safe_ratio(clean_7d, clean_7d + invalid_7d),
        }
    )


def find_duplicate_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Find duplicate keys with their row counts (``copies``) and distinct payloads (``variants``).

    Keys containing nulls are ignored. Payloads are SHA-256 hashed to avoid shuffling long strings.
    """
    key_columns = list(feed.dedup_key)
    payload_hash = sha2(to_json(*feed.fields.names), 256)
    by_variant = df.dropna(subset=key_columns).groupBy(*key_columns, payload_hash)
    variant_counts = by_variant.agg(
        count("*").alias("copies"), F.min("_id").alias("kept_id")
    )
    key_counts = variant_counts.groupBy(*key_columns).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        F.min("kept_id").alias("kept_id"),
    )
    return key_counts.where(col("copies") > 1)


def _text_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _text_fields(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, StringType):
            yield prefix + field.name


def unpivot_text_fields(df: DataFrame, feed: Feed, *id_columns: str) -> DataFrame:
    """Unpivot string fields, including those nested in structs, into ``field``/``value`` rows."""
    value_columns = {name: col(name) for name in _text_fields(feed.fields)}
    return df.select(*id_columns, explode_entries(value_columns, "field", "value"))


def field_profile(raw_feeds: RawFeeds) -> DataFrame:
    """Profile each string field: null, empty and numeric counts, exact cardinality and max length.

    Long values are SHA-256 hashed to avoid shuffling full posts and log lines.
    """
    value = col("value")
    digest = unhex(sha2(value, 256))
    grouping_columns = {
        "identity": when(octet_length(value) < 32, value.cast("binary")).otherwise(
            digest
        ),
        "length": length(value),
        "is_number": is_number(value),
    }

    def get_field_values(df: DataFrame, feed: Feed) -> DataFrame:
        # Add zero-count placeholder rows so an empty feed's fields still appear in the report.
        field_names = explode(lit(list(_text_fields(feed.fields)))).alias("field")
        placeholders = single_row(df.sparkSession, rows=0).select("rows", field_names)
        return union_all(
            [unpivot_text_fields(df, feed).withColumn("rows", lit(1)), placeholders]
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    by_value = report_per_feed(raw_feeds, get_field_values).groupBy(
        "feed", "field", *alias_columns(grouping_columns)
    )
    return (
        by_value.agg(F.sum("rows").alias("rows"))
        .groupBy("feed", "field")
        .agg(
            F.sum("rows").alias("total_rows"),
            count_rows_where(isnull("identity")).alias("null_rows"),
            count_rows_where(col("length") == 0).alias("empty_rows"),
            count_rows_where(col("is_number")).alias("number_rows"),
            count("identity").alias("distinct_values"),
            F.max("length").alias("max_length"),
        )
    )


def arrival_health(raw_feeds: RawFeeds) -> DataFrame:
    """Report each feed's daily volume and late arrivals, filling date gaps with zero counts."""

    def select_timestamps(df: DataFrame, feed: Feed) -> DataFrame:
        return with_columns_computed_once(df, event_time=feed.event_time()).select(
            "received_at", "event_time"
        )

    count_exprs = {
        "received_rows": count("*"),
        "undated_rows": count_if(isnull("event_time")),
        "late_rows": count_if(is_late(col("event_time"), col("received_at"))),
    }
    arrival_day = utc_date(col("received_at")).alias("busy_day")
    totals = (
        report_per_feed(raw_feeds, select_timestamps)
        .groupBy("feed", arrival_day)
        .agg(*alias_columns(count_exprs))
    )

    next_arrival_day = lead("busy_day").over(
        Window.partitionBy("feed").orderBy("busy_day")
    )
    date_ranges = totals.withColumn(
        "until", coalesce(date_sub(next_arrival_day, 1), "busy_day")
    )
    date_spine = date_ranges.withColumn("day", explode(sequence("busy_day", "until")))
    has_arrivals = col("day") == col("busy_day")
    daily_counts = date_spine.select(
        "feed",
        "day",
        *[
            when(has_arrivals, col(name)).otherwise(0).alias(name)
            for name in count_exprs
        ],
    )
    prior_week_window = Window.partitionBy("feed").orderBy("day").rowsBetween(-7, -1)
    baseline = when(
        count("*").over(prior_week_window) == 7,
        avg("received_rows").over(prior_week_window),
    )
    return daily_counts.withColumn(
        "volume_ratio", try_divide("received_rows", baseline)
    )


def audit_sample(raw_feeds: RawFeeds, size: int = 100, seed: int = 0) -> DataFrame:
    """Draw a uniform sample stratified by feed and validation status, with sampling weights.

    Selects the rows with the lowest seeded hash of their ID, so the sample is deterministic
    regardless of input order or partitioning.
    """
    stratum_columns = ["feed", "verdict"]
    status = when(col("is_clean"), "clean").otherwise("invalid").alias("verdict")
    validated = checkpoint(
        report_per_feed(
            raw_feeds, lambda df, feed: validate_rows(df, feed).select(status, "_id")
        )
    )
    sample_hash = xxhash64(lit(seed), "feed", "_id")
    sampled = top_k_per_group(validated, stratum_columns, [sample_hash, "_id"], size)
    stratum_sizes = validated.groupBy(*stratum_columns).agg(
        count("*").alias("stratum_rows")
    )
    return sampled.join(stratum_sizes, stratum_columns).select(
        *stratum_columns,
        row_number()
        .over(Window.partitionBy(*stratum_columns).orderBy("_id"))
        .alias("position"),
        "_id",
        "stratum_rows",
        (col("stratum_rows") / least("stratum_rows", lit(size))).alias("weight"),
    )
