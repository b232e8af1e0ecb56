"""Feed monitoring reports: invalid value patterns, data drift, outages and per-site quality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    isnotnull,
    lead,
    regexp_replace,
    substring_index,
    unix_seconds,
)

from feedwell.feeds import Feed
from feedwell.functions.numbers import PLAIN_DECIMAL_PATTERN, safe_ratio
from feedwell.functions.text import folder_name
from feedwell.functions.times import SECONDS_PER_HOUR, utc_date
from feedwell.operators import messages
from feedwell.operators.records import parse_file_records
from feedwell.operators.sessions import Sessionizer
from feedwell.operators.validation import meets_feed_rules, with_validation_result
from feedwell.plans.notices import select_notices_to_read
from feedwell.reports.quality import unpivot_text_fields, report_per_feed
from feedwell.sources.lake import RawFeeds


def _value_pattern(value: Column) -> Column:
    """Replace each run of letters with ``a`` and each run of digits with ``9``."""
    return regexp_replace(regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]+", "9")


def invalid_value_patterns(raw_feeds: RawFeeds) -> DataFrame:
    """Count invalid field values by pattern, such as ``$9,9.9``, with an example of each.

    A frequent pattern is a candidate for a cleansing rule or a fix by the upstream producer.
    """

    def get_invalid_values(df: DataFrame, feed: Feed) -> DataFrame:
        invalid_df = with_validation_result(df, feed.rules).where(~col("is_clean"))
        rule_name = substring_index("field", ".", -1)
        field_values = unpivot_text_fields(invalid_df, feed, "violations")
        return field_values.where(
            array_contains("violations", rule_name) & isnotnull("value")
        )

    by_pattern = report_per_feed(raw_feeds, get_invalid_values).groupBy(
        "feed", "field", _value_pattern(col("value")).alias("shape")
    )
    return by_pattern.agg(
        F.count("*").alias("failed_rows"), F.min("value").alias("example")
    )


def field_drift(raw_feeds: RawFeeds) -> DataFrame:
    """Compare each field's value distribution per arrival date with its overall distribution.

    Values are categorized as null, empty, decimal or other text. ``drift`` is the total variation
    distance: the fraction of the day's rows that would have to change category to match.
    """
    value = col("value")
    categories = {
        "nulls": value.isNull(),
        "empties": value == "",
        "decimals": value.rlike(PLAIN_DECIMAL_PATTERN),
    }

    def get_field_values(df: DataFrame, feed: Feed) -> DataFrame:
        return unpivot_text_fields(
            df.withColumn("day", utc_date(col("received_at"))), feed, "day"
        )

    count_exprs = [
        count_if(condition).alias(name) for name, condition in categories.items()
    ]
    by_day = report_per_feed(raw_feeds, get_field_values).groupBy(
        "feed", "field", "day"
    )
    daily_counts = by_day.agg(F.count("*").alias("received_rows"), *count_exprs)

    daily_total = col("received_rows")
    field_window = Window.partitionBy("feed", "field")
    category_counts = [*map(col, categories), daily_total - sum(map(col, categories))]
    overall_total = F.sum(daily_total).over(field_window)
    share_diffs = (
        count / daily_total - F.sum(count).over(field_window) / overall_total
        for count in category_counts
    )
    return daily_counts.withColumn("drift", sum(map(F.abs, share_diffs)) / 2).drop(
        *categories
    )


def detect_outages(
    raw_feeds: RawFeeds, gap_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` between consecutive arrivals in each feed."""
    arrivals = report_per_feed(
        raw_feeds, lambda df, _: df.select(col("received_at").alias("event_time"))
    )
    sessions = Sessionizer(("feed",), gap_seconds=gap_seconds).sessions(arrivals)
    next_start = lead("session_start").over(
        Window.partitionBy("feed").orderBy("session_start")
    )
    gaps = sessions.select("feed", "session_end", next_start).toDF(
        "feed", "silent_from", "silent_until"
    )
    outage_seconds = unix_seconds("silent_until") - unix_seconds("silent_from")
    return gaps.where(isnotnull("silent_until")).withColumn(
        "silent_hours", outage_seconds / SECONDS_PER_HOUR
    )


def site_quality(notices: DataFrame) -> DataFrame:
    """Count unreadable files, rejected records and invalid records per landing directory."""
    records = parse_file_records(select_notices_to_read(notices))
    validated = messages.with_feed_fields(messages.validate_and_route(records))
    is_rejected = isnotnull("value") & isnotnull("reason")
    site_counts = validated.groupBy(folder_name(col("path")).alias("site")).agg(
        F.count("problem").alias("unreadable_files"),
        F.count("value").alias("records"),
        count_if(is_rejected).alias("refused_records"),
        count_if(~meets_feed_rules()).alias("invalid_records"),
    )
    valid_count = col("records") - col("refused_records") - col("invalid_records")
    return site_counts.withColumn(
        "valid_share", safe_ratio(valid_count, col("records"))
    )
