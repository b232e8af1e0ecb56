"""Named queries that run a single pipeline step on a data directory to inspect its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from feedwell import shop
from feedwell.feeds import ADS, LOGS, POSTS, TRANSACTIONS, Feed
from feedwell.operators import access_log, messages, records, rules, search, validation
from feedwell.operators.dedup import keep_first
from feedwell.operators.frames import flatten
from feedwell.operators.messages import POSITION_COLUMNS
from feedwell.plans.notices import filter_deliveries
from feedwell.plans.publishing import build_replay_messages
from feedwell.plans.search import DEFAULT_LIMIT, DEFAULT_MIN_CLICKS
from feedwell.sources.dataset import Dataset


def _read_delivered_files(
    spark: SparkSession, data_dir: str, extension: str
) -> DataFrame:
    return filter_deliveries(Dataset(spark, data_dir).notices()).where(
        records.has_extension(extension)
    )


def _read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.validate_and_route(Dataset(spark, data_dir).topic().read())


def _read_accepted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.filter_accepted(Dataset(spark, data_dir).topic().read())


def _verdicts(rows: DataFrame, rule: rules.Rule, *columns: str) -> DataFrame:
    return rows.select("_id", *columns, rule.holds().alias("passes"))


def _fields(rows: DataFrame, feed: Feed) -> DataFrame:
    return flatten(rows.select("_id", *feed.fields.names))


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element of the delivered JSON array files as JSON, with its position."""
    elements = records.filter_readable(
        records.parse_file_records(_read_delivered_files(spark, data_dir, "json"))
    )
    return elements.select("event_id", "place", "value")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of the delivered CSV files as JSON keyed by that file's header."""
    rows = records.filter_readable(
        records.parse_file_records(_read_delivered_files(spark, data_dir, "csv"))
    )
    return rows.select("event_id", "place", "value")


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank lines of the delivered text files, with whitespace trimmed."""
    lines = records.explode_lines(_read_delivered_files(spark, data_dir, "txt"))
    return records.to_log_fields(lines).select("event_id", "log")


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank lines of the delivered text files, unmodified."""
    lines = records.explode_lines(_read_delivered_files(spark, data_dir, "txt"))
    return records.remove_blank_lines(lines).select("event_id", "line")


def wrap_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each non-blank line of the delivered text files in a log message."""
    lines = records.explode_lines(_read_delivered_files(spark, data_dir, "txt"))
    return records.to_log_records(lines).select("event_id", "value")


def ingest_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered file according to its extension and count its records."""
    parsed = records.filter_readable(
        records.parse_file_records(
            filter_deliveries(Dataset(spark, data_dir).notices())
        )
    )
    return parsed.groupBy("event_id", "file_name").agg(count("*").alias("records"))


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that are not non-empty UTF-8 JSON objects, with the rejection reason."""
    is_malformed = ~col("reason").isin("dollar_key", "unreadable_id", "bad_oid")
    return (
        _read_validated_messages(spark, data_dir)
        .where(is_malformed)
        .select(*POSITION_COLUMNS, "reason")
    )


def reject_dollar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages rejected for a dollar sign in a top-level key."""
    rejected = _read_validated_messages(spark, data_dir).where(
        col("reason") == "dollar_key"
    )
    return rejected.select(*POSITION_COLUMNS, "payload")


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed of each accepted message."""
    return _read_accepted_messages(spark, data_dir).select(*POSITION_COLUMNS, "feed")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each accepted message into its feed's fields as strings, keeping invalid values."""
    feeds = (TRANSACTIONS, ADS, POSTS, LOGS)
    fields = dict.fromkeys(name for feed in feeds for name in feed.fields.names)
    decoded = messages.with_feed_fields(_read_accepted_messages(spark, data_dir), feeds)
    return flatten(decoded.select(*POSITION_COLUMNS, "feed", *fields))


def normalize_object_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported object IDs of accepted messages, unwrapped and lowercased."""
    ids = _read_accepted_messages(spark, data_dir).select(
        *POSITION_COLUMNS, messages.object_id().alias("object_id")
    )
    return ids.where(isnotnull("object_id"))


def assign_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record ID under which each accepted message is stored."""
    return messages.with_record_ids(_read_accepted_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, "record_id"
    )


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message's ID and ID source, flagging conflicts with earlier messages."""
    flagged = messages.flag_id_conflicts(
        messages.with_record_ids(_read_accepted_messages(spark, data_dir))
    )
    return flagged.drop("produced_at")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw post as a JSON message, preserving nesting and nulls."""
    posts = Dataset(spark, data_dir).raw(POSTS)
    return posts.select("_id", messages.encode_record(POSTS).alias("value"))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of all feeds into one table of messages."""
    return build_replay_messages(Dataset(spark, data_dir).raw_feeds()).select(
        "feed", "_id", "value"
    )


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw log line into typed fields."""
    return access_log.parse_lines(Dataset(spark, data_dir).raw(LOGS)).select(
        *(
            "_id",
            "well_formed",
            "ip",
            "customer_id",
            "timestamp",
            "event_time",
            "method",
        ),
        *("url", "path", "status", "bytes", "referrer", "agent"),
    )


def rule_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each transaction has a non-null customer ID."""
    rows = Dataset(spark, data_dir).raw(TRANSACTIONS)
    return _verdicts(rows, rules.required("customer_id"), "customer_id")


def rule_int_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each transaction's quantity can be cast to an integer."""
    rows = Dataset(spark, data_dir).raw(TRANSACTIONS)
    return _verdicts(rows, rules.int_like("quantity"), "quantity")


def rule_double_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ad's spend can be cast to a double."""
    return _verdicts(Dataset(spark, data_dir).raw(ADS), rules.numeric("spend"), "spend")


def rule_not_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each transaction's amount is numeric and not NaN."""
    rows = Dataset(spark, data_dir).raw(TRANSACTIONS)
    return _verdicts(rows, rules.not_nan("total_amount"), "total_amount")


def rule_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each transaction's amount is positive, before and after integer truncation."""
    rows = Dataset(spark, data_dir).raw(TRANSACTIONS)
    results = _verdicts(rows, rules.positive("total_amount"), "total_amount")
    return results.withColumn("passes_cut", rules.positive_int("total_amount").holds())


def rule_cross_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ad has int-like counts and no more clicks than impressions."""
    fields = ("clicks", "impressions")
    checks = [*map(rules.int_like, fields), rules.not_above(*fields)]
    validated = validation.with_validation_result(
        Dataset(spark, data_dir).raw(ADS), checks
    )
    return validated.select("_id", *fields, col("is_clean").alias("passes"))


def rule_nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each post has a numeric ``reactions.likes`` field."""
    rows = Dataset(spark, data_dir).raw(POSTS)
    return _verdicts(rows, rules.numeric("reactions.likes"), "reactions.likes")


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw ad reports, keeping the first per campaign and ad."""
    rows = Dataset(spark, data_dir).raw(ADS)
    return _fields(keep_first(rows, ADS.dedup_key, validation.ID_ORDER), ADS)


def dedup_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw posts, keeping the first per post ID. Null IDs are treated as equal."""
    rows = Dataset(spark, data_dir).raw(POSTS)
    return _fields(keep_first(rows, POSTS.dedup_key, validation.ID_ORDER), POSTS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean transactions with typed columns, without writing a table."""
    return _fields(Dataset(spark, data_dir).clean(TRANSACTIONS), TRANSACTIONS)


def clean_ad_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean ad reports with typed columns, without writing a table."""
    return _fields(Dataset(spark, data_dir).clean(ADS), ADS)


def clean_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean posts with typed columns, without writing a table."""
    return _fields(Dataset(spark, data_dir).clean(POSTS), POSTS)


def clean_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean log rows. The feed has no rules, so every row passes."""
    return _fields(Dataset(spark, data_dir).clean(LOGS), LOGS)


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined raw ad reports: rule failures and discarded duplicates."""
    validated = validation.validate_rows(Dataset(spark, data_dir).raw(ADS), ADS)
    return _fields(validation.to_quarantine_rows(validated, ADS), ADS)


def stamp_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging version that a run assigns to each clean transaction."""
    transactions = Dataset(spark, data_dir).clean(TRANSACTIONS)
    return validation.with_staging_version(
        transactions, TRANSACTIONS, shop.RUN_DATE
    ).select("_id", "version")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean transactions paid with ``shop.PAYMENT_METHOD``."""
    transactions = clean_transactions(spark, data_dir)
    return search.where_equal(transactions, "payment_method", shop.PAYMENT_METHOD)


def filter_greater_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean ads with more clicks than the default threshold."""
    return search.where_above(
        clean_ad_campaigns(spark, data_dir), "clicks", DEFAULT_MIN_CLICKS
    )


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``DEFAULT_LIMIT`` clean transactions by ``_id``."""
    return search.limit_by_id(clean_transactions(spark, data_dir), DEFAULT_LIMIT)
