"""Declarative definitions of the shop's feeds, which drive routing, validation and staging."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedwell.functions.numbers import int_value, to_count, to_double
from feedwell.functions.times import iso_time, plain_time
from feedwell.operators import rules
from feedwell.operators.access_log import parse_event_time, split_lines
from feedwell.operators.rules import Rule


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema, routing and validation rules for one record type.

    Attributes:
        name: Name used for the feed's staging and quarantine tables and its reliability metric.
        raw_table: Table that stores the records as they arrive.
        file_name: Name of the feed's landing file.
        fields: Raw schema. Every leaf is a string, so invalid values reach quarantine intact.
        event_time: Builds the event time expression for a raw row; null if unparseable.
        routing_keys: Messages with all of these top-level keys are routed to the feed.
        dedup_key: Deduplication key columns. Only the first row for each key is validated.
        rules: Validation rules that a row must pass.
        conversions: Type conversions applied in staging; other fields are unchanged.
        prepare: Adds the derived columns needed for validation and staging.
        staged_fields: Columns written to staging; defaults to the raw fields.
    """

    name: str
    raw_table: str
    file_name: str
    fields: StructType
    event_time: Callable[[], Column]
    routing_keys: tuple[str, ...] = ()
    dedup_key: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    conversions: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    staged_fields: tuple[str, ...] | None = None


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


AD_COUNTER_COLUMNS = ("impressions", "clicks", "conversions")
REACTION_FIELDS = ("likes", "shares", "comments")


def _parse_reactions(reactions: Column) -> Column:
    return struct(*[to_double(reactions[name]).alias(name) for name in REACTION_FIELDS])


TRANSACTIONS = Feed(
    name="transactions",
    raw_table="transactions_raw",
    file_name="transactions.csv",
    fields=_string_schema(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "product_id",
        "quantity",
        "total_amount",
        "payment_method",
        "transaction_status",
    ),
    event_time=lambda: plain_time(col("transaction_date")),
    routing_keys=("transaction_id", "customer_id"),
    rules=(
        rules.required("transaction_id"),
        rules.required("customer_id"),
        rules.required("transaction_date"),
        rules.required("product_id"),
        rules.positive_int("quantity"),
        rules.positive_int("total_amount"),
        rules.required("payment_method"),
        rules.required("transaction_status"),
    ),
    conversions={"quantity": to_count, "total_amount": to_double},
)

ADS = Feed(
    name="ad_campaign",
    raw_table="ad_campaign_raw",
    file_name="ad_campaign_data.json",
    fields=_string_schema(
        "ad_id", "campaign_id", "timestamp", *AD_COUNTER_COLUMNS, "spend", "currency"
    ),
    event_time=lambda: iso_time(col("timestamp")),
    routing_keys=("ad_id", "campaign_id"),
    dedup_key=("ad_id", "campaign_id"),
    rules=(
        *map(rules.required, ("ad_id", "campaign_id", "timestamp")),
        *map(rules.int_like, AD_COUNTER_COLUMNS),
        rules.numeric("spend"),
        rules.not_above("clicks", "impressions"),
    ),
    conversions={**dict.fromkeys(AD_COUNTER_COLUMNS, to_count), "spend": to_double},
)

POSTS = Feed(
    name="social_data",
    raw_table="social_data_raw",
    file_name="social_data.json",
    fields=_string_schema("post_id", "user_id", "timestamp", "text")
    .add("hashtags", ArrayType(StringType()))
    .add("reactions", _string_schema(*REACTION_FIELDS)),
    event_time=lambda: iso_time(col("timestamp")),
    dedup_key=("post_id",),
    rules=(
        *map(rules.required, ("post_id", "timestamp", "text")),
        *(rules.numeric(f"reactions.{name}") for name in REACTION_FIELDS),
    ),
    conversions={"reactions": _parse_reactions},
)

LOGS = Feed(
    name="logs",
    raw_table="logs_raw",
    file_name="server_logs.txt",
    fields=_string_schema("log"),
    event_time=lambda: parse_event_time(col("log")),
    routing_keys=("log",),
)

# An opt-in, stricter variant of the log feed, staged as parsed requests.
PARSED_LOGS = replace(
    LOGS,
    name="server_logs",
    prepare=split_lines,
    rules=(
        *map(rules.required, ("ip", "timestamp", "method", "url")),
        rules.int_like("status"),
    ),
    conversions={"status": int_value},
    staged_fields=("ip", "timestamp", "method", "url", "status"),
)

# In routing order: the first match wins. Posts have no routing keys, so they are the catch-all.
FEEDS = (ADS, TRANSACTIONS, LOGS, POSTS)

WATCHED_FILES = tuple(feed.file_name for feed in FEEDS)
