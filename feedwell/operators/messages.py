"""Validate, route, assign IDs to and decode messages from the multi-feed topic, and encode new ones.

A message has a position (``partition_no``, ``msg_offset``), ``produced_at`` and a binary
``value``. A payload is parsed once for validation and once for decoding. Everything here except
``flag_id_conflicts`` is shuffle-free and supports streaming. Large expressions are cached to
avoid rebuilding them for every micro-batch.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.types import StructField, StructType

from feedwell.feeds import FEEDS, Feed
from feedwell.functions import json_text
from feedwell.functions.json_text import JsonValue
from feedwell.operators.dedup import mark_duplicates
from feedwell.operators.frames import all_of, with_columns_computed_once
from feedwell.session import checkpoint

POSITION_COLUMNS = ("partition_no", "msg_offset")
ARRIVAL_COLUMNS = ("produced_at", *POSITION_COLUMNS)
# Index of a record within the rejected message it was recovered from; null for all other rows.
ELEMENT_NO = "element_no"
# A JSON object of the fields that are not in the feed's schema; null if there are none.
EXTRA = "extra"

# An exported ObjectId is serialised as {"$oid": <24 hex digits>}.
OID_KEY = "$oid"
OID_PATTERN = r"\A[0-9a-fA-F]{24}\z"


def has_key(key: str) -> Column:
    """Return whether a validated message has the top-level key, even if its value is null."""
    return array_contains("keys", key)


def _given_id() -> JsonValue:
    return JsonValue(col("given_id"))


def _rejection_reason(payload: Column) -> Column:
    oid = _given_id()[OID_KEY]
    is_valid_oid = (oid.kind() == "string") & oid.text().rlike(OID_PATTERN)
    non_object_reason = when(json_text.is_valid(payload), "not_object").otherwise(
        "bad_json"
    )
    return (
        when(payload.isNull(), "no_value")
        .when(~is_valid_utf8(payload), "bad_utf8")
        .when(isnull("keys"), non_object_reason)
        .when(size("keys") == 0, "empty_object")
        .when(array_join("keys", "").contains("$"), "dollar_key")
        .when(has_key("_id") & ~_given_id().exists(), "unreadable_id")
        .when(oid.exists() & ~is_valid_oid, "bad_oid")
    )


@cache
def _validation_columns(*feeds: Feed) -> dict[str, Column]:
    payload = col("payload")
    feed_matches = [
        when(all_of(map(has_key, feed.routing_keys)), feed.name) for feed in feeds
    ]
    return {
        "keys": json_text.object_keys(payload),
        "given_id": when(
            has_key("_id"), json_text.parse_variants(payload, "_id variant")["_id"]
        ),
        "reason": _rejection_reason(payload),
        "feed": when(isnull("reason"), coalesce(*feed_matches)),
    }


def validate_and_route(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Assign each message either a rejection ``reason`` or the first matching ``feed``.

    Also adds ``payload`` (the value as a string), its top-level ``keys`` and its parsed ``given_id``.
    """
    df = messages.withColumn("payload", col("value").cast("string"))
    for name, column in _validation_columns(*feeds).items():
        df = with_columns_computed_once(df, **{name: column})
    return df


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Validate and route messages, dropping the rejected ones."""
    return validate_and_route(messages).where(isnull("reason"))


@cache
def object_id() -> Column:
    """Return an accepted message's ObjectId in lower case, or null if it has none."""
    return translate(_given_id()[OID_KEY].text(), "ABCDEF", "abcdef")


def position_id(messages: DataFrame) -> Column:
    """Hash a message's partition, offset and element number (if any) into a 24-digit hex ID.

    Identical payloads get different IDs, and IDs are deterministic across task retries and reruns.
    """
    id_columns = [
        name for name in (*POSITION_COLUMNS, ELEMENT_NO) if name in messages.columns
    ]
    return substring(sha2(concat_ws(":", *id_columns), 256), 1, 24)


def with_record_ids(messages: DataFrame) -> DataFrame:
    """Add ``id_source``, ``supplied_id`` and ``record_id`` to accepted messages."""
    given_id = _given_id()
    id_source = (
        when(~given_id.exists(), "generated")
        .when(given_id[OID_KEY].exists(), "oid")
        .when(given_id.kind() == "string", "text")
        .otherwise("other")
    )
    has_source = col("id_source").eqNullSafe
    supplied_id = when(has_source("oid"), object_id()).when(
        has_source("text"), given_id.text()
    )
    record_id = coalesce(
        supplied_id, when(has_source("other"), given_id.json()), position_id(messages)
    )
    return with_columns_computed_once(messages, id_source=id_source).withColumns(
        {"supplied_id": supplied_id, "record_id": record_id}
    )


def flag_id_conflicts(messages_with_ids: DataFrame) -> DataFrame:
    """Return message IDs, setting ``is_conflict`` where an earlier message supplied the same ID."""
    dedup_key = ("feed", "id_source", "supplied_id")
    ids = checkpoint(
        messages_with_ids.select(*ARRIVAL_COLUMNS, *dedup_key, "record_id")
    )
    has_supplied_id = col("supplied_id").isNotNull()
    flagged = mark_duplicates(
        ids.where(has_supplied_id), dedup_key, ARRIVAL_COLUMNS, flag="is_conflict"
    )
    return flagged.unionByName(
        ids.where(~has_supplied_id).withColumn("is_conflict", lit(False))
    )


@cache
def _build_decode_columns(*feeds: Feed) -> tuple[Column, list[Column]]:
    fields = {field.name: field for feed in feeds for field in feed.fields}

    def decode_field(field: StructField) -> Column:
        feed_names = [feed.name for feed in feeds if field.name in feed.fields.names]
        text = json_text.as_text(col("_record")[field.name], field.dataType)
        return when(col("feed").isin(feed_names), text).alias(field.name)

    record = json_text.parse_string_fields(
        col("payload"), StructType(list(fields.values()))
    )
    return when(isnotnull("feed"), record), list(map(decode_field, fields.values()))


def with_feed_fields(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add the feeds' fields to routed messages as strings; fields of other feeds are null."""
    record, fields = _build_decode_columns(*feeds)
    return with_columns_computed_once(messages, _record=record).select(
        *messages.columns, *fields
    )


@cache
def undeclared_fields(feeds: tuple[Feed, ...] = FEEDS) -> Column:
    """Build a routed message's ``EXTRA`` value: all keys except ``_id`` and its feed's fields."""
    declared = coalesce(
        *[
            when(col("feed") == feed.name, lit(["_id", *feed.fields.names]))
            for feed in feeds
        ]
    )
    keys = col("keys")
    extra_json = json_text.filter_keys(
        col("payload"), keys, lambda k: ~array_contains(declared, k)
    )
    return when(array_size(array_except(keys, declared)) > 0, extra_json)


def select_feed_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the accepted messages of one feed with their fields decoded."""
    return with_feed_fields(
        filter_accepted(messages).where(col("feed") == feed.name), [feed]
    )


def encode_record(feed: Feed) -> Column:
    """Serialise a raw row as JSON that round-trips to the same feed, ID and fields.

    A 24-digit hex ID is encoded as an ObjectId, so it is decoded in lower case.
    """
    exported_id = struct(col("_id").alias(OID_KEY)).alias("_id")
    return when(
        col("_id").rlike(OID_PATTERN),
        json_text.to_json(exported_id, *feed.fields.names),
    ).otherwise(json_text.to_json("_id", *feed.fields.names))
