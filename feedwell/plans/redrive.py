"""Reprocess dead-letter messages after applying a single repair based on the rejection reason."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    decode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from feedwell.functions import json_text
from feedwell.operators import messages
from feedwell.operators.messages import ARRIVAL_COLUMNS, ELEMENT_NO, POSITION_COLUMNS
from feedwell.plans.routing import store_messages, stored_records
from feedwell.session import checkpoint, spill
from feedwell.sources.lake import Lake

_SOURCE_POSITION_COLUMNS = [*POSITION_COLUMNS, ELEMENT_NO]


def _repaired_payloads() -> Column:
    """Return an array of repaired payloads, or null if the rejection reason has no repair."""
    payload = col("value").cast("string")
    reason = col("reason")

    def is_allowed_key(key: Column) -> Column:
        return when(reason == "dollar_key", ~key.contains("$")).otherwise(key != "_id")

    sanitized = json_text.filter_keys(
        payload, json_text.object_keys(payload), is_allowed_key
    )
    return (
        when(reason == "bad_utf8", array(decode("value", "ISO-8859-1")))
        .when(reason == "not_object", json_text.array_elements(payload))
        .when(reason.isin("dollar_key", "bad_oid"), array(sanitized))
    )


def read_recovered_records(lake: Lake) -> DataFrame:
    """Read raw rows recovered from dead letters, with the rejection reason in ``refused_for``."""
    return stored_records(lake, ["refused_for string"]).where(isnotnull(ELEMENT_NO))


def redrive(lake: Lake) -> None:
    """Repair pending dead letters and write those that pass validation to the raw tables.

    Invalid UTF-8 is decoded as Latin-1, arrays are exploded into one message per element, and keys
    containing ``$`` and malformed IDs are dropped. Dead letters are retained unchanged except for
    their ``recovered`` flag. Each record is stored once, even if the job fails before the flags
    are written.
    """
    dead_letters = lake.dead_letters()
    pending = dead_letters.read_or_empty().where(isnull("recovered"))
    if pending.isEmpty():
        return
    payloads = posexplode(_repaired_payloads()).alias(ELEMENT_NO, "value")
    repaired = pending.select(
        *ARRIVAL_COLUMNS, col("reason").alias("refused_for"), payloads
    )
    repaired = repaired.withColumn(ELEMENT_NO, col(ELEMENT_NO) + 1)
    accepted = messages.filter_accepted(repaired).select(repaired.columns)
    new_messages = checkpoint(
        accepted.join(
            read_recovered_records(lake), _SOURCE_POSITION_COLUMNS, "left_anti"
        )
    )
    store_messages(new_messages, lake, load=f"redrive-{uuid.uuid4().hex}")

    recovered_positions = (
        read_recovered_records(lake)
        .select(*POSITION_COLUMNS, lit(True).alias("gave"))
        .distinct()
    )
    flagged = dead_letters.read().join(
        recovered_positions, list(POSITION_COLUMNS), "left"
    )
    dead_letters.overwrite(
        spill(flagged.withColumn("recovered", isnotnull("gave")).drop("gave"))
    )
