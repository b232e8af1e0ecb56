"""Split a feed's raw rows into clean and invalid rows.

Deduplication takes precedence over validation: if the first row for a key is invalid, no later
duplicate replaces it. Discarded duplicates count as invalid.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    when,
)

from feedwell.feeds import FEEDS, TRANSACTIONS, Feed
from feedwell.operators.dedup import keep_first, mark_duplicates
from feedwell.operators.frames import all_of, with_columns_computed_once, flatten
from feedwell.operators.messages import ELEMENT_NO, EXTRA, POSITION_COLUMNS
from feedwell.operators.rules import Rule, failed_rules

# A message may reuse an existing id, so the topic position is also part of a row's identity.
IDENTITY_COLUMNS = ("_id", *POSITION_COLUMNS, ELEMENT_NO)

# Sort orders that determine which row is kept for each deduplication key.
ID_ORDER = IDENTITY_COLUMNS
ARRIVAL_ORDER = ("received_at", *POSITION_COLUMNS, ELEMENT_NO, "_id")

# Violation recorded on every row after the first for a key.
DUPLICATE = "duplicate"

# Staged rows of a deduplicated feed retain their raw values in case they are superseded later.
RAW_VALUES = "as_sent"
# Number of the incremental load that merged the row; null after a full run.
LOAD_NO = "load_no"


def meets_rules(feed: Feed) -> Column:
    """Return whether a prepared row passes all of the feed's rules; never null."""
    return coalesce(all_of(rule.condition() for rule in feed.rules), lit(False))


def meets_feed_rules() -> Column:
    """Return whether each row passes the rules of its ``feed``; null if the feed is unknown."""
    return coalesce(
        *[when(col("feed") == feed.name, meets_rules(feed)) for feed in FEEDS]
    )


def filter_valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that pass the feed's rules, including duplicates. Supports streaming."""
    return feed.prepare(raw).where(all_of(rule.condition() for rule in feed.rules))


def cast_numeric_fields(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the numeric fields of valid rows to their target types."""
    casts = {name: convert(col(name)) for name, convert in feed.conversions.items()}
    return df.withColumns(
        casts | ({RAW_VALUES: struct(*casts)} if _retains_raw_values(feed) else {})
    )


def _retains_raw_values(feed: Feed) -> bool:
    return bool(feed.dedup_key and feed.conversions)


def restore_raw_values(staged: DataFrame, feed: Feed) -> DataFrame:
    """Restore the raw values in the staged rows of a deduplicated feed."""
    raw_values = {name: col(RAW_VALUES)[name] for name in feed.conversions}
    return staged.withColumns(raw_values).drop(RAW_VALUES)


def clean_rows(
    raw: DataFrame, feed: Feed, *columns: str, order: Sequence[str] = ID_ORDER
) -> DataFrame:
    """Return typed clean rows. Cheaper than ``validate_rows`` when invalid rows are not needed.

    Rules are evaluated first, so only the requested ``columns`` (all by default) are shuffled.
    """
    output_columns = columns or feed.prepare(raw).columns
    if not feed.dedup_key:
        return cast_numeric_fields(filter_valid_rows(raw, feed), feed).select(
            *output_columns
        )
    validated = cast_numeric_fields(
        feed.prepare(raw).withColumn("_valid", meets_rules(feed)), feed
    )
    projected = validated.select(
        *dict.fromkeys([*feed.dedup_key, *order, *output_columns]), "_valid"
    )
    return (
        keep_first(projected, feed.dedup_key, order)
        .where("_valid")
        .select(*output_columns)
    )


@cache
def _evaluate_rules(*rules: Rule) -> tuple[Column, Column]:
    violations = when(col("is_clean"), array()).otherwise(failed_rules(rules))
    return all_of(rule.holds() for rule in rules), violations


def with_validation_result(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``is_clean`` and ``violations``, the sorted names of the rules that a row fails."""
    is_clean, violations = _evaluate_rules(*rules)
    return df.withColumn("is_clean", is_clean).withColumn("violations", violations)


def validate_rows(
    raw: DataFrame,
    feed: Feed,
    order: Sequence[str] = ID_ORDER,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Add the validation result to every raw row. Only deduplicated feeds need a shuffle.

    Rules are evaluated first, so selecting only the results shuffles no field values. Callers that
    also need the values should pass the materialized ``find_duplicate_ids`` output as ``copies``.
    """
    validated = with_validation_result(feed.prepare(raw), feed.rules)
    if not feed.dedup_key:
        return validated
    is_duplicate = col("is_duplicate")
    duplicate_violations = sort_array(array_prepend("violations", DUPLICATE))
    result_columns = {
        "is_clean": col("is_clean") & ~is_duplicate,
        "violations": when(is_duplicate, duplicate_violations).otherwise(
            col("violations")
        ),
    }
    marked = mark_duplicates(validated, feed.dedup_key, order, copies=copies)
    return marked.withColumns(result_columns).drop("is_duplicate")


def staging_version(run_date: date) -> str:
    """Return the staging version of a run: ``1.<month>.<day>``, without zero padding."""
    return f"1.{run_date.month}.{run_date.day}"


def staged_columns(feed: Feed) -> list[str]:
    """Return the columns of typed rows that are written to staging."""
    fields = feed.staged_fields or feed.fields.names
    return [
        *IDENTITY_COLUMNS,
        *fields,
        EXTRA,
        *([RAW_VALUES] if _retains_raw_values(feed) else []),
    ]


def with_staging_version(clean: DataFrame, feed: Feed, run_date: date) -> DataFrame:
    """Select the staging columns from typed clean rows and add the run's version."""
    version = lit(staging_version(run_date)).alias("version")
    return clean.select(*staged_columns(feed), version)


def to_staging_rows(validated: DataFrame, feed: Feed, run_date: date) -> DataFrame:
    """Return the rows that passed validation, in the staging schema."""
    return with_staging_version(
        cast_numeric_fields(validated.where("is_clean"), feed), feed, run_date
    )


def to_quarantine_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid rows in the quarantine schema: raw values and ``violations``."""
    invalid = validated.where(~col("is_clean"))
    return invalid.select(*IDENTITY_COLUMNS, *feed.fields.names, EXTRA, "violations")


def flatten_for_display(df: DataFrame) -> DataFrame:
    """Flatten staged or quarantined rows, dropping internal columns and undeclared fields."""
    return flatten(df.drop(*POSITION_COLUMNS, ELEMENT_NO, EXTRA, RAW_VALUES, LOAD_NO))


def filter_with_event_time(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``event_time`` and drop the rows where it is null."""
    return with_columns_computed_once(df, event_time=feed.event_time()).where(
        col("event_time").isNotNull()
    )


def is_completed() -> Column:
    """Return whether a transaction's status is ``Completed``."""
    return col("transaction_status") == "Completed"


def purchases(transactions: DataFrame) -> DataFrame:
    """Return typed, valid, completed transactions that have an event time. Supports streaming.

    ``exact_amount`` is a decimal rounded half up to cents, to avoid floating-point error in sums.
    """
    exact_amount = col("total_amount").try_cast("decimal(18,2)")
    completed = filter_with_event_time(
        filter_valid_rows(transactions.where(is_completed()), TRANSACTIONS),
        TRANSACTIONS,
    )
    return cast_numeric_fields(
        completed.withColumn("exact_amount", exact_amount), TRANSACTIONS
    )
