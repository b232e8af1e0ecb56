"""Recover quarantined rows after a curation run.

Both jobs are idempotent and safe to retry: rows are staged before they are removed from
quarantine, and are never staged twice. The next full curation rebuilds from the raw rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    replace,
    struct,
    translate,
    when,
)

from feedwell.feeds import POSTS, TRANSACTIONS, Feed
from feedwell.operators import validation
from feedwell.operators.frames import broadcast_if_small, null_safe_join
from feedwell.operators.messages import EXTRA
from feedwell.operators.validation import DUPLICATE, IDENTITY_COLUMNS
from feedwell.plans.governance import FeedCounts, record_reliability
from feedwell.session import checkpoint, run_with_row_count, side_by_side
from feedwell.sources.lake import Lake


def repaired_amount(raw_amount: Column) -> Column:
    """Strip currency symbols and spaces from an amount and normalize its separators.

    Commas are removed if the amount has a decimal point, and treated as decimal points otherwise.
    """
    stripped = translate(raw_amount, "$€ ", "")
    return replace(stripped, lit(","), when(stripped.contains("."), "").otherwise("."))


def repair_amounts(lake: Lake, run_date: date) -> DataFrame:
    """Release quarantined transactions that pass validation once their amount is repaired.

    Returns the released rows with numeric fields cast and the original value in ``raw_amount``.
    """
    invalid = (
        lake.quarantine(TRANSACTIONS)
        .read()
        .withColumn("raw_amount", col("total_amount"))
    )
    repaired = invalid.withColumn("total_amount", repaired_amount(col("raw_amount")))
    return _release_from_quarantine(
        lake,
        TRANSACTIONS,
        validation.filter_valid_rows(repaired, TRANSACTIONS),
        run_date,
    )


def recover_displaced_posts(lake: Lake, run_date: date) -> DataFrame:
    """Release the first valid duplicate of each post whose first occurrence was invalid.

    Returns the released rows with numeric fields cast, the invalid occurrence's ID in
    ``displacing_id`` and the number of valid duplicates in ``valid_copies``.
    """
    is_first_occurrence = ~array_contains("violations", DUPLICATE)
    is_valid_duplicate = col("violations") == array(lit(DUPLICATE))
    row_key = struct(*IDENTITY_COLUMNS)
    row_struct = struct(*IDENTITY_COLUMNS, *POSTS.fields.names, EXTRA)
    grouped_posts = (
        lake.quarantine(POSTS).read().where(isnotnull("post_id")).groupBy("post_id")
    )
    displaced = grouped_posts.agg(
        F.min(when(is_first_occurrence, col("_id"))).alias("displacing_id"),
        min_by(row_struct, when(is_valid_duplicate, row_key)).alias("best"),
        count_if(is_valid_duplicate).alias("valid_copies"),
    ).where(isnotnull("displacing_id") & (col("valid_copies") > 0))

    staged = lake.staging(POSTS).read().select("post_id", row_key.alias("staged_id"))
    candidates = displaced.select("best.*", "displacing_id", "valid_copies")
    no_other_copy_staged = isnull("staged_id") | (col("staged_id") == row_key)
    recoverable = candidates.join(staged, "post_id", "left").where(no_other_copy_staged)
    return _release_from_quarantine(
        lake, POSTS, recoverable.drop("staged_id"), run_date
    )


def _release_from_quarantine(
    lake: Lake, feed: Feed, df: DataFrame, run_date: date
) -> DataFrame:
    """Move valid rows from quarantine to staging and update the feed's reliability KPI."""
    released, released_count = run_with_row_count(
        checkpoint, validation.cast_numeric_fields(df, feed)
    )
    if not released_count:
        return released
    staging = lake.staging(feed)
    quarantine = lake.quarantine(feed)
    ids = broadcast_if_small(released.select(*IDENTITY_COLUMNS), released_count)

    def append_to_staging() -> int:
        already_staged = null_safe_join(
            staging.read(), ids, IDENTITY_COLUMNS, "left_semi"
        )
        unstaged = null_safe_join(
            released, already_staged, IDENTITY_COLUMNS, "left_anti"
        )
        staging.append(validation.with_staging_version(unstaged, feed, run_date))
        return staging.read().count()

    def checkpoint_remaining() -> tuple[DataFrame, int]:
        return run_with_row_count(
            checkpoint,
            null_safe_join(quarantine.read(), ids, IDENTITY_COLUMNS, "left_anti"),
        )

    clean_count, (remaining, invalid_count) = side_by_side(
        lake.spark, [append_to_staging, checkpoint_remaining]
    )
    record_reliability(lake, FeedCounts(feed.name, clean_count, invalid_count))
    quarantine.overwrite(remaining)
    return released
