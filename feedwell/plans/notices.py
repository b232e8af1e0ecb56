"""Process file system event notices from a folder watcher.

A notice has an ``event_id`` that gives the order of observation, an ``event_type``, the file's
``path`` and ``modified_at``, and a snapshot of its ``content``. Consecutive notices are compared
using only metadata columns, so file contents are never sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    when,
)

from feedwell.feeds import LOGS, WATCHED_FILES
from feedwell.functions.text import file_name
from feedwell.operators import records
from feedwell.operators.frames import explode_entries
from feedwell.operators.ordered import OrderedGroups

_COPIES_PER_BLOCK = 1000


def _is_delivery() -> Column:
    is_watched = file_name(col("path")).isin(*WATCHED_FILES)
    return is_watched & col("event_type").isin("created", "modified")


def filter_deliveries(notices: DataFrame) -> DataFrame:
    """Keep the 'created' and 'modified' notices for watched files, and add ``file_name``."""
    return notices.where(_is_delivery()).withColumn("file_name", file_name(col("path")))


def _find_unchanged_ids(notices: DataFrame) -> DataFrame:
    """Return ids of 'modified' notices with the same ``modified_at`` as the path's previous one."""
    modified = filter_deliveries(notices).where(col("event_type") == "modified")
    history = OrderedGroups.of(
        modified.select("path", "event_id", "modified_at"), ["path"], ["event_id"]
    )
    with_previous = history.previous("last_seen", "modified_at").rows
    return with_previous.where(col("last_seen") == col("modified_at")).select(
        "event_id"
    )


def select_notices_to_read(notices: DataFrame) -> DataFrame:
    """Return notices that trigger a read: all creations, and modifications with a new timestamp."""
    return filter_deliveries(notices).join(
        _find_unchanged_ids(notices), "event_id", "left_anti"
    )


def audit_notices(notices: DataFrame) -> DataFrame:
    """Return each notice's ``outcome`` and the number of ``records`` that it published.

    The outcome is the first that applies of: ignored, unchanged, missing, empty, malformed, read.
    """
    notice_stats = notices.select(
        "event_id",
        "path",
        _is_delivery().alias("is_delivery"),
        octet_length("content").alias("size"),
        when(_is_delivery(), records.record_count()).alias("records"),
    )
    unchanged = _find_unchanged_ids(notices).withColumn("is_unchanged", lit(True))
    outcome = (
        when(~col("is_delivery"), "ignored")
        .when(col("is_unchanged"), "unchanged")
        .when(isnull("size"), "missing")
        .when(col("size") == 0, "empty")
        .when(isnull("records"), "malformed")
        .otherwise("read")
    )
    published_count = when(outcome == "read", col("records")).otherwise(0)
    return notice_stats.join(unchanged, "event_id", "left").select(
        "event_id", "path", outcome.alias("outcome"), published_count.alias("records")
    )


def get_new_log_lines(notices: DataFrame) -> DataFrame:
    """Return the lines added in each version of a log file since the previous version.

    Each line counts +1 for its own notice and -1 for the path's next one, so a single aggregation
    gives the difference and frequently repeated lines are pre-aggregated before the shuffle.
    """
    versions = filter_deliveries(notices).where(
        (col("file_name") == LOGS.file_name) & isnotnull("content")
    )
    history = OrderedGroups.of(
        versions.select("path", "event_id"), ["path"], ["event_id"]
    )
    next_ids = history.following("next_id", "event_id").rows.drop("path")
    lines = records.to_log_fields(
        records.explode_lines(versions.join(next_ids, "event_id"))
    )
    deltas = explode_entries(
        {1: col("event_id"), -1: col("next_id")}, "gain", "event_id"
    )
    line_deltas = lines.select("path", "log", deltas)
    per_line = line_deltas.where(isnotnull("event_id")).groupBy(
        "event_id", "path", "log"
    )
    added_lines = per_line.agg(F.sum("gain").alias("gain")).where(col("gain") > 0)
    # Explode repeated lines in blocks to avoid building one huge array for a high count.
    remaining_counts = sequence("gain", lit(1), lit(-_COPIES_PER_BLOCK))
    blocks = added_lines.withColumn("left", explode(remaining_counts))
    copy_index = explode(sequence(lit(1), least("left", lit(_COPIES_PER_BLOCK))))
    return blocks.withColumn("copy", copy_index).select("event_id", "path", "log")
