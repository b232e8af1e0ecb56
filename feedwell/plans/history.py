"""Track record history: replayed transactions, status periods and version diffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
)

from feedwell.feeds import TRANSACTIONS
from feedwell.operators import validation
from feedwell.operators.frames import null_safe_join, union_all
from feedwell.operators.messages import EXTRA
from feedwell.operators.ordered import OrderedGroups
from feedwell.operators.validation import IDENTITY_COLUMNS
from feedwell.plans.governance import refresh_kpi
from feedwell.session import spill
from feedwell.sources.lake import Lake

# Violation recorded on an otherwise clean transaction that duplicates an earlier one.
REPLAYED = "replayed"


def quarantine_replays(lake: Lake) -> DataFrame:
    """Quarantine staged transactions whose raw values duplicate those of a row with a lower id.

    Returns the staging table with each row's occurrence count in ``copies``. The job is safe to
    rerun at any point; the next full curation rebuilds from the raw rows.
    """
    staging = lake.staging(TRANSACTIONS)
    quarantine = lake.quarantine(TRANSACTIONS)
    fields = TRANSACTIONS.fields.names
    prior_replays = quarantine.read_or_empty().where(
        array_contains("violations", REPLAYED)
    )
    prior_replays = prior_replays.select(*IDENTITY_COLUMNS)
    clean_ids = union_all([staging.read().select(*IDENTITY_COLUMNS), prior_replays])
    clean_raw = null_safe_join(
        lake.raw(TRANSACTIONS).read_or_empty(), clean_ids, IDENTITY_COLUMNS, "left_semi"
    )

    first_id = F.min(struct(*IDENTITY_COLUMNS)).alias("first")
    occurrence_count = count("*").alias("copies")
    originals = spill(
        clean_raw.groupBy(*fields)
        .agg(first_id, occurrence_count)
        .select("first.*", "copies")
    )
    replays = null_safe_join(
        clean_raw, originals, IDENTITY_COLUMNS, "left_anti"
    ).select(*IDENTITY_COLUMNS, *fields, EXTRA)
    replays = spill(replays.withColumn("violations", array(lit(REPLAYED))))

    deduplicated = null_safe_join(
        staging.read(), replays.select(*IDENTITY_COLUMNS), IDENTITY_COLUMNS, "left_anti"
    )
    deduplicated = spill(
        null_safe_join(
            deduplicated, originals.where("copies > 1"), IDENTITY_COLUMNS, "left"
        )
    )
    quarantine.append(
        null_safe_join(replays, prior_replays, IDENTITY_COLUMNS, "left_anti")
    )
    staging.overwrite(deduplicated.fillna({"copies": 1}))
    refresh_kpi(lake, TRANSACTIONS)
    return lake.staging(TRANSACTIONS, "copies bigint").read()


def build_status_periods(transactions: DataFrame) -> DataFrame:
    """Build each transaction's status history (SCD Type 2) from its valid raw rows.

    Consecutive repeats of a status are ignored; returning to an earlier one starts a new period.
    """
    key = "transaction_id"
    status = "transaction_status"
    order = ("received_at", *IDENTITY_COLUMNS)
    updates = validation.filter_valid_rows(transactions, TRANSACTIONS).select(
        key, status, *order
    )
    periods = (
        OrderedGroups.of(updates, [key], order, sized_like=transactions)
        .previous("status_before", status)
        .where(~col("status_before").eqNullSafe(col(status)))
        .numbered("period_no")
        .following("valid_to", "received_at")
    )
    return periods.rows.select(
        key,
        col("period_no").cast("int"),
        status,
        col("received_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def diff_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Find the keys that were added, removed or replaced between two versions of a staging table.

    Returns the ``change``, and each version's other columns as the structs ``old`` and ``new``.
    """
    values = struct(*new.drop(key).columns)
    joined = old.select(key, values.alias("old")).join(
        new.select(key, values.alias("new")), key, "full"
    )
    change = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("replaced")
    )
    changed_rows = joined.where(~col("old._id").eqNullSafe(col("new._id")))
    return changed_rows.select(key, change.alias("change"), "old", "new")


def write_status_history(lake: Lake) -> DataFrame:
    """Overwrite the transaction status history table, and return it."""
    periods = build_status_periods(lake.raw(TRANSACTIONS).read())
    table = lake.staging_zone.table(
        "transaction_status_history", periods.schema.toDDL()
    )
    table.overwrite(periods)
    return table.read()
