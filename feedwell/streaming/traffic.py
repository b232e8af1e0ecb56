"""Streaming tables from the raw access log: error alerts, customer sessions, checkout matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    timestamp_add,
    window,
)

from feedwell.feeds import TRANSACTIONS
from feedwell.functions.times import SECONDS_PER_HOUR, period_number
from feedwell.operators import access_log, validation
from feedwell.operators.frames import union_all
from feedwell.operators.sessions import Sessionizer
from feedwell.operators.temporal import join_events_after
from feedwell.session import cached
from feedwell.shop import CART_PATH, CHECKOUT_PATH
from feedwell.sources import folders
from feedwell.sources.keyed import TOMBSTONE, KeyedTable
from feedwell.sources.lake import Lake
from feedwell.sources.tables import create_empty_df
from feedwell.streaming.job import Batch, StreamJob, create_upsert_job

_ALERT_SCHEMA = (
    "window_start timestamp, hits bigint, server_errors bigint, error_rate double"
)
_SESSION_SCHEMA = (
    "customer_id string, first_period bigint, session_start timestamp, session_end timestamp,"
    " hits bigint, abandoned_cart boolean, carted boolean, checked_out boolean"
)
_CHECKOUT_EVENT_SCHEMA = (
    "customer_id string, event_time timestamp, log_id string, record_id string,"
    " transaction_id string, batch string"
)
_MATCH_SCHEMA = (
    "log_id string, record_id string, customer_id string, checkout_time timestamp,"
    " transaction_id string, delay_seconds bigint"
)


def get_error_alerts_table(lake: Lake) -> KeyedTable:
    """Return the table of one-hour sliding windows with a high server error rate."""
    return lake.derived("error_alerts", _ALERT_SCHEMA, ("window_start",))


def raise_error_alerts(
    logs: DataFrame,
    lake: Lake,
    min_errors: int = 2,
    min_percent: int = 10,
    state_partitions: int | None = 4,
) -> StreamJob:
    """Alert on one-hour windows, sliding every 15 minutes, that reach both server error thresholds.

    An alert is retracted if late events bring the error rate below the threshold. State grows with
    elapsed time rather than traffic volume, so a few ``state_partitions`` are enough.
    """
    windows = access_log.hits(logs).groupBy(
        window("event_time", "60 minutes", "15 minutes")
    )
    counts = windows.agg(
        count("*").alias("hits"),
        count_if(access_log.is_server_error()).alias("server_errors"),
    )
    errors = col("server_errors")
    hits = col("hits")
    alerts = counts.withColumns(
        {
            "window_start": col("window.start"),
            "error_rate": errors / hits,
            TOMBSTONE: (errors < min_errors) | (100 * errors < min_percent * hits),
        }
    )
    return create_upsert_job(
        "raise_error_alerts",
        lake,
        alerts,
        get_error_alerts_table(lake),
        state_partitions,
    )


def get_customer_sessions_table(lake: Lake) -> KeyedTable:
    """Return the table of signed-in customers' sessions, including open sessions."""
    key_columns = ("customer_id", "first_period")
    return lake.derived(
        "customer_sessions", _SESSION_SCHEMA, key_columns, bucket_by=("customer_id",)
    )


def follow_sessions(logs: DataFrame, lake: Lake) -> StreamJob:
    """Sessionize customer activity incrementally and flag sessions with an abandoned cart.

    A late event can merge two sessions of any age, which a watermarked session window cannot do.
    Instead, each batch is merged with its customers' stored sessions and rewrites those affected.
    """
    sessionizer = Sessionizer(("customer_id",), {"carted": F.max, "checked_out": F.max})
    table = get_customer_sessions_table(lake)
    events = (
        access_log.hits(logs)
        .where(access_log.is_signed_in())
        .select(
            "customer_id",
            "event_time",
            (access_log.is_successful() & (col("path") == CART_PATH)).alias("carted"),
            (access_log.is_successful() & (col("path") == CHECKOUT_PATH)).alias(
                "checked_out"
            ),
        )
    )

    def process_batch(batch: Batch) -> None:
        with cached(sessionizer.fragments(batch.rows)) as new_fragments:
            stored_sessions = table.read(
                batch.number, matching=new_fragments.select("customer_id").distinct()
            )
            changes = _compute_session_changes(
                sessionizer, stored_sessions, new_fragments
            )
            is_abandoned = col("carted") & ~col("checked_out")
            table.merge(
                changes.withColumn("abandoned_cart", is_abandoned), batch.number
            )

    return StreamJob("follow_sessions", lake, events, process_batch)


def _compute_session_changes(
    sessionizer: Sessionizer, stored_sessions: DataFrame, new_fragments: DataFrame
) -> DataFrame:
    """Return upserts for new or extended sessions, and tombstones for those merged into them."""
    stored_fragments = stored_sessions.withColumnRenamed(
        "first_period", "period"
    ).withColumn("old_name", col("period"))
    affected_sessions = sessionizer.chain(
        union_all([stored_fragments, new_fragments]),
        F.max(isnull("old_name")).alias("is_touched"),
        # The set holds at most one element per half hour of the session.
        collect_set("old_name").alias("old_names"),
    ).where("is_touched")
    session_keys = explode(array_union(array("first_period"), "old_names"))
    return affected_sessions.withColumn("name", session_keys).withColumns(
        {TOMBSTONE: col("name") != col("first_period"), "first_period": col("name")}
    )


def get_checkout_matches_table(lake: Lake) -> KeyedTable:
    """Return the table with one row per checkout-transaction match or unmatched checkout."""
    key_columns = ("log_id", "record_id")
    return lake.derived("checkout_matches", _MATCH_SCHEMA, key_columns)


def match_checkouts(
    logs: DataFrame, transactions: DataFrame, lake: Lake, within_seconds: int = 600
) -> StreamJob:
    """Match each checkout to its customer's transactions up to ``within_seconds`` later.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the
    latest unmatched checkouts. Instead, a checkout is emitted as unmatched immediately, and that
    row is retracted when a match arrives.
    """
    history_path = f"{lake.state.folder}/checkout_events"

    def process_batch(batch: Batch) -> None:
        events = _store_and_read_nearby_events(batch, history_path, within_seconds)
        checkouts = events.where(isnotnull("log_id")).select(
            "log_id", "customer_id", col("event_time").alias("checkout_time"), "is_new"
        )
        with cached(_find_new_matches(events, checkouts, within_seconds)) as matches:
            changes = [
                matches.withColumn(TOMBSTONE, lit(False)),
                _compute_unmatched_changes(checkouts, matches),
            ]
            get_checkout_matches_table(lake).merge(union_all(changes), batch.number)

    return StreamJob(
        "match_checkouts",
        lake,
        _build_checkout_events(logs, transactions),
        process_batch,
    )


def _store_and_read_nearby_events(
    batch: Batch, history_path: str, within_seconds: int
) -> DataFrame:
    """Write a batch's events partitioned by day, then read the partitions in their join window."""
    spark = batch.rows.sparkSession
    seconds_per_day = 24 * SECONDS_PER_HOUR

    def day_number(offset_seconds: int) -> Column:
        return period_number(
            timestamp_add("second", lit(offset_seconds), "event_time"), seconds_per_day
        )

    with cached(batch.rows) as batch_df:
        load_id = lit(batch.load)
        output_df = batch_df.withColumns(
            {"day": day_number(0), "load": load_id, "batch": load_id}
        )
        writer = output_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(history_path, mode="overwrite", partitionBy=["day", "load"])
        days_df = batch_df.select(
            explode(sequence(day_number(-within_seconds), day_number(within_seconds)))
        ).distinct()
        days_to_read = {str(day) for (day,) in days_df.collect()}

    partition_paths = folders.partitions(spark, history_path, "day")
    paths = [
        folders.literal(path)
        for path in partition_paths
        if path.rpartition("=")[2] in days_to_read
    ]
    reader = spark.read.schema(_CHECKOUT_EVENT_SCHEMA).option(
        "recursiveFileLookup", True
    )
    nearby_events = (
        reader.parquet(*paths)
        if paths
        else create_empty_df(spark, _CHECKOUT_EVENT_SCHEMA)
    )
    return nearby_events.withColumn("is_new", col("batch") == batch.load)


def _build_checkout_events(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    checkouts = access_log.hits(logs, containing=f"POST {CHECKOUT_PATH}").where(
        access_log.is_signed_in()
        & (col("method") == "POST")
        & (col("path") == CHECKOUT_PATH)
        & col("status").between(200, 299)
    )
    payments = validation.filter_with_event_time(
        validation.filter_valid_rows(transactions, TRANSACTIONS), TRANSACTIONS
    )
    common_columns = ("customer_id", "event_time")
    return union_all(
        [
            checkouts.select(*common_columns, col("_id").alias("log_id")),
            payments.select(
                *common_columns, col("_id").alias("record_id"), "transaction_id"
            ),
        ]
    )


def _find_new_matches(
    events: DataFrame, checkouts: DataFrame, within_seconds: int
) -> DataFrame:
    """Match new checkouts against all transactions, and existing checkouts against new ones."""
    freshness_flags = explode(array_distinct(array(lit(True), ~col("is_new"))))
    payments = events.where(isnotnull("record_id")).select(
        "customer_id",
        "event_time",
        "record_id",
        "transaction_id",
        col("is_new").alias("fresh"),
    )
    exploded_checkouts = checkouts.withColumn("fresh", freshness_flags)
    join_keys = ["customer_id", "fresh"]
    return join_events_after(
        payments, exploded_checkouts, join_keys, "checkout_time", within_seconds
    )


def _compute_unmatched_changes(checkouts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return inserts for new unmatched checkouts and tombstones for existing ones just matched."""
    flagged_checkouts = union_all(
        [
            checkouts.where("is_new").withColumn("matched", lit(False)),
            matches.select(*checkouts.columns, lit(True).alias("matched")),
        ]
    )
    match_status = flagged_checkouts.groupBy(*checkouts.columns).agg(
        F.max("matched").alias(TOMBSTONE)
    )
    return match_status.where(col("is_new") != col(TOMBSTONE))
