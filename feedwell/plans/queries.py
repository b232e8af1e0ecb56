"""Named queries that run a batch job on a data directory and return its output.

Each query writes to an isolated lake under the shared directory.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedwell import shop
from feedwell.feeds import ADS, LOGS, PARSED_LOGS, POSTS, TRANSACTIONS, Feed
from feedwell.functions.json_text import parse_string_fields
from feedwell.functions.times import day_start
from feedwell.operators.messages import ELEMENT_NO, POSITION_COLUMNS, validate_and_route
from feedwell.operators.search import check_limit
from feedwell.operators.validation import (
    ARRIVAL_ORDER,
    LOAD_NO,
    validate_rows,
    clean_rows,
    flatten_for_display,
)
from feedwell.plans import (
    chain,
    erasure,
    governance,
    history,
    incremental,
    notices,
    publishing,
    redrive,
    remediation,
    search,
)
from feedwell.plans.archive import RawArchive
from feedwell.plans.curation import Curation
from feedwell.plans.sales_mart import SalesMart
from feedwell.session import new_folder, side_by_side
from feedwell.sources.dataset import Dataset
from feedwell.sources.lake import Lake


def _create_curation_job(spark: SparkSession, data_dir: str) -> Curation:
    return Curation(Dataset(spark, data_dir).new_lake(), shop.RUN_DATE)


def _build_curated_lake(spark: SparkSession, data_dir: str, feed: Feed) -> Lake:
    curation = _create_curation_job(spark, data_dir)
    curation.curate(feed)
    return curation.lake


def _staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return flatten_for_display(
        _build_curated_lake(spark, data_dir, feed).staging(feed).read()
    )


def _build_staging_search(
    spark: SparkSession, data_dir: str, feed: Feed, must_match: bool
) -> search.StagingSearch:
    curation = _create_curation_job(spark, data_dir)
    curation.stage(feed)
    return search.StagingSearch(curation.lake, must_match)


def _build_bulk_search(data: Dataset) -> search.BulkSearch:
    return search.BulkSearch(
        data.clean(TRANSACTIONS),
        data.clean(POSTS, "_id", "post_id", "user_id"),
        data.clean(ADS, "_id", "ad_id", "clicks"),
    )


def _split_into_loads(raw: DataFrame, cutoff: date) -> list[tuple[DataFrame, int]]:
    """Return rows received before ``cutoff`` as load 1, the rest as load 2, then a load 2 retry."""
    is_before_cutoff = col("received_at") < day_start(cutoff)
    return [(raw.where(is_before_cutoff), 1), *[(raw.where(~is_before_cutoff), 2)] * 2]


def curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging, quarantine and the reliability KPI, then return the staged transactions."""
    return _staged(spark, data_dir, TRANSACTIONS)


def curate_ad_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging, quarantine and the reliability KPI, then return the staged ad reports."""
    return _staged(spark, data_dir, ADS)


def curate_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging, quarantine and the reliability KPI, then return the staged posts."""
    return _staged(spark, data_dir, POSTS)


def curate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the log lines. No validation rules apply."""
    return _staged(spark, data_dir, LOGS)


def clean_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return requests that pass the stricter log rules; quarantine other lines."""
    return _staged(spark, data_dir, PARSED_LOGS)


def curate_feed(spark: SparkSession, data_dir: str, feed: Feed = ADS) -> DataFrame:
    """Curate one feed and return its clean and invalid row counts and reliability KPI."""
    counts = _create_curation_job(spark, data_dir).curate(feed)
    return governance.feed_counts_to_df(spark, [counts]).withColumn(
        "kpi_value", governance.reliability_ratio()
    )


def governance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full curation and return the governance table with the row counts behind each KPI."""
    curation = _create_curation_job(spark, data_dir)
    return governance.read_published_kpis(curation.lake, curation.run()).drop("feed")


def resume_curation_run(
    spark: SparkSession, data_dir: str, previous_run: date = shop.PREVIOUS_RUN_DATE
) -> DataFrame:
    """Return the table inventory after a previous run and a run resumed after two feeds."""
    curation = _create_curation_job(spark, data_dir)
    Curation(curation.lake, previous_run, received_before=previous_run).run()
    curation.run([TRANSACTIONS, LOGS])
    curation.run(resume=True)
    return governance.inventory(curation.lake).drop("raw_rows")


def reconcile_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full curation and report missing or duplicated raw rows per feed."""
    curation = _create_curation_job(spark, data_dir)
    curation.run()
    return governance.reconcile(curation.lake)


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined transactions with their raw values and invalid fields."""
    return flatten_for_display(
        _create_curation_job(spark, data_dir).quarantine(TRANSACTIONS)
    )


def quarantine_ad_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined ad reports, including duplicates, with raw values and all violations."""
    return flatten_for_display(_create_curation_job(spark, data_dir).quarantine(ADS))


def quarantine_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined posts, including duplicates, with raw values and all violations."""
    return flatten_for_display(_create_curation_job(spark, data_dir).quarantine(POSTS))


def search_transactions(
    spark: SparkSession,
    data_dir: str,
    payment_method: str = shop.PAYMENT_METHOD,
    limit: int = search.DEFAULT_LIMIT,
    must_match: bool = False,
) -> DataFrame:
    """Return the first ``limit`` staged transactions with the given payment method."""
    check_limit(limit)
    staging_search = _build_staging_search(spark, data_dir, TRANSACTIONS, must_match)
    return flatten_for_display(staging_search.transactions(payment_method, limit))


def search_social_posts(
    spark: SparkSession,
    data_dir: str,
    user_id: str = shop.USER_ID,
    limit: int = search.DEFAULT_LIMIT,
    must_match: bool = False,
) -> DataFrame:
    """Return the first ``limit`` staged posts by the given user."""
    check_limit(limit)
    return flatten_for_display(
        _build_staging_search(spark, data_dir, POSTS, must_match).posts(user_id, limit)
    )


def search_ad_campaigns(
    spark: SparkSession,
    data_dir: str,
    min_clicks: int = search.DEFAULT_MIN_CLICKS,
    must_match: bool = False,
) -> DataFrame:
    """Return the first staged ads with more than ``min_clicks`` clicks."""
    return flatten_for_display(
        _build_staging_search(spark, data_dir, ADS, must_match).ads(min_clicks)
    )


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of each logged search request."""
    data = Dataset(spark, data_dir)
    return _build_bulk_search(data).answers(data.requests())


def search_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code, match count and returned count for each logged search request."""
    data = Dataset(spark, data_dir)
    return _build_bulk_search(data).statuses(data.requests())


def search_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of logged search requests with a 404 status."""
    statuses = search_request_status(spark, data_dir)
    return statuses.where(col("status") == search.NOT_FOUND).select("request_id")


def posts_hidden_from_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts for searched users who have quarantined posts."""
    data = Dataset(spark, data_dir)
    return search.find_hidden_posts(
        data.requests(), validate_rows(data.raw(POSTS), POSTS)
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the file in each watcher notice was read, and the reason if not."""
    return notices.audit_notices(Dataset(spark, data_dir).notices())


def ingest_changed_files(
    spark: SparkSession, data_dir: str, previous_run: date = shop.PREVIOUS_RUN_DATE
) -> DataFrame:
    """Return the file version manifest after a previous run, the current run and a no-op run."""
    data = Dataset(spark, data_dir)
    publisher = publishing.Publisher(data.new_topic(), data.new_lake())
    all_notices = data.notices()
    previous_notices = all_notices.where(col("modified_at") < day_start(previous_run))
    for run_no, run_notices in enumerate(
        [previous_notices, all_notices, all_notices], start=1
    ):
        publisher.ingest_notices(run_notices, run_no)
    return publisher.manifest().read_or_empty()


def publish_new_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the new lines of each rewritten log file and return the lines on the topic."""
    data = Dataset(spark, data_dir)
    topic = data.new_topic()
    publishing.Publisher(topic, data.new_lake()).publish_gained_lines(
        data.notices(), load="all"
    )
    line = parse_string_fields(col("value").cast("string"), LOGS.fields)["log"].alias(
        "log"
    )
    return topic.read("event_id bigint", "path string").select("event_id", "path", line)


def republish_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all raw tables to the topic for replay and return the published messages."""
    data = Dataset(spark, data_dir)
    topic = data.new_topic()
    topic.publish(publishing.build_replay_messages(data.raw_feeds()), load="replay")
    published = topic.read("feed string", "_id string", "null_fields int")
    return published.select("feed", "_id", col("value").cast("string"), "null_fields")


def merge_new_ads(
    spark: SparkSession, data_dir: str, previous_run: date = shop.PREVIOUS_RUN_DATE
) -> DataFrame:
    """Incrementally merge rows received since a previous load and return the staged ads."""
    data = Dataset(spark, data_dir)
    curation = incremental.IncrementalCuration(data.new_lake(), ADS, shop.RUN_DATE)
    for load_df, load_no in _split_into_loads(data.raw(ADS), previous_run):
        curation.merge(load_df, load_no)
    return curation.lake.staging(ADS).read().select("_id", *ADS.fields.names, LOAD_NO)


def upsert_latest_ad_metrics(
    spark: SparkSession, data_dir: str, previous_run: date = shop.PREVIOUS_RUN_DATE
) -> DataFrame:
    """Upsert reports received since a previous load and return the latest valid totals per ad."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    for load_df, load_no in _split_into_loads(data.raw(ADS), previous_run):
        incremental.upsert_ad_metrics(lake, load_df, load_no)
    return incremental.latest_ad_metrics(lake).read()


def drop_replayed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions after removing duplicates caused by file replays."""
    staged = history.quarantine_replays(
        _build_curated_lake(spark, data_dir, TRANSACTIONS)
    )
    return flatten_for_display(staged).drop("version")


def transaction_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's status history as validity intervals."""
    return history.write_status_history(Dataset(spark, data_dir).new_lake())


def staging_version_diff(
    spark: SparkSession, data_dir: str, previous_run: date = shop.PREVIOUS_RUN_DATE
) -> DataFrame:
    """Return posts added, removed or replaced in staging since a previous run."""
    raw = Dataset(spark, data_dir).raw(POSTS)
    old, new = (
        clean_rows(df, POSTS, "post_id", "_id", "reactions")
        for df in (raw.where(col("received_at") < day_start(previous_run)), raw)
    )
    changes = history.diff_versions(old, new, "post_id").select(
        "post_id",
        "change",
        "old._id",
        "new._id",
        "old.reactions.likes",
        "new.reactions.likes",
    )
    return changes.toDF(
        "post_id", "change", "old_id", "new_id", "old_likes", "new_likes"
    )


def recover_displaced_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and return valid posts that deduplication dropped in favor of an invalid copy."""
    recovered = remediation.recover_displaced_posts(
        _build_curated_lake(spark, data_dir, POSTS), shop.RUN_DATE
    )
    return recovered.withColumnRenamed("_id", "recovered_id").select(
        "post_id", "displacing_id", "recovered_id", "user_id", "text", "valid_copies"
    )


def repair_quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix currency symbols and commas in amounts; return transactions released from quarantine."""
    repaired = remediation.repair_amounts(
        _build_curated_lake(spark, data_dir, TRANSACTIONS), shop.RUN_DATE
    )
    return repaired.select("_id", "transaction_id", "raw_amount", "total_amount")


def archive_raw_zone(
    spark: SparkSession, data_dir: str, rewrite_day: date = shop.PREVIOUS_RUN_DATE
) -> DataFrame:
    """Archive all raw rows, rewrite one day and return the archive inventory."""
    archive = RawArchive(
        Dataset(spark, data_dir).new_lake(), new_folder(spark, "archive")
    )
    archive.write()
    archive.write(rewrite_day)
    return archive.inventory()


def erase_customer_records(
    spark: SparkSession,
    data_dir: str,
    customers: erasure.Ids = shop.ERASED_CUSTOMERS,
    users: erasure.Ids = shop.ERASED_USERS,
) -> DataFrame:
    """Erase personal data from a curated copy of raw tables; count deleted and remaining rows."""
    data = Dataset(spark, data_dir)
    feeds = erasure.PERSONAL_DATA_FEEDS
    lake = data.empty_lake()
    side_by_side(
        spark, [partial(lake.raw(feed).overwrite, data.raw(feed)) for feed in feeds]
    )
    curation = Curation(lake, shop.RUN_DATE)
    curation.run(feeds)
    erased = erasure.erase_personal_data(curation, customers, users)
    return erased.join(governance.inventory(lake, feeds), "feed").drop(
        "version", "kpi_rows"
    )


def topic_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory after routing, curation and release. ORC files simulate a database."""
    root = new_folder(spark, "store")
    lake = Lake.in_store(spark, root, "orc", {"path": root + "/{zone}/{table}"})
    chain.run_from_topic(Dataset(spark, data_dir).topic(), lake, shop.RUN_DATE)
    return governance.inventory(lake)


def build_sales_mart(
    spark: SparkSession, data_dir: str, previous_run: date = shop.PREVIOUS_RUN_DATE
) -> DataFrame:
    """Load the mart in two increments and return sales with customer and product dimensions."""
    data = Dataset(spark, data_dir)
    mart = SalesMart(data.new_lake())
    for load_df, load_no in _split_into_loads(data.raw(TRANSACTIONS), previous_run):
        mart.load(load_df, load_no)
    return mart.sales()
