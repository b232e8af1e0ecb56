"""Named queries that round-trip a data folder's rows through a single source or sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, octet_length

from feedwell.feeds import ADS, POSTS, TRANSACTIONS
from feedwell.operators.frames import flatten
from feedwell.operators.messages import ARRIVAL_COLUMNS, POSITION_COLUMNS
from feedwell.operators.validation import flatten_for_display
from feedwell.plans.curation import Curation
from feedwell.plans.publishing import Publisher
from feedwell.shop import PREVIOUS_RUN_DATE, RUN_DATE
from feedwell.sources.dataset import Dataset
from feedwell.sources.lake import Lake
from feedwell.sources.tables import Zone
from feedwell.streaming.job import StreamJob


def _previous_and_current_jobs(lake: Lake) -> tuple[Curation, Curation]:
    """Build the previous job, limited to rows received before its run, and the current job."""
    previous_job = Curation(lake, PREVIOUS_RUN_DATE, received_before=PREVIOUS_RUN_DATE)
    return previous_job, Curation(lake, RUN_DATE)


def scan_collection(
    spark: SparkSession, data_dir: str, table: str = POSTS.raw_table
) -> DataFrame:
    """Read and flatten a table, inferring its schema."""
    return flatten(Zone(spark, data_dir).table(table).read())


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the file watcher events and return the message count per topic partition."""
    dataset = Dataset(spark, data_dir)
    topic = dataset.new_topic()
    Publisher(topic, dataset.new_lake()).publish_notices(dataset.notices(), load="all")
    return topic.read().groupBy("partition_no").agg(count("*").alias("messages"))


def subscribe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return each message's partition, offset, timestamp and size."""
    dataset = Dataset(spark, data_dir)
    mirror = dataset.new_topic()
    StreamJob(
        "mirror_topic",
        dataset.new_lake(),
        dataset.topic().stream(),
        lambda batch: mirror.publish(batch.rows, batch.load),
    ).catch_up()
    size = octet_length("value").cast("bigint").alias("size_bytes")
    return mirror.read().select(*ARRIVAL_COLUMNS, size)


def sink_staging_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged ads after the current run overwrites the previous run's output."""
    previous_job, current_job = _previous_and_current_jobs(
        Dataset(spark, data_dir).new_lake()
    )
    previous_job.stage(ADS)
    return flatten_for_display(current_job.stage(ADS))


def sink_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined transactions after the current run overwrites the previous output."""
    previous_job, current_job = _previous_and_current_jobs(
        Dataset(spark, data_dir).new_lake()
    )
    previous_job.quarantine(TRANSACTIONS)
    return flatten_for_display(current_job.quarantine(TRANSACTIONS))


def sink_kpi_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the governance table after appending the KPIs for transactions and ads."""
    curation = Curation(Dataset(spark, data_dir).new_lake(), RUN_DATE)
    for feed in (TRANSACTIONS, ADS):
        curation.curate(feed)
    return curation.lake.governance().read()


def governance_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the governance table after a transactions run clears an earlier ads KPI."""
    previous_job, current_job = _previous_and_current_jobs(
        Dataset(spark, data_dir).new_lake()
    )
    previous_job.curate(ADS)
    current_job.run([TRANSACTIONS])
    return current_job.lake.governance().read()
