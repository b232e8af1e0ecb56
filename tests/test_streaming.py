"""Tests that streaming matches batch results regardless of arrival order, restarts or replays."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedwell.feeds import ADS, TRANSACTIONS
from feedwell.plans.governance import read_published_kpis
from feedwell.sources.dataset import Dataset
from feedwell.sql_checks import SqlChecks
from feedwell.streaming import quality, sales, traffic
from feedwell.streaming.job import Batch
from tests.support.compare import assert_same_rows, run_sql

TOPIC = None


def simulate_failure_before_commit(job):
    """Fail a micro-batch after its writes but before its commit, so it is replayed on restart."""

    def handle_then_fail(batch):
        job.handle(batch)
        raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(job, handle=handle_then_fail).catch_up()


def test_late_checkout_event_reads_only_day_partitions_within_window(spark, tmp_path):
    def process_batch(batch_id: int, epoch_seconds: list[int]):
        df = spark.sql(
            "SELECT timestamp_seconds(col) event_time FROM explode(?)", [epoch_seconds]
        )
        return traffic._store_and_read_nearby_events(
            Batch(df, batch_id, str(batch_id)), str(tmp_path), 600
        )

    process_batch(0, [day * 86_400 + 43_200 for day in range(30)])
    input_files = process_batch(1, [2 * 86_400 + 599, 29 * 86_400 + 600]).inputFiles()
    assert {file.split("/")[-3] for file in input_files} == {"day=1", "day=2", "day=29"}


def test_each_transaction_message_is_staged_or_quarantined(spark, awkward_data, lake):
    topic = Dataset(spark, awkward_data).topic()
    quality.curate_topic(topic.stream(), lake, TRANSACTIONS).catch_up()
    staged_df, quarantined_df = (
        table.read().select("partition_no", "msg_offset")
        for table in (lake.staging(TRANSACTIONS), lake.quarantine(TRANSACTIONS))
    )
    routed = run_sql(
        SqlChecks.load().statement("classify_messages"), awkward_data
    ).to_pylist()
    expected = [
        (m["partition_no"], m["msg_offset"])
        for m in routed
        if m["feed"] == "transactions"
    ]
    assert_same_rows(staged_df.union(quarantined_df), expected)


def test_curate_topic_rejects_feeds_requiring_deduplication(spark, awkward_data, lake):
    with pytest.raises(ValueError, match="deduplicated"):
        quality.curate_topic(Dataset(spark, awkward_data).topic().stream(), lake, ADS)
