"""Tests for jobs that share file-based or connector-backed tables. Malformed messages are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from feedwell.feeds import TRANSACTIONS
from feedwell.plans import governance
from feedwell.plans.chain import run_from_topic
from feedwell.plans.incremental import IncrementalCuration
from feedwell.plans.search import StagingSearch
from feedwell.sources.lake import Lake
from feedwell.sources.topic import FolderTopic
from feedwell.streaming import quality
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df, make_message, to_payload, make_transaction

MAY_RUN_DATE = date(2025, 5, 4)


@pytest.fixture
def store_lake(spark, tmp_path):
    # Spark's built-in ORC source stands in for a database connector.
    return Lake.in_store(
        spark, str(tmp_path), "orc", {"path": f"{tmp_path}/{{zone}}/{{table}}"}
    )


@pytest.fixture
def files(tmp_path):
    return lambda: {
        file: file.stat().st_mtime_ns for file in (tmp_path / "lake").rglob("part-*")
    }


def create_messages_df(spark, values, start_offset: int = 0):
    return create_df(
        spark,
        "topic_messages",
        [make_message(*entry) for entry in enumerate(values, start_offset)],
    )


def to_payload_with_id(row: dict) -> dict:
    return to_payload(row) | {"_id": row["_id"]}


def test_pipeline_is_idempotent_on_connector_backed_lake(spark, tmp_path, store_lake):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    sales = [
        to_payload(make_transaction(1, total_amount=amount))
        for amount in ("5", "5", "$6", "x")
    ]
    topic.publish(create_messages_df(spark, [*sales, "{"]), "all")
    for _ in range(2):
        run_from_topic(topic, store_lake, MAY_RUN_DATE)
        inventory_df = governance.inventory(store_lake, [TRANSACTIONS])
        assert_same_rows(inventory_df, [("transactions", 4, 3, 1, "1.5.4", 1, 0.75)])
    assert store_lake.dead_letters().read().count() == 1
