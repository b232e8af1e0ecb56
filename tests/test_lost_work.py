"""Jobs produce the same result when an executor's shuffle output and cache are lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from feedwell.catalog import named_queries
from feedwell.sql_checks import SqlChecks
from tests.support.compare import assert_matches_sql

# Spark aborts a stage after four consecutive failed attempts.
NUM_FAILURES = 3


@contextmanager
def losing_executor_data(spark, every_seconds: float):
    """Simulate executor loss by periodically dropping all shuffle output and cached blocks."""
    sc = spark.sparkContext._jsc.sc()
    finished = threading.Event()

    def inject_failures():
        for _ in range(NUM_FAILURES):
            if finished.wait(every_seconds):
                return
            env = sc.env()
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            for rdd_info in sc.getRDDStorageInfo():
                env.blockManager().master().removeRdd(rdd_info.id(), False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        finished.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "governance_report",
        "transaction_status_history",
        "link_visitor_identities",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_data, hot_keys, name):
    with losing_executor_data(spark, every_seconds=0.6):
        result = named_queries()[name](spark, awkward_data).toArrow()
    assert_matches_sql(result, SqlChecks.load().statement(name), awkward_data)
