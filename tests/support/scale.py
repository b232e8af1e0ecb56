"""Force large-table code paths on small test data."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from feedwell.operators import frames
from feedwell.operators.skew import HOT_KEY_ROWS_CONF


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key and broadcast thresholds so that small tables are treated as large."""
    spark.conf.set(HOT_KEY_ROWS_CONF, "2")
    try:
        with patch.object(frames, "MOST_BROADCAST_ROWS", 0):
            yield
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
