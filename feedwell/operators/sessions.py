"""Sessionize events by inactivity gap without sorting all of a visitor's events in one task.

Time is bucketed into periods the length of the gap. A visitor's events in one period always share
a session, so they are pre-aggregated into one *fragment* before the shuffle. The window that merges
fragments into sessions therefore sees one row per period, regardless of event volume.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_seconds, when

from feedwell.functions.times import period_number

SESSION_GAP_SECONDS = 1800


@dataclass(frozen=True)
class Sessionizer:
    """Groups events into sessions by key and aggregates each session.

    ``merges`` maps additional event columns to aggregate functions. Each function must be safe to
    reapply to its own partial results, such as ``min``, ``max`` or ``sum``.
    """

    keys: tuple[str, ...]
    merges: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    gap_seconds: int = SESSION_GAP_SECONDS

    def fragments(self, events: DataFrame) -> DataFrame:
        """Aggregate events into one row per key and ``period`` of ``event_time``."""
        period = period_number(col("event_time"), self.gap_seconds).alias("period")
        return events.groupBy(*self.keys, period).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("hits"),
            *self._merged(),
        )

    def chain(self, fragments: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge fragments into sessions identified by ``first_period``, adding any ``extra_aggs``.

        Inactivity of exactly ``gap_seconds`` continues the session. Fragments may overlap, for
        example when they come from different batches.
        """
        window = Window.partitionBy(*self.keys).orderBy("session_start")
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_seconds = unix_seconds("session_start") - unix_seconds(previous_end)
        is_new_session = coalesce(idle_seconds > self.gap_seconds, lit(True))
        marked = fragments.withColumn(
            "first_period", when(is_new_session, col("period"))
        )
        sessionized = marked.withColumn(
            "first_period", F.max("first_period").over(window)
        )
        return sessionized.groupBy(*self.keys, "first_period").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("hits").alias("hits"),
            *self._merged(),
            *extra_aggs,
        )

    def sessions(self, events: DataFrame) -> DataFrame:
        """Aggregate a batch of events into sessions."""
        return self.chain(self.fragments(events)).drop("first_period")

    def _merged(self) -> list[Column]:
        return [agg_func(name).alias(name) for name, agg_func in self.merges.items()]
