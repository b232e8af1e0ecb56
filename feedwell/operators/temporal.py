"""As-of and time range joins. Both sides have an ``event_time`` in whole seconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    inline,
    last,
    lit,
    struct,
    unix_seconds,
)

from feedwell.functions.times import period_number
from feedwell.operators.frames import union_all
from feedwell.operators.skew import SALT, HotKeys, skew_join


def attribute_to_latest(
    events: DataFrame, causes: DataFrame, key: str, lookback_seconds: int
) -> DataFrame:
    """Attribute events to the latest cause with the same key at most ``lookback_seconds`` earlier.

    Returns one row per key and second with attributed events, containing the sums of the other
    event columns and ``cause``, a struct of the cause's time and other columns. Ties between causes
    in the same second are broken by taking the greatest column values.

    This is an as-of join that never materializes row pairs. Time is bucketed into periods the
    length of the lookback, each seeded with the last cause of the previous period. Both sides are
    pre-aggregated to one row per second, so the lookback bounds the window size even for hot keys.
    """
    measures = events.drop(key, "event_time").columns
    cause = struct("event_time", *causes.drop(key, "event_time").columns).alias("cause")
    period = period_number(col("event_time"), lookback_seconds)
    time_slot = struct(
        period.alias("period"), unix_seconds("event_time").alias("second")
    )
    next_period_start = struct((period + 1).alias("period"), lit(None).alias("second"))
    has_events = lit(True).alias("has_events")
    timeline = union_all(
        [
            causes.select(key, cause, inline(array(time_slot, next_period_start))),
            events.select(key, *measures, has_events, inline(array(time_slot))),
        ]
    )
    per_second = timeline.groupBy(key, "period", "second").agg(
        F.max("cause").alias("cause"),
        F.max("has_events").alias("has_events"),
        *[F.sum(name).alias(name) for name in measures],
    )
    window = Window.partitionBy(key, "period").orderBy(asc_nulls_first("second"))
    forward_filled = per_second.withColumn(
        "cause", last("cause", ignorenulls=True).over(window)
    )
    in_lookback = col("second") - unix_seconds("cause.event_time") <= lookback_seconds
    return forward_filled.where(col("has_events") & in_lookback).select(
        key, "cause", *measures
    )


def join_events_after(
    events: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    anchor_time_col: str,
    max_delay_seconds: int,
) -> DataFrame:
    """Join each anchor to events with the same key from 0 to ``max_delay_seconds`` after it.

    Adds ``delay_seconds``. The time period is part of the join key, so each anchor is compared with
    events from only two periods. Periods that are still skewed on either side are salted.
    """
    period = period_number(col(anchor_time_col), max_delay_seconds)
    join_keys = [*keys, "_period"]
    events = events.withColumn(
        "_period", period_number(col("event_time"), max_delay_seconds)
    )
    anchors = anchors.withColumn("_period", explode(array(period, period + 1)))
    if hot_keys := HotKeys.find(anchors, join_keys):
        anchors = hot_keys.salt(anchors, join_keys).withColumnRenamed(SALT, "_lane")
        events = hot_keys.replicate(events, join_keys).withColumnRenamed(SALT, "_lane")
        join_keys.append("_lane")
    candidates = skew_join(events, anchors, join_keys)
    delay = unix_seconds("event_time") - unix_seconds(anchor_time_col)
    pairs = candidates.withColumn("delay_seconds", delay).drop("_period", "_lane")
    return pairs.where(col("delay_seconds").between(0, max_delay_seconds))
