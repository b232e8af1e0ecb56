"""Skew-resistant window functions over ordered groups of any size.

A standard window sorts a whole group in one task. Here the few oversized groups are
range-partitioned into consecutive slices. The window runs within each slice, and values are
carried across slice boundaries using a summary with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from feedwell.operators.frames import alias_columns, null_safe_join
from feedwell.operators.skew import HotKeys
from feedwell.session import checkpoint

_SLICE = "_slice"
_UNSPLIT_SLICE = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must have no ties in a group."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
        row_count: int | None = None,
    ) -> OrderedGroups:
        """Detect oversized groups and split them into slices, leaving other groups intact.

        Group sizes are taken from ``sized_like`` if given: a superset that is cheaper to read.
        A known ``row_count`` may rule out oversized groups altogether.
        """
        hot_keys = HotKeys.find(
            df if sized_like is None else sized_like, keys, row_count
        )
        return cls.around(hot_keys, df, keys, order)

    @classmethod
    def around(
        cls, hot_keys: HotKeys, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Split the groups of already detected hot keys into slices."""
        if hot_keys:
            # Every action resamples the range boundaries, so checkpoint to keep the slices stable.
            partitioned = df.where(hot_keys.contains(keys)).repartitionByRange(
                hot_keys.ways, *keys, *order
            )
            slices = checkpoint(partitioned.withColumn(_SLICE, spark_partition_id()))
            df = slices.union(
                df.where(~hot_keys.contains(keys)).withColumn(
                    _SLICE, lit(_UNSPLIT_SLICE)
                )
            )
        return cls(df, tuple(keys), tuple(order), bool(hot_keys))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame, including the columns added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent window functions see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def previous(self, name: str, column: str) -> OrderedGroups:
        """Add the previous row's value of ``column`` (lag); null in a group's first row."""
        return self._neighbour(name, column, lag, max_by)

    def following(self, name: str, column: str) -> OrderedGroups:
        """Add the next row's value of ``column`` (lead); null in a group's last row."""
        return self._neighbour(name, column, lead, min_by)

    def running_total(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of a non-null value within the group, including the current row."""
        return self.running(totals={name: value})

    def running(
        self,
        totals: Mapping[str, Column],
        latest: Mapping[str, Column] | None = None,
        greatest: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add several window aggregates in one pass, ignoring null values.

        ``totals`` are cumulative sums and ``latest`` are forward-filled values, both including the
        current row; ``greatest`` are maximums over the whole group.
        """
        latest, greatest = latest or {}, greatest or {}

        def aggregate_over(
            window: WindowSpec, frame_end: int, values: Mapping | Column
        ) -> dict[str, Column]:
            running_frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            full_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return {
                **{name: F.sum(values[name]).over(running_frame) for name in totals},
                **{
                    name: last(values[name], ignorenulls=True).over(running_frame)
                    for name in latest
                },
                **{name: F.max(values[name]).over(full_frame) for name in greatest},
            }

        values = {**totals, **latest, **greatest}
        df = self._rows.withColumns(
            aggregate_over(self._within_slice(), Window.currentRow, values)
        )
        if not self.sliced:
            return replace(self, _rows=df)

        sort_key = struct(*self.order)
        carry = col("_carry")
        summary = {
            **{name: F.sum(value) for name, value in totals.items()},
            **{
                name: max_by(v, when(v.isNotNull(), sort_key))
                for name, v in latest.items()
            },
            **{name: F.max(value) for name, value in greatest.items()},
        }
        merged_columns = {
            **{
                name: coalesce(col(name) + carry[name], name, carry[name])
                for name in totals
            },
            **{name: coalesce(name, carry[name]) for name in latest},
            **{name: coalesce(carry[name], name) for name in greatest},
        }
        df = self._with_carry(
            df,
            struct(*alias_columns(summary)),
            lambda summaries: struct(
                *alias_columns(aggregate_over(self._across_slices(), -1, summaries))
            ),
        )
        return replace(self, _rows=df.withColumns(merged_columns).drop("_carry"))

    def numbered(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.running_total(name, lit(1))

    def _within_slice(self) -> WindowSpec:
        keys = (*self.keys, _SLICE) if self.sliced else self.keys
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _neighbour(
        self,
        name: str,
        column: str,
        offset_func: Callable[[Column], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row.
        wrapped = struct(column)
        df = self._rows.withColumn(
            name, offset_func(wrapped).over(self._within_slice())
        )
        if self.sliced:
            summary = boundary_agg(wrapped, struct(*self.order))
            cross_slice_window = self._across_slices()
            df = self._with_carry(
                df,
                summary,
                lambda boundary: offset_func(boundary).over(cross_slice_window),
            )
            df = df.withColumn(name, coalesce(name, "_carry"))
        return replace(
            self, _rows=df.withColumn(name, col(name)[column]).drop("_carry")
        )

    def _with_carry(
        self, df: DataFrame, summary: Column, carry_func: Callable[[Column], Column]
    ) -> DataFrame:
        slice_key = (*self.keys, _SLICE)
        slices = self._rows.where(col(_SLICE) != _UNSPLIT_SLICE).groupBy(*slice_key)
        carry_values = slices.agg(summary.alias("_carry")).withColumn(
            "_carry", carry_func(col("_carry"))
        )
        # Safe to broadcast: at most one row per hot key plus one per range (< 2x shuffle partitions).
        return null_safe_join(df, broadcast(carry_values), slice_key, "left")
