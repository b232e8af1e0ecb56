"""Tables that support both full refreshes and incremental merges behind a single ``read``."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedwell.operators.frames import null_safe_join
from feedwell.session import spill
from feedwell.sources.keyed import TOMBSTONE, KeyedTable
from feedwell.sources.tables import ConnectorTable, Table


@dataclass(frozen=True)
class MergeableTable(Table):
    """A file-based table that is converted to a ``KeyedTable`` on its first merge.

    The keyed table is stored in a hidden subfolder, so overwriting the table also resets it.
    """

    key: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the table with all merges applied."""
        return self._keyed().read() if self._is_merged() else super().read()

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on the ``bucket_by`` columns."""
        if self._is_merged():
            return self._keyed().read(matching=keys_df)
        return null_safe_join(
            self.read_or_empty(), keys_df, self.bucket_by, "left_semi"
        )

    def merge(self, changes_df: DataFrame, load: str) -> None:
        """Upsert or delete rows by key. Each load is applied only once."""
        if self.exists() and not self._is_merged():
            self._keyed().merge_load(super().read(), "full-run")
        self._keyed().merge_load(changes_df, load)

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append rows, or merge them if reads are already served from the keyed table."""
        if self._is_merged():
            self.merge(self.conformed(df), load or uuid.uuid4().hex)
        else:
            super().append(df, load)

    def has_load(self, load: str) -> bool:
        """Return whether the load was appended or merged since the last overwrite."""
        return super().has_load(load) or self._keyed().has_load(load)

    def _keyed(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/_merged", self.schema, self.key, self.bucket_by
        )

    def _is_merged(self) -> bool:
        return self._keyed().version() is not None


@dataclass(frozen=True)
class MergeableConnectorTable(ConnectorTable):
    """A connector table that merges by full rewrite, as connectors have no common upsert API."""

    key: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on the ``bucket_by`` columns."""
        return null_safe_join(
            self.read_or_empty(), keys_df, self.bucket_by, "left_semi"
        )

    def merge(self, changes_df: DataFrame, load: str) -> None:
        """Upsert or delete rows by key."""
        changed_keys_df = changes_df.select(*self.key)
        unchanged_df = null_safe_join(
            self.read_or_empty(), changed_keys_df, self.key, "left_anti"
        )
        self.overwrite(
            spill(
                unchanged_df.union(
                    changes_df.where(~col(TOMBSTONE)).select(unchanged_df.columns)
                )
            )
        )

    def has_load(self, load: str) -> bool:
        """Always return False: the store does not track loads, and merges are idempotent."""
        return False


def as_mergeable(
    table: Table | ConnectorTable, key: tuple[str, ...], bucket_by: tuple[str, ...]
) -> MergeableTable | MergeableConnectorTable:
    """Return the same table with support for merging on ``key``. Requires a schema."""
    table_cls = MergeableTable if isinstance(table, Table) else MergeableConnectorTable
    return table_cls(**vars(table), key=key, bucket_by=bucket_by)
