"""File-based and connector-backed tables, and the zones that contain them."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from feedwell.session import spill
from feedwell.sources import folders

# Use Hive-style partition names so any Parquet reader can discover the loads.
_LOAD_PARTITION_PREFIX = "load="
_CONNECTOR_OVERWRITE_LOCK = threading.Lock()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


@dataclass(frozen=True)
class Table:
    """A table stored as a single file or a folder, in any file format Spark supports.

    ``schema`` is a DDL string. If omitted, the schema is inferred on every read.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return folders.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. Fail if it is missing, so a path typo cannot empty a downstream table."""
        reader = self.spark.read.options(recursiveFileLookup=True, **self.options)
        return reader.load(folders.literal(self.path), self.format, self.schema)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Requires a schema."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def read_all_columns(self) -> DataFrame:
        """Read the table with the merged schema of all files, including undeclared columns."""
        return replace(
            self, schema=None, options={**self.options, "mergeSchema": "true"}
        ).read()

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, filling missing ones with nulls."""
        empty_df = create_empty_df(self.spark, self.schema)
        return empty_df.unionByName(df, allowMissingColumns=True).select(
            empty_df.columns
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream existing and new files, at most ``max_files`` per micro-batch."""
        reader = self.spark.readStream.options(recursiveFileLookup=True, **self.options)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # The file stream source only accepts a single-file path if it is written as a glob.
        parent, slash, name = folders.literal(self.path).rpartition("/")
        return reader.load(f"{parent}{slash}{{{name}}}", self.format, self.schema)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table, even if ``df`` is empty. ``df`` must not read from this table."""
        df.write.save(self.path, self.format, "overwrite", **self.options)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table, spilling ``df`` first so it can safely read from this table.

        Where possible, the spill folder is moved in as the only load to avoid a second copy.
        """
        spilled_df = spill(df)
        if self.format == "parquet" and not self.options:
            spill_folder = unquote(spilled_df.inputFiles()[0]).rpartition("/")[0]
            self.overwrite(spilled_df.limit(0))
            if folders.try_rename(
                self.spark, spill_folder, self._load_folder("rewritten")
            ):
                return
        self.overwrite(spilled_df)

    def create(self) -> None:
        """Create an empty table if it does not exist. Requires a schema."""
        if not self.exists():
            self.append(create_empty_df(self.spark, self.schema))

    def clear(self) -> None:
        """Truncate the table if it exists. Requires a schema."""
        if self.exists():
            self.overwrite(create_empty_df(self.spark, self.schema))

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append rows. A named load is written only once, making retries idempotent.

        A committed load is never rewritten, because a stream may have already read its files.
        """
        if load is None:
            df.write.save(self.path, self.format, "append", **self.options)
        elif not self.has_load(load):
            self.replace_load(df, load)

    def replace_load(self, df: DataFrame, load: str) -> None:
        """Write a named load, overwriting any existing load with that name."""
        df.write.save(self._load_folder(load), self.format, "overwrite", **self.options)

    def has_load(self, load: str) -> bool:
        """Return whether the load has been committed."""
        return folders.exists(self.spark, f"{self._load_folder(load)}/_SUCCESS")

    def loads(self) -> list[str]:
        """List the names of the committed loads."""
        names = folders.list_committed_subfolders(self.spark, self.path)
        return [name.removeprefix(_LOAD_PARTITION_PREFIX) for name in names]

    def read_loads(self, loads: Sequence[str]) -> DataFrame:
        """Read only the given loads. Requires a schema."""
        if not loads:
            return create_empty_df(self.spark, self.schema)
        paths = [folders.literal(self._load_folder(load)) for load in loads]
        return self.spark.read.load(paths, self.format, self.schema, **self.options)

    def _load_folder(self, load: str) -> str:
        return f"{self.path}/{_LOAD_PARTITION_PREFIX}{load}"


@dataclass(frozen=True)
class Zone:
    """A folder of tables, each stored as ``<name>.<format>``."""

    spark: SparkSession
    folder: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        path = f"{self.folder.rstrip('/')}/{name}.{self.format}"
        return Table(self.spark, path, schema, self.format, self.options)


@dataclass(frozen=True)
class ConnectorTable:
    """A table or collection in an external store."""

    spark: SparkSession
    schema: str | None
    format: str
    options: Mapping[str, str] = field(repr=False)

    def exists(self) -> bool:
        """Return whether the connector can open the table."""
        try:
            self.read()
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
            return False
        return True

    def read(self) -> DataFrame:
        """Read the table."""
        return self.spark.read.load(
            format=self.format, schema=self.schema, **self.options
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Requires a schema."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def read_all_columns(self) -> DataFrame:
        """Read the table with the connector's inferred schema, including undeclared columns."""
        return replace(
            self, schema=None, options={**self.options, "mergeSchema": "true"}
        ).read()

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the table, if supported. Connector options, not ``max_files``, set batch size."""
        return self.spark.readStream.load(
            format=self.format, schema=self.schema, **self.options
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table."""
        df.write.save(format=self.format, mode="overwrite", **self.options)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table, spilling ``df`` first so it can safely read from this table."""
        self.overwrite(spill(df))

    def create(self) -> None:
        """Create an empty table if it does not exist. Requires a schema."""
        self.append(create_empty_df(self.spark, self.schema))

    def clear(self) -> None:
        """Truncate the table. Requires a schema."""
        self.overwrite(create_empty_df(self.spark, self.schema))

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append rows. Loads are not tracked, so only the store's keys deduplicate retries."""
        df.write.save(format=self.format, mode="append", **self.options)

    def replace_load(self, df: DataFrame, load: str) -> None:
        """Write rows tagged with ``load``, replacing any with that tag. Meant for small tables."""
        table = replace(self, schema=f"{self.schema}, load string")
        load_df = df.withColumn("load", lit(load))
        is_same_load = col("load").eqNullSafe(load)
        with _CONNECTOR_OVERWRITE_LOCK:
            existing_df = table.read_or_empty()
            if existing_df.where(is_same_load).isEmpty():
                table.append(load_df)
            else:
                table.overwrite(
                    spill(existing_df.where(~is_same_load).unionByName(load_df))
                )


@dataclass(frozen=True)
class ConnectorZone:
    """A connector-backed database. ``{table}`` in option values is replaced with the table name."""

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self) -> None:
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError("one of the connector's options must contain {table}")

    def table(self, name: str, schema: str | None = None) -> ConnectorTable:
        """Return a handle to the named table."""
        options = {
            key: value.replace("{table}", name) for key, value in self.options.items()
        }
        return ConnectorTable(self.spark, schema, self.format, options)
