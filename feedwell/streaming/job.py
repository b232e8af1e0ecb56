"""Streaming job lifecycle: starting, stopping and resuming from a checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedwell.session import overriding
from feedwell.sources.keyed import KeyedTable
from feedwell.sources.lake import Lake


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, Spark retries it with the same batch number and load ID.

    The load ID includes the streaming query ID, so streams that share a table, or restart after
    losing their checkpoint, never overwrite each other's loads.
    """

    rows: DataFrame
    number: int
    load: str


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its batch handler, checkpointed under ``name`` in the lake.

    ``handle`` must be idempotent to guarantee exactly-once processing. Each state partition
    writes one file per batch, so jobs with little state should set ``state_partitions`` low.
    """

    name: str
    lake: Lake
    rows: DataFrame
    handle: Callable[[Batch], None]
    output_mode: str = "append"
    state_partitions: int | None = None

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start processing at the given interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options: object) -> StreamingQuery:
        writer = self.rows.writeStream.trigger(**trigger_options).foreachBatch(
            self._on_batch
        )
        checkpoint_path = f"{self.lake.state.folder}/streams/{self.name}"
        num_partitions = self.state_partitions
        # A streaming query copies the session config at startup.
        with overriding(
            self.lake.spark,
            {"spark.sql.shuffle.partitions": num_partitions} if num_partitions else {},
        ):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=checkpoint_path
            )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.handle(Batch(batch_df, batch_id, f"{query_id}-{batch_id:012d}"))


def create_upsert_job(
    name: str,
    lake: Lake,
    aggregated_df: DataFrame,
    table: KeyedTable,
    state_partitions: int | None = None,
) -> StreamJob:
    """Create a job that upserts each batch's updated aggregates into a keyed table."""

    def upsert_batch(batch: Batch) -> None:
        if table.version() == batch.number:
            # The batch is already merged, but Spark only commits state once all rows are consumed.
            batch.rows.write.save(format="noop", mode="append")
        else:
            table.merge(batch.rows, batch.number)

    return StreamJob(
        name, lake, aggregated_df, upsert_batch, "update", state_partitions
    )
