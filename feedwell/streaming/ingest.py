"""Streaming ingestion into the raw tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from feedwell.operators.frames import ensure_parallelism
from feedwell.operators.pieces import numbered, parse_piece_records
from feedwell.plans.publishing import (
    Publisher,
    to_messages,
    assign_delivery_partitions,
    report_unreadable,
)
from feedwell.plans.routing import store_messages
from feedwell.session import cached, checkpoint, run_with_row_count
from feedwell.sources.files import LandingFolders
from feedwell.sources.lake import Lake
from feedwell.streaming.job import Batch, StreamJob


def route_topic(messages: DataFrame, lake: Lake, trust_ids: bool = True) -> StreamJob:
    """Append each message to its feed's raw table or to the dead-letter table."""

    def process_batch(batch: Batch) -> None:
        store_messages(ensure_parallelism(batch.rows), lake, batch.load, trust_ids)

    return StreamJob("route_topic", lake, messages, process_batch)


def ingest_new_files(landing: LandingFolders, lake: Lake) -> StreamJob:
    """Ingest the records of each new landing file exactly once, bypassing the topic.

    In spool mode, a record's ``partition_no`` is the event ID of its file. A file stream never
    reprocesses a path, so files that are overwritten in place need the publisher's manifest.
    """

    def parse_records(pieces: DataFrame, load_id: str) -> DataFrame:
        file_metadata = pieces.select(
            "event_id", "path", "modified_at", "file_size"
        ).distinct()
        files, file_count = run_with_row_count(checkpoint, file_metadata)
        records = parse_piece_records(pieces, files)
        return (
            records
            if landing.spool
            else assign_delivery_partitions(records, files, file_count, load_id)
        )

    def process_batch(batch: Batch) -> None:
        with cached(numbered(batch.rows)) as pieces, cached(
            parse_records(pieces, batch.load)
        ) as records:
            messages = to_messages(records).withColumn(
                "produced_at", current_timestamp()
            )
            store_messages(messages, lake, batch.load)
            report_unreadable(records, lake, batch.load)

    return StreamJob(
        "ingest_new_files",
        lake,
        replace(landing, streaming=True).pieces(),
        process_batch,
    )


def watch_folders(landing: LandingFolders, publisher: Publisher) -> StreamJob:
    """Publish new and modified landing files on every trigger. Start the job with ``follow``."""
    ticks = landing.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)

    def poll_folders(_: Batch) -> None:
        publisher.ingest_folders(landing)

    return StreamJob("watch_folders", publisher.lake, ticks, poll_folders)
