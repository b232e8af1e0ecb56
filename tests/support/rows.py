"""Test row factories with valid defaults; tests override only the relevant fields."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedwell.feeds import FEEDS, Feed

START = datetime(2025, 3, 30, 12, tzinfo=UTC)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_LOG_LINE_TEMPLATE = '{ip} - {user} [{time}] "{method} {url} HTTP/1.1" {status} {size} "{referrer}" "{agent}"'
_POSITION_FIELDS = [("partition_no", _LONG), ("msg_offset", _LONG)]
_ROUTING_FIELDS = [("element_no", pa.int32()), ("extra", _TEXT)]
SCHEMAS = {
    "landing_files": pa.schema(
        {"event_id": _LONG, "path": _TEXT, "event_type": _TEXT, "modified_at": _TIME}
    ).append(pa.field("content", _TEXT)),
    "topic_messages": pa.schema(
        [*_POSITION_FIELDS, ("produced_at", _TIME), ("value", pa.binary())]
    ),
    "search_requests": pa.schema(
        {"request_id": _LONG, "requested_at": _TIME, "route": _TEXT, "term": _TEXT}
        | {"row_limit": pa.int32(), "min_clicks": pa.int32()}
    ),
} | {
    feed.raw_table: pa.schema(
        [("_id", _TEXT), *to_arrow_schema(feed.fields), ("received_at", _TIME)]
    )
    for feed in FEEDS
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_transaction(_id, second=0, **overrides) -> dict:
    return {
        "_id": str(_id),
        "transaction_id": f"t{_id}",
        "customer_id": "c1",
        "transaction_date": f"{at(second):%Y-%m-%d %H:%M:%S}",
        "product_id": "P1",
        "quantity": "2",
        "total_amount": "10.50",
        "payment_method": "Credit Card",
        "transaction_status": "Completed",
        "received_at": at(second),
    } | overrides


def make_ad(_id, second=0, **overrides) -> dict:
    return {
        "_id": str(_id),
        "ad_id": f"a{_id}",
        "campaign_id": "spring",
        "timestamp": f"{at(second):%Y-%m-%dT%H:%M:%SZ}",
        "impressions": "1000",
        "clicks": "60",
        "conversions": "3",
        "spend": "12.5",
        "currency": "EUR",
        "received_at": at(second),
    } | overrides


def reactions(likes="1", shares="2", comments="3") -> dict:
    return {"likes": likes, "shares": shares, "comments": comments}


def make_post(_id, second=0, **overrides) -> dict:
    return {
        "_id": str(_id),
        "post_id": f"p{_id}",
        "user_id": "u1",
        "timestamp": f"{at(second):%Y-%m-%dT%H:%M:%SZ}",
        "text": "hello",
        "hashtags": ["new"],
        "reactions": reactions(),
        "received_at": at(second),
    } | overrides


def make_log_line(second=0, **overrides) -> str:
    fields = {
        "ip": "192.0.2.1",
        "user": "-",
        "time": f"{at(second):%d/%b/%Y:%H:%M:%S} +0000",
        "method": "GET",
        "url": "/home",
        "status": 200,
        "size": 10,
        "referrer": "-",
        "agent": "Browser/1.0 (test)",
    } | overrides
    return _LOG_LINE_TEMPLATE.format(**fields)


def make_hit(_id, second=0, **overrides) -> dict:
    return {
        "_id": str(_id),
        "log": make_log_line(second, **overrides),
        "received_at": at(second),
    }


def to_payload(row: dict) -> dict:
    """Convert a raw row to a message payload by dropping its ingestion metadata."""
    return {
        key: value for key, value in row.items() if key not in ("_id", "received_at")
    }


def make_message(offset: int, value, second=0, partition=0) -> dict:
    """Build a topic message from bytes, a string, or a dict to serialize as JSON."""
    if isinstance(value, dict):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode()
    position = {"partition_no": partition, "msg_offset": offset}
    return position | {"produced_at": at(second), "value": value}


def make_file_event(
    event_id: int, path: str, content, event_type="created", second=0
) -> dict:
    metadata = {"event_id": event_id, "path": path, "event_type": event_type}
    return metadata | {"modified_at": at(second), "content": content}


def make_request(
    request_id: int, route, term=None, row_limit=None, min_clicks=None
) -> dict:
    request = {
        "request_id": request_id,
        "requested_at": START,
        "route": route,
        "term": term,
    }
    return request | {"row_limit": row_limit, "min_clicks": min_clicks}


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def create_raw_df(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    schema = pa.schema([*SCHEMAS[feed.raw_table], *_POSITION_FIELDS, *_ROUTING_FIELDS])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to a directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def evaluate(spark: SparkSession, column_fn, texts) -> list:
    """Apply a column function to each string and return the results in input order."""
    input_df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), _TEXT)}))
    return input_df.select(column_fn(input_df.text)).toArrow().column(0).to_pylist()
