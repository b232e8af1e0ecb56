"""Pure-Python reference implementation of ingestion and validation, using stdlib parsers."""

import csv
import io
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator

from feedwell.feeds import TRANSACTIONS, WATCHED_FILES


class JsonNumber(str):
    """A JSON number that preserves its original literal text."""


def _reject_constant(constant: str):
    raise ValueError(constant)


def parse(text: str):
    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=_reject_constant,
    )


def canonical(value) -> str:
    """Serialize to compact JSON with sorted keys, preserving number literals."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{canonical(k)}:{canonical(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def records(path: str, content: str | None) -> list:
    text = re.sub(r"\r\n?", "\n", content or "")
    if path.endswith(".txt"):
        return [{"log": line.strip()} for line in text.split("\n") if line.strip()]
    if path.endswith(".csv"):
        reader = csv.DictReader(io.StringIO(text))
        return [{name: row[name] for name in reader.fieldnames} for row in reader]
    try:
        document = parse(text)
    except ValueError:
        return []
    return document if isinstance(document, list) else []


def iter_published_records(
    file_events: Iterable[dict],
) -> Iterator[tuple[dict, object]]:
    """Yield (file event, record) pairs in delivery order."""
    last_modified = {}
    for event in sorted(file_events, key=lambda event: event["event_id"]):
        path, should_read = event["path"], event["event_type"] == "created"
        if event["event_type"] == "modified":
            should_read = last_modified.get(path) != event["modified_at"]
            last_modified[path] = event["modified_at"]
        if should_read and path.rpartition("/")[2] in WATCHED_FILES:
            yield from ((event, record) for record in records(path, event["content"]))


def feed_of(record) -> str | None:
    if not isinstance(record, dict) or not record or "$" in "".join(record):
        return None
    match record:
        case {"_id": {"$oid": oid}} if not re.fullmatch(
            '"[0-9a-fA-F]{24}"', canonical(oid)
        ):
            return None
        case {"ad_id": _, "campaign_id": _}:
            return "ad_campaign"
        case {"transaction_id": _, "customer_id": _}:
            return "transactions"
        case {"log": _}:
            return "logs"
    return "social_data"


def int_value(text) -> int | None:
    matched = isinstance(text, str) and re.fullmatch(
        r"\s*([+-]?\d+)(\.\d*)?\s*", text, re.ASCII
    )
    return int(matched[1]) if matched and -(2**31) <= int(matched[1]) < 2**31 else None


def number(text) -> float | None:
    if not isinstance(text, str) or re.search(r"(?i)[^\t-\r -~]|_|[+-]nan", text):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def is_valid(feed: str, record: dict) -> bool:
    def has_fields(*names: str) -> bool:
        return None not in map(record.get, names)

    if feed == "transactions":
        amounts = [
            int_value(record.get(name)) or 0 for name in ("quantity", "total_amount")
        ]
        return has_fields(*TRANSACTIONS.fields.names) and min(amounts) >= 1
    if feed == "ad_campaign":
        counts = [
            int_value(record.get(name))
            for name in ("impressions", "clicks", "conversions")
        ]
        all_numeric = None not in [*counts, number(record.get("spend"))]
        return (
            has_fields("ad_id", "campaign_id", "timestamp")
            and all_numeric
            and counts[0] >= counts[1]
        )
    if feed == "social_data":
        raw_reactions = (
            record["reactions"] if isinstance(record.get("reactions"), dict) else {}
        )
        reactions = [
            number(raw_reactions.get(name)) for name in ("likes", "shares", "comments")
        ]
        return has_fields("post_id", "timestamp", "text") and None not in reactions
    return True


def count_records(ordered_records: Iterable) -> Counter:
    """Count records by (feed, is_clean); only the first record for each key can be clean."""
    dedup_keys = {"ad_campaign": ("ad_id", "campaign_id"), "social_data": ("post_id",)}
    seen, counts = set(), Counter()
    for record in filter(feed_of, ordered_records):
        feed = feed_of(record)
        values = map(record.get, dedup_keys.get(feed, ()))
        key = tuple(
            value if isinstance(value, str) else (canonical(value),) for value in values
        )
        counts[feed, is_valid(feed, record) and not (key and key in seen)] += 1
        seen.add(key)
    return counts
