"""Tests for publishing landing files to the topic and for downstream metrics. Malformed files are synthetic."""

import csv
import io
import json
import os
import random
import time
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedwell.feeds import ADS, LOGS, POSTS, TRANSACTIONS
from feedwell.operators import pieces, records
from feedwell.operators.queries import scan_json_array
from feedwell.plans.chain import run_pipeline
from feedwell.plans.governance import FeedCounts
from feedwell.plans.publishing import Publisher
from feedwell.reports.monitoring import site_quality
from feedwell.session import overriding
from feedwell.sources.files import LandingFolders
from feedwell.sources.lake import Lake
from feedwell.sources.tables import Table
from feedwell.sources.topic import FolderTopic
from feedwell.streaming.ingest import route_topic, watch_folders
from tests.support import awkward, by_hand
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    make_ad,
    create_df,
    make_file_event,
    to_payload,
    make_post,
)


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    return LandingFolders(spark, [str(tmp_path / "in")])


@pytest.fixture
def deliver(tmp_path):
    def write(name: str, content: str | bytes, modified: int = 1_000):
        file = tmp_path / "in" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        temp_file = file.with_name("draft")
        temp_file.write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
        os.utime(temp_file, (modified, modified))
        temp_file.replace(file)

    return write


@pytest.fixture
def publisher(spark, tmp_path, lake):
    return Publisher(FolderTopic(spark, str(tmp_path / "topic")), lake)


def read_published_messages(publisher) -> list[str]:
    return sorted(row.value.decode() for row in publisher.topic.read().collect())


def canonicalize_json(text: str) -> str:
    return by_hand.canonical(by_hand.parse(text))


def test_records_published_from_file_events_match_stdlib_parsers(
    spark, publisher, hot_keys
):
    file_events = awkward.generate_tables()["landing_files"]
    publisher.publish_notices(create_df(spark, "landing_files", file_events), "all")
    messages = publisher.topic.read().collect()
    assert_same_rows(
        [(row.partition_no, canonicalize_json(row.value.decode())) for row in messages],
        [
            (event["event_id"], by_hand.canonical(record))
            for event, record in by_hand.iter_published_records(file_events)
        ],
    )


def test_site_quality_counts_files_and_records_per_folder(spark):
    ads = json.dumps(
        [
            to_payload(make_ad(1)),
            to_payload(make_ad(1)),
            to_payload(make_ad(2, spend="free")),
            7,
        ]
    )
    file_events = [
        make_file_event(1, "/a/ad_campaign_data.json", ads),
        make_file_event(2, "/a/server_logs.txt", "line"),
        make_file_event(3, "/a/notes.txt", "line"),
        make_file_event(4, "/b/social_data.json", "[{"),
    ]
    sites_df = site_quality(create_df(spark, "landing_files", file_events))
    assert_same_rows(sites_df, [("/a", 0, 5, 1, 1, 0.6), ("/b", 1, 0, 0, 0, 0.0)])


def test_json_array_scan_preserves_element_index_and_value(spark, awkward_data):
    expected = [
        (event["event_id"], index, by_hand.canonical(element))
        for event in awkward.generate_tables()["landing_files"]
        if event["path"].endswith(".json") and event["event_type"] != "deleted"
        for index, element in enumerate(
            by_hand.records(event["path"], event["content"])
        )
    ]
    elements = scan_json_array(spark, awkward_data).collect()
    assert_same_rows(
        [(row.event_id, row.place, canonicalize_json(row.value)) for row in elements],
        expected,
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_stdlib_csv_output_round_trips(spark, quoting):
    rng = random.Random(quoting)
    buffer = io.StringIO()
    rows = [
        {
            name: "".join(rng.choices('a ,"\n\\é', k=rng.randrange(5)))
            for name in ("x", 'y,"')
        }
        for _ in range(500)
    ]
    writer = csv.DictWriter(buffer, rows[0], quoting=quoting)
    writer.writeheader()
    writer.writerows(rows)
    file_df = create_df(
        spark, "landing_files", [make_file_event(1, "a.csv", buffer.getvalue())]
    )
    parsed = records.parse_file_records(file_df).orderBy("place").collect()
    assert [json.loads(row.value) for row in parsed] == rows


def test_malformed_quotes_and_duplicate_headers_do_not_drop_rows(spark):
    file_df = create_df(
        spark,
        "landing_files",
        [make_file_event(1, "a.csv", 'a,b,a\n1,5" disk,2\n"open,x,3\n')],
    )
    parsed = [
        json.loads(row.value)
        for row in records.parse_file_records(file_df).orderBy("place").collect()
    ]
    assert parsed == [{"a": "2", "b": '5" disk'}, {"a": "3", "b": "x"}]


def test_reading_feed_files_preserves_invalid_values(landing, deliver):
    deliver(
        "one/transactions.csv", "quantity,extra,transaction_id\r\nmany,x,\r\n\r\n \r\n"
    )
    deliver("two/transactions.csv", "\nquantity\n\n1")
    deliver("one/ad_campaign_data.json", '[{"spend": 1.50, "clicks": "lots"}, 7, {}]')
    deliver("two/ad_campaign_data.json", '[{"spend": 2}')
    deliver("two/server_logs.txt", "\ta\xa0\r\n \ra")
    transactions_df = landing.fields(TRANSACTIONS).select(
        "transaction_id", "quantity", "product_id"
    )
    assert_same_rows(
        transactions_df, [("", "many", None), (None, " ", None), *[(None,) * 3] * 2]
    )
    ads_df = landing.fields(ADS).select(
        "spend", "clicks", col("path").contains("/one/")
    )
    assert_same_rows(ads_df, [("1.50", "lots", True), (None, None, True)])
    assert_same_rows(landing.fields(LOGS).select("log"), [("a",), ("a",)])


def test_parsed_records_do_not_depend_on_split_size(spark, landing, deliver, hot_keys):
    rng, buffer = random.Random(0), io.StringIO()
    texts = [
        "".join(rng.choices('a ,"\n\\é}]{', k=rng.randrange(9))) for _ in range(400)
    ]
    csv.writer(buffer).writerows([("x", "y"), *zip(texts, reversed(texts))])
    elements = [
        rng.choice([{"t": t, "o": [{}, {t: 1}]}, t, [{"t": t}], 1.5]) for t in texts
    ]
    contents = {
        "transactions.csv": buffer.getvalue() + '5" disk,last\n',
        "social_data.json": json.dumps(elements),
        "ad_campaign_data.json": json.dumps(elements, indent=1),
        "server_logs.txt": "\n".join(texts),
    }
    expected = []
    for name, content in contents.items():
        deliver(name, content)
        parsed = map(by_hand.canonical, by_hand.records(name, content))
        expected += [(name, *entry) for entry in enumerate(parsed)]

    for max_partition_bytes in (900, 1 << 20):
        config_keys = (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.sources.binaryFile.maxLength",
        )
        with overriding(spark, dict(zip(config_keys, (max_partition_bytes, 100)))):
            splits_df = (
                landing.pieces().where("file_name like '%.csv'").select("split_start")
            )
            assert (splits_df.distinct().count() > 3) == (max_partition_bytes == 900)
            actual = landing.records().where("value is not null").collect()
        assert_same_rows(
            [(r.file_name, r.place, canonicalize_json(r.value)) for r in actual],
            expected,
        )


def test_json_file_yields_records_only_if_it_is_a_single_valid_array(landing, deliver):
    contents = list(awkward.MALFORMED_JSON_FILES)
    contents += ["[{}]}", "[{", "}", "[{}{}]", "[{}.5]", '["}"]', "[{}]\n"]
    contents += [
        "[{},\t{}]",
        "[{},,{}]",
        "[{},\f{}]",
        '[{},{"a":}]',
        '[{},{"a":1],{"b":2}]',
    ]
    for index, content in enumerate(contents):
        for bom in ("", "\N{ZERO WIDTH NO-BREAK SPACE}"):
            deliver(f"{len(bom)}/{index}/social_data.json", bom + content)
    counts = landing.records().groupBy("path").agg(F.count("value")).collect()
    expected = [
        (n, len(list(by_hand.records("a.json", text))))
        for n, text in enumerate(contents)
    ]
    assert_same_rows(
        [(int(path.split("/")[-2]), count) for path, count in counts], expected * 2
    )


def test_missing_files_and_oversized_records_are_reported(
    landing, deliver, publisher, lake, monkeypatch
):
    deliver("social_data.json", "[1]")
    deliver("transactions.csv", 'a\n"never closed\n' + "more\n" * 100)
    deliver("server_logs.txt", "fine")
    stale_versions = landing.versions()
    deliver("social_data.json", "[2]", modified=2_000)
    monkeypatch.setattr(LandingFolders, "versions", lambda _: stale_versions)
    monkeypatch.setattr(pieces, "LARGEST_RECORD_BYTES", 100)
    publisher.ingest_folders(landing)
    assert read_published_messages(publisher) == ['{"log":"fine"}']
    errors_df = lake.unreadable_files().read().select("problem")
    assert_same_rows(errors_df, [("missing",), ("oversized_record",)])


def test_deduplication_within_a_load_prefers_oldest_file_then_first_path(
    landing, deliver, publisher, lake
):
    for index in range(30):
        for site, modified in (("a", 90_000), ("b", 1_000), ("c", 1_000)):
            content = json.dumps([to_payload(make_post(index, text=site))])
            deliver(f"{site}/{index}/social_data.json", content, modified)
    run_pipeline(landing, publisher.topic, lake, date(2025, 1, 2))
    assert_same_rows(lake.staging(POSTS).read().select("text"), [("b",)] * 30)


def test_only_new_and_changed_watched_files_are_published(landing, deliver, publisher):
    for name in (
        "a b/server_logs.txt",
        "c/server_logs.txt",
        "notes.txt",
        "SERVER_LOGS.TXT",
    ):
        deliver(name, name[0])
    assert publisher.ingest_folders(landing) == 2
    assert publisher.ingest_folders(landing) == 0
    deliver("a b/server_logs.txt", "a\nb", modified=2_000)
    assert publisher.ingest_folders(landing) == 1
    assert read_published_messages(publisher) == [
        f'{{"log":"{line}"}}' for line in "aabc"
    ]
    manifest_df = publisher.manifest().read().select("run_no", "records")
    assert_same_rows(manifest_df, [(1, 1), (1, 1), (2, 2)])


def test_two_publishers_can_share_a_topic(spark, deliver, publisher, tmp_path):
    for site in "ab":
        deliver(f"{site}/server_logs.txt", site)
        site_publisher = Publisher(
            publisher.topic, Lake.at(spark, str(tmp_path / site))
        )
        site_publisher.ingest_folders(
            LandingFolders(spark, [str(tmp_path / "in" / site)])
        )
    assert read_published_messages(publisher) == ['{"log":"a"}', '{"log":"b"}']


def test_unreadable_files_are_reported_without_failing_ingestion(
    landing, deliver, publisher, lake
):
    deliver("social_data.json", '[{"post_id": 1}')
    deliver("transactions.csv", b"a\n\xff\n")
    deliver("server_logs.txt", "fine")
    publisher.ingest_folders(landing)
    assert read_published_messages(publisher) == ['{"log":"fine"}']
    errors_df = lake.unreadable_files().read().select("problem")
    assert_same_rows(errors_df, [("malformed",), ("bad_utf8",)])


def test_retry_after_failed_manifest_write_creates_no_duplicates(
    landing, deliver, publisher, monkeypatch
):
    original_append = Table.append

    def fail_manifest_append(table, rows, load=None):
        if table.path == publisher.manifest().path:
            raise OSError("stopped")
        original_append(table, rows, load)

    deliver("server_logs.txt", "a")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "append", fail_manifest_append)
        publisher.ingest_folders(landing)
    route_topic(publisher.topic.stream(), publisher.lake).catch_up()
    deliver("later/server_logs.txt", "b")
    assert publisher.ingest_folders(landing) == 2
    route_topic(publisher.topic.stream(), publisher.lake).catch_up()
    assert_same_rows(publisher.lake.raw(LOGS).read().select("log"), [("a",), ("b",)])


def test_folder_watcher_republishes_modified_files(landing, deliver, publisher):
    watcher = watch_folders(landing, publisher).follow("1 second")
    try:
        for version, content in enumerate(["a", "a\nb"], start=1):
            deliver("server_logs.txt", content, modified=version)
            deadline = time.monotonic() + 60
            while (
                len(publisher.manifest().loads()) < version
                and time.monotonic() < deadline
            ):
                watcher.awaitTermination(1)
    finally:
        watcher.stop()
    assert read_published_messages(publisher) == [
        f'{{"log":"{line}"}}' for line in "aab"
    ]


def test_pipeline_keeps_first_record_per_key_and_is_idempotent(
    landing, deliver, publisher, lake
):
    def run() -> dict[str, FeedCounts]:
        return {
            counts.feed: counts
            for counts in run_pipeline(landing, publisher.topic, lake, date(2025, 1, 2))
        }

    assert run()["ad_campaign"] == FeedCounts("ad_campaign", 0, 0)
    ads = [
        make_ad(1, clicks=5),
        make_ad(1, clicks=6),
        make_ad(2, clicks=5000),
        make_post(1),
    ]
    deliver(
        "ad_campaign_data.json",
        json.dumps([to_payload(row) | {"_id": "same"} for row in ads]),
    )
    first_counts = run()
    assert first_counts["ad_campaign"] == FeedCounts("ad_campaign", 1, 2)
    assert first_counts["social_data"] == FeedCounts("social_data", 1, 0)
    assert run() == first_counts

    deliver(
        "ad_campaign_data.json",
        json.dumps([to_payload(make_ad(1, clicks=7))]),
        modified=2_000,
    )
    assert run()["ad_campaign"] == FeedCounts("ad_campaign", 1, 3)
    assert_same_rows(
        lake.staging(ADS).read().select("clicks", "version"), [(5, "1.1.2")]
    )
    assert lake.raw(ADS).read().select("_id").distinct().count() == 4
