"""Tests for the curation job and its downstream jobs."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from feedwell.feeds import ADS, LOGS, POSTS, TRANSACTIONS
from feedwell.operators import validation
from feedwell.operators.search import NotFound
from feedwell.plans import governance, incremental, queries, remediation
from feedwell.plans.archive import RawArchive
from feedwell.plans.curation import Curation
from feedwell.plans.search import StagingSearch
from feedwell.reports import dashboard
from feedwell.sources.tables import Table, Zone
from tests.support import awkward
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.rows import (
    make_ad,
    make_hit,
    make_post,
    create_raw_df,
    make_transaction,
    write_dataset,
)

MARCH, MAY = date(2025, 3, 31), date(2025, 5, 4)
SECONDS_PER_DAY = 86_400


@pytest.fixture
def store(tmp_path):
    return lambda **tables: write_dataset(tmp_path / "lake" / "raw", **tables)


@pytest.fixture
def files(tmp_path):
    """Return a function mapping the data files under a lake directory to their mtimes."""
    return lambda subdir="": {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "lake" / subdir).rglob("part-*")
    }


def ids(table) -> list[str]:
    return sorted(row._id for row in table.read().collect())


def read_governance_metrics(lake) -> dict[str, float]:
    """Read the governance KPIs directly from Parquet, as an external Spark job would."""
    rows = (
        lake.spark.read.parquet(lake.governance().path)
        .select("KPI_name", "KPI_value")
        .collect()
    )
    assert len(rows) == len(dict(rows))
    return {name.removeprefix("KPI_fiability_"): value for name, value in rows}


def inject_overwrite_failure(patch, target_table: Table):
    original_overwrite = Table.overwrite

    def overwrite_or_fail(table, df):
        if table.path == target_table.path:
            raise OSError("stopped")
        original_overwrite(table, df)

    patch.setattr(Table, "overwrite", overwrite_or_fail)


def test_curation_is_idempotent(lake, store):
    store(
        transactions_raw=[make_transaction(1), make_transaction(2, quantity="0")],
        logs_raw=[make_hit(1)],
    )
    for _ in range(2):
        Curation(lake, MAY).run()
        assert ids(lake.staging(TRANSACTIONS)) == ["1"]
        assert ids(lake.quarantine(TRANSACTIONS)) == ["2"]
        assert read_governance_metrics(lake) == {
            "transactions": 0.5,
            "logs": 1,
            "ad_campaign": 0,
            "social_data": 0,
        }
        assert ids(Curation(lake, MAY).invalid_report()) == ["2"]


def test_missing_raw_table_preserves_previous_output(
    spark, lake, store, files, tmp_path
):
    store(logs_raw=[make_hit(1)])
    Curation(lake, MARCH).run([LOGS])
    files_before = files()
    with pytest.raises(AnalysisException):
        Curation(replace(lake, raw_zone=Zone(spark, str(tmp_path / "typo"))), MAY).run()
    assert files() == files_before


def test_run_resets_kpis_and_curate_upserts_feed_kpi(lake, store):
    store(ad_campaign_raw=[make_ad(1)])
    curation = Curation(lake, MAY)
    curation.run()
    curation.run([LOGS])
    assert read_governance_metrics(lake) == {"logs": 0.0}
    curation.curate(ADS)
    curation.curate(ADS)
    assert read_governance_metrics(lake) == {"logs": 0.0, "ad_campaign": 1.0}


@pytest.mark.parametrize(("keep", "left"), [(False, []), (True, ["1"])])
def test_clean_run_clears_quarantine_unless_configured_to_keep_it(
    lake, store, keep, left
):
    store(ad_campaign_raw=[make_ad(1, spend="free")])
    Curation(lake, MARCH).curate(ADS)
    store(ad_campaign_raw=[make_ad(2)])
    Curation(lake, MAY, keep_old_quarantine=keep).curate(ADS)
    assert (ids(lake.staging(ADS)), ids(lake.quarantine(ADS))) == (["2"], left)


def test_resume_after_failure_skips_completed_feeds(lake, store, files, monkeypatch):
    store(
        transactions_raw=[
            make_transaction(1),
            make_transaction(2, 2 * SECONDS_PER_DAY),
        ],
        ad_campaign_raw=[
            make_ad(2, ad_id="a"),
            make_ad(1, 2 * SECONDS_PER_DAY, ad_id="a"),
        ],
    )
    Curation(lake, MARCH, received_before=MARCH).run()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_overwrite_failure(patch, lake.quarantine(ADS))
        Curation(lake, MAY).run(resume=True)
    assert "ad_campaign" not in read_governance_metrics(lake)

    files_before = files("staging/transactions_cleaned.parquet")
    Curation(lake, MAY).run(resume=True)
    assert files("staging/transactions_cleaned.parquet") == files_before
    assert_same_rows(
        governance.inventory(lake),
        [
            ("transactions", 2, 2, 0, "1.5.4", 1, 1.0),
            ("ad_campaign", 2, 1, 1, "1.5.4", 1, 0.5),
            ("social_data", 0, 0, 0, None, 1, 0.0),
            ("logs", 0, 0, 0, None, 1, 0.0),
        ],
    )


def test_reconcile_detects_rows_added_or_removed_since_curation(lake, store):
    store(ad_campaign_raw=[make_ad(1), make_ad(2), make_ad(3, spend=None)])
    Curation(lake, MAY).curate(ADS)
    store(ad_campaign_raw=[make_ad(1), make_ad(4)])
    assert_same_rows(
        governance.reconcile(lake, [ADS]), [("ad_campaign", 2, 2, 1, 1, 2)]
    )


def test_staging_search_applies_filters_and_limits(lake, store):
    store(
        transactions_raw=[make_transaction(row_id) for row_id in range(9, 1, -1)],
        social_data_raw=[make_post(1), make_post(2, user_id="u2", text=None)],
        ad_campaign_raw=[
            make_ad(f"{clicks:03}", clicks=str(clicks)) for clicks in range(200)
        ],
    )
    Curation(lake, MAY).run()
    search = StagingSearch(lake)
    assert [row._id for row in search.transactions("Credit Card").collect()] == list(
        "23456"
    )
    assert search.transactions("Credit Card", limit=50).count() == 8
    assert [row.clicks for row in search.ads().collect()] == list(range(51, 151))
    assert search.posts("u1").first().reactions.likes == 1.0
    for unmatched_search in (
        lambda: search.transactions("credit card"),
        lambda: search.posts("u2"),
    ):
        with pytest.raises(NotFound):
            unmatched_search()
    assert StagingSearch(lake, must_match=False).ads(199).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        search.posts("u1", limit=0)


def test_search_query_validates_limit_before_reading_and_honors_must_match(
    spark, empty_data
):
    with pytest.raises(ValueError, match="at least 1"):
        queries.search_transactions(spark, "no such folder", limit=0)
    with pytest.raises(NotFound):
        queries.search_social_posts(spark, empty_data, must_match=True)


@pytest.mark.parametrize("feed", [ADS, POSTS], ids=lambda feed: feed.name)
def test_incremental_merges_match_full_refresh(spark, lake, files, feed):
    rows = awkward.generate_tables()[feed.raw_table]
    loads = {
        load_no: create_raw_df(spark, feed, rows[load_no::3]) for load_no in range(3)
    }
    curation = incremental.IncrementalCuration(lake, feed, MAY)
    for load_no in (2, 1, 2, 0):
        curation.merge(loads[load_no], load_no)
    files_before = files()
    for load_no in (2, 0):
        curation.merge(loads[load_no], load_no)
    assert files() == files_before

    validated_df = validation.validate_rows(create_raw_df(spark, feed, rows), feed)
    expected_staging_df = validation.to_staging_rows(validated_df, feed, MAY)
    expected_quarantine_df = validation.to_quarantine_rows(validated_df, feed)
    staging_df = lake.staging(feed).read()
    assert_same_rows(
        validation.flatten_for_display(staging_df),
        validation.flatten_for_display(expected_staging_df),
    )
    assert_same_rows(
        lake.quarantine(feed).read().select(expected_quarantine_df.columns),
        expected_quarantine_df,
    )


def test_upsert_keeps_latest_valid_report_regardless_of_load_order(spark, lake):
    reports = [
        make_ad(1, 5, ad_id="a"),
        make_ad(2, 9, ad_id="a"),
        make_ad(3, 9, ad_id="a", clicks="77"),
        make_ad(4, 1, ad_id="a"),
        make_ad(5, 20, ad_id="a", spend=None),
    ]
    random.Random(3).shuffle(reports)
    for load_no, report in zip((2, 1, 4, 0, 3), reports):
        incremental.upsert_ad_metrics(
            lake, create_raw_df(spark, ADS, [report]), load_no
        )
    assert_same_rows(
        incremental.latest_ad_metrics(lake).read().select("_id", "clicks"), [("3", 77)]
    )


def test_repaired_amounts_move_to_staging_once(lake, store, files):
    amounts = ["5", "$1,200.50", "12,5 €", "0,5", None]
    rows = [
        make_transaction(row_id, total_amount=amount)
        for row_id, amount in enumerate(amounts)
    ]
    store(
        transactions_raw=[*rows, make_transaction(5, total_amount="$5", quantity="0")]
    )
    Curation(lake, MAY).curate(TRANSACTIONS)
    repaired_df = remediation.repair_amounts(lake, MAY).select(
        "raw_amount", "total_amount"
    )
    assert_same_rows(repaired_df, [("$1,200.50", 1200.5), ("12,5 €", 12.5)])
    assert ids(lake.staging(TRANSACTIONS)) == ["0", "1", "2"]
    assert ids(lake.quarantine(TRANSACTIONS)) == ["3", "4", "5"]
    assert read_governance_metrics(lake) == {"transactions": 0.5}
    files_before = files()
    assert remediation.repair_amounts(lake, MAY).isEmpty()
    assert files() == files_before


def test_recovery_retry_after_failure_stages_one_row_per_post(
    lake, store, files, monkeypatch
):
    duplicate_posts = [
        make_post(1, post_id="p", text=None),
        make_post(2, post_id="p"),
        make_post(3, post_id="p"),
    ]
    store(
        social_data_raw=[
            *duplicate_posts,
            make_post(4, post_id="q"),
            make_post(5, post_id="q"),
        ]
    )
    Curation(lake, MAY).curate(POSTS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_overwrite_failure(patch, lake.quarantine(POSTS))
        remediation.recover_displaced_posts(lake, MAY)
    recovered_df = remediation.recover_displaced_posts(lake, MAY)
    assert_same_rows(
        recovered_df.select("displacing_id", "_id", "valid_copies"), [("1", "2", 2)]
    )
    assert (ids(lake.staging(POSTS)), ids(lake.quarantine(POSTS))) == (
        ["2", "4"],
        ["1", "3", "5"],
    )
    files_before = files()
    assert remediation.recover_displaced_posts(lake, MAY).isEmpty()
    assert files() == files_before


def test_rearchiving_a_day_overwrites_only_its_partition(lake, store, files, tmp_path):
    posts = [
        make_post(1),
        make_post(2, SECONDS_PER_DAY),
        make_post(3, 2 * SECONDS_PER_DAY, hashtags=None),
    ]
    store(social_data_raw=posts, logs_raw=[make_hit(1)])
    archive = RawArchive(lake, str(tmp_path / "lake" / "archive"))
    archive.write()
    files_before = files("archive")
    store(
        social_data_raw=[*posts, make_post(4, SECONDS_PER_DAY)], logs_raw=[make_hit(1)]
    )
    archive.write(MARCH)
    changed_files = files_before.items() ^ files("archive").items()
    assert {file.parent.name for file, _ in changed_files} == {f"day={MARCH}"}

    raw_df = lake.raw(POSTS).read()
    assert_same_rows(
        archive.read().where("feed = 'social_data'").select(raw_df.columns), raw_df
    )
    assert_same_rows(
        archive.inventory(),
        [
            ("logs", date(2025, 3, 30), 1, "1", "1", 1),
            ("social_data", date(2025, 3, 30), 1, "1", "1", 1),
            ("social_data", MARCH, 2, "2", "4", 1),
            ("social_data", date(2025, 4, 1), 1, "3", "3", 1),
        ],
    )


def test_dashboard_includes_only_staged_rows(lake, store):
    store(
        transactions_raw=[
            make_transaction(1),
            make_transaction(2),
            make_transaction(3, quantity=None),
        ],
        ad_campaign_raw=[make_ad(1), make_ad(2)],
        social_data_raw=[make_post(1)],
        logs_raw=[make_hit(1, status=503)],
    )
    Curation(lake, MAY).run()
    dashboard.refresh(lake)
    assert set(to_sorted_rows(dashboard.chart_table(lake).read())) >= {
        ("reliability", "KPI_fiability_transactions", "reliability", 2 / 3),
        ("daily_activity", "2025-03-30", "revenue", 21.0),
        ("daily_activity", "2025-03-30", "server_errors", 1.0),
        ("top_payment_methods", "Credit Card", "revenue", 21.0),
        ("top_products", "P1", "revenue", 21.0),
        ("top_campaigns", "spring", "clicks", 120.0),
        ("top_hashtags", "new", "posts", 1.0),
    }
