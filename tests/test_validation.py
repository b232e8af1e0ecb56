"""Tests for row-level validation rules."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from feedwell.feeds import ADS, FEEDS, PARSED_LOGS, POSTS, TRANSACTIONS
from feedwell.operators import validation
from feedwell.operators.rules import Rule
from feedwell.sources.dataset import Dataset
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    make_ad,
    make_hit,
    make_post,
    create_raw_df,
    reactions,
    make_transaction,
)


def violations(spark, feed, rows, **options) -> list[list[str]]:
    validated_df = validation.validate_rows(
        create_raw_df(spark, feed, rows), feed, **options
    )
    violations_by_id = dict(validated_df.select("_id", "violations").collect())
    return [violations_by_id[row["_id"]] for row in rows]


@pytest.mark.parametrize("field", ["quantity", "total_amount"])
def test_amounts_must_be_plain_decimals_of_at_least_one(spark, field):
    valid = ["12.75", "1.0", " 4 "]
    invalid = ["0", "-3", "0.5", "abc", "", "NaN", "1e3", "3000000000", None]
    rows = [
        make_transaction(i, **{field: value}) for i, value in enumerate(valid + invalid)
    ]
    assert violations(spark, TRANSACTIONS, rows) == [[]] * len(valid) + [[field]] * len(
        invalid
    )


def test_duplicate_transactions_and_empty_strings_are_valid(spark):
    rows = [
        make_transaction(i, transaction_id="t", transaction_status="") for i in (1, 2)
    ]
    assert violations(spark, TRANSACTIONS, rows) == [[], []]


def test_ad_rules(spark):
    rows = [
        make_ad(1, clicks="1000", spend="-1", currency=None, conversions="5000"),
        make_ad(2, clicks="900", impressions="1000", spend="NaN"),
        make_ad(3, clicks="1001"),
        make_ad(4, clicks="lots", timestamp=None),
    ]
    expected = [[], [], ["clicks_over_impressions"], ["clicks", "timestamp"]]
    assert violations(spark, ADS, rows) == expected


def test_ads_are_deduplicated_per_campaign(spark):
    rows = [
        make_ad(2, ad_id="a"),
        make_ad(1, ad_id="a"),
        make_ad(3, ad_id="a", campaign_id="autumn"),
    ]
    assert violations(spark, ADS, rows) == [["duplicate"], [], []]


def test_deduplication_keeps_first_record_even_if_invalid(spark):
    rows = [
        make_post(1, second=9, post_id="p", text=None),
        make_post(2, second=0, post_id="p"),
    ]
    assert violations(spark, POSTS, rows) == [["text"], ["duplicate"]]
    arrival_order_violations = violations(
        spark, POSTS, rows, order=validation.ARRIVAL_ORDER
    )
    assert arrival_order_violations == [["duplicate", "text"], []]


def test_post_rules(spark):
    rows = [
        make_post(1, user_id=None, hashtags=None, timestamp="last tuesday"),
        make_post(2, reactions=None),
        make_post(3, reactions=reactions(likes="many")),
        make_post(4, post_id=None),
        make_post(5, post_id=None),
    ]
    expected = [
        [],
        ["comments", "likes", "shares"],
        ["likes"],
        ["post_id"],
        ["duplicate", "post_id"],
    ]
    assert violations(spark, POSTS, rows) == expected


def test_parsed_logs_require_status_but_allow_unparseable_timestamp(spark):
    rows = [
        make_hit(1, time="never"),
        make_hit(2, status="-"),
        make_hit(3) | {"log": None},
    ]
    expected = [[], ["status"], ["ip", "method", "status", "timestamp", "url"]]
    assert violations(spark, PARSED_LOGS, rows) == expected


def test_feed_supports_custom_rules(spark):
    euro_rule = Rule("euro, only", lambda: col("currency") == "EUR")
    strict_feed = replace(ADS, rules=(*ADS.rules, euro_rule))
    assert violations(spark, strict_feed, [make_ad(1), make_ad(2, currency=None)]) == [
        [],
        ["euro, only"],
    ]


def test_staging_version_uses_unpadded_month_and_day():
    assert validation.staging_version(date(2031, 1, 9)) == "1.1.9"


@pytest.mark.parametrize("feed", [*FEEDS, PARSED_LOGS], ids=lambda feed: feed.name)
def test_quarantined_rows_equal_raw_rows_minus_clean_rows(spark, awkward_data, feed):
    raw_df = Dataset(spark, awkward_data).raw(feed)
    invalid_df = validation.to_quarantine_rows(
        validation.validate_rows(raw_df.repartition(7), feed), feed
    )
    expected_df = raw_df.select("_id").subtract(
        validation.clean_rows(raw_df, feed, "_id")
    )
    assert_same_rows(invalid_df.select("_id"), expected_df)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_clean_rows_pass_revalidation(spark, awkward_data, feed):
    raw_df = Dataset(spark, awkward_data).raw(feed)
    clean_df = (
        validation.validate_rows(raw_df, feed).where("is_clean").select(raw_df.columns)
    )
    assert validation.validate_rows(clean_df, feed).where("not is_clean").isEmpty()
