"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from datetime import date
from unittest.mock import patch

import pytest

from feedwell.catalog import named_queries
from feedwell.feeds import ADS, POSTS, TRANSACTIONS
from feedwell.operators import validation
from feedwell.operators.skew import HotKeys
from feedwell.plans.curation import Curation, validate_full_rows
from feedwell.plans.sales_mart import SalesMart
from feedwell.plans.search import StagingSearch
from feedwell.session import overriding
from feedwell.sources.dataset import Dataset
from tests.support.rows import (
    create_raw_df,
    make_request,
    make_transaction,
    write_dataset,
)


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def query_plan(spark, awkward_data, plan):
    return lambda name: plan(named_queries()[name](spark, awkward_data))


def count_plan_nodes(plan_text: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


def test_searches_push_down_predicates_and_avoid_global_sort(spark, awkward_data, plan):
    lake = Dataset(spark, awkward_data).new_lake()
    Curation(lake, date(2025, 5, 4)).run([ADS, TRANSACTIONS])
    plan_text = plan(StagingSearch(lake).transactions("Cash"))
    assert "EqualTo(payment_method,Cash)" in plan_text
    assert (
        count_plan_nodes(plan_text, "TakeOrderedAndProject") == 1
        and count_plan_nodes(plan_text, "Exchange") == 0
    )
    assert "GreaterThan(clicks,50)" in plan(StagingSearch(lake).ads())


def test_transaction_validation_does_not_shuffle(spark, awkward_data, plan):
    validated_df = validation.validate_rows(
        Dataset(spark, awkward_data).raw(TRANSACTIONS), TRANSACTIONS
    )
    assert count_plan_nodes(plan(validated_df), "Exchange") == 0


def test_curating_posts_with_few_duplicates_does_not_shuffle_full_rows(
    spark, awkward_data, plan
):
    raw_df = Dataset(spark, awkward_data).raw(POSTS)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        validated_df, is_shuffled = validate_full_rows(
            raw_df, POSTS, validation.ID_ORDER
        )
        plan_text = plan(validated_df)
    assert not is_shuffled
    assert [
        count_plan_nodes(plan_text, node)
        for node in ("Scan parquet", "Exchange", "Sort")
    ] == [1, 0, 0]


def test_sales_mart_detects_hot_keys_without_reshuffling(spark, lake, hot_keys, plan):
    mart = SalesMart(lake)
    rows = [make_transaction(n, n // 6, transaction_id=f"t{n % 3}") for n in range(8)]
    with patch.object(HotKeys, "find", wraps=HotKeys.find) as find_spy:
        mart.load(create_raw_df(spark, TRANSACTIONS, rows), 1)
        sales = mart.sales().select("transaction_id", "_id").collect()
    assert sorted(sales) == [("t0", "6"), ("t1", "7"), ("t2", "5")]
    assert {
        count_plan_nodes(plan(call.args[0]), "Exchange")
        for call in find_spy.call_args_list
    } == {0}


def test_large_search_request_preserves_limit_pushdown_for_other_terms(
    spark, tmp_path, plan
):
    requests = [
        make_request(1, "transactions", "Cash", 5000),
        make_request(2, "transactions", "Credit Card", 3),
    ]
    data = write_dataset(
        tmp_path, search_requests=requests, transactions_raw=[make_transaction(1)]
    )
    plan_text = plan(named_queries()["answer_search_requests"](spark, data))
    assert "row_number(), 3, Partial" in plan_text


def test_messages_are_validated_once_and_decoded_once_without_shuffle_or_python(
    query_plan,
):
    plan_text = query_plan("decode_messages")
    assert plan_text.count("from_json(ArrayType(MapType") == 1
    assert plan_text.count("from_json(StructField(transaction_id") == 1
    assert count_plan_nodes(plan_text, "Exchange") == 0 and "Python" not in plan_text


def test_log_regex_is_evaluated_once(query_plan):
    assert query_plan("hourly_traffic").count("regexp_extract(log") == 1


def test_reports_prune_unused_columns(query_plan):
    assert "ReadSchema: struct<log:string>" in query_plan("shop_funnel")


@pytest.mark.parametrize(
    "name", ["clean_ad_campaigns", "invalid_rows", "duplicate_key_audit"]
)
def test_deduplication_aggregates_before_the_shuffle_and_uses_no_window(
    query_plan, name
):
    plan_text = query_plan(name)
    assert "partial_min" in plan_text and count_plan_nodes(plan_text, "Window") == 0


def test_hashtag_engagement_prunes_post_text_before_aggregation(query_plan):
    [aggregate] = re.findall(r"partial_min_by\(.*", query_plan("hashtag_engagement"))
    assert "text" not in aggregate


@pytest.mark.parametrize(
    "name",
    [
        "answer_search_requests",
        "search_request_status",
        "campaign_attribution",
        "recommend_products",
    ],
)
def test_avoids_cartesian_and_nested_loop_joins(query_plan, name):
    assert not re.search("CartesianProduct|NestedLoop", query_plan(name))
