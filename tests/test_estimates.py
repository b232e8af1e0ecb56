"""Tests comparing sketch estimates and samples with exact results."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from feedwell.reports import quality, queries, traffic
from feedwell.sources.dataset import Dataset
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.scores import table


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_visitors_are_within_five_percent(spark, data_dir):
    hits = table("hits", data_dir)
    days = hits.event_time.dt.normalize()
    period_starts = {
        "day": days,
        "week": days - pd.to_timedelta(days.dt.weekday, "D"),
        "all": days.min(),
    }
    exact_counts = {
        (period, start.date()): (len(group), group.ip.nunique())
        for period, start_dates in period_starts.items()
        for start, group in hits.assign(start=start_dates).groupby("start")
    }
    estimates = queries.approx_distinct_visitors(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for period, start, hit_count, visitors in estimates:
        true_hits, true_visitors = exact_counts[period, start]
        assert hit_count == true_hits
        assert abs(visitors - true_visitors) <= max(2, 0.05 * true_visitors)


def test_sketches_merge_across_overlapping_loads(spark, lake):
    for load_no, start_id in enumerate([0, 200_000]):
        ips_df = spark.range(start_id, start_id + 400_000).select(
            col("id").cast("string").alias("ip")
        )
        hits_df = ips_df.withColumn("event_time", timestamp_seconds(lit(0)))
        traffic.store_visitor_sketches(hits_df, lake, str(load_no))
    for row in traffic.distinct_visitors(
        traffic.visitor_sketches(lake).read()
    ).collect():
        assert (row.hits, row.visitors) == (800_000, pytest.approx(600_000, rel=0.02))


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    amounts = (
        table("clean_transactions", data_dir).groupby("payment_method").total_amount
    )
    quantiles = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * amounts.ngroups
    for method, percentile, count, amount in quantiles:
        method_amounts = amounts.get_group(method)
        assert count == len(method_amounts) and amount in method_amounts.values
        assert (method_amounts < amount).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (method_amounts <= amount).sum() >= (
            percentile / 100 - 0.002
        ) * count - 1


def assert_heavy_hitters(estimates, hits: pd.DataFrame):
    for dimension in ("ip", "path"):
        exact_counts = hits[dimension].value_counts()
        estimates_by_value = {
            row.value: row for row in estimates if row.dimension == dimension
        }
        assert set(exact_counts[exact_counts >= 0.01 * len(hits)].index) <= set(
            estimates_by_value
        )
        for value, row in estimates_by_value.items():
            assert row.total_hits == len(hits) and exact_counts[value] >= 0.005 * len(
                hits
            )
            assert (
                abs(row.estimated_hits - exact_counts[value]) <= 0.002 * len(hits) + 1
            )


def test_heavy_hitters(spark, data_dir):
    estimates = queries.approx_heavy_hitters(spark, data_dir).collect()
    assert_heavy_hitters(estimates, table("hits", data_dir))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    hits_df = spark.range(300_000, numPartitions=16).select(
        when(row_id % 100 < 40, row_id % 100)
        .otherwise(row_id)
        .cast("string")
        .alias("ip"),
        when(row_id < 3000, 0).otherwise(row_id).cast("string").alias("path"),
    )
    assert_heavy_hitters(traffic.heavy_hitters(hits_df).collect(), hits_df.toPandas())


def test_audit_sample_is_uniform_within_each_stratum(spark, data_dir):
    rows = table("verdicts", data_dir)
    strata = rows.groupby(
        ["feed", rows.violations.eq("").map({True: "clean", False: "invalid"})]
    )
    samples = (
        queries.sample_for_audit(spark, data_dir)
        .toPandas()
        .groupby(["feed", "verdict"])
    )
    assert samples.groups.keys() == strata.groups.keys()
    for stratum, population in strata:
        sample = samples.get_group(stratum).sort_values("_id")
        all_ids = sorted(population._id)
        size = min(100, len(all_ids))
        assert list(sample.position) == list(range(1, size + 1))
        assert len(set(sample._id) & set(all_ids)) == size
        assert set(zip(sample.stratum_rows, sample.weight)) == {
            (len(all_ids), len(all_ids) / size)
        }
        if len(all_ids) >= 200:
            assert 28 <= (sample._id < all_ids[len(all_ids) // 2]).sum() <= 72


def test_audit_sample_depends_on_seed_not_row_order(spark, awkward_data):
    raw_feeds = Dataset(spark, awkward_data).raw_feeds()
    repartitioned_feeds = {feed: df.repartition(5) for feed, df in raw_feeds.items()}
    sample = to_sorted_rows(quality.audit_sample(raw_feeds, seed=1))
    assert_same_rows(quality.audit_sample(repartitioned_feeds, seed=1), sample)
    assert to_sorted_rows(quality.audit_sample(raw_feeds, seed=2)) != sample
