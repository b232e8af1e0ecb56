"""End-to-end tests for the CLI."""

import json

import pytest

from feedwell import cli
from feedwell.feeds import LOGS
from feedwell.reports.dashboard import chart_table
from feedwell.sources.topic import FolderTopic
from feedwell.streaming.sales import get_hourly_revenue_table
from tests.support.awkward import HEADER
from tests.support.rows import make_ad, make_log_line, write_dataset


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str, status: int = 0) -> list[dict]:
        capsys.readouterr()
        assert cli.main(command.replace("@", f"{tmp_path}/").split()) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    (tmp_path / "in").mkdir()
    common_fields = "c,2025-03-30 10:00:00,P1,1"
    csv = f"{HEADER}\n1,{common_fields},5.5,Cash,Completed\n2,{common_fields},$7,Cash,Completed\n"
    (tmp_path / "in" / "transactions.csv").write_text(csv)
    (tmp_path / "in" / "server_logs.txt").write_text(make_log_line())
    return run_command


def test_individual_commands_run_pipeline_end_to_end(spark, run, lake, tmp_path):
    run("publish --landing @in --topic @topic --lake @lake")
    run("consume --topic @topic --lake @lake")
    invalid_row, *metrics = run("curate --lake @lake --run-date 2025-12-01")
    assert json.loads(invalid_row["record"])["total_amount"] == "$7"
    assert {row["feed"]: row["kpi_value"] for row in metrics}["transactions"] == 0.5

    [result] = run("search --lake @lake --payment-method Cash")
    assert (result["total_amount"], result["version"]) == (5.5, "1.12.1")
    run("release --lake @lake --run-date 2025-12-01")
    assert len(run("search --lake @lake --payment-method Cash")) == 2
    assert run("search --lake @lake --min-clicks", status=cli.EXIT_NOT_FOUND) == []

    run("live revenue --lake @lake")
    assert get_hourly_revenue_table(lake).read().first().revenue == 5.5
    run("charts --lake @lake")
    assert not chart_table(lake).read().isEmpty()
    run("archive --lake @lake --to @archive")
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 3
    run("replay --lake @lake --topic @again --name first")
    assert FolderTopic(spark, str(tmp_path / "again")).read().count() == 3


def test_chain_command_runs_full_pipeline(run):
    metrics = run("chain --landing @in --topic @topic --lake @lake")
    assert sorted(row["clean_rows"] for row in metrics) == [0, 0, 1, 1]


def test_store_backed_lake_keeps_one_kpi_per_feed(spark, run, tmp_path):
    lake_args = "--lake @lake --store orc --store-option path=@db/{zone}/{table}"
    (tmp_path / "nobody.txt").write_text("someone else\n\n")
    run(f"chain --landing @in --topic @topic {lake_args}")
    for command in ("release", "dedup", "redrive", "erase --customers @nobody.txt"):
        run(f"{command} {lake_args}")
    assert len(run(f"search {lake_args} --payment-method Cash")) == 2
    metrics = spark.read.orc(
        str(tmp_path / "db" / "governance" / "fiability")
    ).collect()
    assert sorted(row.KPI_value for row in metrics) == [0, 0, 1, 1]


def test_load_command_ingests_files_without_topic(run, lake):
    run("load --landing @in --lake @lake --batch-size 1")
    assert lake.raw(LOGS).read().first().log == make_log_line()


def test_merge_and_named_query_commands(spark, run, tmp_path):
    write_dataset(
        tmp_path / "data", ad_campaign_raw=[make_ad(1), make_ad(2, spend=None)]
    )
    run(
        "merge ad_campaign --lake @lake --rows @data/ad_campaign_raw.parquet --load-no 1"
    )
    assert [row["ad_id"] for row in run("search --lake @lake --min-clicks")] == ["a1"]
    run("query campaign_performance --data @data --output @report")
    assert spark.read.parquet(str(tmp_path / "report")).first().best_ad_id == "a1"


def test_search_rejects_limit_below_one(run):
    with pytest.raises(SystemExit):
        run("search --lake @lake --user u1 --limit 0")
