"""Tests for erasing personal data in a single pass per raw table. All data is synthetic."""

from datetime import date
from unittest.mock import patch

import pytest

from feedwell.feeds import TRANSACTIONS
from feedwell.plans import erasure, governance
from feedwell.plans.curation import Curation
from feedwell.session import overriding
from feedwell.sources import folders
from feedwell.sources.lake import Lake
from feedwell.sources.tables import Table
from tests.support.compare import assert_same_rows
from tests.support.rows import create_raw_df, make_transaction

ERASED_CUSTOMER_ROWS = [
    make_transaction(1, customer_id="gone"),
    make_transaction(1, customer_id="gone"),
    make_transaction(2, customer_id=" Gone", quantity="0"),
]
OTHER_CUSTOMER_ROWS = [
    make_transaction(1),
    make_transaction(3, customer_id=None),
    make_transaction(4, customer_id=""),
    make_transaction(4, customer_id=""),
]


def run_curation(lake: Lake, rows: list[dict]) -> Curation:
    lake.raw(TRANSACTIONS).overwrite(create_raw_df(lake.spark, TRANSACTIONS, rows))
    curation = Curation(lake, date(2025, 5, 4))
    curation.curate(TRANSACTIONS)
    return curation


def get_erasure_counts(curation: Curation) -> tuple[int, int]:
    counts_df = erasure.erase_personal_data(curation, ["gone", "GONE", None])
    return counts_df.where("feed = 'transactions'").first()[1:]


def assert_row_counts(lake: Lake, expected_rows: list[dict], staged: int) -> None:
    assert_same_rows(
        lake.raw(TRANSACTIONS).read(),
        create_raw_df(lake.spark, TRANSACTIONS, expected_rows),
    )
    inventory = governance.inventory(lake, [TRANSACTIONS]).first()
    assert (inventory.staged_rows, inventory.quarantined_rows) == (
        staged,
        len(expected_rows) - staged,
    )


def test_erasure_rewrites_raw_table_in_single_pass(spark, lake, tmp_path):
    curation = run_curation(lake, ERASED_CUSTOMER_ROWS + OTHER_CUSTOMER_ROWS)
    scratch_dir = tmp_path / "shared 100%"
    with (
        patch("feedwell.session.new_folder", return_value=str(scratch_dir / "spill")),
        patch.object(Curation, "refresh"),
        patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy,
    ):
        assert get_erasure_counts(curation) == (2, 1)
    raw_path = lake.raw(TRANSACTIONS).path
    assert spark.read.parquet(raw_path).count() == len(OTHER_CUSTOMER_ROWS)
    read_paths = [call.args[0].path for call in read_spy.call_args_list]
    assert (read_paths.count(raw_path), list(scratch_dir.iterdir())) == (1, [])


@pytest.mark.parametrize("place", ["files", "store"])
def test_erasure_falls_back_to_copy_without_atomic_rename(spark, lake, tmp_path, place):
    if place == "store":
        lake = Lake.in_store(
            spark, str(tmp_path), "orc", {"path": f"{tmp_path}/{{zone}}{{table}}"}
        )
    with patch.object(folders, "_ATOMIC_RENAME_SCHEMES", (), create=True):
        assert get_erasure_counts(
            run_curation(lake, ERASED_CUSTOMER_ROWS + OTHER_CUSTOMER_ROWS)
        ) == (2, 1)
    assert_row_counts(lake, OTHER_CUSTOMER_ROWS, staged=3)


def test_erasure_removes_uncurated_records(spark, lake):
    curation = run_curation(lake, OTHER_CUSTOMER_ROWS)
    lake.raw(TRANSACTIONS).append(
        create_raw_df(spark, TRANSACTIONS, ERASED_CUSTOMER_ROWS), "later"
    )
    assert get_erasure_counts(curation) == (0, 0)
    assert_row_counts(lake, OTHER_CUSTOMER_ROWS, staged=3)


@pytest.mark.parametrize(("others", "staged"), [(OTHER_CUSTOMER_ROWS, 3), ([], 0)])
def test_interrupted_erasure_completes_on_retry(spark, lake, hot_keys, others, staged):
    curation = run_curation(lake, ERASED_CUSTOMER_ROWS + others)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with (
            patch.object(Curation, "refresh", side_effect=OSError),
            pytest.raises(OSError),
        ):
            get_erasure_counts(curation)
        assert get_erasure_counts(curation) == (2, 1)
    assert_row_counts(lake, others, staged)
