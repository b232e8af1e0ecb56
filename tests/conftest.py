import os
from pathlib import Path

import pytest

from feedwell.session import build_session
from feedwell.sources.lake import Lake
from tests.support import awkward, rows
from tests.support.scale import as_if_large


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return rows.write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return rows.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def hot_keys(spark):
    with as_if_large(spark):
        yield
