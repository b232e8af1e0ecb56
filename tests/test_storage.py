"""Tests for tables, keyed tables, topics and Spark session utilities."""

import random
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from feedwell import session
from feedwell.sources.keyed import BUCKET_BYTES_CONF, TOMBSTONE, KeyedTable
from feedwell.sources.tables import ConnectorZone, Zone
from feedwell.sources.topic import FolderTopic, open_topic
from tests.support.compare import assert_same_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_loads_are_idempotent_and_replaceable(spark, tmp_path, file_format):
    table = Zone(spark, str(tmp_path / "odd [name]"), file_format).table(
        "t", "id bigint"
    )
    table.append(spark.range(2), "a")
    table.append(spark.range(5, 9), "b")
    table.append(spark.range(3), "a")
    table.replace_load(spark.range(5, 7), "b")
    assert (ids(table.read()), table.loads()) == ([0, 1, 5, 6], ["a", "b"])
    assert ids(table.read_loads(["b"])) == [5, 6]
    table.overwrite(spark.range(0))
    assert ids(table.read()) == []


def test_missing_table_raises_on_read_but_not_read_or_empty(spark, tmp_path):
    table = Zone(spark, str(tmp_path)).table("t", "id bigint")
    assert ids(table.read_or_empty()) == []
    with pytest.raises(AnalysisException):
        table.read()


def test_schema_is_inferred_when_not_declared(spark, tmp_path):
    (tmp_path / "t.json").write_text('{"id": 1, "tags": ["a"]}\n{"id": 2.5}\n')
    inferred_df = Zone(spark, str(tmp_path), "json").table("t").read()
    assert inferred_df.dtypes == [("id", "double"), ("tags", "array<string>")]


def test_connector_zone_substitutes_table_name_into_options(spark, tmp_path):
    # The built-in ORC source stands in for an external connector. The password is a dummy value.
    zone = ConnectorZone(
        spark, "orc", {"path": f"{tmp_path}/{{table}}", "password": "made-up"}
    )
    table = zone.table("t", "id bigint")
    assert ids(table.read_or_empty()) == []
    table.overwrite(spark.range(2))
    table.append(spark.range(1), "a")
    assert ids(table.read()) == [0, 0, 1]
    table.clear()
    assert ids(table.read()) == []
    assert "made-up" not in repr(zone) + repr(table)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "t"), "key int, value int", ("key",), snapshot_every=3
    )


def changes(spark, rows):
    return spark.createDataFrame(rows, f"key int, value int, {TOMBSTONE} boolean")


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, keyed, tmp_path):
    rng, expected = random.Random(1), {}
    for version in range(8):
        previous_state = dict(expected)
        rows = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([None, *range(6)], 4)
        ]
        keyed.merge(changes(spark, rows), version)
        expected |= {key: value for key, value, _ in rows}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, value, True) not in rows
        }
        assert_same_rows(keyed.read(), expected.items())
        assert_same_rows(keyed.read(before=version), previous_state.items())
    assert len(list((tmp_path / "t").glob("*snapshot"))) == 2
    lookup_keys_df = spark.createDataFrame([(None,), (1,), (2,)], "key int")
    expected_matches = [item for item in expected.items() if item[0] in (None, 1, 2)]
    assert_same_rows(keyed.read(matching=lookup_keys_df), expected_matches)


def test_keyed_table_reads_and_rewrites_only_matching_buckets(spark, keyed, tmp_path):
    expected = dict(enumerate(range(5000)))
    spark.conf.set(BUCKET_BYTES_CONF, "2000")
    try:
        keyed.merge(
            spark.range(5000, numPartitions=1).selectExpr("id key", "id value"), 0
        )
    finally:
        spark.conf.unset(BUCKET_BYTES_CONF)
    initial_files = set(keyed.read().inputFiles())
    matched_df = keyed.read(matching=spark.range(7, 9).toDF("key"))
    assert len(initial_files) >= 16 and len(matched_df.inputFiles()) <= 2
    assert_same_rows(matched_df, [(7, 7), (8, 8)])

    for version in range(1, 5):
        keyed.merge(changes(spark, [(7, version, False), (8, None, True)]), version)
    assert 1 <= len(set(keyed.read().inputFiles()) - initial_files) <= 2
    del expected[8]
    assert_same_rows(keyed.read(), (expected | {7: 4}).items())


def test_keyed_table_ignores_replayed_version_and_rejects_older_version(spark, keyed):
    keyed.merge(changes(spark, [(1, 1, False)]), 5)
    keyed.merge(changes(spark, [(1, 2, False)]), 5)
    assert_same_rows(keyed.read(), [(1, 1)])
    with pytest.raises(ValueError, match="cannot go back"):
        keyed.merge(changes(spark, []), 4)


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, keyed, tmp_path):
    keyed.merge(changes(spark, [(1, 1, False)]), 0)
    keyed.merge(changes(spark, [(1, 2, False)]), 1)
    max((tmp_path / "t").glob("*/_SUCCESS")).unlink()
    assert_same_rows(keyed.read(), [(1, 1)])
    keyed.merge(changes(spark, [(1, 3, False)]), 1)
    assert_same_rows(keyed.read(), [(1, 3)])


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for load_id in ("a", "b", "b"):
        topic.publish(
            spark.range(50, numPartitions=4).select(lit("é").alias("value")), load_id
        )
    rows = topic.read().collect()
    assert len({(row.partition_no, row.msg_offset) for row in rows}) == len(rows) == 100
    assert {row.msg_offset for row in rows} == set(range(13))
    assert {bytes(row.value) for row in rows} == {"é".encode()}


def test_kafka_topic_subscribes_from_earliest_offset(spark):
    topic = open_topic(
        spark, "kafka://one.test:9092,two.test:9092/feeds", batch_size=500
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "one.test:9092,two.test:9092",
        "subscribe": "feeds",
        "startingOffsets": "earliest",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "500",
    }


@pytest.mark.parametrize(
    ("reader", "way"), [(DataFrameReader, "read"), (DataStreamReader, "stream")]
)
def test_kafka_topic_schema_matches_folder_topic(spark, tmp_path, reader, way):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    topic = open_topic(spark, "kafka://broker.test:9092/feeds")
    with patch.object(
        reader, "load", return_value=spark.createDataFrame([], schema)
    ) as mock_load:
        messages_df = getattr(topic, way)()
    mock_load.assert_called_once_with(format="kafka", **topic.reader_options())
    assert messages_df.dtypes == FolderTopic(spark, str(tmp_path)).read().dtypes


def test_kafka_topic_publishes_values_without_keys(spark):
    topic = open_topic(spark, "kafka://broker.test:9092/feeds")
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        topic.publish(
            spark.range(1).withColumns({"key": lit("k"), "value": lit("{}")}), "a"
        )
    [writer], options = mock_save.call_args
    assert writer._df.dtypes == [("value", "binary")]
    assert (options["format"], options["topic"]) == ("kafka", "feeds")


def test_recommended_settings_do_not_override_explicit_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_config_override_is_reverted_on_exception(spark):
    with pytest.raises(OSError), session.overriding(
        spark, {"spark.sql.shuffle.partitions": 3}
    ):
        assert session.get_shuffle_partitions(spark) == 3
        raise OSError
    assert session.get_shuffle_partitions(spark) == 8


def make_unconfigured_session(master: str):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.test", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(make_unconfigured_session(master)[0])


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    local_session, checkpoint_dirs = make_unconfigured_session("local[2]")
    assert [session.get_checkpoint_dir(local_session)] == checkpoint_dirs


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.side_by_side(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(9).count())]
        )
    assert results == [9]
