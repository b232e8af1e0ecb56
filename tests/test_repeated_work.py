"""Tests that multi-output jobs read and compute their input once. Malformed input is synthetic."""

import uuid
from contextlib import contextmanager

from feedwell import session
from feedwell.plans import publishing
from feedwell.sources.files import LandingFolders
from feedwell.sources.topic import FolderTopic
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df, make_file_event


@contextmanager
def stages_run(spark):
    """Yield a list populated on exit with the completed task count of each stage the block ran."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    task_counts += [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def record_cache_states(spark, monkeypatch, module) -> list[bool]:
    """Record whether the module's latest cache is materialized when it runs concurrent actions."""
    cache_builders, cache_states = [], []

    @contextmanager
    def cached_spy(df):
        with session.cached(df):
            entry = (
                spark._jsparkSession.sharedState()
                .cacheManager()
                .lookupCachedData(df._jdf)
            )
            cache_builders.append(entry.get().cachedRepresentation().cacheBuilder())
            yield df

    def run_concurrently_spy(*args):
        cache_states.append(cache_builders[-1].isCachedColumnBuffersLoaded())
        return session.side_by_side(*args)

    monkeypatch.setattr(module, "cached", cached_spy)
    monkeypatch.setattr(module, "side_by_side", run_concurrently_spy)
    return cache_states


def test_parsed_files_are_cached_before_concurrent_writes(
    spark, lake, tmp_path, monkeypatch
):
    cache_states = record_cache_states(spark, monkeypatch, publishing)
    contents = {
        "a/server_logs.txt": "same\nsame",
        "b/server_logs.txt": "",
        "c/server_logs.txt": None,
        "d/social_data.json": "[{",
    }
    file_events = [
        make_file_event(index, *file) for index, file in enumerate(contents.items())
    ]
    publisher = publishing.Publisher(FolderTopic(spark, str(tmp_path / "topic")), lake)
    publisher.ingest_notices(create_df(spark, "landing_files", file_events))
    manifest_df = publisher.manifest().read().select("path", "records")
    assert_same_rows(manifest_df, list(zip(contents, [2, 0, 0, 0])))
    assert_same_rows(lake.unreadable_files().read().select("problem"), [("malformed",)])
    assert publisher.topic.read().count() == 2
    assert cache_states == [True]


def test_small_files_are_packed_into_tasks_up_to_max_partition_bytes(
    spark, lake, tmp_path
):
    (tmp_path / "in").mkdir()
    for index in range(60):
        (tmp_path / "in" / f"{index}~server_logs.txt").write_text(
            "b\n\na\n".ljust(20_000)
        )
    landing = LandingFolders(spark, [str(tmp_path / "in")], spool=True)
    publisher = publishing.Publisher(FolderTopic(spark, str(tmp_path / "topic")), lake)
    five_files_per_task_conf = {"spark.sql.files.maxPartitionBytes": 100_000}
    with session.overriding(spark, five_files_per_task_conf), stages_run(
        spark
    ) as task_counts:
        assert publisher.ingest_folders(landing) == 60
    published_df = publisher.topic.read().selectExpr(
        "partition_no", "msg_offset", "string(value)"
    )
    messages = [(0, '{"log":"b"}'), (1, '{"log":"a"}')]
    assert_same_rows(
        published_df, [(index, *msg) for index in range(60) for msg in messages]
    )
    assert max(task_counts) == 12
