"""End-to-end pipelines from landing files or the topic to reliability KPIs."""

from datetime import date

from feedwell.feeds import FEEDS
from feedwell.operators.validation import ARRIVAL_ORDER
from feedwell.plans.curation import Curation
from feedwell.plans.governance import FeedCounts
from feedwell.plans.publishing import Publisher
from feedwell.plans.remediation import repair_amounts
from feedwell.plans.routing import store_unseen
from feedwell.sources.files import LandingFolders
from feedwell.sources.lake import Lake
from feedwell.sources.topic import Topic
from feedwell.streaming.ingest import route_topic


def run_pipeline(
    landing: LandingFolders, topic: Topic, lake: Lake, run_date: date
) -> list[FeedCounts]:
    """Publish new and changed files, store the new messages, and curate every feed.

    Each stage tracks its progress, so the pipeline can be scheduled as often as needed. Rewritten
    files republish their records, so every stored record gets a unique id. Deduplication keeps
    the first record delivered for a key: by run, then modification time, path and position.
    """
    Publisher(topic, lake).ingest_folders(landing)
    route_topic(topic.stream(), lake, trust_ids=False).catch_up()
    return _curate_by_arrival(lake, run_date)


def run_from_topic(topic: Topic, lake: Lake, run_date: date) -> None:
    """Store new messages, curate every feed and release repairable transactions from quarantine.

    All progress is read from the lake's own tables, which suits a database-backed lake. Rerunning
    on the same topic is idempotent.
    """
    store_unseen(topic.read(), lake)
    _curate_by_arrival(lake, run_date)
    repair_amounts(lake, run_date)


def _curate_by_arrival(lake: Lake, run_date: date) -> list[FeedCounts]:
    for feed in FEEDS:
        lake.raw(feed).create()
    return Curation(lake, run_date, order=ARRIVAL_ORDER).run()
