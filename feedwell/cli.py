"""Ingest, validate, search and analyse a web shop's data feeds on Spark."""

import argparse
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedwell.catalog import named_queries
from feedwell.feeds import ADS, FEEDS, LOGS, PARSED_LOGS, POSTS, TRANSACTIONS
from feedwell.functions.json_text import to_json
from feedwell.operators.search import NotFound
from feedwell.operators.validation import ARRIVAL_ORDER, ID_ORDER
from feedwell.plans import erasure, history, remediation
from feedwell.plans.archive import RawArchive
from feedwell.plans.chain import run_pipeline, run_from_topic
from feedwell.plans.curation import Curation
from feedwell.plans.governance import inventory, read_published_kpis
from feedwell.plans.incremental import IncrementalCuration
from feedwell.plans.publishing import Publisher, build_replay_messages
from feedwell.plans.redrive import redrive as redrive_letters
from feedwell.plans.sales_mart import SalesMart
from feedwell.plans.search import DEFAULT_LIMIT, DEFAULT_MIN_CLICKS, StagingSearch
from feedwell.reports import dashboard
from feedwell.session import build_session
from feedwell.sources.files import LandingFolders
from feedwell.sources.lake import Lake, raw_schema
from feedwell.sources.tables import Table
from feedwell.sources.topic import Topic, open_topic
from feedwell.streaming import ingest, quality, sales, traffic
from feedwell.streaming.job import StreamJob

EXIT_NOT_FOUND = 4

_FEEDS_BY_NAME = {feed.name: feed for feed in (*FEEDS, PARSED_LOGS)}
_DEDUP_ORDERS = {"lowest-id": ID_ORDER, "earliest": ARRIVAL_ORDER}
_TOPIC_STREAMS = {
    "route": ingest.route_topic,
    "transactions": lambda topic, lake: quality.curate_topic(topic, lake, TRANSACTIONS),
    "reliability": quality.track_reliability,
}
_TABLE_STREAMS = {
    "posts": (quality.dedup_posts, [POSTS]),
    "statuses": (sales.upsert_transactions, [TRANSACTIONS]),
    "revenue": (sales.track_revenue, [TRANSACTIONS]),
    "alerts": (traffic.raise_error_alerts, [LOGS]),
    "sessions": (traffic.follow_sessions, [LOGS]),
    "checkouts": (traffic.match_checkouts, [LOGS, TRANSACTIONS]),
}


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    if args.store:
        return Lake.in_store(spark, args.lake, args.store, dict(args.store_option))
    return Lake.at(spark, args.lake, args.raw)


def _open_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, getattr(args, "batch_size", None))


def _open_landing_folders(spark: SparkSession, args: Namespace) -> LandingFolders:
    batch_size = getattr(args, "batch_size", None)
    return LandingFolders(
        spark, args.landing, spool=args.spool, max_files_per_batch=batch_size
    )


def _print_json_lines(rows: DataFrame) -> None:
    """Print a result as JSON lines, fetching one partition at a time."""
    for (line,) in rows.select(to_json(*rows.columns)).toLocalIterator():
        print(line)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        job.catch_up()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the records of new and changed landing files to the topic."""
    publisher = Publisher(_open_topic(spark, args), _open_lake(spark, args))
    landing = _open_landing_folders(spark, args)
    if args.every:
        ingest.watch_folders(landing, publisher).follow(args.every).awaitTermination()
    else:
        publisher.ingest_folders(landing)


def consume(spark: SparkSession, args: Namespace) -> None:
    """Read the topic as a stream, by default into the raw tables."""
    _run_streaming_job(
        _TOPIC_STREAMS[args.job](
            _open_topic(spark, args).stream(), _open_lake(spark, args)
        ),
        args,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Stream newly created landing files straight into the raw tables."""
    _run_streaming_job(
        ingest.ingest_new_files(
            _open_landing_folders(spark, args), _open_lake(spark, args)
        ),
        args,
    )


def curate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild staging, quarantine and the reliability figures from the raw tables."""
    curation = Curation(
        _open_lake(spark, args), args.run_date, _DEDUP_ORDERS[args.keep]
    )
    tallies = curation.run(
        [_FEEDS_BY_NAME[name] for name in args.feeds], resume=args.resume
    )
    _print_json_lines(
        curation.invalid_report().read_or_empty().orderBy("feed", "position")
    )
    _print_json_lines(read_published_kpis(curation.lake, tallies))


def chain(spark: SparkSession, args: Namespace) -> None:
    """Publish, route and curate in one go."""
    lake = _open_lake(spark, args)
    tallies = run_pipeline(
        _open_landing_folders(spark, args),
        _open_topic(spark, args),
        lake,
        args.run_date,
    )
    _print_json_lines(read_published_kpis(lake, tallies))


def sync(spark: SparkSession, args: Namespace) -> None:
    """Store the topic's new messages, curate and release, with no state outside the tables."""
    lake = _open_lake(spark, args)
    run_from_topic(_open_topic(spark, args), lake, args.run_date)
    _print_json_lines(inventory(lake))


def redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair the dead letters and add the records that they give to the raw tables."""
    redrive_letters(_open_lake(spark, args))


def dedup(spark: SparkSession, args: Namespace) -> None:
    """Move replayed copies of transactions from staging to quarantine."""
    history.quarantine_replays(_open_lake(spark, args))


def erase(spark: SparkSession, args: Namespace) -> None:
    """Remove the records of listed people from the raw, staging and quarantine tables."""
    paths = (args.customers, args.users)
    lists = [
        spark.read.text(path).where("trim(value) != ''") if path else ()
        for path in paths
    ]
    _print_json_lines(
        erasure.erase_personal_data(
            Curation(_open_lake(spark, args), args.run_date, _DEDUP_ORDERS[args.keep]),
            *lists,
        )
    )


def mart(spark: SparkSession, args: Namespace) -> None:
    """Take one load of raw transactions into the sales facts and their dimensions."""
    rows = Table(spark, args.rows, raw_schema(TRANSACTIONS)).read()
    SalesMart(_open_lake(spark, args)).load(rows, args.load_no)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of raw rows into staging and quarantine, in place of a full run."""
    feed = _FEEDS_BY_NAME[args.feed]
    rows = Table(spark, args.rows, raw_schema(feed)).read()
    IncrementalCuration(_open_lake(spark, args), feed, args.run_date).merge(
        rows, args.load_no
    )


def release(spark: SparkSession, args: Namespace) -> None:
    """Move repairable transactions and displaced posts from quarantine to staging."""
    remediation.repair_amounts(_open_lake(spark, args), args.run_date)
    remediation.recover_displaced_posts(_open_lake(spark, args), args.run_date)


def search(spark: SparkSession, args: Namespace) -> None:
    """Search staging; the exit status is 4 if nothing matches."""
    staging = StagingSearch(_open_lake(spark, args))
    if args.payment_method is not None:
        _print_json_lines(staging.transactions(args.payment_method, args.limit))
    elif args.user is not None:
        _print_json_lines(staging.posts(args.user, args.limit))
    else:
        _print_json_lines(staging.ads(args.min_clicks))


def live(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from the raw tables."""
    lake, (build, feeds) = _open_lake(spark, args), _TABLE_STREAMS[args.table]
    _run_streaming_job(
        build(*[lake.raw(feed).stream(args.batch_size) for feed in feeds], lake), args
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Copy the raw tables, or one day of them, into folders by feed and day."""
    RawArchive(_open_lake(spark, args), args.to).write(args.day)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Export the raw tables back to a topic."""
    _open_topic(spark, args).publish(
        build_replay_messages(_open_lake(spark, args).raw_feeds()), args.name
    )


def charts(spark: SparkSession, args: Namespace) -> None:
    """Refresh the table that the dashboard draws its charts from."""
    dashboard.refresh(_open_lake(spark, args))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("must be KEY=VALUE")
    return key, value


def _with_lake(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument("--raw", help="folder of the raw tables (default: LAKE/raw)")
    parser.add_argument(
        "--store", metavar="FORMAT", help="keep the tables behind this connector"
    )
    parser.add_argument(
        "--store-option",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of the connector, in which {zone} and {table} are filled in",
    )


def _with_load(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", required=True, help="Parquet file or folder of new raw rows"
    )
    parser.add_argument(
        "--load-no", required=True, type=_positive, help="used once, in any order"
    )


def _with_order(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keep", choices=_DEDUP_ORDERS, default="lowest-id", help="which copy is kept"
    )


def _with_topic(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )


def _with_landing(parser: ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, nargs="+", help="landing folders")
    parser.add_argument(
        "--spool", action="store_true", help="files are named <event id>~<name>"
    )


def _with_run_date(parser: ArgumentParser) -> None:
    parser.add_argument("--run-date", type=date.fromisoformat, default=date.today())


def _with_interval(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running at an interval such as '30 seconds'"
    )


def _with_batches(parser: ArgumentParser) -> None:
    _with_interval(parser)
    parser.add_argument(
        "--batch-size", type=_positive, help="most files or messages per batch"
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="feedwell", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for add_options in shared:
            add_options(own)
        return own

    command(publish, _with_landing, _with_topic, _with_lake, _with_interval)
    command(load, _with_landing, _with_lake, _with_batches)
    command(chain, _with_landing, _with_topic, _with_lake, _with_run_date)
    command(release, _with_lake, _with_run_date)
    command(sync, _with_topic, _with_lake, _with_run_date)
    command(mart, _with_lake, _with_load)
    for run in (redrive, dedup, charts):
        command(run, _with_lake)

    option = command(erase, _with_lake, _with_run_date, _with_order).add_argument
    option("--customers", help="text file with one customer id per line")
    option("--users", help="text file with one social user id per line")

    option = command(consume, _with_topic, _with_lake, _with_batches).add_argument
    option("--job", choices=_TOPIC_STREAMS, default="route")

    option = command(curate, _with_lake, _with_run_date, _with_order).add_argument
    option(
        "--feeds",
        nargs="+",
        choices=_FEEDS_BY_NAME,
        default=[feed.name for feed in FEEDS],
    )
    option(
        "--resume",
        action="store_true",
        help="skip the feeds that a stopped run finished",
    )

    option = command(merge, _with_lake, _with_load, _with_run_date).add_argument
    option("feed", choices=[ADS.name, POSTS.name])

    searching = command(search, _with_lake)
    searching.add_argument(
        "--limit", type=_positive, default=DEFAULT_LIMIT, help="not for ads"
    )
    option = searching.add_mutually_exclusive_group(required=True).add_argument
    option("--payment-method", help="find transactions")
    option("--user", help="find posts")
    option(
        "--min-clicks", type=int, nargs="?", const=DEFAULT_MIN_CLICKS, help="find ads"
    )

    option = command(live, _with_lake, _with_batches).add_argument
    option("table", choices=_TABLE_STREAMS)

    option = command(archive, _with_lake).add_argument
    option("--to", required=True, help="folder of the archive")
    option("--day", type=date.fromisoformat, help="replace only this day of arrival")

    option = command(replay, _with_topic, _with_lake).add_argument
    option(
        "--name", required=True, help="names this replay, so that a retry adds nothing"
    )

    querying = command(query)
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}: {inspect.getdoc(function)}"
        for name, function in named_queries().items()
    )
    querying.add_argument("name", choices=named_queries(), metavar="NAME")
    querying.add_argument("--data", required=True, help="the data folder")
    querying.add_argument(
        "--output", help="new Parquet folder for the result (default: show it)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedwell").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except NotFound as nothing:
        print(nothing, file=sys.stderr)
        return EXIT_NOT_FOUND
    return 0
