"""Track each feed's reliability KPI: the fraction of its raw rows that are clean."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, greatest, lit

from feedwell.feeds import FEEDS, Feed
from feedwell.functions.numbers import safe_ratio
from feedwell.operators.frames import single_row, sum_by_key, union_all
from feedwell.session import side_by_side
from feedwell.sources.lake import Lake

# KPI names in the governance table are this prefix followed by the feed name.
KPI_PREFIX = "KPI_fiability_"


@dataclass(frozen=True)
class FeedCounts:
    """Clean and invalid row counts for a feed."""

    feed: str
    clean_rows: int
    invalid_rows: int


def feed_counts_to_df(
    spark: SparkSession, feed_counts: Iterable[FeedCounts]
) -> DataFrame:
    """Convert feed counts to a DataFrame of ``feed``, ``clean_rows`` and ``invalid_rows``."""
    df = union_all(single_row(spark, **asdict(counts)) for counts in feed_counts)
    return df.withColumns(
        {name: col(name).cast("bigint") for name in ("clean_rows", "invalid_rows")}
    )


def validation_counts() -> list[Column]:
    """Return the ``clean_rows`` and ``invalid_rows`` aggregates for validated rows."""
    clean_count = count_if("is_clean")
    return [
        clean_count.alias("clean_rows"),
        (count("*") - clean_count).alias("invalid_rows"),
    ]


def kpi_name(feed: Column) -> Column:
    """Return the name of a feed's reliability KPI."""
    return concat(lit(KPI_PREFIX), feed)


def reliability_ratio() -> Column:
    """Return ``clean_rows`` as a fraction of all rows; 0.0 for an empty feed."""
    return safe_ratio(col("clean_rows"), col("clean_rows") + col("invalid_rows"))


def record_reliability(lake: Lake, tally: FeedCounts) -> None:
    """Upsert a feed's reliability KPI into the governance table."""
    kpi = feed_counts_to_df(lake.spark, [tally]).select(
        kpi_name(col("feed")).alias("KPI_name"), reliability_ratio().alias("KPI_value")
    )
    lake.governance().replace_load(kpi, tally.feed)


def refresh_kpi(lake: Lake, feed: Feed) -> None:
    """Recompute a feed's KPI from its current staging and quarantine row counts."""
    count_tasks = [
        table.read_or_empty().count
        for table in (lake.staging(feed), lake.quarantine(feed))
    ]
    record_reliability(
        lake, FeedCounts(feed.name, *side_by_side(lake.spark, count_tasks))
    )


def read_published_kpis(lake: Lake, feed_counts: Iterable[FeedCounts]) -> DataFrame:
    """Return the governance table's KPIs joined with the counts of the run that wrote them."""
    kpis = lake.governance().read().toDF("kpi_name", "kpi_value")
    counts = feed_counts_to_df(lake.spark, feed_counts).withColumn(
        "kpi_name", kpi_name(col("feed"))
    )
    return kpis.join(counts, "kpi_name")


def inventory(lake: Lake, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
    """Summarize a curated lake per feed: raw, staged and quarantined counts, version and KPI."""

    def read_inventory_rows(feed: Feed) -> DataFrame:
        kpis = lake.governance().read().where(col("KPI_name") == KPI_PREFIX + feed.name)
        tables = [
            lake.raw(feed).read().select(lit(True).alias("raw")),
            lake.staging(feed).read().select("version"),
            lake.quarantine(feed).read().select(lit(True).alias("quarantined")),
            kpis.select(col("KPI_value").alias("figure")),
        ]
        return union_all(tables).withColumn("feed", lit(feed.name))

    return (
        union_all(map(read_inventory_rows, feeds))
        .groupBy("feed")
        .agg(
            count("raw").alias("raw_rows"),
            count("version").alias("staged_rows"),
            count("quarantined").alias("quarantined_rows"),
            F.max("version").alias("version"),
            count("figure").alias("kpi_rows"),
            F.max("figure").alias("kpi_value"),
        )
    )


def reconcile(lake: Lake, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
    """Check by id that every raw row is in exactly one of staging and quarantine.

    ``missing_rows`` counts rows in neither table, such as those received since the last run.
    ``surplus_rows`` counts occurrences in excess of those in the raw table.
    """

    def reconcile_feed(feed: Feed) -> DataFrame:
        tables = {
            "raw_rows": lake.raw(feed),
            "staged_rows": lake.staging(feed),
            "quarantined_rows": lake.quarantine(feed),
        }
        ids = [
            table.read().select("_id", lit(1).alias(name))
            for name, table in tables.items()
        ]
        count_diff = col("staged_rows") + col("quarantined_rows") - col("raw_rows")
        missing = greatest(-count_diff, lit(0))
        surplus = greatest(count_diff, lit(0))
        per_id = sum_by_key("_id", *ids).select(
            "*", missing.alias("missing_rows"), surplus.alias("surplus_rows")
        )
        totals = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in per_id.columns[1:]
        ]
        return per_id.agg(lit(feed.name).alias("feed"), *totals)

    return union_all(map(reconcile_feed, feeds))
