"""Search staged transactions, posts and ads, per request or in bulk from a request log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    sequence,
    when,
)

from feedwell.feeds import ADS, POSTS, TRANSACTIONS, Feed
from feedwell.operators import search
from feedwell.operators.frames import sum_by_key, union_all
from feedwell.operators.ranking import (
    bottom_k_per_group,
    get_group_limit_threshold,
    top_k_per_group,
)
from feedwell.operators.skew import lookup_join, skew_join
from feedwell.operators.validation import RAW_VALUES, DUPLICATE
from feedwell.session import checkpoint, run_with_row_count, run_with_metrics
from feedwell.sources.lake import Lake

# Default search parameters. The ad limit cannot be overridden.
DEFAULT_LIMIT = 5
DEFAULT_MIN_CLICKS = 50
AD_LIMIT = 100

# Route names used in the request log.
TRANSACTION_ROUTE = "transactions"
POST_ROUTE = "social"
AD_ROUTE = "adcampaign"

FOUND, NOT_FOUND, FAILED = 200, 404, 500

_LOOKUP_KEYS = ["route", "term"]
_MAX_BUCKET_WIDTH = 2**20


@dataclass(frozen=True)
class StagingSearch:
    """Searches a lake's staging tables using predicate pushdown.

    A limit below 1 raises ``ValueError``. If ``must_match`` is set, an empty result raises
    ``NotFound``; otherwise results are evaluated lazily. Results include all fields: those not in
    the feed schema are returned as JSON in ``extra``.
    """

    lake: Lake
    must_match: bool = True

    def transactions(
        self, payment_method: str, limit: int = DEFAULT_LIMIT
    ) -> DataFrame:
        """Return transactions with an exact match on ``payment_method``."""
        matches = search.where_equal(
            self._staged(TRANSACTIONS), "payment_method", payment_method
        )
        return self._answer(matches, limit, f"transactions paid by {payment_method!r}")

    def posts(self, user_id: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
        """Return posts with an exact match on ``user_id``."""
        matches = search.where_equal(self._staged(POSTS), "user_id", user_id)
        return self._answer(matches, limit, f"posts by {user_id!r}")

    def ads(self, min_clicks: int = DEFAULT_MIN_CLICKS) -> DataFrame:
        """Return ads with strictly more than ``min_clicks`` clicks."""
        matches = search.where_above(self._staged(ADS), "clicks", min_clicks)
        return self._answer(
            matches, AD_LIMIT, f"ads with more than {min_clicks} clicks"
        )

    def _staged(self, feed: Feed) -> DataFrame:
        return self.lake.staging(feed).read().drop(RAW_VALUES)

    def _answer(self, matches: DataFrame, limit: int, description: str) -> DataFrame:
        result = search.limit_by_id(matches, limit)
        return search.require_match(result, description) if self.must_match else result


@dataclass(frozen=True)
class BulkSearch:
    """Evaluates a log of search requests against clean transactions, posts and ads.

    Results are computed once per distinct term or threshold, then joined back to the requests
    with hot keys salted to mitigate skew.
    """

    transactions: DataFrame
    posts: DataFrame
    ads: DataFrame

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and result, with ``position``, ``_id`` and ``record_key``."""
        valid_requests = _normalize_requests(requests).where(
            _is_routable() & (col("row_limit") >= 1)
        )
        has_small_limit = col("row_limit") <= get_group_limit_threshold(
            requests.sparkSession
        )
        searches, metrics = run_with_metrics(
            checkpoint,
            valid_requests,
            count=count("*"),
            shallow=coalesce(F.max(when(has_small_limit, col("row_limit"))), lit(1)),
            deep=count_if(~has_small_limit),
        )
        search_count = metrics["count"]
        # Rank only the requested terms, each up to its largest requested limit.
        max_limits = searches.groupBy(*_LOOKUP_KEYS).agg(
            F.max("row_limit").alias("row_limit")
        )
        candidates = lookup_join(
            self._by_term(), max_limits, search_count, _LOOKUP_KEYS
        )
        rankings = [
            top_k_per_group(
                candidates.where(has_small_limit),
                _LOOKUP_KEYS,
                ["_id"],
                metrics["shallow"],
            )
        ]
        if metrics["deep"]:
            large_limit_rows = candidates.where(~has_small_limit)
            rankings.append(
                bottom_k_per_group(
                    large_limit_rows, _LOOKUP_KEYS, ["_id"], col("row_limit")
                )
            )
        by_term = union_all(rankings).drop("row_limit")
        ads = self.ads.select("_id", "clicks", col("ad_id").alias("record_key"))
        by_threshold = search.first_above(
            ads, "clicks", _distinct_thresholds(searches), AD_LIMIT, search_count
        )

        results = union_all([by_term, _as_ad_lookup(by_threshold)])
        bucketed = results.withColumn("band", _position_bucket(col("position")))
        buckets = explode(sequence(lit(0), _position_bucket(col("row_limit"))))
        joined = skew_join(
            searches.withColumn("band", buckets),
            bucketed,
            [*_LOOKUP_KEYS, "band"],
            "inner",
            search_count,
        )
        within_limit = joined.where(col("position") <= col("row_limit"))
        return within_limit.select("request_id", "position", "_id", "record_key")

    def statuses(self, requests: DataFrame) -> DataFrame:
        """Return each request's ``status`` with its total ``matches`` and ``returned`` counts."""
        searches, search_count = run_with_row_count(
            checkpoint, _normalize_requests(requests)
        )
        by_term = (
            self._by_term().groupBy(*_LOOKUP_KEYS).agg(count("*").alias("matches"))
        )
        by_threshold = _as_ad_lookup(
            search.count_above(self.ads, "clicks", _distinct_thresholds(searches))
        )
        joined = skew_join(
            searches,
            union_all([by_term, by_threshold]),
            _LOOKUP_KEYS,
            "left",
            search_count,
        )
        status = (
            when(~_is_routable(), NOT_FOUND)
            .when(col("row_limit") < 1, FAILED)
            .when(isnull("matches"), NOT_FOUND)
            .otherwise(FOUND)
        )
        is_found = col("status") == FOUND
        return joined.withColumn("status", status).select(
            "request_id",
            "status",
            when(is_found, col("matches")).otherwise(0).alias("matches"),
            when(is_found, least("matches", "row_limit"))
            .otherwise(0)
            .alias("returned"),
        )

    def _by_term(self) -> DataFrame:
        def build_lookup(
            df: DataFrame, route: str, term_col: str, key_col: str
        ) -> DataFrame:
            projected = df.select(lit(route), term_col, "_id", key_col)
            return projected.toDF(*_LOOKUP_KEYS, "_id", "record_key").where(
                isnotnull("term")
            )

        by_method = build_lookup(
            self.transactions, TRANSACTION_ROUTE, "payment_method", "transaction_id"
        )
        return by_method.union(
            build_lookup(self.posts, POST_ROUTE, "user_id", "post_id")
        )


def find_hidden_posts(requests: DataFrame, validated_posts: DataFrame) -> DataFrame:
    """Return searched users with posts that are excluded from search for failing validation."""
    searches = _normalize_requests(requests).where(
        (col("route") == POST_ROUTE) & (col("row_limit") >= 1)
    )
    is_clean = col("is_clean").cast("int")
    deduplicated = validated_posts.where(~array_contains("violations", DUPLICATE))
    user_counts = sum_by_key(
        "user_id",
        searches.where(_is_routable())
        .select("term", lit(1))
        .toDF("user_id", "searches"),
        deduplicated.select(
            "user_id",
            is_clean.alias("staged_posts"),
            (1 - is_clean).alias("hidden_posts"),
        ),
    )
    return user_counts.where((col("searches") > 0) & (col("hidden_posts") > 0))


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and deduplicate requests. Ad searches use the click threshold as the term."""
    is_ad_search = col("route") == AD_ROUTE
    threshold = coalesce("min_clicks", lit(DEFAULT_MIN_CLICKS)).cast("string")
    limit = coalesce("row_limit", lit(DEFAULT_LIMIT))
    return requests.select(
        "request_id",
        "route",
        when(is_ad_search, threshold).otherwise(col("term")).alias("term"),
        when(is_ad_search, AD_LIMIT).otherwise(limit).alias("row_limit"),
    ).distinct()


def _is_routable() -> Column:
    is_known_route = col("route").isin(TRANSACTION_ROUTE, POST_ROUTE, AD_ROUTE)
    return isnotnull("route") & is_known_route & isnotnull("term")


def _distinct_thresholds(searches: DataFrame) -> DataFrame:
    ad_searches = searches.where(col("route") == AD_ROUTE)
    return ad_searches.select(col("term").try_cast("int").alias("threshold")).distinct()


def _as_ad_lookup(df: DataFrame) -> DataFrame:
    lookup_cols = {"route": lit(AD_ROUTE), "term": col("threshold").cast("string")}
    return df.withColumns(lookup_cols).drop("threshold")


def _position_bucket(position: Column) -> Column:
    """Map a result position to a bucket. Bucket widths double up to a maximum.

    Joining on the bucket keeps a request with a small limit from fanning out over the large result
    set needed by another request for the same term.
    """
    log2_bucket = floor(log2(least(position, lit(_MAX_BUCKET_WIDTH))))
    return log2_bucket + floor(position / _MAX_BUCKET_WIDTH)
