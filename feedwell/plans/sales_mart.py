"""An incrementally loaded star schema for sales."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, isnull, lit

from feedwell.feeds import TRANSACTIONS
from feedwell.functions.times import utc_date
from feedwell.operators import validation
from feedwell.operators.frames import is_broadcastable, union_all
from feedwell.operators.ordered import OrderedGroups
from feedwell.operators.ranking import top_k_per_group
from feedwell.operators.skew import HotKeys
from feedwell.session import checkpoint, side_by_side, spill
from feedwell.sources.keyed import KeyedTable
from feedwell.sources.lake import Lake

DIMENSIONS = ("customer", "product")

_FACT_SCHEMA = (
    "transaction_id string, _id string, day date, transaction_status string, quantity bigint,"
    " total_amount double, customer_key bigint, product_key bigint, received_at timestamp"
)
_RECENCY_COLUMNS = ("received_at", "_id")
_SALE_COLUMNS = (
    *("transaction_id", "customer_id", "product_id", "event_time"),
    *("transaction_status", "quantity", "total_amount", *_RECENCY_COLUMNS),
)


@dataclass(frozen=True)
class SalesMart:
    """One fact row per transaction, with stable surrogate keys for its customer and product."""

    lake: Lake

    def facts(self) -> KeyedTable:
        """Return the fact table, keyed by transaction ID.

        Holds the most recently received valid row with an event time; the highest ID breaks ties.
        """
        return self.lake.derived("sales_facts", _FACT_SCHEMA, ("transaction_id",))

    def dimension(self, name: str) -> KeyedTable:
        """Return a dimension table with each member's surrogate key and first transaction time."""
        schema = f"{name}_key bigint, {name}_id string, {name}_since timestamp"
        return self.lake.derived(f"sales_{name}s", schema, (f"{name}_id",))

    def load(self, transactions: DataFrame, load_no: int) -> None:
        """Upsert new raw transactions into the mart. Rerunning an applied load is a no-op."""
        facts, load = self.facts(), str(load_no)
        if facts.has_load(load):
            return
        valid = validation.filter_with_event_time(
            validation.clean_rows(transactions, TRANSACTIONS), TRANSACTIONS
        )
        incoming = spill(valid.select(*_SALE_COLUMNS))
        dimension_upserts = [
            partial(self._extend, name, incoming, load) for name in DIMENSIONS
        ]
        counts_by_dimension = side_by_side(self.lake.spark, dimension_upserts)

        sales = incoming.withColumn("day", utc_date(col("event_time"))).drop(
            "event_time"
        )
        for name, id_counts in zip(DIMENSIONS, counts_by_dimension, strict=True):
            sales = self._with_key(name, sales, id_counts)
        existing = facts.read(matching=incoming.select(*facts.key).distinct())
        candidates = [
            sales.withColumn("is_new", lit(True)),
            existing.select(*facts.key, *_RECENCY_COLUMNS),
        ]
        latest = top_k_per_group(
            union_all(candidates), facts.key, [*map(desc, _RECENCY_COLUMNS)], 1
        )
        facts.merge_load(latest.where("is_new"), load)

    def sales(self) -> DataFrame:
        """Return the facts joined to the customer and product dimensions."""
        joined = facts = self.facts().read().drop("received_at")
        for name in DIMENSIONS:
            key_col = f"{name}_key"
            dimension = self.dimension(name).read()
            other_cols = joined.drop(key_col).columns
            # Detect hot keys on the facts to avoid recomputing the previous join.
            hot_keys = HotKeys.find(facts, [key_col])
            joined = hot_keys.join(joined, dimension, [key_col]).select(
                *other_cols, *dimension.columns
            )
        return joined

    def _extend(self, name: str, incoming: DataFrame, load: str) -> DataFrame:
        """Upsert a load's members into a dimension.

        New IDs get sequential surrogate keys in ID order, after the current maximum. Existing
        members are backdated if the load has an earlier transaction. Returns each ID in the load
        with its row count in ``uses``.
        """
        table = self.dimension(name)
        key_col, id_col, since_col = (
            f"{name}_{suffix}" for suffix in ("key", "id", "since")
        )
        id_stats = incoming.groupBy(id_col).agg(
            F.min("event_time").alias("earliest"), count("*").alias("uses")
        )
        joined = checkpoint(
            id_stats.join(table.read(matching=id_stats.select(id_col)), id_col, "left")
        )

        new_members = joined.where(isnull(key_col)).withColumn("all", lit(0))
        ordered = OrderedGroups.of(
            new_members, ["all"], [id_col], row_count=joined.count()
        )
        max_key = table.read().agg(coalesce(F.max(key_col), lit(0))).scalar()
        inserts = ordered.numbered("place").rows.withColumn(
            key_col, max_key + col("place")
        )
        updates = joined.where(col("earliest") < col(since_col))
        table.merge_load(
            union_all([inserts, updates]).withColumn(since_col, col("earliest")), load
        )
        return joined.select(id_col, "uses")

    def _with_key(self, name: str, sales: DataFrame, id_counts: DataFrame) -> DataFrame:
        """Replace a natural key with its surrogate key.

        The precomputed ``uses`` counts identify hot keys without another scan of ``sales``.
        """
        id_col = f"{name}_id"
        key_lookup = (
            self.dimension(name)
            .read(matching=id_counts.select(id_col))
            .drop(f"{name}_since")
        )
        if is_broadcastable(id_counts.count()):
            return sales.join(broadcast(key_lookup), id_col).drop(id_col)
        hot_keys = HotKeys.find(id_counts, [id_col], weight=col("uses"))
        return hot_keys.join(sales, key_lookup, [id_col]).drop(id_col)
