"""Fact table storage layout: partitioned by purchase year and co-bucketed on ``order_id``.

An item and its order share a bucket ID, so Spark joins the two fact tables without a shuffle.
Each bucket is read by one task, so the items of *bulk* orders are stored in a separate table to
avoid data skew.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by_key
from tidemill.operators.frames import union_all
from tidemill.operators.joins import lookup, lookup_size_aware
from tidemill.plans.warehouse import facts
from tidemill.session import get_shuffle_partitions
from tidemill.sources.catalog import BucketSpec
from tidemill.sources.store import Change, TableLayout
from tidemill.workspace import materialize

ORDERS = "fact_orders"
ITEMS = "fact_order_items"
BULK_ITEMS = "fact_bulk_order_items"
# An order with more items than this in one load is a bulk order.
BULK_ORDER_ITEMS = 100_000

_BUCKETS = "buckets"


def set_bucket_count(transaction: Change, num_buckets: int | None) -> None:
    """Set the warehouse's bucket count if unset, defaulting to the number of shuffle partitions."""
    transaction.marks.setdefault(
        _BUCKETS, num_buckets or get_shuffle_partitions(transaction.spark)
    )


def append_orders(transaction: Change, orders: DataFrame) -> None:
    """Append to the order fact table."""
    _append_bucketed(transaction, ORDERS, orders)


def find_bulk_orders(items: DataFrame) -> DataFrame:
    """Return the ``order_id`` of each order with more than ``BULK_ORDER_ITEMS`` items in this load."""
    item_counts = count_by_key(items, ["order_id"], "items")
    return materialize(
        item_counts.filter(F.col("items") > BULK_ORDER_ITEMS).select("order_id")
    )


def choose_order_join(transaction: Change, bulk_order_ids: DataFrame) -> facts.Join:
    """Choose how to join new items to stored orders: a bucketed join, unless there are bulk orders.

    The bucketed join shuffles the items once for both the join and the write, and does not
    shuffle the orders.
    """

    def join_bucketed(items: DataFrame, orders: DataFrame, join_key: str) -> DataFrame:
        repartitioned_df = items.repartition(transaction.marks[_BUCKETS], join_key)
        return repartitioned_df.join(orders.hint("merge"), join_key, "left")

    return join_bucketed if bulk_order_ids.isEmpty() else lookup


def append_items(
    transaction: Change, items: DataFrame, bulk_order_ids: DataFrame
) -> None:
    """Append to the item fact table, routing items of bulk orders to a separate table.

    ``bulk_order_ids`` is the result of :func:`find_bulk_orders` for these items.
    """
    if not bulk_order_ids.isEmpty():
        items = materialize(items)
        bulk_items, items = (
            lookup_size_aware(items, bulk_order_ids, "order_id", join_type).select(
                *items.columns
            )
            for join_type in ("left_semi", "left_anti")
        )
        transaction.append(
            BULK_ITEMS,
            facts.with_purchase_year(bulk_items),
            TableLayout(facts.PURCHASE_YEAR),
        )
    _append_bucketed(transaction, ITEMS, items)


def read_full_table(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Read one of the eight warehouse tables, including bulk order items for the item fact table."""
    table_names = (
        [table, BULK_ITEMS] if table == ITEMS and BULK_ITEMS in tables else [table]
    )
    return union_all(tables[name] for name in table_names)


def join_items_with_orders(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Left join order columns onto all items (null for orphans). Only bulk orders are shuffled."""
    orders = tables[ORDERS].select("order_id", *columns)
    items = tables[ITEMS].join(orders.hint("merge"), "order_id", "left")
    if BULK_ITEMS not in tables:
        return items
    return items.unionByName(lookup(tables[BULK_ITEMS], orders, "order_id"))


def _append_bucketed(transaction: Change, table: str, fact_df: DataFrame) -> None:
    """Append using one task per bucket, so that each write adds one file per bucket and year."""
    bucket_spec = BucketSpec("order_id", transaction.marks[_BUCKETS])
    repartitioned_df = facts.with_purchase_year(fact_df).repartition(
        bucket_spec.number, bucket_spec.column
    )
    transaction.append(
        table, repartitioned_df, TableLayout(facts.PURCHASE_YEAR, bucket_spec)
    )
