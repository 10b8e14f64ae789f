"""The order and order item fact tables.

Payments, items and reviews are each aggregated to one row per order before joining to orders.
This prevents join fan-out from inflating the sums and avoids hot keys in the joins.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.dates import (
    UNKNOWN_DATE_KEY,
    date_key,
    date_from_key,
    parse_date_prefix,
)
from tidemill.functions.numbers import MONEY_TYPE, add_amounts
from tidemill.operators.aggregates import count_by_key
from tidemill.operators.joins import lookup, lookup_skew_aware
from tidemill.operators.ordering import number_rows
from tidemill.plans.warehouse import members
from tidemill.plans.warehouse.calendar import get_calendar_attribute
from tidemill.workspace import materialize, run_concurrently

# Order date keys mapped to their source string columns.
DATE_KEYS = {
    "purchase_date_sk": "order_purchase_timestamp",
    "approved_date_sk": "order_approved_at",
    "delivered_carrier_date_sk": "order_delivered_carrier_date",
    "delivered_customer_date_sk": "order_delivered_customer_date",
    "estimated_delivery_date_sk": "order_estimated_delivery_date",
}
DELIVERY_MEASURES = ("shipping_days", "is_late_delivery")
DATE_COLUMNS = (*DATE_KEYS, *DELIVERY_MEASURES)
PAYMENT_MEASURES = ("total_payment_value", "num_payment_methods", "max_installments")
ITEM_MEASURES = (
    "total_items_price",
    "total_freight_value",
    "total_order_value",
    "num_items",
    "num_distinct_sellers",
)
REVIEW_MEASURES = ("review_score", "has_review")
# The dimension keys an item inherits from its order.
ORDER_CONTEXT = ("customer_sk", "order_status_sk", "purchase_date_sk")
PURCHASE_YEAR = "purchase_year"

# A function that left-joins items to their orders on a join key.
Join = Callable[[DataFrame, DataFrame, str], DataFrame]


def build_order_headers(
    orders: DataFrame, required_cols: Collection[str] = DATE_COLUMNS
) -> DataFrame:
    """Return each order's customer, status key, and date keys and measures in ``required_cols``.

    An order is late if delivered after the estimated date. If either date is unknown, it is not.
    """
    parsed_orders = orders.withColumns(
        {source: parse_date_prefix(source) for source in DATE_KEYS.values()}
    )
    columns = {
        key: date_key(source)
        for key, source in DATE_KEYS.items()
        if key in required_cols
    }
    if any(name in required_cols for name in DELIVERY_MEASURES):
        delivery_date = F.col("order_delivered_customer_date")
        is_late = delivery_date > F.col("order_estimated_delivery_date")
        columns["shipping_days"] = F.datediff(delivery_date, "order_purchase_timestamp")
        columns["is_late_delivery"] = F.when(is_late, 1).otherwise(0)
    columns["order_status_sk"] = members.get_status_key(F.col("order_status"))
    return parsed_orders.withColumns(columns).select(
        "order_id", "customer_id", *columns
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order, taking the primary payment type from the largest payment.

    Ties are broken by payment sequence number, then by payment type name.
    """
    amount = F.col("payment_value")
    sequence_no = F.col("payment_sequential")
    payment_type = F.col("payment_type")
    sort_key = F.struct(
        -amount, sequence_no.isNull(), sequence_no, payment_type.isNull(), payment_type
    )
    primary_type = F.min(F.when(amount.isNotNull(), sort_key))["payment_type"]
    return payments.groupBy("order_id").agg(
        F.sum(amount).cast(MONEY_TYPE).alias("total_payment_value"),
        F.count(sequence_no).cast("int").alias("num_payment_methods"),
        F.max("payment_installments").alias("max_installments"),
        F.when(primary_type.isin(*members.PAYMENT_TYPES), primary_type)
        .otherwise(members.DEFAULT_PAYMENT_TYPE)
        .alias("primary_payment_type"),
    )


def aggregate_items(items: DataFrame) -> DataFrame:
    """Aggregate items per order into price and freight totals and item and seller counts."""
    price = F.sum("price").cast(MONEY_TYPE)
    freight = F.sum("freight_value").cast(MONEY_TYPE)
    return items.groupBy("order_id").agg(
        price.alias("total_items_price"),
        freight.alias("total_freight_value"),
        add_amounts(price, freight).alias("total_order_value"),
        F.count("*").cast("int").alias("num_items"),
        F.count_distinct("seller_id").cast("int").alias("num_distinct_sellers"),
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the score of each order's latest review by ``review_seq``, even if it is null."""
    return reviews.groupBy("order_id").agg(
        F.max_by("review_score", "review_seq").alias("review_score")
    )


def with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the payment measures and ``primary_payment_type_sk``."""
    joined_df = _with_rollup(orders, aggregate_payments(payments), PAYMENT_MEASURES)
    type_key = members.get_payment_type_key(F.col("primary_payment_type"))
    return joined_df.withColumn("primary_payment_type_sk", type_key).drop(
        "primary_payment_type"
    )


def with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add the item measures."""
    return _with_rollup(orders, aggregate_items(items), ITEM_MEASURES)


def with_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the review measures."""
    joined_df = orders.join(get_latest_reviews(reviews), "order_id", "left")
    return joined_df.withColumn(
        "has_review", F.col("review_score").isNotNull().cast("int")
    )


def _with_rollup(
    orders: DataFrame, rollup_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Left-join measures, using zero for unmatched orders. Null aggregates stay null."""
    joined_df = orders.join(
        rollup_df.withColumn("_matched", F.lit(True)), "order_id", "left"
    )
    is_matched = F.col("_matched")
    filled_measures = {
        name: F.when(is_matched, F.col(name)).otherwise(0) for name in measures
    }
    return joined_df.withColumns(filled_measures).drop("_matched")


def generate_surrogate_keys(
    df: DataFrame, entity: str, start_key: int = 1
) -> DataFrame:
    """Map each ``<entity>_id`` to an ``<entity>_sk`` in ID order, sorting only the ID column."""
    return number_rows(
        df.select(f"{entity}_id"), [f"{entity}_id"], f"{entity}_sk", start_key
    )


def with_surrogate_key(df: DataFrame, dimension: DataFrame, entity: str) -> DataFrame:
    """Look up ``<entity>_sk`` by ``<entity>_id``. The key is null for null or unmatched IDs."""
    return lookup(df, dimension.select(f"{entity}_id", f"{entity}_sk"), f"{entity}_id")


def with_order_context(
    items: DataFrame, orders: DataFrame, join_fn: Join = lookup
) -> DataFrame:
    """Add the order's customer, status and purchase date keys, with defaults for orphan items."""
    order_context = orders.select("order_id", *ORDER_CONTEXT)
    defaults = {
        "order_status_sk": members.DEFAULT_STATUS_KEY,
        "purchase_date_sk": UNKNOWN_DATE_KEY,
    }
    return join_fn(items, order_context, "order_id").fillna(defaults)


def fact_orders(
    sources: Mapping[str, DataFrame], dim_customer: DataFrame, start_key: int = 1
) -> DataFrame:
    """Build one row per order, with dimension keys and payment, item, delivery and review measures."""
    orders = with_surrogate_key(
        build_order_headers(sources["shop_orders"]), dim_customer, "customer"
    )
    orders = orders.join(
        generate_surrogate_keys(sources["shop_orders"], "order", start_key), "order_id"
    )
    orders = with_payments(orders, sources["order_payments"])
    orders = with_items(orders, sources["order_items"])
    orders = with_reviews(orders, sources["order_reviews"])
    return orders.select(
        "order_sk",
        "order_id",
        "customer_sk",
        "order_status_sk",
        "primary_payment_type_sk",
        *DATE_KEYS,
        *PAYMENT_MEASURES,
        *ITEM_MEASURES,
        *DELIVERY_MEASURES,
        *REVIEW_MEASURES,
        F.lit(1).alias("order_count"),
    )


def fact_order_items(
    sources: Mapping[str, DataFrame],
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """Build one row per item with its order's dimension keys, keeping duplicates and orphans."""
    orders = build_order_headers(sources["shop_orders"], ORDER_CONTEXT)
    orders = with_surrogate_key(orders, dim_customer, "customer")
    return build_item_facts(sources["order_items"], orders, dim_product, dim_seller)


def build_item_facts(
    items: DataFrame,
    orders: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    start_key: int = 1,
    join_fn: Join = lookup,
) -> DataFrame:
    """Build item facts numbered from ``start_key``. ``orders`` must already have dimension keys."""
    # A row ID tiebreaker lets many duplicates of one item spread across range partitions.
    indexed_items = items.withColumn("_copy", F.monotonically_increasing_id())
    product_keys, seller_keys = run_concurrently(
        items.sparkSession,
        lambda: _get_referenced_keys(items, dim_product, "product"),
        lambda: _get_referenced_keys(items, dim_seller, "seller"),
    )
    # Replace strings with keys before sorting to reduce the data shuffled and stored.
    items = indexed_items.withColumn("due", parse_date_prefix("shipping_limit_date"))
    # Most items reference a few hot products and sellers, and get those keys without a shuffle.
    items = lookup_skew_aware(items, seller_keys, "seller_id", "items").drop("items")
    items = lookup_skew_aware(items, product_keys, "product_id", "items").drop("items")
    sort_cols = ["order_id", "order_item_id", "_copy"]
    items = items.select(
        *sort_cols, "product_sk", "seller_sk", "due", "price", "freight_value"
    )
    keyed_items = number_rows(items, sort_cols, "order_item_sk", start_key)
    return with_order_context(keyed_items, orders, join_fn).select(
        "order_item_sk",
        "order_id",
        "order_item_id",
        "customer_sk",
        "product_sk",
        "seller_sk",
        "order_status_sk",
        "purchase_date_sk",
        date_key("due").alias("shipping_limit_date_sk"),
        "price",
        "freight_value",
        add_amounts("price", "freight_value").alias("total_item_value"),
        F.lit(1).alias("item_count"),
    )


def _get_referenced_keys(
    items: DataFrame, dimension: DataFrame, entity: str
) -> DataFrame:
    """Return the surrogate key and item count of each dimension member referenced by ``items``."""
    item_counts = count_by_key(items, [f"{entity}_id"], "items")
    return materialize(
        item_counts.join(
            dimension.select(f"{entity}_id", f"{entity}_sk"), f"{entity}_id"
        )
    )


def with_purchase_year(fact_df: DataFrame) -> DataFrame:
    """Add the purchase year partition column. Unknown dates map to year 0."""
    year = get_calendar_attribute(date_from_key(F.col("purchase_date_sk")), "year")
    return fact_df.withColumn(PURCHASE_YEAR, year)
