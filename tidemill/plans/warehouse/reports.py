"""Sales and delivery reports over the star schema.

An order or item is *non-canceled* unless the order was canceled, and *completed* once delivered.
Order revenue is the total amount paid; item revenue is the price excluding freight.

Facts are pre-aggregated by dimension key before they are joined to the dimension. To allow this,
means are carried as an additive sum and count, and computed by exact division in the final step.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.choices import bucketize, map_value
from tidemill.functions.dates import UNKNOWN_DATE_KEY, date_from_key
from tidemill.functions.numbers import MONEY_TYPE, rounded_mean, rounded_ratio
from tidemill.operators.aggregates import sum_by_key
from tidemill.operators.joins import lookup, sum_by_attributes
from tidemill.operators.ordering import with_growth
from tidemill.plans.warehouse import members
from tidemill.plans.warehouse.calendar import get_calendar_attribute
from tidemill.plans.warehouse.star import Star

# Minimum total spend for each tier. Customers below all thresholds fall into LOWEST_TIER.
TIER_BOUNDS = {"High Value": 1000, "Medium Value": 300}
LOWEST_TIER = "Low Value"

_PAYMENT_COLUMN = "total_payment_value"
_CATEGORY_COLUMN = "product_category_name_english"


def select_non_canceled(star: Star, fact_table: str, *columns: str) -> DataFrame:
    """Select columns from a fact table, excluding rows that belong to canceled orders."""
    df = star.select(fact_table, "order_status_sk", *columns)
    return df.filter(F.col("order_status_sk") != members.CANCELED_KEY).drop(
        "order_status_sk"
    )


def select_completed_orders(star: Star, *columns: str) -> DataFrame:
    """Select columns from the order fact table for delivered orders only."""
    df = star.select("fact_orders", "order_status_sk", *columns)
    return df.filter(F.col("order_status_sk") == members.COMPLETED_KEY).drop(
        "order_status_sk"
    )


def with_purchase_period(fact_df: DataFrame, *attributes: str) -> DataFrame:
    """Replace the purchase date key with calendar attributes parsed from it, avoiding a join."""
    purchase_date = date_from_key(F.col("purchase_date_sk"))
    enriched_df = fact_df.withColumns(
        {name: get_calendar_attribute(purchase_date, name) for name in attributes}
    )
    return enriched_df.drop("purchase_date_sk")


def monthly_sales(star: Star) -> DataFrame:
    """Return non-canceled order count, revenue and items sold per purchase month, in date order."""
    orders = select_non_canceled(
        star, "fact_orders", "purchase_date_sk", _PAYMENT_COLUMN, "num_items"
    )
    monthly_totals = _sum_by_period(
        _with_additive_measures(orders, _PAYMENT_COLUMN), "year", "month", "month_name"
    )
    return monthly_totals.select(
        "year",
        "month",
        "month_name",
        *_sales_metrics(),
        F.col("num_items").alias("total_items_sold"),
    ).orderBy("year", "month")


def quarterly_growth(star: Star) -> DataFrame:
    """Return non-canceled revenue per quarter and growth over the previous quarter with orders."""
    orders = select_non_canceled(
        star, "fact_orders", "purchase_date_sk", _PAYMENT_COLUMN
    )
    quarterly_totals = _sum_by_period(orders, "year", "quarter")
    revenue = quarterly_totals.select(
        "year", "quarter", _cast_money(_PAYMENT_COLUMN).alias("revenue")
    )
    return with_growth(revenue, "revenue", ["year", "quarter"]).orderBy(
        "year", "quarter"
    )


def weekend_sales(star: Star) -> DataFrame:
    """Compare non-canceled sales on weekends and weekdays. Unknown dates count as weekdays."""
    orders = select_non_canceled(
        star, "fact_orders", "purchase_date_sk", _PAYMENT_COLUMN
    )
    day_type = F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    totals = _sum_by_period(
        _with_additive_measures(orders, _PAYMENT_COLUMN), "is_weekend"
    )
    return totals.select(day_type.alias("day_type"), *_sales_metrics())


def top_customers(star: Star, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by spend, with one row per unique customer and location."""
    customer_columns = ["customer_unique_id", "customer_city", "customer_state"]
    orders = select_non_canceled(
        star, "fact_orders", "customer_sk", _PAYMENT_COLUMN, "review_score"
    )
    customer_totals = _sum_by_dimension(
        star,
        _with_additive_measures(orders, "review_score"),
        "customer",
        *customer_columns,
    ).select(
        *customer_columns,
        F.col("rows").alias("num_orders"),
        _cast_money(_PAYMENT_COLUMN).alias("total_spent"),
        _mean("review_score", 1).alias("avg_review_score"),
    )
    return customer_totals.orderBy(F.desc("total_spent"), *customer_columns).limit(k)


def spend_per_person(star: Star) -> DataFrame:
    """Return each unique customer's ``total_spent`` on non-canceled orders across all accounts."""
    orders = select_non_canceled(star, "fact_orders", "customer_sk", _PAYMENT_COLUMN)
    customer_totals = _sum_by_dimension(star, orders, "customer", "customer_unique_id")
    return customer_totals.select(
        "customer_unique_id", _cast_money(_PAYMENT_COLUMN).alias("total_spent")
    )


def customer_tiers(star: Star, bounds: Mapping[str, float] = TIER_BOUNDS) -> DataFrame:
    """Segment customers by total spend and return each tier's count, average spend and revenue."""
    tier = bucketize(F.col("total_spent"), bounds, LOWEST_TIER)
    grouped_by_tier = spend_per_person(star).groupBy(tier.alias("customer_tier"))
    return grouped_by_tier.agg(
        F.count("*").alias("num_customers"),
        rounded_mean("total_spent", 2).cast(MONEY_TYPE).alias("avg_spending"),
        F.sum("total_spent").cast(MONEY_TYPE).alias("tier_total_revenue"),
    ).orderBy(F.desc("avg_spending"))


def state_revenue(star: Star) -> DataFrame:
    """Return non-canceled order count and revenue per customer state, highest revenue first."""
    orders = select_non_canceled(star, "fact_orders", "customer_sk", _PAYMENT_COLUMN)
    state_totals = _sum_by_dimension(
        star,
        _with_additive_measures(orders, _PAYMENT_COLUMN),
        "customer",
        "customer_state",
    )
    report = state_totals.select("customer_state", *_sales_metrics())
    return report.orderBy(F.desc("total_revenue"), "customer_state")


def late_delivery_by_state(star: Star, min_orders: int = 50) -> DataFrame:
    """Return late delivery rates for customer states with at least ``min_orders`` completed orders."""
    orders = select_completed_orders(
        star, "customer_sk", "is_late_delivery", "shipping_days", "review_score"
    )
    measures = _with_additive_measures(orders, "shipping_days", "review_score")
    state_totals = _sum_by_dimension(star, measures, "customer", "customer_state")
    order_count = F.col("rows")
    late_count = F.col("is_late_delivery")
    report = state_totals.filter(order_count >= min_orders).select(
        "customer_state",
        order_count.alias("total_orders"),
        late_count.alias("late_deliveries"),
        rounded_ratio(late_count * 100, order_count, 1)
        .cast("double")
        .alias("late_pct"),
        _mean_shipping_days(),
        _mean_review_score(),
    )
    return report.orderBy(F.desc("late_pct"), "customer_state")


def lateness_vs_reviews(star: Star) -> DataFrame:
    """Compare review scores and shipping days between late and on-time completed orders."""
    orders = select_completed_orders(
        star, "is_late_delivery", "shipping_days", "review_score"
    )
    reviewed_orders = _with_additive_measures(
        orders.dropna(subset="review_score"), "shipping_days", "review_score"
    )
    status = F.when(F.col("is_late_delivery") == 1, "Late").otherwise("On Time")
    return sum_by_key(reviewed_orders, ["is_late_delivery"]).select(
        status.alias("delivery_status"),
        F.col("rows").alias("total_orders"),
        _mean_review_score(),
        _mean_shipping_days(),
    )


def seller_state_delivery(star: Star) -> DataFrame:
    """Return item-weighted mean shipping days and review score per seller state, slowest first."""
    orders = select_completed_orders(star, "order_id", "shipping_days", "review_score")
    items = star.items_of(orders, "seller_sk").drop("order_id")
    measures = _with_additive_measures(items, "shipping_days", "review_score")
    report = _sum_by_dimension(star, measures, "seller", "seller_state").select(
        "seller_state",
        F.col("rows").alias("total_items"),
        _mean_shipping_days(),
        _mean_review_score(),
    )
    return report.orderBy(F.desc("avg_shipping_days"), "seller_state")


def top_categories(star: Star, k: int = 15) -> DataFrame:
    """Return the top ``k`` categories by non-canceled item revenue, excluding untranslated ones."""
    items = select_non_canceled(
        star, "fact_order_items", "product_sk", "price", "freight_value"
    )
    category_totals = _sum_by_dimension(
        star, _with_additive_measures(items, "price"), "product", _CATEGORY_COLUMN
    )
    report = category_totals.dropna(subset=_CATEGORY_COLUMN).select(
        _CATEGORY_COLUMN,
        *_item_sales_metrics(),
        _mean("price", 2, MONEY_TYPE).alias("avg_price"),
        _cast_money("freight_value").alias("total_freight"),
    )
    return report.orderBy(F.desc("total_revenue"), _CATEGORY_COLUMN).limit(k)


def top_sellers(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers by non-canceled item revenue."""
    seller_columns = ["seller_id", "seller_city", "seller_state"]
    items = select_non_canceled(star, "fact_order_items", "seller_sk", "price")
    report = _sum_by_dimension(
        star, _with_additive_measures(items, "price"), "seller", *seller_columns
    ).select(
        *seller_columns,
        *_item_sales_metrics(),
        _mean("price", 2, MONEY_TYPE).alias("avg_item_price"),
    )
    return report.orderBy(F.desc("total_revenue"), "seller_id").limit(k)


def lowest_rated_categories(star: Star, min_items: int = 100, k: int = 15) -> DataFrame:
    """Return the ``k`` lowest-rated categories.

    Only categories with at least ``min_items`` non-canceled, reviewed items are ranked.
    """
    orders = select_non_canceled(
        star, "fact_orders", "order_id", "shipping_days", "review_score"
    )
    items = star.items_of(orders.dropna(subset="review_score"), "product_sk", "price")
    measures = _with_additive_measures(
        items.drop("order_id"), "shipping_days", "review_score"
    )
    category_totals = _sum_by_dimension(
        star, measures, "product", _CATEGORY_COLUMN
    ).dropna(subset=_CATEGORY_COLUMN)
    report = category_totals.filter(F.col("rows") >= min_items).select(
        _CATEGORY_COLUMN,
        *_item_sales_metrics(),
        _mean_review_score(),
        _mean_shipping_days(),
    )
    return report.orderBy("avg_review_score", _CATEGORY_COLUMN).limit(k)


def payment_mix(star: Star) -> DataFrame:
    """Summarize non-canceled sales and installments by the type of each order's largest payment."""
    payment_type_key = "primary_payment_type_sk"
    orders = select_non_canceled(
        star, "fact_orders", payment_type_key, _PAYMENT_COLUMN, "max_installments"
    )
    descriptions = {
        key: members.PAYMENT_TYPES[name]
        for name, key in members.PAYMENT_TYPE_KEYS.items()
    }
    report = sum_by_key(
        _with_additive_measures(orders, _PAYMENT_COLUMN, "max_installments"),
        [payment_type_key],
    ).select(
        map_value(F.col(payment_type_key), descriptions).alias(
            "payment_type_description"
        ),
        *_sales_metrics(),
        _mean("max_installments", 1).alias("avg_max_installments"),
    )
    return report.orderBy(F.desc("total_revenue"), "payment_type_description")


def shipping_route_report(star: Star) -> DataFrame:
    """Return sales, freight and delivery metrics for completed orders per quarter and route.

    A route is a (seller state, customer state) pair. An order counts once on each route where it
    has items. Null states form their own group, which includes unknown sellers and customers.
    """
    order_columns = [
        "order_id",
        "purchase_date_sk",
        "customer_sk",
        "is_late_delivery",
        "shipping_days",
    ]
    items = star.items_of(
        select_completed_orders(star, *order_columns),
        "seller_sk",
        "price",
        "freight_value",
    )
    items = _with_attribute(
        star, items.withColumn("items", F.lit(1)), "seller", "seller_state"
    )
    shipments = _with_additive_measures(
        sum_by_key(items, [*order_columns, "seller_state"]), "shipping_days"
    )
    route_shipments = _with_attribute(
        star, shipments.drop("order_id"), "customer", "customer_state"
    )
    group_keys = ["year", "quarter", "seller_state", "customer_state"]
    report = sum_by_key(
        with_purchase_period(route_shipments, "year", "quarter"), group_keys
    ).select(
        *group_keys,
        F.col("items").alias("items_sold"),
        _cast_money("price").alias("item_revenue"),
        _cast_money("freight_value").alias("total_freight"),
        F.col("rows").alias("total_orders"),
        F.col("is_late_delivery").alias("late_orders"),
        _mean_shipping_days(),
    )
    return report.orderBy(*group_keys)


REPORTS = {
    report.__name__: report
    for report in (
        monthly_sales,
        quarterly_growth,
        weekend_sales,
        top_customers,
        customer_tiers,
        state_revenue,
        late_delivery_by_state,
        lateness_vs_reviews,
        seller_state_delivery,
        top_categories,
        top_sellers,
        lowest_rated_categories,
        payment_mix,
        shipping_route_report,
    )
}


def seller_monthly_growth(star: Star, items: DataFrame) -> DataFrame:
    """Return each seller's monthly revenue and growth over their previous month with sales.

    Uses the source ``items`` so that sellers missing from the dimension are included.
    """
    orders = select_non_canceled(star, "fact_orders", "order_id", "purchase_date_sk")
    dated_orders = orders.filter(F.col("purchase_date_sk") != UNKNOWN_DATE_KEY)
    order_months = with_purchase_period(dated_orders, "year", "month")
    sold_items = lookup(
        items.dropna(subset="seller_id"), order_months, "order_id", "inner"
    )
    revenue = sold_items.groupBy("seller_id", "year", "month").agg(
        F.sum("price").cast(MONEY_TYPE).alias("revenue")
    )
    return with_growth(revenue, "revenue", ["year", "month"], by=["seller_id"])


def _with_additive_measures(fact_df: DataFrame, *mean_columns: str) -> DataFrame:
    """Add a row counter and non-null counters so that counts and means can be derived from sums."""
    non_null_counts = {
        f"{name}_count": F.col(name).isNotNull().cast("int") for name in mean_columns
    }
    return fact_df.withColumns({"rows": F.lit(1), **non_null_counts})


def _sum_by_dimension(
    star: Star, fact_df: DataFrame, entity: str, *attributes: str
) -> DataFrame:
    join_key = f"{entity}_sk"
    return sum_by_attributes(
        fact_df, star.select(f"dim_{entity}", join_key, *attributes), join_key
    )


def _with_attribute(
    star: Star, fact_df: DataFrame, entity: str, attribute: str
) -> DataFrame:
    join_key = f"{entity}_sk"
    return lookup(
        fact_df, star.select(f"dim_{entity}", join_key, attribute), join_key
    ).drop(join_key)


def _sum_by_period(fact_df: DataFrame, *attributes: str) -> DataFrame:
    """Sum measures by calendar attributes of the purchase date.

    Pre-aggregating by day computes the attributes once per day instead of once per order. The
    result size is bounded by the calendar, so it is coalesced to one partition and can be sorted
    without a shuffle.
    """
    daily_totals = sum_by_key(fact_df, ["purchase_date_sk"])
    return sum_by_key(
        with_purchase_period(daily_totals, *attributes), attributes
    ).coalesce(1)


def _cast_money(column: str) -> Column:
    return F.col(column).cast(MONEY_TYPE)


def _mean(column: str, scale: int, data_type: str = "double") -> Column:
    return rounded_ratio(F.col(column), F.col(f"{column}_count"), scale).cast(data_type)


def _mean_shipping_days() -> Column:
    return _mean("shipping_days", 1).alias("avg_shipping_days")


def _mean_review_score() -> Column:
    return _mean("review_score", 2).alias("avg_review_score")


def _sales_metrics() -> list[Column]:
    return [
        F.col("rows").alias("total_orders"),
        _cast_money(_PAYMENT_COLUMN).alias("total_revenue"),
        _mean(_PAYMENT_COLUMN, 2, MONEY_TYPE).alias("avg_order_value"),
    ]


def _item_sales_metrics() -> list[Column]:
    return [
        F.col("rows").alias("items_sold"),
        _cast_money("price").alias("total_revenue"),
    ]
