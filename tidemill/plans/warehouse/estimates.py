"""Approximate reports that use mergeable sketches to run in one pass with small, bounded error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.dates import UNKNOWN_DATE_KEY
from tidemill.operators.joins import lookup
from tidemill.plans.warehouse.reports import select_non_canceled, with_purchase_period
from tidemill.plans.warehouse.star import Star

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_monthly_buyers(star: Star) -> DataFrame:
    """Count non-canceled orders and estimate unique buyers by purchase month and customer state."""
    orders = select_non_canceled(star, "fact_orders", "customer_sk", "purchase_date_sk")
    dated_orders = orders.filter(F.col("purchase_date_sk") != UNKNOWN_DATE_KEY)
    customer_orders = _with_customer(
        star, dated_orders, "customer_state", "customer_unique_id"
    )
    # Hash the ID first because the HLL sketch ignores empty strings.
    buyer_hash = F.when(
        F.col("customer_unique_id").isNotNull(), F.xxhash64("customer_unique_id")
    )
    approx_buyers = F.hll_sketch_estimate(F.hll_sketch_agg(buyer_hash, _SKETCH_BITS))
    return (
        with_purchase_period(customer_orders, "year", "month")
        .groupBy("year", "month", "customer_state")
        .agg(F.count("*").alias("total_orders"), approx_buyers.alias("approx_buyers"))
    )


def estimate_order_value_percentiles(star: Star) -> DataFrame:
    """Estimate the p50, p90 and p99 revenue of non-canceled orders per customer state."""
    revenue_col = "total_payment_value"
    orders = select_non_canceled(
        star, "fact_orders", "customer_sk", revenue_col
    ).dropna(subset=revenue_col)
    percentiles = F.percentile_approx(
        revenue_col, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentile_cols = (
        percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)
    )
    orders_by_state = _with_customer(star, orders, "customer_state").groupBy(
        "customer_state"
    )
    return orders_by_state.agg(F.count("*").alias("total_orders"), *percentile_cols)


def _with_customer(star: Star, orders: DataFrame, *attributes: str) -> DataFrame:
    customers = star.select("dim_customer", "customer_sk", *attributes)
    return lookup(orders, customers, "customer_sk", "inner")
