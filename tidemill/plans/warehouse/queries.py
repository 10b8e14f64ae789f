"""Entry points for warehouse jobs that read a directory of source tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.warehouse import (
    audits,
    calendar,
    dimensions,
    estimates,
    extract,
    facts,
    late_delivery,
    learned_tiers,
    reports,
    review_effects,
)
from tidemill.plans.warehouse.order_stream import OrderFacts
from tidemill.plans.warehouse.refresh import open_warehouse, refresh_warehouse
from tidemill.plans.warehouse.star import VirtualStar
from tidemill.sources.portions import FolderDatabase
from tidemill.sources.tables import Tables, read_table
from tidemill.workspace import run_concurrently, new_scratch_path

# Orders purchased before this date form the training set for the late delivery model.
TRAINING_CUTOFF = date(2024, 7, 1)

log = logging.getLogger(__name__)


def _open_star_schema(spark: SparkSession, tables: str) -> VirtualStar:
    return VirtualStar(Tables(spark, tables))


def warehouse_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the star schema in the shared scratch directory and return row counts per table."""
    return refresh_warehouse(spark, tables, new_scratch_path(spark, "warehouse"))


def warehouse_database_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the sources in chunks from a simulated database and return the control totals."""
    target_path = new_scratch_path(spark, "warehouse-sources")
    extracted_tables = extract.extract_sources(
        spark, FolderDatabase(spark, tables), target_path
    )
    return extract.compute_control_totals(extracted_tables)


def shipping_route_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the warehouse, then report from it by quarter and state-to-state shipping route."""
    target_path = new_scratch_path(spark, "warehouse")
    refresh_warehouse(spark, tables, target_path)
    return reports.shipping_route_report(open_warehouse(spark, target_path))


def dim_date(spark: SparkSession, tables: str) -> DataFrame:
    """Build the date dimension covering every date in the sources."""
    return calendar.dim_date(Tables(spark, tables))


def dim_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Build the customer account dimension with dense, deterministic surrogate keys."""
    return dimensions.dim_customer(read_table(spark, tables, "shop_customers"))


def dim_product(spark: SparkSession, tables: str) -> DataFrame:
    """Build the product dimension with English categories and dense, deterministic keys."""
    sources = Tables(spark, tables)
    return dimensions.dim_product(sources["products"], sources["category_translations"])


def dim_seller(spark: SparkSession, tables: str) -> DataFrame:
    """Build the seller dimension with dense, deterministic surrogate keys."""
    return dimensions.dim_seller(read_table(spark, tables, "sellers"))


def static_dimension_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Count orders for each payment type and order status."""
    return audits.static_dimension_usage(_open_star_schema(spark, tables))


def order_payment_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate payments to one row per order."""
    return facts.aggregate_payments(read_table(spark, tables, "order_payments"))


def order_item_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate items to one row per order."""
    return facts.aggregate_items(read_table(spark, tables, "order_items"))


def order_delivery_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each order's date keys, shipping days and late delivery flag."""
    headers = facts.build_order_headers(read_table(spark, tables, "shop_orders"))
    return headers.select("order_id", *facts.DATE_COLUMNS)


def fact_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Build the order fact table."""
    sources = Tables(spark, tables)
    return facts.fact_orders(
        sources, facts.generate_surrogate_keys(sources["shop_customers"], "customer")
    )


def fact_order_items(spark: SparkSession, tables: str) -> DataFrame:
    """Build the order item fact table."""
    sources = Tables(spark, tables)
    customer_keys, product_keys, seller_keys = run_concurrently(
        spark,
        lambda: facts.generate_surrogate_keys(sources["shop_customers"], "customer"),
        lambda: facts.generate_surrogate_keys(sources["products"], "product"),
        lambda: facts.generate_surrogate_keys(sources["sellers"], "seller"),
    )
    return facts.fact_order_items(sources, customer_keys, product_keys, seller_keys)


def order_facts_stream_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all orders, payments, items and reviews, and return the resulting order facts."""
    order_facts = OrderFacts(spark, new_scratch_path(spark, "order-facts"))
    order_facts.follow(tables).awaitTermination()
    return order_facts.read()


def monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Return order count, revenue and items sold per month."""
    return reports.monthly_sales(_open_star_schema(spark, tables))


def quarterly_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Return revenue and revenue growth per quarter."""
    return reports.quarterly_growth(_open_star_schema(spark, tables))


def weekend_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Compare order count and revenue between weekends and weekdays."""
    return reports.weekend_sales(_open_star_schema(spark, tables))


def top_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 customers by total spend."""
    return reports.top_customers(_open_star_schema(spark, tables))


def customer_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize customers by high, medium and low value tier."""
    return reports.customer_tiers(_open_star_schema(spark, tables))


def state_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Return order count and revenue per customer state."""
    return reports.state_revenue(_open_star_schema(spark, tables))


def late_delivery_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Return the late delivery rate per customer state."""
    return reports.late_delivery_by_state(_open_star_schema(spark, tables))


def lateness_vs_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Compare review scores between late and on-time deliveries."""
    return reports.lateness_vs_reviews(_open_star_schema(spark, tables))


def seller_state_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Return average shipping time and review score per seller state."""
    return reports.seller_state_delivery(_open_star_schema(spark, tables))


def top_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 15 categories by item revenue."""
    return reports.top_categories(_open_star_schema(spark, tables))


def top_sellers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 sellers by item revenue."""
    return reports.top_sellers(_open_star_schema(spark, tables))


def lowest_rated_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 15 lowest-rated categories that meet the minimum sales volume."""
    return reports.lowest_rated_categories(_open_star_schema(spark, tables))


def payment_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return order count, revenue and installments per primary payment type."""
    return reports.payment_mix(_open_star_schema(spark, tables))


def seller_monthly_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly revenue and revenue growth per seller."""
    items = read_table(spark, tables, "order_items")
    return reports.seller_monthly_growth(_open_star_schema(spark, tables), items)


def daily_order_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each source date by date role."""
    return calendar.count_daily_activity(Tables(spark, tables))


def payment_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Return orders whose payment total does not match their item total."""
    sources = Tables(spark, tables)
    return audits.payment_reconciliation(
        sources["shop_orders"], sources["order_payments"], sources["order_items"]
    )


def warehouse_source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the source rows that fail each warehouse data quality check."""
    return audits.audit_sources(Tables(spark, tables))


def approx_monthly_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate distinct buyer counts per month and state."""
    return estimates.estimate_monthly_buyers(_open_star_schema(spark, tables))


def approx_order_value_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate percentiles of order revenue per state."""
    return estimates.estimate_order_value_percentiles(_open_star_schema(spark, tables))


def late_delivery_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train on delivered orders before the cutoff, score later orders and log the metrics."""
    predictions = late_delivery.score_later_orders(
        Tables(spark, tables), TRAINING_CUTOFF
    )
    log.info("Late delivery model: %s", late_delivery.evaluate_predictions(predictions))
    return predictions


def review_score_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the effect of late delivery and each shipping day on the review score."""
    return review_effects.review_score_regression(_open_star_schema(spark, tables))


def learned_customer_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster customers into three value tiers by spend."""
    return learned_tiers.cluster_customers(_open_star_schema(spark, tables))
