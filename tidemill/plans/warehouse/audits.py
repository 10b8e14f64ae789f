"""Data quality checks that validate the source tables against the warehouse's assumptions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.choices import first_match
from tidemill.functions.dates import parse_date_prefix
from tidemill.functions.numbers import MONEY_TYPE, add_amounts
from tidemill.operators.aggregates import count_by_key, sum_by_key
from tidemill.operators.frames import union_all
from tidemill.plans.warehouse import dimensions
from tidemill.plans.warehouse.star import Star


def audit_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Run eleven data quality checks and return the checked and failed row counts for each."""
    orders = sources["shop_orders"]
    items = sources["order_items"]
    counts_per_order = _count_rows_per_key(
        "order_id",
        orders=orders,
        items=items,
        payments=sources["order_payments"],
        reviews=sources["order_reviews"],
    )
    is_orphan = F.isnull("orders")
    order_checks = {
        "order_without_items": ("orders", F.isnull("items")),
        "order_without_payments": ("orders", F.isnull("payments")),
        "order_several_reviews": ("orders", F.col("reviews") > 1),
        "item_unknown_order": ("items", is_orphan),
        "payment_unknown_order": ("payments", is_orphan),
        "review_unknown_order": ("reviews", is_orphan),
    }
    has_invalid_date = parse_date_prefix("order_purchase_timestamp").isNull()
    products = dimensions.enrich_products(
        sources["products"], sources["category_translations"]
    )
    is_untranslated = F.isnotnull("product_category_name") & F.isnull(
        "product_category_name_english"
    )
    return union_all(
        [
            _summarize_checks(counts_per_order, order_checks),
            _summarize_checks(
                orders, {"order_bad_purchase_date": (F.lit(1), has_invalid_date)}
            ),
            _summarize_checks(
                products, {"product_untranslated": (F.lit(1), is_untranslated)}
            ),
            _count_orphans(
                "order_unknown_customer",
                orders,
                sources["shop_customers"],
                "customer_id",
            ),
            _count_orphans(
                "item_unknown_product", items, sources["products"], "product_id"
            ),
            _count_orphans(
                "item_unknown_seller", items, sources["sellers"], "seller_id"
            ),
        ]
    )


def _count_rows_per_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count each table's rows per key (null if it has none) in a single pre-aggregated shuffle."""
    tagged_dfs = (df.select(key, F.lit(1).alias(name)) for name, df in tables.items())
    return sum_by_key(union_all(tagged_dfs), [key])


def _count_orphans(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    key_counts = _count_rows_per_key(
        key, children=child_df, parents=parent_df.dropna(subset=key)
    )
    return _summarize_checks(
        key_counts, {check_name: ("children", F.isnull("parents"))}
    )


def _summarize_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column | str, Column]]
) -> DataFrame:
    """Return one row per check. Each check is a (source row count, failure condition) pair."""
    results = []
    for name, (row_count, is_failure) in checks.items():
        row_count = F.zeroifnull(row_count)
        rows_checked = F.zeroifnull(F.sum(row_count)).alias("rows_checked")
        rows_failed = F.zeroifnull(F.sum(F.when(is_failure, row_count))).alias(
            "rows_failed"
        )
        results.append(
            F.struct(F.lit(name).alias("check_name"), rows_checked, rows_failed)
        )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def payment_reconciliation(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Find and classify orders whose payment total differs from their item and freight total."""
    entries = [
        orders.select("order_id", F.lit(1).alias("placed")),
        payments.select("order_id", F.zeroifnull("payment_value").alias("paid")),
        items.select(
            "order_id", add_amounts("price", "freight_value").alias("ordered")
        ),
    ]
    totals = sum_by_key(union_all(entries), ["order_id"])
    paid = F.zeroifnull("paid").cast(MONEY_TYPE)
    ordered = F.zeroifnull("ordered").cast(MONEY_TYPE)
    finding_cases = [
        (F.isnull("paid"), "no_payments"),
        (F.isnull("ordered"), "no_items"),
        (paid > ordered, "overpaid"),
    ]
    return totals.filter(F.isnotnull("placed") & (paid != ordered)).select(
        "order_id",
        paid.alias("paid"),
        ordered.alias("ordered"),
        (paid - ordered).cast(MONEY_TYPE).alias("difference"),
        first_match(finding_cases).otherwise("underpaid").alias("finding"),
    )


def static_dimension_usage(star: Star) -> DataFrame:
    """Return the order count for every payment type and order status.

    A high count for a default member suggests unrecognized values in the source data.
    """
    foreign_keys = {
        "dim_payment_type": "primary_payment_type_sk",
        "dim_order_status": "order_status_sk",
    }
    orders = star.select("fact_orders", *foreign_keys.values())
    references = orders.toDF(*foreign_keys).unpivot(
        [], list(foreign_keys), "dimension", "member_sk"
    )
    counts = count_by_key(references, ["dimension", "member_sk"], "order_count")

    member_cols = ("member_sk", "member", "description")
    payment_types = dimensions.dim_payment_type(orders.sparkSession).toDF(*member_cols)
    statuses = dimensions.dim_order_status(orders.sparkSession)
    statuses = statuses.toDF(*member_cols, "is_completed", "is_canceled")
    all_members = union_all(
        df.withColumn("dimension", F.lit(name))
        for name, df in zip(foreign_keys, (payment_types, statuses), strict=True)
    )
    return all_members.join(counts, ["dimension", "member_sk"], "left").fillna(
        {"order_count": 0}
    )
