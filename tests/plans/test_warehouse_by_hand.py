"""Test reports and audits on a small synthetic dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import append_rows, assert_same_rows, collect_tuples
from tidemill.plans.warehouse import queries, reports
from tidemill.plans.warehouse.star import VirtualStar
from tidemill.sources.tables import Tables

PRODUCTS = [("p2", "dois", 0.0, 7.0, 2.0, 0.0), ("p1", "um"), ("p3", "tres")]
TRANSLATIONS = [("um", "one"), ("dois", "two")]


def money(amount):
    return None if amount is None else Decimal(amount)


def item(order_id, item_number, product_id, seller_id, price, freight):
    return (
        order_id,
        item_number,
        product_id,
        seller_id,
        None,
        money(price),
        money(freight),
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write source tables with zero-value, late, null-amount and canceled orders, plus a tie at 300."""
    folder = tmp_path_factory.mktemp("shop")
    payments = [
        ("o1", 1, "credit_card", 1, 0),
        ("o2", 1, "credit_card", 3, 600),
        ("o2", 2, "voucher", 1, 400),
        ("o3", 1, "boleto", 1, 300),
        ("o4", 1, "boleto", 2, 300),
        ("o5", 1, "voucher", None, None),
    ]
    rows_by_table = {
        "shop_orders": [
            (
                "o1",
                "c1",
                "delivered",
                "2024-01-06",
                None,
                None,
                "2024-01-10",
                "2024-01-12",
            ),
            (
                "o2",
                "c2",
                "delivered",
                "2024-04-01",
                None,
                None,
                "2024-04-11",
                "2024-04-02",
            ),
            ("o3", "c3", "shipped", "2024-07-07"),
            (
                "o4",
                "c4",
                "delivered",
                "2024-07-08",
                None,
                None,
                "2024-07-13",
                "2024-07-13",
            ),
            ("o5", "c5", "Weird", "2024-10-01"),
            ("o6", "nobody", "canceled", "2024-04-02"),
        ],
        "order_items": [
            item("o1", 1, "p1", "s1", 0, 0),
            item("o2", 1, "p1", "s1", 400, 50),
            item("o2", 2, "p2", "s2", 400, 50),
            item("o3", 1, "p3", "s3", 400, 0),
            item("o5", 1, "p2", "s2", None, 10),
            item("o6", 1, "p1", "nobody", 999, 1),
        ],
        "order_payments": [(*payment, money(value)) for *payment, value in payments],
        "order_reviews": [
            (1, "o1", 1),
            (2, "o1", 5),
            (3, "o2", 2),
            (4, "o4", 4),
            (5, "lost", 1),
        ],
        "shop_customers": [
            ("c1", "Ada", "Elm", "SP"),
            ("c2", "Ada", "Elm", "SP"),
            ("c3", "Bo", "Oak", "RJ"),
            ("c4", "Cy", "Ash", "MG"),
            ("c5", "Dee", "Yew", "BA"),
        ],
        "sellers": [("s1", "Elm", "SP"), ("s2", "Oak", "RJ"), ("s3", "Ash", "RJ")],
        "products": PRODUCTS,
        "category_translations": TRANSLATIONS,
    }
    for name, rows in rows_by_table.items():
        append_rows(folder, name, rows)
    return str(folder)


EXPECTED_ORDERED = {
    "monthly_sales": [
        (2024, 1, "January", 1, 0, 0, 1),
        (2024, 4, "April", 1, 1000, 1000, 2),
        (2024, 7, "July", 2, 600, 300, 1),
        (2024, 10, "October", 1, None, None, 1),
    ],
    "quarterly_growth": [
        (2024, 1, 0, None),
        (2024, 2, 1000, None),
        (2024, 3, 600, -40.0),
        (2024, 4, None, None),
    ],
    "customer_tiers": [
        ("High Value", 1, 1000, 1000),
        ("Medium Value", 2, 300, 600),
        ("Low Value", 1, None, None),
    ],
    "state_revenue": [
        ("SP", 2, 1000, 500),
        ("MG", 1, 300, 300),
        ("RJ", 1, 300, 300),
        ("BA", 1, None, None),
    ],
    "seller_state_delivery": [("RJ", 1, 10.0, 2.0), ("SP", 2, 7.0, 3.5)],
    "payment_mix": [
        ("Credit Card", 2, 1000, 500, 2.0),
        ("Boleto Bancario", 2, 600, 300, 1.5),
        ("Not Defined", 1, None, None, None),
    ],
}
EXPECTED_UNORDERED = {
    "weekend_sales": [("Weekend", 2, 300, 150), ("Weekday", 3, 1300, 650)],
    "lateness_vs_reviews": [("On Time", 2, 4.5, 4.5), ("Late", 1, 2.0, 10.0)],
    "seller_monthly_growth": [
        ("s1", 2024, 1, 0, None),
        ("s1", 2024, 4, 400, None),
        ("s2", 2024, 4, 400, None),
        ("s2", 2024, 10, None, None),
        ("s3", 2024, 7, 400, None),
    ],
    "payment_reconciliation": [
        ("o2", 1000, 900, 100, "overpaid"),
        ("o3", 300, 400, -100, "underpaid"),
        ("o4", 300, 0, 300, "no_items"),
        ("o5", 0, 10, -10, "underpaid"),
        ("o6", 0, 1000, -1000, "no_payments"),
    ],
    "warehouse_source_audit": [
        ("order_without_items", 6, 1),
        ("order_without_payments", 6, 1),
        ("order_several_reviews", 6, 1),
        ("order_bad_purchase_date", 6, 0),
        ("order_unknown_customer", 6, 1),
        ("item_unknown_order", 6, 0),
        ("item_unknown_product", 6, 0),
        ("item_unknown_seller", 6, 1),
        ("payment_unknown_order", 6, 0),
        ("review_unknown_order", 5, 1),
        ("product_untranslated", 3, 1),
    ],
    "dim_product": [
        (1, "p1", "um", "one", *[None] * 7),
        (2, "p2", "dois", "two", None, 7, 2, 0.0, None, None, None),
        (3, "p3", "tres", *[None] * 8),
    ],
}
EXPECTED_WITH_CUTOFF_TIES = {
    "top_customers": [
        ("Ada", "Elm", "SP", 2, 1000, 3.5),
        ("Bo", "Oak", "RJ", 1, 300, None),
    ],
    "top_categories": [("one", 2, 400, 200, 50)],
    "top_sellers": [("s1", "Elm", "SP", 2, 400, 200), ("s2", "Oak", "RJ", 2, 400, 400)],
}


@pytest.mark.parametrize("name", [*EXPECTED_ORDERED, *EXPECTED_UNORDERED])
def test_query_returns_expected_rows(spark, shop, name):
    expected = (EXPECTED_ORDERED | EXPECTED_UNORDERED)[name]
    assert_same_rows(
        getattr(queries, name)(spark, shop), expected, ordered=name in EXPECTED_ORDERED
    )


@pytest.mark.parametrize("name", EXPECTED_WITH_CUTOFF_TIES)
def test_top_k_breaks_cutoff_ties_by_ascending_name(spark, shop, name):
    expected = EXPECTED_WITH_CUTOFF_TIES[name]
    actual_df = reports.REPORTS[name](VirtualStar(Tables(spark, shop)), k=len(expected))
    assert_same_rows(actual_df, expected, ordered=True)


def test_daily_activity_counts_each_date_role(spark, shop):
    counts_by_date = {
        day: counts
        for day, *counts in collect_tuples(queries.daily_order_activity(spark, shop))
    }
    assert len(counts_by_date) == 10
    assert counts_by_date[date(2024, 4, 2)] == [1, 0, 0, 0, 1, 0, 0, 0]
    assert counts_by_date[date(2024, 7, 13)] == [0, 0, 0, 1, 1, 0, 0, 0]


def test_unknown_values_map_to_default_dimension_members(spark, shop):
    usage = dict(
        queries.static_dimension_usage(spark, shop)
        .select("member", "order_count")
        .collect()
    )
    expected = {"credit_card": 2, "boleto": 2, "not_defined": 2}
    expected |= {"delivered": 3, "shipped": 1, "canceled": 1, "processing": 1}
    assert (
        len(usage) == 13 and {member: n for member, n in usage.items() if n} == expected
    )


def test_minimum_order_and_item_thresholds_are_inclusive(spark, tmp_path):
    orders = [
        (
            f"o{n}",
            "c1",
            "delivered",
            "2024-01-01",
            None,
            None,
            f"2024-01-{13 if n < 5 else 3}",
            "2024-01-05",
        )
        for n in range(50)
    ]
    orders += [(f"o{n}", "c2", "delivered", "2024-02-01") for n in range(50, 99)]
    items = [
        item(f"o{min(n // 2, 98)}", n, f"p{1 + n // 100}", "s1", 1, 0)
        for n in range(199)
    ]
    append_rows(tmp_path, "shop_orders", orders)
    append_rows(tmp_path, "order_items", items)
    append_rows(
        tmp_path, "order_reviews", [(n, f"o{n}", 4 if n < 50 else 1) for n in range(99)]
    )
    append_rows(
        tmp_path,
        "shop_customers",
        [("c1", "Ada", "Elm", "SP"), ("c2", "Bo", "Oak", "RJ")],
    )
    append_rows(tmp_path, "products", PRODUCTS)
    append_rows(tmp_path, "category_translations", TRANSLATIONS)

    assert_same_rows(
        queries.late_delivery_by_state(spark, tmp_path), [("SP", 50, 5, 10.0, 3.0, 4.0)]
    )
    assert_same_rows(
        queries.lowest_rated_categories(spark, tmp_path), [("one", 100, 100, 4.0, 3.0)]
    )
    expected_growth = [("s1", 2024, 1, 100, None), ("s1", 2024, 2, 99, -1.0)]
    assert_same_rows(queries.seller_monthly_growth(spark, tmp_path), expected_growth)
