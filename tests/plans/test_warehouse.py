from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    split_into_batches,
    executed_plan,
    final_plan,
    uncommit_last_batch,
    create_df,
    walk_plan,
    run_sql,
    settings,
    collect_tuples,
)
from tidemill.plans.statements import load_sql_statement
from tidemill.plans.warehouse import queries
from tidemill.plans.warehouse.extract import KEYS
from tidemill.plans.warehouse.loads import run_incremental_load, read_loaded_items
from tidemill.plans.warehouse.order_stream import OrderFacts
from tidemill.plans.warehouse.refresh import open_warehouse, refresh_warehouse
from tidemill.plans.warehouse.reports import REPORTS
from tidemill.sources.store import Change
from tidemill.sources.tables import SCHEMAS

UNORDERED_REPORTS = {"weekend_sales", "lateness_vs_reviews"}
DIMENSIONS = ["dim_date", "dim_customer", "dim_product", "dim_seller"]
TABLES = [*DIMENSIONS, "fact_orders", "fact_order_items"]
OTHER_QUERIES = [
    "static_dimension_usage",
    "order_payment_rollup",
    "order_item_rollup",
    "order_delivery_metrics",
    "seller_monthly_growth",
    "daily_order_activity",
    "payment_reconciliation",
    "warehouse_source_audit",
    "review_score_regression",
]


def sql(name):
    return load_sql_statement("warehouse", name)


def fact_partitions_read(df):
    scans = (
        node for node in walk_plan(executed_plan(df)) if "tidemill_" in node.nodeName()
    )
    return [scan.metrics().apply("numPartitions").value() for scan in scans]


@pytest.fixture(scope="module")
def refreshed(spark, tables, small_tables, tmp_path_factory):
    """Refresh a warehouse first built from other sources; return its path and reported row counts."""
    target = str(tmp_path_factory.mktemp("warehouse"))
    refresh_warehouse(spark, small_tables, target)
    return target, dict(collect_tuples(refresh_warehouse(spark, tables, target)))


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    amount = Decimal(10)
    orders = [
        (
            "a",
            "c1",
            "delivered",
            "2024-01-15 09:00",
            None,
            "",
            "2024-02-10 23:00",
            "2024-2-10",
        ),
        ("b", "nobody", "Delivered", "2024-02-30"),
        ("c", None, None, "2024-01-20", None, None, "2024-01-19", "2024-01-18"),
        ("d", "c1", "canceled", "2024-01-20"),
    ]
    payments = [
        ("a", 1, "voucher", 1, 3 * amount),
        ("a", 2, "voucher", 1, 3 * amount),
        ("a", 3, "credit_card", 6, 4 * amount),
        ("b", None, "boleto", None, None),
        ("d", None, "boleto", 1, amount),
        ("d", 2, None, 1, amount),
        ("d", 2, "voucher", 1, amount),
        ("orphan", 1, "cash", 1, amount),
    ]
    items = [("a", 1, "p1", "s1", None, amount, None)] * 2 + [
        ("orphan", 1, None, "nobody")
    ]
    products = [("p1", "x", 0.0, float("nan"), 3e9, 0.0), ("p2", None, 0.5, -2.9)]
    append_rows(folder, "shop_orders", orders)
    append_rows(folder, "order_payments", payments)
    append_rows(folder, "order_items", items)
    append_rows(folder, "order_reviews", [(1, "a", 5), (2, "a", None), (3, "c", 2)])
    append_rows(folder, "shop_customers", [("c1",)])
    append_rows(folder, "sellers", [("s1",)])
    append_rows(folder, "products", products)
    append_rows(folder, "category_translations", [])
    return str(folder)


@pytest.mark.parametrize("name", [*TABLES, *REPORTS, *OTHER_QUERIES])
def test_query_matches_sql(spark, tables, name):
    ordered = name in REPORTS.keys() - UNORDERED_REPORTS
    assert_matches_sql(
        getattr(queries, name)(spark, tables), tables, sql(name), ordered
    )


@pytest.mark.parametrize(
    "name", ["dim_product", "fact_order_items", "warehouse_source_audit"]
)
def test_query_matches_sql_on_edge_cases(spark, odd_tables, name):
    assert_matches_sql(getattr(queries, name)(spark, odd_tables), odd_tables, sql(name))


def test_fact_orders_handles_edge_cases(spark, odd_tables):
    columns = """order_id customer_sk order_status_sk primary_payment_type_sk total_payment_value
        num_payment_methods total_freight_value shipping_days is_late_delivery review_score"""
    expected = [
        ("a", 1, 1, 1, 100, 3, None, 26, 0, None),
        ("b", None, 6, 5, None, 0, 0, None, 0, None),
        ("c", None, 6, 5, 0, 0, 0, -1, 1, 2),
        ("d", 1, 3, 3, 30, 2, 0, None, 0, None),
    ]
    assert_same_rows(
        queries.fact_orders(spark, odd_tables).select(*columns.split()), expected
    )


def test_dim_date_extends_through_first_day_of_next_month(spark, odd_tables):
    date_keys = sorted(
        key for key, *_ in collect_tuples(queries.dim_date(spark, odd_tables))
    )
    assert (date_keys[:2], date_keys[-1], len(date_keys)) == (
        [-1, 20240101],
        20240301,
        62,
    )


def test_refresh_stores_and_counts_all_eight_tables(spark, tables, refreshed):
    target, row_counts = refreshed
    assert set(row_counts) == {*TABLES, "dim_payment_type", "dim_order_status"}
    for name, stored_df in open_warehouse(spark, target).tables.items():
        expected = run_sql(tables, sql(name))
        assert_same_rows(stored_df.drop("purchase_year"), expected)
        assert row_counts[name] == len(expected)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_stored_warehouse(spark, tables, refreshed, name):
    assert_matches_sql(
        REPORTS[name](open_warehouse(spark, refreshed[0])), tables, sql(name)
    )


def test_stored_facts_are_pruned_by_purchase_year(spark, refreshed):
    facts_df = (
        open_warehouse(spark, refreshed[0])
        .tables["fact_orders"]
        .filter("purchase_year = 2023")
    )
    date_range_df = facts_df.agg(F.min("purchase_date_sk"), F.max("purchase_date_sk"))
    assert fact_partitions_read(date_range_df) == [1]
    assert collect_tuples(date_range_df) == [(20230101, 20231231)]


@pytest.mark.parametrize(
    "name",
    ["seller_state_delivery", "lowest_rated_categories", "shipping_route_report"],
)
@pytest.mark.parametrize("days", [None, "is_weekend = 0"])
def test_stored_facts_are_joined_without_shuffle(spark, refreshed, name, days):
    warehouse = open_warehouse(spark, refreshed[0])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            REPORTS[name](warehouse.during(days) if days else warehouse)
        )
    joins = (node for node in walk_plan(plan) if node.nodeName().endswith("Join"))
    [fact_join] = (node for node in joins if "order_id" in node.leftKeys().toString())
    node_names = [node.nodeName() for node in walk_plan(fact_join)]
    assert sum(
        node_name.startswith("Scan") for node_name in node_names
    ) == 2 + 2 * bool(days)
    assert "Exchange" not in node_names and "Broadcast" not in fact_join.nodeName()


def test_date_filter_prunes_fact_partitions(spark, refreshed):
    warehouse = open_warehouse(spark, refreshed[0])
    route_report = REPORTS["shipping_route_report"]
    q2_df = route_report(
        warehouse.during("full_date BETWEEN '2023-04-01' AND '2023-06-30'")
    )
    assert (
        fact_partitions_read(q2_df) == [1, 1]
        and min(fact_partitions_read(route_report(warehouse))) > 3
    )
    assert q2_df.count() > 0
    assert_same_rows(
        q2_df, route_report(warehouse).filter("year = 2023 AND quarter = 2")
    )
    assert_same_rows(
        route_report(warehouse.during("year = 0")),
        route_report(warehouse).filter("year = 0"),
    )


def test_bulk_order_is_excluded_from_buckets_and_counted_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidemill.plans.warehouse.storage.BULK_ORDER_ITEMS", 10)
    target = str(tmp_path / "warehouse")
    amount = Decimal(2)
    rows_by_table = {
        "shop_orders": [
            (
                "bulk",
                "c",
                "delivered",
                "2024-01-01",
                None,
                None,
                "2024-01-11",
                "2024-01-05",
            ),
            ("small", "c", "delivered", "2024-03-01", None, None, "2024-03-04"),
        ],
        "order_items": [("bulk", n, None, f"s{n % 3}", None, amount) for n in range(30)]
        + [("small", 1, None, "s0", None, amount, amount)],
        "shop_customers": [("c", None, None, "RJ")],
        "sellers": [("s0", None, "SP"), ("s1", None, "SP")],
    }
    for name in KEYS:
        append_rows(tmp_path, name, rows_by_table.get(name, []))
    row_counts = dict(
        collect_tuples(refresh_warehouse(spark, str(tmp_path), target, buckets=2))
    )
    warehouse = open_warehouse(spark, target)
    assert (len(row_counts), row_counts["fact_order_items"]) == (8, 31)
    assert warehouse.stored["fact_order_items"].count() == 1
    expected = [
        (2024, 1, "SP", "RJ", 21, 42, 2, 2, 1, 6.5),
        (2024, 1, None, "RJ", 10, 20, None, 1, 1, 10.0),
    ]
    assert_same_rows(
        REPORTS["shipping_route_report"](warehouse.during("year = 2024")), expected
    )


def test_failed_refresh_preserves_existing_warehouse(spark, refreshed, tmp_path):
    target, row_counts = refreshed
    append_rows(tmp_path, "sellers", [("the only source that is there",)])
    with pytest.raises(AnalysisException):
        refresh_warehouse(spark, str(tmp_path), target)
    assert (
        open_warehouse(spark, target).tables["dim_seller"].count()
        == row_counts["dim_seller"]
    )


def test_report_on_source_tables_prunes_unused_columns(spark, small_tables):
    plan = final_plan(queries.weekend_sales(spark, small_tables))
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(18,2)>" in plan
    assert plan.count("FileScan") == 2
    assert "order_approved_at" not in plan


def test_streamed_order_facts_match_full_rebuild(spark, tables):
    streamed_df = queries.order_facts_stream_upsert(spark, tables)
    assert_matches_sql(streamed_df, tables, sql("streamed_order_facts"))


def test_order_facts_handle_out_of_order_data_and_restart(
    spark, small_tables, tmp_path
):
    source = tmp_path / "source"
    target = tmp_path / "facts"
    table_names = ("shop_orders", "order_payments", "order_items", "order_reviews")
    for batch in zip(
        *(split_into_batches(small_tables, name, 2) for name in table_names)
    ):
        for name, rows in zip(table_names, batch):
            append_parquet_file(source, name, rows)
        OrderFacts(spark, target).follow(str(source)).awaitTermination()
        uncommit_last_batch(target / "checkpoint")
    assert_matches_sql(
        OrderFacts(spark, target).read(), small_tables, sql("streamed_order_facts")
    )


def test_incremental_load_after_refresh_preserves_surrogate_keys(
    spark, odd_tables, tmp_path
):
    target = str(tmp_path / "warehouse")
    amount = Decimal(10)
    refresh_warehouse(spark, odd_tables, target)
    files_before = set(
        open_warehouse(spark, target).tables["fact_order_items"].inputFiles()
    )
    rows_by_table = {
        "shop_orders": [("a", "c1"), ("0", "c0", "delivered", "2025-01-02")],
        "order_items": [
            ("a", 1, "p1"),
            ("0", 1, "p0", "s1", None, amount),
            ("c", 1, "p2"),
        ],
        "order_payments": [("0", 1, "voucher", 1, amount)],
        "shop_customers": [("c1",), ("c0",)],
        "products": [("p0",)],
    }
    sources = {
        name: create_df(spark, schema, rows_by_table.get(name, []))
        for name, schema in SCHEMAS.items()
    }
    row_counts, rerun_counts = (
        dict(collect_tuples(run_incremental_load(spark, sources, target, 1)))
        for _ in range(2)
    )
    assert row_counts == rerun_counts and (
        row_counts["fact_orders"],
        row_counts["dim_date"],
    ) == (5, 366 + 32 + 1)

    expected_new_items = [
        (4, 1, "0", 1, 5, 2, 3, 1, 1, 20250102, 10, 10),
        (5, 1, "c", 1, 3, None, 2, None, 6, 20240120, 0, 0),
    ]
    items_df = read_loaded_items(spark, target)
    assert_same_rows(items_df.filter("load_no = 1"), expected_new_items)
    existing_keys_df = items_df.filter("load_no IS NULL").select(
        "order_item_sk", "order_sk", "product_sk"
    )
    assert_same_rows(existing_keys_df, [(1, 1, 1), (2, 1, 1), (3, None, None)])
    assert files_before < set(
        open_warehouse(spark, target).tables["fact_order_items"].inputFiles()
    )


@pytest.mark.parametrize("bulk_items", [2, 100])
def test_new_items_shuffle_once_after_sort_and_never_on_read(
    spark, tmp_path, monkeypatch, bulk_items
):
    rows_by_table = {
        "shop_orders": [("a", None, "delivered", "2025-01-02"), ("b",)],
        "order_items": [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("orphan", 1)],
    }
    sources = {
        name: create_df(spark, schema, rows_by_table.get(name, []))
        for name, schema in SCHEMAS.items()
    }
    target = str(tmp_path / "warehouse")
    appended_dfs = {}

    def spy_on_append(change, name, df, *layout, original_append=Change.append):
        appended_dfs[name] = df
        original_append(change, name, df, *layout)

    monkeypatch.setattr(Change, "append", spy_on_append)
    monkeypatch.setattr("tidemill.plans.warehouse.storage.BULK_ORDER_ITEMS", bulk_items)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_incremental_load(spark, sources, target, 1, buckets=3)
        items_df = read_loaded_items(spark, target).select("order_item_sk", "order_sk")
        assert_same_rows(items_df, [(1, 1), (2, 1), (3, 1), (4, 2), (5, None)])
        if bulk_items == 100:
            assert "Exchange" not in final_plan(items_df)
            with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
                assert (
                    final_plan(appended_dfs["fact_order_items"].select("*")).count(
                        "Exchange"
                    )
                    == 1
                )
