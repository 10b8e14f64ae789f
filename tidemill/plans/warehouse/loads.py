"""Incremental loads that append to the warehouse without a full rebuild."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.choices import first_match
from tidemill.operators.aggregates import table_row_counts
from tidemill.operators.joins import lookup_size_aware
from tidemill.operators.ordering import number_rows
from tidemill.plans.warehouse import calendar, dimensions, facts, storage
from tidemill.plans.warehouse.star import StoredStar
from tidemill.sources.store import Change, TableStore
from tidemill.workspace import materialize, run_concurrently

_SURROGATE_KEYS = {
    "dim_customer": "customer_sk",
    "dim_product": "product_sk",
    "dim_seller": "seller_sk",
    "fact_orders": "order_sk",
    "fact_order_items": "order_item_sk",
}
# Metadata key for the load history: (load number, first available item key) pairs in load order.
_LOADS = "loads"


def run_incremental_load(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    target_path: str,
    load_no: int,
    buckets: int | None = None,
) -> DataFrame:
    """Load one period's source tables into the warehouse and return each table's row count.

    Surrogate keys for new dimension members, orders and items continue from each table's maximum.
    Existing rows are not updated, and a ``load_no`` that was already applied is skipped. New files
    are committed atomically, so readers never see a fact without its dimension rows. Only the
    initial load can set the number of ``buckets`` for the fact tables.
    """
    store = TableStore(spark, target_path)
    with store.change() as change:
        load_history = change.marks.get(_LOADS, [])
        if load_no not in dict(load_history):
            storage.set_bucket_count(change, buckets)
            key_tasks = (
                partial(_get_next_key, change, table) for table in _SURROGATE_KEYS
            )
            start_keys = dict(
                zip(_SURROGATE_KEYS, run_concurrently(spark, *key_tasks), strict=True)
            )
            _append_dimensions(spark, sources, change, start_keys)
            _append_facts(sources, change, start_keys)
            _require_contiguous_keys(spark, change)
            change.marks[_LOADS] = [
                *load_history,
                (load_no, start_keys["fact_order_items"]),
            ]
    return table_row_counts(StoredStar(store.snapshot()).tables)


def read_loaded_items(spark: SparkSession, target_path: str) -> DataFrame:
    """Read each item with the ``load_no`` that inserted it and its order's key and payment total."""
    snapshot = TableStore(spark, target_path).snapshot()
    loads_desc = reversed(snapshot.marks.get(_LOADS, []))
    load_no = first_match(
        (F.col("order_item_sk") >= start_key, number)
        for number, start_key in loads_desc
    )
    return storage.join_items_with_orders(
        snapshot, "order_sk", "total_payment_value"
    ).select(
        "order_item_sk",
        load_no.cast("int").alias("load_no"),
        *(
            "order_id",
            "order_item_id",
            "order_sk",
            "customer_sk",
            "product_sk",
            "seller_sk",
        ),
        *(
            "order_status_sk",
            "purchase_date_sk",
            "total_item_value",
            "total_payment_value",
        ),
    )


def _get_next_key(change: Change, table: str) -> int:
    if table not in change:
        return 1
    return (
        storage.read_full_table(change, table)
        .agg(F.max(_SURROGATE_KEYS[table]))
        .first()[0]
        or 0
    ) + 1


def _filter_new_rows(
    df: DataFrame, change: Change, table: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``key_cols`` values are not already in the table.

    Hashes of the first key column prefilter the table to candidate duplicates. When there are few,
    as is typical, neither the incoming rows nor the table are shuffled.
    """
    if table not in change:
        return df
    existing_df, id_hash = storage.read_full_table(change, table), F.xxhash64(
        key_cols[0]
    ).alias("id_hash")
    incoming_hashes, existing_hashes = (
        side.select(id_hash).distinct() for side in (df, existing_df)
    )
    common_hashes = materialize(incoming_hashes.join(existing_hashes, "id_hash"))
    if common_hashes.isEmpty():
        return df
    existing_df = existing_df.select(F.struct(*key_cols).alias("ids"), id_hash)
    existing_keys = (
        lookup_size_aware(existing_df, common_hashes, "id_hash", "left_semi")
        .select("ids")
        .distinct()
    )
    keyed_df = df.withColumn("ids", F.struct(*key_cols))
    return lookup_size_aware(
        keyed_df, materialize(existing_keys), "ids", "left_anti"
    ).drop("ids")


def _append_dimensions(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    change: Change,
    start_keys: Mapping[str, int],
) -> None:
    def append_members(entity: str, df: DataFrame) -> None:
        table = f"dim_{entity}"
        natural_key = f"{entity}_id"
        new_df = _filter_new_rows(df, change, table, [natural_key])
        change.append(
            table,
            number_rows(
                new_df, [natural_key], _SURROGATE_KEYS[table], start_keys[table]
            ),
        )

    dim_date = calendar.dim_date(sources)
    if "dim_date" in change:
        dim_date = calendar.merge_calendars(dim_date.union(change["dim_date"]))
    products = dimensions.enrich_products(
        sources["products"], sources["category_translations"]
    )
    run_concurrently(
        spark,
        partial(append_members, "customer", sources["shop_customers"]),
        partial(append_members, "product", products),
        partial(append_members, "seller", sources["sellers"]),
        partial(change.replace, "dim_date", dim_date),
        partial(change.replace, "dim_payment_type", dimensions.dim_payment_type(spark)),
        partial(change.replace, "dim_order_status", dimensions.dim_order_status(spark)),
    )


def _append_facts(
    sources: Mapping[str, DataFrame], change: Change, start_keys: Mapping[str, int]
) -> None:
    orders = _filter_new_rows(
        sources["shop_orders"], change, "fact_orders", ["order_id"]
    )
    child_tables = {
        name: sources[name]
        for name in ("order_payments", "order_items", "order_reviews")
    }
    new_sources = {"shop_orders": orders, **child_tables}
    storage.append_orders(
        change,
        facts.fact_orders(
            new_sources, change["dim_customer"], start_keys["fact_orders"]
        ),
    )

    table = "fact_order_items"
    items = _filter_new_rows(
        sources["order_items"], change, table, ["order_id", "order_item_id"]
    )
    lookup_tables = (
        change[name] for name in ("fact_orders", "dim_product", "dim_seller")
    )
    bulk_orders = storage.find_bulk_orders(sources["order_items"])
    new_items = facts.build_item_facts(
        items,
        *lookup_tables,
        start_keys[table],
        storage.choose_order_join(change, bulk_orders),
    )
    storage.append_items(change, new_items, bulk_orders)


def _require_contiguous_keys(spark: SparkSession, change: Change) -> None:
    """Validate before committing that each table's row count equals its maximum surrogate key."""

    def validate_keys(table: str, key: str) -> None:
        df = storage.read_full_table(change, table)
        row_count, max_key = df.agg(F.count("*"), F.zeroifnull(F.max(key))).first()
        if row_count != max_key:
            raise RuntimeError(
                f"{table} would have {row_count} rows, but keys up to {max_key}."
            )

    run_concurrently(
        spark,
        *(partial(validate_keys, table, key) for table, key in _SURROGATE_KEYS.items()),
    )
