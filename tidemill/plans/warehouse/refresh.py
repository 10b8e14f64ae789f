"""Full refresh of the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.aggregates import table_row_counts
from tidemill.plans.warehouse import calendar, dimensions, facts, storage
from tidemill.plans.warehouse.extract import open_sources
from tidemill.plans.warehouse.star import StoredStar
from tidemill.sources.store import TableStore
from tidemill.workspace import run_concurrently


def refresh_warehouse(
    spark: SparkSession, source_path: str, target_path: str, buckets: int | None = None
) -> DataFrame:
    """Rebuild the six dimensions and two fact tables, and return each table's row count.

    All eight tables are replaced in one atomic commit. Readers see the previous snapshot until
    then, including if the job fails. Choose ``buckets`` so that a single task can process one
    bucket of the item fact table.
    """
    sources = open_sources(spark, source_path)
    store = TableStore(spark, target_path)
    with store.change() as transaction:
        # A full refresh reassigns all surrogate keys, which invalidates state from earlier loads.
        transaction.clear()
        storage.set_bucket_count(transaction, buckets)
        customers, products, sellers, *_ = run_concurrently(
            spark,
            lambda: transaction.replace(
                "dim_customer", dimensions.dim_customer(sources["shop_customers"])
            ),
            lambda: transaction.replace(
                "dim_product",
                dimensions.dim_product(
                    sources["products"], sources["category_translations"]
                ),
            ),
            lambda: transaction.replace(
                "dim_seller", dimensions.dim_seller(sources["sellers"])
            ),
            lambda: transaction.replace("dim_date", calendar.dim_date(sources)),
            lambda: transaction.replace(
                "dim_payment_type", dimensions.dim_payment_type(spark)
            ),
            lambda: transaction.replace(
                "dim_order_status", dimensions.dim_order_status(spark)
            ),
        )
        run_concurrently(
            spark,
            lambda: storage.append_orders(
                transaction, facts.fact_orders(sources, customers)
            ),
            lambda: storage.append_items(
                transaction,
                facts.fact_order_items(sources, customers, products, sellers),
                storage.find_bulk_orders(sources["order_items"]),
            ),
        )
    return table_row_counts(StoredStar(store.snapshot()).tables)


def open_warehouse(spark: SparkSession, path: str) -> StoredStar:
    """Open the latest warehouse snapshot for reporting."""
    return StoredStar(TableStore(spark, path).snapshot())
