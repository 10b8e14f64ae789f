"""Streaming upserts of order facts from orders, payments, items and reviews.

The four streams are unioned and aggregated by order ID, and the result is independent of arrival
order. No stream-stream join or watermark is needed: a child row that arrives before its order is
held in the aggregation state, and data that arrives months late is still counted. The table is
partitioned by purchase month, and each micro-batch writes only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.numbers import MONEY_TYPE, add_amounts
from tidemill.operators.frames import union_all
from tidemill.plans.warehouse.facts import build_order_headers
from tidemill.sources.store import TableStore
from tidemill.sources.tables import BATCH_BYTES, stream_table
from tidemill.streaming.totals import StoredTotals

# Columns grouped by the aggregate function applied to them per order.
_FIRST_VALUE_COLUMNS = ("order_status_sk", "purchase_date_sk")
_MAX_COLUMNS = ("has_payments", "max_installments")
_SUM_COLUMNS = {
    "total_payment_value": MONEY_TYPE,
    "total_order_value": MONEY_TYPE,
    "num_items": "int",
}


class OrderFacts:
    """A stored table with one row per order, updated as source files arrive."""

    def __init__(self, spark: SparkSession, target_path: str):
        self._spark = spark
        purchase_month = F.floor(F.col("purchase_date_sk") / 100)
        self._table = StoredTotals(
            TableStore(spark, target_path), "order_facts", ["order_id"], purchase_month
        )

    def follow(
        self, source_path: str, every: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start a streaming upsert from the four source tables, resuming from the checkpoint."""
        orders, payments, items, reviews = (
            stream_table(self._spark, source_path, name, batch_bytes)
            for name in (
                "shop_orders",
                "order_payments",
                "order_items",
                "order_reviews",
            )
        )
        streams = [
            build_order_headers(orders, ["purchase_date_sk"]).drop("customer_id"),
            payments.select(
                "order_id",
                F.lit(True).alias("has_payments"),
                F.col("payment_value").alias("total_payment_value"),
                F.col("payment_installments").alias("max_installments"),
            ),
            items.select(
                "order_id",
                add_amounts("price", "freight_value").alias("total_order_value"),
                F.lit(1).alias("num_items"),
            ),
            reviews.select("order_id", "review_seq", "review_score"),
        ]
        return self._table.follow(_aggregate_order_facts(union_all(streams)), every)

    def read(self) -> DataFrame:
        """Return the facts for all orders ingested so far, with the same values as a full refresh."""
        return self._table.read()


def _aggregate_order_facts(events: DataFrame) -> DataFrame:
    totals = events.groupBy("order_id").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in _FIRST_VALUE_COLUMNS),
        *(F.max(name).alias(name) for name in _MAX_COLUMNS),
        *(
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in _SUM_COLUMNS.items()
        ),
        F.max_by("review_score", "review_seq").alias("review_score"),
    )
    payment_columns = (
        F.when(F.col("has_payments"), F.col(name)).otherwise(0).alias(name)
        for name in ("total_payment_value", "max_installments")
    )
    item_columns = (
        F.zeroifnull(name).alias(name) for name in ("total_order_value", "num_items")
    )
    return totals.filter(F.isnotnull("order_status_sk")).select(
        "order_id",
        *_FIRST_VALUE_COLUMNS,
        *payment_columns,
        *item_columns,
        "review_score",
        F.isnotnull("review_score").cast("int").alias("has_review"),
    )
