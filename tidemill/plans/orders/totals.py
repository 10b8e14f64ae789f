"""Running totals over the order feed.

These are streaming aggregations without a watermark, so late-arriving orders are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.plans.orders.validation import (
    accepted_orders,
    filter_completed_files,
    validate,
    with_order_time,
)
from tidemill.sources.store import TableStore
from tidemill.streaming.totals import StoredTotals

_FILE_PARTITIONS = 16


class FileAudit:
    """Per-file counts of order lines read, rejected at each validation stage and accepted."""

    def __init__(self, spark: SparkSession, target: str):
        keys = ["file_name"]
        partition = F.pmod(F.xxhash64("file_name"), _FILE_PARTITIONS)
        self._table = StoredTotals(
            TableStore(spark, target), "file_audit", keys, partition
        )

    def follow(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates the counts. A file may span micro-batches."""
        is_data = F.col("line_no") > 1
        stage = F.col("stage")
        by_file = validate(filter_completed_files(lines)).groupBy("file_name")
        counts = by_file.agg(
            F.min("arrived_at").alias("first_arrived_at"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & (stage == "schema")).alias("schema_rejects"),
            F.count_if(is_data & (stage == "rules")).alias("rule_rejects"),
            F.count_if(is_data & stage.isNull()).alias("accepted"),
        )
        return self._table.follow(counts, every)

    def read(self) -> DataFrame:
        """Return the current audit counts."""
        return self._table.read()


class DailySales:
    """Accepted order totals by order day and product. Late orders update their original day."""

    def __init__(self, spark: SparkSession, target: str):
        keys = ["order_day", "product"]
        month = F.year("order_day") * 100 + F.month("order_day")
        self._table = StoredTotals(
            TableStore(spark, target), "daily_sales", keys, month
        )

    def follow(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates the totals. Unparseable dates group under null."""
        order_day = F.col("order_time").cast("date")
        orders = with_order_time(accepted_orders(lines))
        sales = orders.groupBy(order_day.alias("order_day"), "product").agg(
            F.count("*").alias("order_lines"),
            F.sum("quantity").alias("units"),
            F.sum("price").alias("revenue"),
            F.count_if(F.col("arrived_at").cast("date") > order_day).alias(
                "late_lines"
            ),
        )
        return self._table.follow(sales, every)

    def read(self) -> DataFrame:
        """Return the current sales totals."""
        return self._table.read()
