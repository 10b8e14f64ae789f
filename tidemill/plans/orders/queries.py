"""Order feed jobs that read the ``order_feed`` folder of the landing table."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.frames import spread, union_all
from tidemill.plans.orders import flows, validation
from tidemill.plans.orders.buyers import frequent_buyers
from tidemill.plans.orders.totals import DailySales, FileAudit
from tidemill.sources.landing import read_landed_lines, stream_landed_lines
from tidemill.sources.store import TableStore
from tidemill.streaming.topics import FolderTopic
from tidemill.workspace import new_scratch_path

_FOLDER = "order_feed"


def _read_data_lines(spark: SparkSession, tables: str) -> DataFrame:
    return validation.data_lines(read_landed_lines(spark, tables, _FOLDER))


def _read_order_feed(spark: SparkSession, tables: str) -> DataFrame:
    lines = stream_landed_lines(spark, tables, _FOLDER)
    return spread(lines, scan=read_landed_lines(spark, tables, _FOLDER))


def _run_producer(spark: SparkSession, tables: str) -> FolderTopic:
    topic = FolderTopic(spark, new_scratch_path(spark, "order-topic"))
    store = TableStore(spark, new_scratch_path(spark, "order-producer"))
    flows.start_producer(
        _read_order_feed(spark, tables), topic, store
    ).awaitTermination()
    return topic


def _run_producer_and_consumer(spark: SparkSession, tables: str) -> str:
    target = new_scratch_path(spark, "dated-orders")
    flows.start_consumer(_run_producer(spark, tables), target).awaitTermination()
    return target


def order_feed_schema_check(spark: SparkSession, tables: str) -> DataFrame:
    """Write typed orders and malformed lines to separate tables, and return their union."""
    schema_split = validation.split_by_schema(_read_data_lines(spark, tables))
    outputs = schema_split.select("line_id", "reason", *validation.ORDER_FIELDS)
    store = TableStore(spark, new_scratch_path(spark, "order-schema-check"))
    return union_all(store.deliver(outputs, "orders", "malformed_lines"))


def order_feed_rule_check(spark: SparkSession, tables: str) -> DataFrame:
    """Write orders that pass and fail the business rules to separate tables; return their union."""
    rule_split = validation.split_by_rules(
        validation.split_by_schema(_read_data_lines(spark, tables)).passed
    )
    outputs = rule_split.select("line_id", "order_id", "passed", "failed_rules")
    store = TableStore(spark, new_scratch_path(spark, "order-rule-check"))
    return union_all(store.deliver(outputs, "passing_orders", "failing_orders"))


def order_feed_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each well-formed order's date string, in any supported format, into ``order_time``."""
    orders = validation.split_by_schema(_read_data_lines(spark, tables)).passed
    timestamped_orders = validation.with_order_time(orders)
    return timestamped_orders.select("line_id", "order_date", "layout", "order_time")


def order_stream_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Run only the producer, and return the messages on its topic."""
    return _run_producer(spark, tables).messages()


def order_stream_consume(spark: SparkSession, tables: str) -> DataFrame:
    """Run the producer and consumer, and return message statistics per date partition."""
    return flows.build_folder_report(spark, _run_producer_and_consumer(spark, tables))


def order_stream_to_dated_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Run the producer and consumer, and return the orders written to the date partitions."""
    return flows.read_stored_orders(spark, _run_producer_and_consumer(spark, tables))


def order_stream_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Run streaming validation on the feed, and return the quarantined lines."""
    store = TableStore(spark, new_scratch_path(spark, "order-triage"))
    flows.start_validation(_read_order_feed(spark, tables), store).awaitTermination()
    return store.read(flows.QUARANTINE)


def order_stream_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the feed, and return the cumulative audit totals for each order file."""
    audit = FileAudit(spark, new_scratch_path(spark, "order-audit"))
    audit.follow(_read_order_feed(spark, tables)).awaitTermination()
    return audit.read()


def order_stream_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the feed, and return sales aggregated by order date and product."""
    sales = DailySales(spark, new_scratch_path(spark, "order-sales"))
    sales.follow(_read_order_feed(spark, tables)).awaitTermination()
    return sales.read()


def order_stream_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Return the accepted lines, deduplicated within each arrival date."""
    target = new_scratch_path(spark, "distinct-orders")
    flows.start_dedupe(_read_order_feed(spark, tables), target).awaitTermination()
    return flows.read_deduplicated_orders(spark, target)


def approx_frequent_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the emails that appear on at least 0.5% of accepted orders, by approximate count."""
    return frequent_buyers(validation.accepted_orders(_read_data_lines(spark, tables)))
