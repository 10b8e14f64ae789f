"""Streaming queries that move orders from incoming files through a topic into date partitions.

The producer and consumer share only the topic, and each resumes from its own checkpoint.
"""

import hashlib
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.dates import clock_text
from tidemill.functions.numbers import shortest_text
from tidemill.operators.frames import route
from tidemill.plans.orders.validation import (
    ORDER_FIELDS,
    accepted_orders,
    data_lines,
    validate,
)
from tidemill.sources.intake import FileIntake
from tidemill.sources.store import Change, TableStore
from tidemill.streaming.batches import BATCH_ID_KEY, cached, interval, store_batches
from tidemill.streaming.dated_folders import (
    DATE_PARTITION_FORMATS,
    read_dated_folders,
    write_dated_folders,
)
from tidemill.streaming.dedupe import DailyDeduplicator
from tidemill.streaming.polling import PollingQuery, with_heartbeat
from tidemill.streaming.topics import Topic

# Lineage metadata added to every record in the feed.
SOURCE_SYSTEM = "python_streaming_generator"
BUSINESS_CASE = "ecommerce_orders"

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

_LINEAGE_COLUMNS = ("line_id", "original_filename", "line_no", "ingestion_time")


def with_lineage(lines: DataFrame) -> DataFrame:
    """Add lineage columns, using arrival time as ingestion time so retries are deterministic."""
    return lines.withColumns(
        {
            "source_system": F.lit(SOURCE_SYSTEM),
            "business_case": F.lit(BUSINESS_CASE),
            "ingestion_time": clock_text(F.col("arrived_at")),
            "original_filename": F.col("file_name"),
        }
    )


def serialize_order() -> Column:
    """Serialize an order as compact JSON, preserving the source file's field order."""
    field_names = list(ORDER_FIELDS)
    price_index = field_names.index("price")
    head, tail = (
        F.to_json(F.struct(*fields))
        for fields in (field_names[:price_index], field_names[price_index + 1 :])
    )
    price_json = F.concat(F.lit('"price":'), shortest_text(F.col("price")))
    order_json = F.concat_ws(
        ",", F.rtrim(head, F.lit("}")), price_json, F.ltrim(tail, F.lit("{"))
    )
    is_finite = F.abs("price") < float("inf")
    return F.when(is_finite, order_json).otherwise(F.to_json(F.struct(*field_names)))


def start_producer(
    lines: DataFrame,
    topic: Topic,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish valid orders to ``topic`` and write rejected lines to the quarantine table."""
    return store_batches(
        _validate_for_routing(with_heartbeat(lines)),
        store,
        _make_batch_publisher(topic, store),
        trigger_interval,
    )


def start_polling_producer(
    ingestor: FileIntake, topic: Topic, store: TableStore, poll_interval: timedelta
) -> PollingQuery:
    """Start the producer as a single query that also polls for new files after each batch."""
    publish = _make_batch_publisher(topic, store)

    def publish_and_poll(batch: DataFrame, change: Change) -> None:
        publish(batch, change)
        ingestor.collect()

    lines = _validate_for_routing(with_heartbeat(ingestor.stream()))
    return PollingQuery(
        store_batches(lines, store, publish_and_poll, interval(poll_interval))
    )


def start_validation(
    lines: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Route each data line to the accepted or quarantine table, committing both atomically."""

    def append_accepted(orders: DataFrame, change: Change) -> None:
        change.append(ACCEPTED, orders.select(*_LINEAGE_COLUMNS, *ORDER_FIELDS))

    return store_batches(
        _validate_for_routing(lines),
        store,
        partial(_route_batch, append_accepted),
        trigger_interval,
    )


def _make_batch_publisher(
    topic: Topic, store: TableStore
) -> Callable[[DataFrame, Change], None]:
    producer_id = hashlib.sha256(store.folder.uri.encode()).hexdigest()[:16]

    def publish(orders: DataFrame, change: Change) -> None:
        delivery_id = f"{producer_id}-{change.marks[BATCH_ID_KEY]:010d}"
        topic.publish(orders.withColumn("message", serialize_order()), delivery_id)

    return partial(_route_batch, publish)


def _validate_for_routing(lines: DataFrame) -> DataFrame:
    """Validate lines, keeping ``line_text`` only for those that will be quarantined.

    This avoids caching valid orders in both raw and parsed form.
    """
    validated = validate(with_lineage(data_lines(lines)))
    return validated.withColumn(
        "line_text", F.when(F.isnotnull("stage"), F.col("line_text"))
    )


def _route_batch(
    deliver: Callable[[DataFrame, Change], None], batch: DataFrame, change: Change
) -> None:
    with cached(batch):
        if QUARANTINE not in change or not batch.isEmpty():
            accepted, rejected = route(batch, F.isnull("stage"))
            deliver(accepted, change)
            change.append(
                QUARANTINE,
                rejected.select(*_LINEAGE_COLUMNS, "stage", "reasons", "line_text"),
            )


def start_consumer(
    topic: Topic, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write the raw messages from ``topic`` to ``target``, partitioned by ingestion date.

    Messages without an ingestion time fall back to the current date.
    """
    partition_date = F.coalesce(
        F.col("ingestion_time").try_cast("date"), F.current_date()
    )
    return write_dated_folders(
        topic.subscribe(), partition_date, target, trigger_interval
    )


def read_stored_orders(spark: SparkSession, target: str) -> DataFrame:
    """Parse the consumer's output into orders with their year, month and day partition columns."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ORDER_FIELDS.items()
    )
    parsed = read_dated_folders(spark, target).withColumn(
        "order", F.from_json("message", schema)
    )
    return parsed.select("order.*", *DATE_PARTITION_FORMATS)


def build_folder_report(spark: SparkSession, target: str) -> DataFrame:
    """Count the messages, distinct messages and bytes in each of the consumer's date partitions."""
    partition_path = F.format_string("year=%s/month=%s/day=%s", *DATE_PARTITION_FORMATS)
    by_partition = read_dated_folders(spark, target).groupBy(
        partition_path.alias("folder_path")
    )
    return by_partition.agg(
        F.count("*").alias("message_count"),
        F.count_distinct("message").alias("distinct_messages"),
        F.sum(F.octet_length("message")).alias("message_bytes"),
    )


def start_dedupe(
    lines: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate accepted lines within each arrival date and append them to a Parquet table."""
    arrival_date = F.col("arrived_at").cast("date").alias("arrival_date")
    orders = accepted_orders(lines).select(arrival_date, "line_text", "order_id")
    return _create_order_deduplicator(lines.sparkSession, target).follow(
        orders, trigger_interval
    )


def read_deduplicated_orders(spark: SparkSession, target: str) -> DataFrame:
    """Read the lines written by :func:`start_dedupe`."""
    return _create_order_deduplicator(spark, target).read()


def _create_order_deduplicator(spark: SparkSession, target: str) -> DailyDeduplicator:
    schema = "arrival_date date, line_text string, order_id bigint"
    return DailyDeduplicator(spark, target, schema, "arrival_date")
