"""Message topics that connect a producer to its consumers.

A message is a row with its payload in ``message`` and lineage metadata in the other columns of
:data:`MESSAGE_FIELDS`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.filesystem import Folder
from tidemill.sources.tables import BATCH_BYTES

MESSAGE_FIELDS = {
    "line_id": "bigint",
    "message": "string",
    "source_system": "string",
    "business_case": "string",
    "ingestion_time": "string",
    "original_filename": "string",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items())
_LINEAGE_FIELDS = [name for name in MESSAGE_FIELDS if name != "message"]


class Topic(Protocol):
    """Transport interface used by the producer and consumer pipelines."""

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """Publish messages. ``delivery_id`` identifies the batch and is stable across retries."""

    def subscribe(self) -> DataFrame:
        """Stream all messages from the earliest offset. The query's checkpoint tracks progress."""


class FolderTopic:
    """A topic backed by shared storage, with one subfolder per delivery. Retries are idempotent."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._folder.create()

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """See :meth:`Topic.publish`."""
        if not self._folder.exists(delivery_id):
            self._folder.publish_rows(delivery_id, messages_df.select(*MESSAGE_FIELDS))

    def subscribe(self) -> DataFrame:
        """See :meth:`Topic.subscribe`."""
        reader = self._spark.readStream.schema(_SCHEMA).option(
            "maxBytesPerTrigger", BATCH_BYTES
        )
        return reader.parquet(self._folder.uri, recursiveFileLookup=True)

    def messages(self) -> DataFrame:
        """Read all messages published so far."""
        return self._spark.read.schema(_SCHEMA).parquet(
            self._folder.uri, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with lineage stored in record headers. Requires ``spark-sql-kafka``.

    Spark's Kafka sink is at-least-once: a retry may duplicate messages but never loses them.
    Consumers read at most ``batch_messages`` per micro-batch, even with a large backlog.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_messages: int = 50_000_000

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        """See :meth:`Topic.publish`. Waits for all in-sync replicas to acknowledge each message."""
        options = self._options({"topic": self.name, "kafka.acks": "all"})
        to_kafka_records(messages_df).write.save(
            format="kafka", mode="append", **options
        )

    def subscribe(self) -> DataFrame:
        """See :meth:`Topic.subscribe`."""
        options = self._options(
            {
                "subscribe": self.name,
                "startingOffsets": "earliest",
                "includeHeaders": "true",
                "maxOffsetsPerTrigger": str(self.batch_messages),
            }
        )
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka ``value`` and ``headers``, with no key to avoid hot partitions."""
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _LINEAGE_FIELDS
    )
    return messages_df.select(
        F.col("message").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Lineage fields missing from the headers are null."""

    def get_header(name: str) -> Column:
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return (
            F.get(matching_headers, 0)["value"]
            .cast("string")
            .try_cast(MESSAGE_FIELDS[name])
        )

    messages_df = records_df.withColumn("message", F.col("value").cast("string"))
    return messages_df.withColumns(
        {name: get_header(name) for name in _LINEAGE_FIELDS}
    ).select(*MESSAGE_FIELDS)
