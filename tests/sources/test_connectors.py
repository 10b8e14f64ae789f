"""Tests for the JDBC and Kafka adapters, with Spark's connectors mocked."""

from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import assert_same_rows, create_df
from tidemill.sources.database import JdbcTable
from tidemill.streaming.topics import (
    MESSAGE_FIELDS,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)


def test_jdbc_poll_queries_bounds_then_reads_range(spark, monkeypatch):
    df = create_df(
        spark,
        "id bigint, city string, note string",
        [(n, "x", "y") for n in (3, 8, 20)],
    )
    df.createOrReplaceTempView("sales")
    calls = []

    def load_from_view(_reader, **options):
        calls.append(options)
        return spark.sql(options.get("query") or f"SELECT * FROM {options['dbtable']}")

    monkeypatch.setattr(DataFrameReader, "load", load_from_view)
    table = JdbcTable(
        spark, "jdbc:example", "sales", ["id", "city"], "id", connections=4
    )

    increment = table.poll(3)
    assert increment.mark == 20
    assert_same_rows(increment.rows, [(8, "x"), (20, "x")])
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 8,
        "upperBound": 20,
        "numPartitions": 4,
    }
    assert (
        calls[1].items()
        >= {"format": "jdbc", "url": "jdbc:example", **partition_options}.items()
    )
    assert table.poll(None).rows.count() == 3
    assert table.poll(20) is None


def test_kafka_round_trip_preserves_payload_and_lineage(spark):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
    )
    rows = [
        (7, '{"name":"Zoë"}', "feed", "orders", "2025-06-02 09:30:00", "a.csv"),
        (None, "{}", None, None, None, None),
    ]
    records_df = to_kafka_records(create_df(spark, schema, rows))
    headers_type = "array<struct<key:string,value:binary>>"
    assert records_df.dtypes == [("value", "binary"), ("headers", headers_type)]
    assert_same_rows(from_kafka_records(records_df), rows)


def test_kafka_topic_writes_with_acks_all_and_limits_read_batch_size(
    spark, monkeypatch
):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
    )
    messages_df = create_df(
        spark, schema, [(7, "{}", "feed", "orders", "noon", "a.csv")]
    )
    calls = []

    def fake_connector_call(_connector, **options):
        calls.append(options)
        return to_kafka_records(messages_df)

    monkeypatch.setattr(DataFrameWriter, "save", fake_connector_call)
    monkeypatch.setattr(DataStreamReader, "load", fake_connector_call)
    topic = KafkaTopic(spark, "broker.example:9092", "orders", batch_messages=1000)
    topic.publish(messages_df, "first")
    assert_same_rows(topic.subscribe(), messages_df)
    assert (
        calls[0].items()
        >= {"format": "kafka", "topic": "orders", "kafka.acks": "all"}.items()
    )
    assert (
        calls[1].items()
        >= {"subscribe": "orders", "maxOffsetsPerTrigger": "1000"}.items()
    )
