import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, final_plan, create_df, settings
from tidemill.operators import joins

# Lower the thresholds so Spark treats a small table as skewed and too large to broadcast.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_lookup_against_aggregate_uses_skew_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = (
        spark.range(90_000, numPartitions=8)
        .select(key, F.xxhash64("id"))
        .toDF("key", "v")
    )
    min_df = df.groupBy("key").agg(F.min("v").alias("lowest"))
    with settings(spark, SMALL_CLUSTER_CONF):
        plan = final_plan(
            joins.lookup(df, min_df, "key").agg(F.count_if(F.expr("v = lowest")))
        )
    assert "skew=true" in plan


def test_null_join_keys_never_match(spark):
    df = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    lookup_df = create_df(spark, "key int, label string", [(1, None), (None, "x")])
    expected = [(1, None, True), (1, None, True), (2, None, False), (None, None, False)]
    assert_same_rows(joins.lookup_by_key(df, lookup_df, "key"), expected)
    matched_df, unmatched_df = joins.split_by_match(
        df, lookup_df.union(lookup_df), "key"
    )
    assert_same_rows(matched_df, [(1,), (1,)])
    assert_same_rows(unmatched_df, [(2,), (None,)])


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 500, 10**6], ids=["none", "some", "all"]
)
@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_lookup_matches_plain_join_at_any_broadcast_limit(
    spark, how, broadcast_bytes
):
    df = spark.range(500).withColumn("key", F.try_divide(F.lit(500), "id").cast("int"))
    lookup_df = df.groupBy("key").count().filter("key != 2")
    actual_df = joins.lookup_skew_aware(
        df, lookup_df, "key", "count", how, broadcast_bytes
    )
    assert_same_rows(actual_df, df.join(lookup_df, "key", how))


def test_sharded_join_distributes_hot_key_and_matches_plain_join(spark):
    key = F.when(F.col("id") < 100, 0).otherwise(F.col("id") % 40).alias("key")
    left_df = spark.range(160).select(key, F.col("id").alias("a"))
    right_df = spark.range(150).select(key, F.col("id").alias("b"))
    joined_df = joins.ShardedTable(right_df, "key", "b", shard_rows=5).join(left_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    tasks_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .select("task")
    )
    assert tasks_df.distinct().count() > 4


def test_null_join_keys_are_distributed_across_partitions(spark):
    df = spark.range(8000, numPartitions=16).withColumn(
        "key", F.expr("if(id % 100 = 0, id, NULL)")
    )
    lookup_df = spark.range(8000).toDF("key")
    with settings(spark, {**SMALL_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"}):
        partitions = (
            joins.lookup(df, lookup_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(partition["count"] for partition in partitions) == 8000
    assert max(partition["count"] for partition in partitions) < 4000


@pytest.mark.parametrize("broadcast_bytes, is_broadcast", [(100, False), (10**6, True)])
def test_size_aware_lookup_broadcasts_only_within_limit(
    spark, broadcast_bytes, is_broadcast
):
    df = spark.range(50)
    lookup_df = spark.range(0, 100, 2).withColumn("half", F.col("id") / 2)
    with settings(spark, SMALL_CLUSTER_CONF):
        actual_df = joins.lookup_size_aware(
            df, lookup_df, "id", "left", broadcast_bytes
        )
        assert ("BroadcastHashJoin" in final_plan(actual_df)) == is_broadcast
    assert_same_rows(actual_df, df.join(lookup_df, "id", "left"))
