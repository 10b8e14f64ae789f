from pyspark.sql import functions as F

from tests.support import assert_same_rows, final_plan, create_df
from tidemill.operators.frames import evaluate_once, route, spread


def test_route_treats_null_condition_as_failure(spark):
    passed_df, failed_df = route(
        create_df(spark, "n int", [(1,), (-1,), (None,)]), F.col("n") > 0
    )
    assert_same_rows(passed_df, [(1,)])
    assert_same_rows(failed_df, [(-1,), (None,)])


def test_evaluate_once_prevents_recomputation_in_filter(spark):
    hashed_df = spark.range(50).withColumn("digest", F.md5(F.col("id").cast("string")))
    predicate = F.col("digest").between("3", "9")
    actual_df = evaluate_once(hashed_df, "digest").filter(predicate)
    assert final_plan(actual_df).count("md5(") == 1
    assert_same_rows(actual_df, hashed_df.filter(predicate))


def test_spread_repartitions_only_scans_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == cores
    assert "Exchange" not in final_plan(
        spread(spark.range(100, numPartitions=cores + 1))
    )
