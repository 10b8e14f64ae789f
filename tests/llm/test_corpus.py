from tests.support import assert_same_rows, final_plan
from tidemill.llm.corpus import repartition_small_table


def test_repartitions_only_tables_with_few_small_files(spark, tmp_path):
    def create_parquet_table(num_files):
        path = str(tmp_path / f"{num_files} files")
        spark.range(1000, numPartitions=num_files).write.parquet(path)
        return spark.read.parquet(path)

    few_files_df = create_parquet_table(1)
    many_files_df = create_parquet_table(spark.sparkContext.defaultParallelism + 1)
    assert "Exchange" in final_plan(repartition_small_table(few_files_df))
    assert_same_rows(repartition_small_table(few_files_df), few_files_df)
    assert repartition_small_table(few_files_df, split_bytes=1) is few_files_df
    assert repartition_small_table(many_files_df) is many_files_df
    no_files_df = spark.range(10)
    assert repartition_small_table(no_files_df) is no_files_df
