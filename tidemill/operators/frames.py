"""Utilities for creating, combining and splitting DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Routed(NamedTuple):
    """The rows that passed and failed a check. Every input row is in exactly one output."""

    passed: DataFrame
    failed: DataFrame

    def select(self, *columns: Column | str) -> "Routed":
        """Select the same columns from both outputs."""
        return Routed(self.passed.select(*columns), self.failed.select(*columns))


def route(df: DataFrame, condition: Column) -> Routed:
    """Split rows by a condition. Rows where it evaluates to null count as failed."""
    passed = condition.eqNullSafe(True)
    return Routed(df.where(passed), df.where(~passed))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unused_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing these columns.

    Spark pushes a filter below a projection by inlining the projected expressions, which repeats
    an expensive parse for every reference. A generator blocks this predicate pushdown, and a
    single-row generator has negligible overhead.
    """
    temp_name = unused_name(df, "_once")
    exploded = df.withColumn(temp_name, F.explode(F.array(F.struct(*columns))))
    return exploded.withColumns(
        {name: F.col(f"{temp_name}.{name}") for name in columns}
    ).drop(temp_name)


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work.

    A scan with more partitions than cores, as any large scan has, is not shuffled. A stream does
    not expose its partition count, so pass a batch ``scan`` of the same files.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df if num_partitions > parallelism else df.repartition(parallelism)


def literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal records that can be read without a Python worker."""
    values = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(values))


def record_table(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Like :func:`literal_table` for thousands of records, without inlining them in the plan."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def literal_array(values: Iterable, element_type: str) -> Column:
    """Create an array literal, sent to the JVM as one value rather than element by element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
