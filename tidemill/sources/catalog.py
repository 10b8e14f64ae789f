"""External and managed tables in Spark's catalog.

Table names and locations are passed to Spark as parameters, never interpolated into SQL.
"""

import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tidemill.sources.csv_files import INTERNAL_CSV_OPTIONS, build_string_schema
from tidemill.workspace import new_scratch_path


def declare_external_csv(
    spark: SparkSession, table: str, location: str, columns: Sequence[str]
) -> DataFrame:
    """Create an external table with all-string columns over existing CSV files with headers."""
    schema = build_string_schema(columns)
    return spark.catalog.createTable(
        table, location, "csv", schema, **INTERNAL_CSV_OPTIONS
    )


def append_managed(df: DataFrame, table: str, file_format: str = "orc") -> DataFrame:
    """Append ``df`` to a managed table, creating it if needed, and return the table."""
    df.write.saveAsTable(table, format=file_format, mode="append")
    return df.sparkSession.table(table)


class BucketSpec(NamedTuple):
    """The column to hash-bucket and sort files by, and the number of buckets."""

    column: str
    number: int


def save_bucketed(
    spark: SparkSession, writer: DataFrameWriter, location: str, bucket_spec: BucketSpec
) -> None:
    """Write bucketed files to a new directory through an external table, then drop the table."""
    temp_table = f"tidemill_{uuid.uuid4().hex}"
    bucketed_writer = writer.bucketBy(bucket_spec.number, bucket_spec.column).sortBy(
        bucket_spec.column
    )
    bucketed_writer.saveAsTable(temp_table, path=location)
    spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": temp_table})


def open_bucketed(
    spark: SparkSession,
    location: str,
    schema: str,
    partition_columns: Sequence[str],
    bucket_spec: BucketSpec,
) -> DataFrame:
    """Read bucketed Parquet files as an external table.

    Spark only gets bucketing metadata from the catalog. The table name is a hash of its location
    and definition, so the same files are registered only once.
    """
    definition = f"""
        ({schema}) USING parquet PARTITIONED BY ({", ".join(partition_columns)})
        CLUSTERED BY ({bucket_spec.column}) SORTED BY ({bucket_spec.column}) INTO {bucket_spec.number} BUCKETS
    """
    table = f"tidemill_{hashlib.sha256(f'{location}{definition}'.encode()).hexdigest()[:32]}"
    sql_params = {"name": table, "location": location}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition} LOCATION :location",
        sql_params,
    )
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


class TemporaryDatabase:
    """Context manager that creates a database in the shared scratch directory and drops it on exit.

    Destructive operations are exposed only on this class, where the job owns all the data.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.location = new_scratch_path(spark, "database")
        self._name = f"tidemill_{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        sql_params = {"name": self._name, "location": self.location}
        self.spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) LOCATION :location", sql_params
        )
        return self

    def __exit__(self, *_exc_info) -> None:
        self.spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": self._name})

    def qualified(self, table: str) -> str:
        """Return the qualified name of a table in this database."""
        return f"{self._name}.{table}"

    def drop(self, table: str) -> None:
        """Drop a table. A managed table's data is deleted; an external table's files are kept."""
        self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": self.qualified(table)})

    def load_staging(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a managed table with ``df``, creating it if needed, and return the table."""
        qualified_name = self.qualified(table)
        if not self.spark.catalog.tableExists(qualified_name):
            return append_managed(df, qualified_name)
        df.select(*self.spark.table(qualified_name).columns).write.insertInto(
            qualified_name, overwrite=True
        )
        return self.spark.table(qualified_name)
