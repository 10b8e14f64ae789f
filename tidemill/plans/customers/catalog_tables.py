"""Register customer files as catalog tables for SQL access."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.frames import literal_table, union_all
from tidemill.plans.customers.extracts import INITIAL_FIELDS, KEY, UPDATE_FIELDS
from tidemill.sources.catalog import (
    TemporaryDatabase,
    append_managed,
    declare_external_csv,
)
from tidemill.sources.csv_files import INTERNAL_CSV_OPTIONS, read_text_csv
from tidemill.workspace import materialize

_LOAD_SCHEMA = (
    "load_date date, staged_rows bigint, rows_without_id bigint, "
    "distinct_customers bigint, addresses_with_comma bigint"
)


def table_lifecycle(initial: DataFrame, location: str) -> DataFrame:
    """Export the initial rows as CSV and show that dropping an external table preserves its files.

    Loads a managed table from an external table over the files, drops both, then recreates the
    external table. Returns the rows of both tables, labeled by ``read_from``.
    """
    spark = initial.sparkSession
    columns = ("row_id", *INITIAL_FIELDS)
    initial.select(*columns).write.options(**INTERNAL_CSV_OPTIONS).csv(location)
    with TemporaryDatabase(spark) as database:
        external = declare_external_csv(
            spark, database.qualified("files"), location, columns
        )
        managed_rows = _snapshot_table(
            append_managed(external, database.qualified("customers")), "managed"
        )
        database.drop("customers")
        database.drop("files")
        external = declare_external_csv(
            spark, database.qualified("files"), location, columns
        )
        external_rows = _snapshot_table(external, "external")
    return managed_rows.unionByName(external_rows)


def _snapshot_table(table: DataFrame, label: str) -> DataFrame:
    """Materialize the table's rows so that they remain readable after it is dropped."""
    row_id = F.col("row_id").cast("bigint")
    return materialize(
        table.select(F.lit(label).alias("read_from"), row_id, *INITIAL_FIELDS)
    )


def stage_update_files(
    database: TemporaryDatabase,
    paths_by_date: Mapping[date, str],
    multi_line: bool = False,
) -> DataFrame:
    """Load update CSV files into ``staging`` in date order and return metrics for each load.

    Lines with the wrong field count are also staged, along with their raw text.
    """
    customer_id = F.nullif(KEY, F.lit(""))
    metrics = (
        F.count("*").alias("staged_rows"),
        F.count_if(customer_id.isNull()).alias("rows_without_id"),
        F.count_distinct(customer_id).alias("distinct_customers"),
        F.count_if(F.col("address").contains(",")).alias("addresses_with_comma"),
    )
    load_stats = [literal_table(database.spark, [], _LOAD_SCHEMA)]
    for load_date, source_path in sorted(paths_by_date.items()):
        df = read_text_csv(database.spark, source_path, UPDATE_FIELDS, multi_line)
        staged = database.load_staging("staging", df)
        load_stats.append(
            materialize(staged.agg(F.lit(load_date).alias("load_date"), *metrics))
        )
    return union_all(load_stats)
