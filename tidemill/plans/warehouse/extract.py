"""Extract the warehouse's eight source tables from the operational database."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemill.operators.aggregates import count_by_key
from tidemill.operators.frames import union_all
from tidemill.sources.portions import Database, read_partitioned
from tidemill.sources.store import Snapshot, TableStore
from tidemill.sources.tables import SCHEMAS, Tables
from tidemill.workspace import run_concurrently

# The key columns used to partition the read of each table.
KEYS = {
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_seq"],
    "shop_customers": ["customer_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_translations": ["product_category_name"],
}
NUM_PARTITIONS = 8


def extract_sources(
    spark: SparkSession,
    database: Database,
    target_path: str,
    portions: int = NUM_PARTITIONS,
) -> Snapshot:
    """Read each table in ``portions`` partitions and write it with its declared schema.

    The extract replaces the previous one only if all eight row counts match the database.
    Partitions are read in separate transactions, so the database must not change during the run.
    """
    store = TableStore(spark, target_path)
    with store.change() as change:

        def extract_table(table: str) -> None:
            schema = StructType.fromDDL(SCHEMAS[table])
            raw_df = read_partitioned(
                database, table, schema.names, KEYS[table], portions
            )
            typed_df = raw_df.select(
                *(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema)
            )
            target_count = change.replace(table, typed_df).count()
            source_count = database.count(table)
            if target_count != source_count:
                raise RuntimeError(
                    f"{table} has {source_count} rows, but {target_count} were fetched."
                )

        run_concurrently(spark, *(partial(extract_table, table) for table in KEYS))
    return store.snapshot()


def open_sources(spark: SparkSession, path: str) -> Mapping[str, DataFrame]:
    """Open the extract at ``path``, falling back to reading it as a directory of Parquet tables."""
    return TableStore(spark, path).snapshot() or Tables(spark, path)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals for reconciling an extract with the source database.

    ``control_total`` is the sum for exact numerics, total bytes for strings, and null for doubles.
    """
    return union_all(
        _compute_column_totals(name, df, field)
        for name, df in tables.items()
        for field in df.schema
    )


def _compute_column_totals(table: str, df: DataFrame, field: StructField) -> DataFrame:
    """Aggregate a single column, so each task holds only its split's values and their counts."""
    value_counts = count_by_key(df, [field.name], "_rows")
    return value_counts.agg(
        F.lit(table).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        F.zeroifnull(F.sum("_rows")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(F.isnull(field.name), F.col("_rows")))).alias(
            "null_count"
        ),
        F.count(field.name).alias("distinct_values"),
        _build_control_total(field, F.col("_rows"))
        .cast("decimal(38, 2)")
        .alias("control_total"),
    )


def _build_control_total(field: StructField, frequency: Column) -> Column:
    if isinstance(field.dataType, DoubleType):
        return F.lit(None)
    if isinstance(field.dataType, StringType):
        return F.zeroifnull(F.sum(F.octet_length(field.name) * frequency))
    value = F.col(field.name).cast("decimal(21, 2)")
    return F.zeroifnull(F.sum(value * frequency.cast("decimal(16, 0)")))
