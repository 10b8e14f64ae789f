"""Normalize file and database sales to a common schema and apply shared cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.dates import clock_text
from tidemill.functions.numbers import parse_decimal, parse_integer
from tidemill.operators.repair import nullify_tokens, with_missing_columns
from tidemill.sources.csv_files import build_string_schema

# Placeholder strings that the sources use for missing values.
MISSING_TOKENS = ("", "N/A", "None")

REQUIRED_COLUMNS = ("customer_name", "price", "quantity")

DATABASE_COLUMNS = (
    "id",
    "customer_name",
    "city",
    "product",
    "quantity",
    "price",
    "order_status",
    "created_at",
)
RAW_COLUMNS = (
    "source_type",
    "record_id",
    "customer_name",
    "age",
    "city",
    "product",
    "quantity",
    "price",
    "status",
    "event_time",
)
SALE_COLUMNS = (*RAW_COLUMNS, "total_amount")
SALE_SCHEMA = """
    source_type string, record_id string, customer_name string, age int, city string,
    product string, quantity int, price decimal(10,2), status string, event_time string,
    total_amount decimal(20,2)"""


def normalize_file_records(records: DataFrame) -> DataFrame:
    """Map file records to the common schema, using the file name as ``record_id``."""
    column_mapping = {
        "source_type": F.lit("file"),
        "record_id": F.col("file_name"),
        "status": F.lit(None),
        "source_format": F.col("file_format"),
    }
    return _cast_to_raw_schema(records.withColumns(column_mapping))


def normalize_database_rows(df: DataFrame) -> DataFrame:
    """Map rows of the sales table to the common schema."""
    column_mapping = {
        "source_type": F.lit("database"),
        "record_id": F.col("id"),
        "age": F.lit(None),
        "status": F.col("order_status"),
        "event_time": clock_text(F.col("created_at")),
        "source_format": F.lit("database"),
    }
    return _cast_to_raw_schema(df.withColumns(column_mapping))


def _cast_to_raw_schema(df: DataFrame) -> DataFrame:
    return df.to(build_string_schema([*RAW_COLUMNS, "source_format"]))


def clean_sales(normalized: DataFrame) -> DataFrame:
    """Cast numeric columns, normalize case, and add ``total_amount`` and ``missing_columns``.

    Missing-value tokens are nullified first, because they may not match once the case changes.
    """
    typed = nullify_tokens(normalized, MISSING_TOKENS, RAW_COLUMNS[2:]).withColumns(
        {
            "age": parse_integer(F.col("age")),
            "city": F.initcap("city"),
            "product": F.initcap("product"),
            "quantity": parse_integer(F.col("quantity")),
            "price": parse_decimal(F.col("price"), "decimal(10,2)"),
            "status": F.lower("status"),
        }
    )
    total_amount = (F.col("price") * F.col("quantity")).cast("decimal(20,2)")
    return with_missing_columns(
        typed.withColumn("total_amount", total_amount), REQUIRED_COLUMNS
    )


def deduplicate_complete_sales(cleaned: DataFrame) -> DataFrame:
    """Drop incomplete sales and deduplicate the rest.

    Identical sales from different files are kept because their ``record_id`` differs.
    """
    return (
        cleaned.filter(F.size("missing_columns") == 0).select(*SALE_COLUMNS).distinct()
    )
