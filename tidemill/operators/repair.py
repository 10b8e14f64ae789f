"""Detect and impute missing values without shuffling the input rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.choices import failed_rule_names, map_value
from tidemill.operators.aggregates import count_by_key
from tidemill.operators.frames import evaluate_once


def nullify_tokens(
    df: DataFrame, null_tokens: Iterable[str], columns: Iterable[str]
) -> DataFrame:
    """Replace values in ``columns`` that exactly match one of ``null_tokens`` with null."""
    return df.replace(list(null_tokens), None, list(columns))


def impute_from_lookup(
    df: DataFrame, target: str, key: str, mapping: Mapping
) -> DataFrame:
    """Fill nulls in ``target`` by looking up the ``key`` column in a small static mapping."""
    return df.withColumn(target, F.coalesce(target, map_value(F.col(key), mapping)))


def impute_product(df: DataFrame, target: str, left: str, right: str) -> DataFrame:
    """Fill nulls in ``target`` with the product of two columns."""
    return df.withColumn(target, F.coalesce(target, F.col(left) * F.col(right)))


def impute_quotient(
    df: DataFrame, target: str, dividend: str, divisor: str
) -> DataFrame:
    """Fill nulls in ``target`` with the quotient of two columns. Division by zero yields null."""
    return df.withColumn(target, F.coalesce(target, F.try_divide(dividend, divisor)))


def with_missing_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add ``missing_columns``, the names of the ``required`` columns that are null, in order."""
    missing = failed_rule_names({name: F.col(name).isNotNull() for name in required})
    return evaluate_once(df.withColumn("missing_columns", missing), "missing_columns")


def unconvertible_cells(df: DataFrame, conversions: Mapping[str, Column]) -> DataFrame:
    """Count non-null values that convert to null: ``column_name``, ``raw_text``, ``cell_count``."""
    cells = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(value.isNull(), F.col(name)).alias("raw_text"),
        )
        for name, value in conversions.items()
    )
    invalid_values = df.select(F.inline(F.array(*cells))).dropna(subset="raw_text")
    return count_by_key(invalid_values, ["column_name", "raw_text"], "cell_count")
