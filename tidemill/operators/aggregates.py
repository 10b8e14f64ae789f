"""Grouped aggregations. Map-side partial aggregation shuffles one row per task for a hot key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.frames import union_all


def count_by_key(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Count the rows per key, including null keys, as the column ``count_col``."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, preserving column names."""
    measures = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).sum(*measures).toDF(*keys, *measures)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the full row with the highest ``order_by`` value per key, preserving its nulls."""
    return _one_per_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` value per key, preserving its nulls."""
    return _one_per_key(df, keys, order_by, F.min_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(agg_func(values, order_by).alias("_row"))
    return deduplicated.select(*keys, "_row.*")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    return union_all(
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )
