"""Cafe jobs over the ``cafe_sales`` table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.frames import spread
from tidemill.operators.profile import profile_stages
from tidemill.plans.cafe import conversion, repair
from tidemill.sources.tables import read_table
from tidemill.workspace import new_scratch_path

log = logging.getLogger(__name__)


def _build_repair_stages(spark: SparkSession, tables: str) -> DataFrame:
    return repair.repair_stages(read_table(spark, tables, "cafe_sales"))


def cafe_sales_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and write the export, log its null counts, and return the written sales."""
    raw_sales = spread(read_table(spark, tables, "cafe_sales"))
    cleaned = repair.clean_export(raw_sales, new_scratch_path(spark, "cafe-sales"))
    for entry in cleaned.profile:
        log.info(
            "%(stage)s %(column_name)s: %(null_count)d of %(row_count)d missing", entry
        )
    return cleaned.sales


def cafe_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each column's data type and null count at every repair stage."""
    return profile_stages(_build_repair_stages(spark, tables), repair.STAGES)


def cafe_dropped_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows that are still missing required values after imputation."""
    return repair.dropped_rows(_build_repair_stages(spark, tables))


def cafe_season_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate sales by season and item."""
    return repair.season_sales(_build_repair_stages(spark, tables))


def cafe_strict_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Run strict type conversion on the export and return any conversion errors."""
    raw_sales = read_table(spark, tables, "cafe_sales")
    return conversion.convert_export(raw_sales, new_scratch_path(spark, "cafe-typed"))
