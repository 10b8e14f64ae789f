"""Reconciliation and sales reports for ingested records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.dates import parse_date
from tidemill.operators.aggregates import count_by_key, sum_by_key
from tidemill.operators.frames import literal_table, union_all
from tidemill.plans.ingest.cleaning import SALE_COLUMNS
from tidemill.plans.ingest.mixed_files import FILE_FORMATS

# Supported event time formats. Day precedes month with slashes; month precedes day with dashes.
TIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "MM-dd-yyyy HH:mm")


def build_reconciliation_report(malformed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count the records read, dropped (by reason) and stored for each source format."""
    is_complete = F.col("is_complete")
    copy_count = F.col("copies")
    record_counts = count_by_key(
        cleaned.withColumn("is_complete", F.size("missing_columns") == 0),
        ["source_format", "is_complete", *SALE_COLUMNS],
        "copies",
    )
    formats = ({"source_format": name} for name in (*FILE_FORMATS, "database"))
    partial_counts = [
        literal_table(cleaned.sparkSession, formats, "source_format string"),
        malformed.select(
            F.col("file_format").alias("source_format"),
            F.lit(1).alias("unreadable_lines"),
        ),
        record_counts.select(
            "source_format",
            copy_count.alias("records_read"),
            F.when(~is_complete, copy_count).alias("dropped_incomplete"),
            F.when(is_complete, copy_count - 1).alias("dropped_repeats"),
            is_complete.cast("int").alias("records_stored"),
        ),
    ]
    return sum_by_key(union_all(partial_counts), ["source_format"]).fillna(0)


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate record counts, units and revenue by day, city and product.

    Sales with an unparseable event time are grouped under a null ``sale_day``.
    """
    sale_day = parse_date(F.col("event_time"), TIME_PATTERNS).alias("sale_day")
    return sales.groupBy(sale_day, "city", "product").agg(
        F.count_if(F.col("source_type") == "file").alias("file_records"),
        F.count_if(F.col("source_type") == "database").alias("database_records"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )


def build_growth_report(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Report sales growth per ``source_type`` across snapshots, numbered from 1 as ``wave_no``."""
    source_types = [
        {"source_type": source_type} for source_type in ("file", "database")
    ]
    placeholder_rows = literal_table(
        snapshots[0].sparkSession, source_types, "source_type string"
    )
    numbered_snapshots = union_all(
        union_all([placeholder_rows, sales]).withColumn("wave_no", F.lit(snapshot_no))
        for snapshot_no, sales in enumerate(snapshots, start=1)
    )
    totals = numbered_snapshots.groupBy("wave_no", "source_type").agg(
        F.count("record_id").alias("records_stored"),
        F.zeroifnull(F.sum("total_amount"))
        .cast("decimal(30,2)")
        .alias("amount_stored"),
    )
    previous_count = F.lag("records_stored", default=0).over(
        Window.partitionBy("source_type").orderBy("wave_no")
    )
    records_added = (F.col("records_stored") - previous_count).alias("records_added")
    return totals.select(
        "wave_no", "source_type", records_added, "records_stored", "amount_stored"
    )
