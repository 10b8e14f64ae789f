"""Ingestion jobs that read the landing table's ``ingest`` folder and the sales table."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.ingest import cleaning, mixed_files, reports
from tidemill.plans.ingest.jobs import SalesIngest
from tidemill.sources.database import SparkTable
from tidemill.sources.landing import read_landed_lines, stream_landed_lines
from tidemill.sources.tables import read_table
from tidemill.workspace import new_scratch_path

_FOLDER = "ingest"


def _read_parsed_lines(spark: SparkSession, tables: str) -> DataFrame:
    return mixed_files.parse_lines(read_landed_lines(spark, tables, _FOLDER))


def _build_cleaned_sales(parsed: DataFrame, db_rows: DataFrame) -> DataFrame:
    file_sales = cleaning.normalize_file_records(mixed_files.file_records(parsed))
    return cleaning.clean_sales(
        file_sales.unionByName(cleaning.normalize_database_rows(db_rows))
    )


def mixed_files_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw records from all CSV, JSON and pipe-delimited sales files."""
    return mixed_files.file_records(_read_parsed_lines(spark, tables))


def mixed_files_unreadable(spark: SparkSession, tables: str) -> DataFrame:
    """Return the malformed sales file lines so they can be reported to the upstream producer."""
    malformed = mixed_files.unreadable_lines(_read_parsed_lines(spark, tables))
    return malformed.select(
        "line_id", "file_name", "file_format", "line_no", "line_text"
    )


def multi_source_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the files and the sales table, and return the stored sales."""
    ingest = SalesIngest(spark, new_scratch_path(spark, "sales"))
    database = SparkTable(read_table(spark, tables, "sales_orders"), "id")
    ingest.run(stream_landed_lines(spark, tables, _FOLDER), database)
    return ingest.sales()


def multi_source_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the counts of records read, dropped and stored during ingestion."""
    parsed = _read_parsed_lines(spark, tables)
    cleaned = _build_cleaned_sales(parsed, read_table(spark, tables, "sales_orders"))
    return reports.build_reconciliation_report(
        mixed_files.unreadable_lines(parsed), cleaned
    )


def multi_source_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate sales from both sources by day, city and product."""
    cleaned = _build_cleaned_sales(
        _read_parsed_lines(spark, tables), read_table(spark, tables, "sales_orders")
    )
    return reports.daily_sales(cleaning.deduplicate_complete_sales(cleaned))
