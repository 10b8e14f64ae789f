"""Customer jobs over the ``customer_extracts`` table, which holds the staged files."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import history
from tidemill.operators.frames import union_all
from tidemill.plans.customers import catalog_tables, extracts, identity
from tidemill.plans.customers.dimension import CustomerDimension
from tidemill.plans.customers.extracts import DETAIL_COLUMNS, KEY
from tidemill.sources.tables import read_table, stream_table
from tidemill.workspace import new_scratch_path

_TABLE = "customer_extracts"


def _read_staged(spark: SparkSession, tables: str, file_kind: str) -> DataFrame:
    return extracts.filter_by_file_kind(read_table(spark, tables, _TABLE), file_kind)


def _create_dimension(spark: SparkSession, tables: str) -> CustomerDimension:
    dimension = CustomerDimension(spark, new_scratch_path(spark, "customer-history"))
    dimension.load_initial(_read_staged(spark, tables, "initial"))
    return dimension


def _build_merge_stages(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Build the dimension before and after all updates, without writing either."""
    before = extracts.initial_versions(_read_staged(spark, tables, "initial"))
    updates = extracts.validate_updates(_read_staged(spark, tables, "update")).passed
    return {
        "before": before,
        "after": history.apply_updates(before, updates, KEY, DETAIL_COLUMNS),
    }


def _audit_stages(
    spark: SparkSession, tables: str, audit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        audit_fn(versions).select(F.lit(stage).alias("stage"), "*")
        for stage, versions in _build_merge_stages(spark, tables).items()
    )


def customer_history_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Load the initial file, merge all update files and return the stored dimension."""
    dimension = _create_dimension(spark, tables)
    dimension.merge(_read_staged(spark, tables, "update"))
    return dimension.versions()


def customer_history_changes_only(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the updates, skipping unchanged records, and return the stored dimension."""
    dimension = _create_dimension(spark, tables)
    dimension.merge(_read_staged(spark, tables, "update"), skip_unchanged=True)
    return dimension.versions()


def customer_history_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the updates as a stream and return the stored dimension."""
    dimension = _create_dimension(spark, tables)
    updates = extracts.filter_by_file_kind(
        stream_table(spark, tables, _TABLE), "update"
    )
    dimension.follow(updates).awaitTermination()
    return dimension.versions()


def customer_history_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Return each customer's versions, numbered in the order they took effect."""
    columns = (
        "row_id",
        "customer_name",
        "email",
        "start_date",
        "end_date",
        "is_current",
    )
    versions = _build_merge_stages(spark, tables)["after"].select(KEY, *columns)
    return history.with_version_numbers(versions, KEY).select(
        KEY, "version_no", *columns
    )


def customer_history_as_of(
    spark: SparkSession, tables: str, day: date = date(2025, 5, 12)
) -> DataFrame:
    """Return a point-in-time snapshot of customer details as of ``day``."""
    contact_columns = ("customer_name", "email", "phone_number", "address")
    snapshot = history.as_of(_build_merge_stages(spark, tables)["after"], KEY, day)
    return snapshot.select(KEY, "row_id", *contact_columns, "start_date", "end_date")


def customer_history_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count current and expired rows before and after the merge."""
    return _audit_stages(spark, tables, history.status_counts)


def customer_history_duplicate_current(spark: SparkSession, tables: str) -> DataFrame:
    """Find customers with multiple current rows before and after the merge."""
    return _audit_stages(
        spark, tables, lambda versions: history.duplicate_current(versions, KEY)
    )


def customer_update_split(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each customer as ``untouched``, ``matched`` or ``new`` based on the updates."""
    return extracts.classify_customer_updates(read_table(spark, tables, _TABLE))


def customer_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group the customer ids that belong to the same person."""
    return identity.identity_groups(read_table(spark, tables, _TABLE))


def customer_table_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """Return the initial customers from a managed table and a recreated external CSV table."""
    location = new_scratch_path(spark, "customer-files")
    return catalog_tables.table_lifecycle(
        _read_staged(spark, tables, "initial"), location
    )
