"""Stage and parse the initial and incremental customer extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.dates import parse_date
from tidemill.operators.fields import csv_fields, with_fields
from tidemill.operators.frames import Routed, route
from tidemill.operators.history import seed_history
from tidemill.operators.repair import nullify_tokens
from tidemill.sources.csv_files import CORRUPT_RECORD_COLUMN, read_text_csv
from tidemill.sources.landing import number_in_file_order

KEY = "customer_id"
DETAIL_COLUMNS = ("customer_name", "email", "phone_number", "address", "join_date")
UPDATE_FIELDS = (KEY, *DETAIL_COLUMNS)
INITIAL_FIELDS = (*UPDATE_FIELDS, "start_date", "end_date", "is_current")

# Date formats used in the initial file.
DATE_PATTERNS = ("M/d/yyyy", "yyyy-MM-dd")


def filter_by_file_kind(extracts: DataFrame, file_kind: str) -> DataFrame:
    """Filter staged rows by ``file_kind``, either ``initial`` or ``update``."""
    return extracts.filter(F.col("file_kind") == file_kind)


def stage_initial_file(spark: SparkSession, source_path: str) -> DataFrame:
    """Read the initial CSV as strings, assign ``row_id`` in file order and flag malformed lines."""
    df = number_in_file_order(
        read_text_csv(spark, source_path, INITIAL_FIELDS), "row_id"
    )
    return df.select("row_id", *INITIAL_FIELDS, CORRUPT_RECORD_COLUMN)


def stage_update_lines(lines: DataFrame, load_date: date, id_offset: int) -> DataFrame:
    """Parse update CSV lines into columns, adding ``load_date`` and an increasing ``row_id``."""
    text = F.col("line_text")
    df = with_fields(
        lines.filter((F.col("line_no") > 1) & (text != "")),
        csv_fields(text),
        UPDATE_FIELDS,
    )
    return df.select(
        (F.col("line_id") + id_offset).alias("row_id"),
        F.lit(load_date).alias("load_date"),
        *UPDATE_FIELDS,
        F.when(F.col("field_count") != len(UPDATE_FIELDS), text).alias(
            CORRUPT_RECORD_COLUMN
        ),
    )


def initial_versions(staged: DataFrame) -> DataFrame:
    """Seed the history from the initial rows. Empty strings and unparseable dates become null."""
    df = nullify_tokens(staged.select("row_id", *INITIAL_FIELDS), [""], INITIAL_FIELDS)
    dates = {
        name: parse_date(F.col(name), DATE_PATTERNS)
        for name in ("start_date", "end_date")
    }
    return seed_history(df.withColumns(dates))


def validate_updates(staged: DataFrame) -> Routed:
    """Split updates by whether they have a customer id, using ``load_date`` as ``start_date``."""
    df = staged.select("row_id", *UPDATE_FIELDS, F.col("load_date").alias("start_date"))
    return route(nullify_tokens(df, [""], UPDATE_FIELDS), F.isnotnull(KEY))


def classify_customer_updates(extracts: DataFrame) -> DataFrame:
    """Classify each customer as ``untouched``, ``matched`` or ``new`` based on the updates.

    Initial and update rows are counted in one aggregation, avoiding join fan-out on duplicate keys.
    """
    kind = F.col("file_kind")
    by_customer = extracts.filter(
        (F.col(KEY) != "") & kind.isin("initial", "update")
    ).groupBy(KEY)
    n_initial = F.count_if(kind == "initial")
    n_updates = F.count_if(kind == "update")
    status = (
        F.when(n_updates == 0, "untouched")
        .when(n_initial == 0, "new")
        .otherwise("matched")
    )
    return by_customer.agg(
        status.alias("match_status"),
        n_initial.alias("initial_rows"),
        n_updates.alias("update_rows"),
    )
