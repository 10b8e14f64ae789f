"""Strict type conversion for point-of-sale exports: any invalid value rejects the whole export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.frames import union_all
from tidemill.operators.repair import nullify_tokens, unconvertible_cells
from tidemill.plans.cafe.repair import COLUMNS, MISSING_TOKENS, build_conversions
from tidemill.sources.csv_files import CORRUPT_RECORD_COLUMN, split_malformed
from tidemill.sources.store import TableStore
from tidemill.workspace import materialize

TYPED_SALES = "typed_sales"


def convert_export(raw_sales: DataFrame, output_path: str) -> DataFrame:
    """Parse the numeric and date strings in ``raw_sales`` and write the result if all are valid.

    Returns the conversion errors: each ``column_name`` and ``raw_text`` with its ``cell_count``. If
    there are any, nothing is written and existing output is preserved. Missing values become null
    and are not errors. A CSV line with the wrong field count is reported in full as a
    ``misshapen_line``.
    """
    line_errors = []
    if CORRUPT_RECORD_COLUMN in raw_sales.columns:
        raw_sales, malformed = split_malformed(materialize(raw_sales))
        line_errors.append(
            unconvertible_cells(malformed, {CORRUPT_RECORD_COLUMN: F.lit(None)})
        )
    df = nullify_tokens(raw_sales, MISSING_TOKENS, COLUMNS)
    errors = materialize(
        union_all([*line_errors, unconvertible_cells(df, build_conversions())])
    )
    if errors.isEmpty():
        TableStore(raw_sales.sparkSession, output_path).replace(
            TYPED_SALES, df.withColumns(build_conversions())
        )
    return errors.orderBy("column_name", F.desc("cell_count"), "raw_text")
