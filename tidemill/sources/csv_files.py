"""Read and write options for round-trip-safe CSV files with a header.

Spark's defaults trim surrounding whitespace, treat a backslash as an escape and end a record at
every line break. With these options, only the distinction between empty strings and null is lost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemill.operators.frames import Routed, route

# Holds the raw text of a record with too few or too many fields.
CORRUPT_RECORD_COLUMN = "misshapen_line"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# An explicit line separator stops the reader from normalizing carriage returns inside quotes.
INTERNAL_CSV_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n"}


def build_string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_text_csv(
    spark: SparkSession, source: str, columns: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read an external CSV with a header as raw strings, mapping columns by position.

    Accepts LF and CRLF line endings. Records with the wrong number of fields keep their raw text in
    the extra column :data:`CORRUPT_RECORD_COLUMN`; see :func:`split_malformed`. With ``multi_line``
    a field may span lines, but files are no longer splittable across tasks.
    """
    reader = spark.read.schema(
        build_string_schema([*columns, CORRUPT_RECORD_COLUMN])
    ).options(**CSV_OPTIONS)
    # Disable column pruning so that the parser can validate each record's field count.
    reader = reader.options(
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        columnPruning=False,
    )
    return reader.csv(source, multiLine=multi_line)


def split_malformed(df: DataFrame) -> Routed:
    """Split records by field count into valid ones and malformed ones with their raw text."""
    valid_df, malformed_df = route(df, F.isnull(CORRUPT_RECORD_COLUMN))
    return Routed(valid_df.drop(CORRUPT_RECORD_COLUMN), malformed_df)
