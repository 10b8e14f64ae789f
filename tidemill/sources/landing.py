"""Read raw text files as one row per line.

Every text-parsing job consumes the same five columns: ``line_id``, ``file_name``,
``arrived_at``, ``line_no`` (1-based within each file) and ``line_text``. They can come from the
``landing_lines`` table, from fully written files, or through :mod:`~tidemill.sources.intake`
from a folder in which files keep arriving. Source files are never moved or modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.dates import utc_time
from tidemill.operators.joins import lookup_size_aware
from tidemill.operators.ordering import number_rows
from tidemill.sources.tables import BATCH_BYTES, read_table, stream_table
from tidemill.workspace import materialize

LINE_COLUMNS = ("line_id", "file_name", "arrived_at", "line_no", "line_text")
LINE_SCHEMA = "line_id bigint, file_name string, arrived_at timestamp_ntz, line_no bigint, line_text string"


def read_landed_lines(spark: SparkSession, tables_path: str, folder: str) -> DataFrame:
    """Read the lines of one landing folder from the ``landing_lines`` table."""
    return _filter_by_folder(read_table(spark, tables_path, "landing_lines"), folder)


def stream_landed_lines(
    spark: SparkSession, tables_path: str, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the rows of :func:`read_landed_lines`, up to about ``batch_bytes`` per micro-batch."""
    return _filter_by_folder(
        stream_table(spark, tables_path, "landing_lines", batch_bytes), folder
    )


def read_file_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read a file or folder as lines, assigning ``line_id`` by arrival time, path and position.

    Large files are split across tasks like any other text input.
    """
    return to_numbered_lines(with_file_metadata(spark.read.text(source))).select(
        *LINE_COLUMNS
    )


def get_source_file_name() -> Column:
    """Return the decoded source file name for each row of a file scan."""
    # The name is URI-encoded. Escape plus signs so that url_decode does not turn them into spaces.
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``file_path``, ``file_name``, ``arrived_at`` and each row's position to a file scan."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        get_source_file_name().alias("file_name"),
        utc_time(F.col("_metadata.file_modification_time")).alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_position"),
    )


def number_in_file_order(df: DataFrame, output_column: str) -> DataFrame:
    """Number the rows of a file scan by arrival time, file path and position in the file.

    Also adds ``file_path``, ``file_name`` and ``arrived_at``.
    """
    return _number_by_position(with_file_metadata(df), output_column, start=1)


def to_numbered_lines(df: DataFrame, first_id: int = 1) -> DataFrame:
    """Number the lines of a text scan from :func:`with_file_metadata`, keeping extra columns."""
    lines_df = _number_by_position(df, "line_id", first_id).withColumnRenamed(
        "value", "line_text"
    )
    first_ids_df = materialize(
        lines_df.groupBy("file_path").agg(F.min("line_id").alias("first_id"))
    )
    line_no = F.col("line_id") - F.col("first_id") + 1
    lines_df = lookup_size_aware(lines_df, first_ids_df, "file_path")
    return lines_df.withColumn("line_no", line_no).drop("first_id")


def _filter_by_folder(landing_df: DataFrame, folder: str) -> DataFrame:
    return landing_df.filter(F.col("folder") == folder).select(*LINE_COLUMNS)


def _number_by_position(df: DataFrame, output_column: str, start: int) -> DataFrame:
    sort_columns = ["arrived_at", "file_path", "_split", "_position"]
    return number_rows(df, sort_columns, output_column, start).drop(
        "_split", "_position"
    )
