"""Shared helpers for the corpus operators: table schemas, word tokenization and row keys."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.frames import unused_name
from tidemill.operators.joins import lookup_size_aware
from tidemill.sources.filesystem import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# One or more characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Spark's default maximum input split size for file scans.
_SPLIT_BYTES = 128 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table at ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def repartition_small_table(
    df: DataFrame, split_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Repartition a table across all cores if its file listing shows only a few small files.

    Skip the shuffle if the table has no input files, or at least one file or full split per core.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return df
    total_bytes = sum(Folder(spark, unquote(file)).size(".") for file in files)
    return df if total_bytes > num_cores * split_bytes else df.repartition(num_cores)


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 with U+FFFD for use in Python code."""
    return F.make_valid_utf8(text_or_empty(text))


def words(text: Column | str = "text") -> Column:
    """Split text into an ordered array of words, returning an empty array for null."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)


def row_key(*cols: Column | str) -> Column:
    """Build a compact key for joining results computed from ``cols`` back to their rows.

    The key is never null, and its content hash distinguishes rows with a null or duplicate
    ``doc_id``.
    """
    return F.struct("doc_id", F.xxhash64(*cols, *map(F.isnull, cols)).alias("content"))


def anti_join(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows of ``docs`` whose ``key`` is not in the stored, single-column ``keys_df``."""
    return _matched(docs, key, keys_df, "left_anti")


def semi_join(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows of ``docs`` whose ``key`` is in the stored, single-column ``keys_df``."""
    return _matched(docs, key, keys_df, "left_semi")


def _matched(docs: DataFrame, key: Column, keys_df: DataFrame, how: str) -> DataFrame:
    key_col = unused_name(docs, "key")
    return lookup_size_aware(
        docs.withColumn(key_col, key), keys_df.toDF(key_col), key_col, how
    ).drop(key_col)
