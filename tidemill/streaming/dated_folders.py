"""Raw payloads stored one per line and partitioned as ``year=YYYY/month=MM/day=DD``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.streaming.batches import start

DATE_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}


def write_dated_folders(
    messages_df: DataFrame, date_col: Column, path: str, every: str | None = None
) -> StreamingQuery:
    """Stream the ``message`` column to text files partitioned by the date in ``date_col``.

    There is no shuffle, so a high-volume date is written by every task that has rows for it. The
    file sink uses unique file names and logs completed files, so Spark reads each message exactly
    once, even after a restart.
    """
    partition_cols = (
        F.date_format(date_col, pattern).alias(name)
        for name, pattern in DATE_PARTITION_FORMATS.items()
    )
    writer = messages_df.select("message", *partition_cols).writeStream.format("text")
    writer = writer.partitionBy(*DATE_PARTITION_FORMATS).option("path", path)
    return start(writer, f"{path}/_checkpoint", every)


def read_dated_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored ``message`` with ``year``, ``month`` and ``day`` as zero-padded strings."""
    schema = ", ".join(
        f"{name} string" for name in ("message", *DATE_PARTITION_FORMATS)
    )
    # The text reader rejects the partition columns until at least one partition exists.
    if not spark.read.text(path).inputFiles():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(path, lineSep="\n")
