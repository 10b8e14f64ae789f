"""Ingest incoming order files and report the ingestion status of each."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.intake import MIN_AGE, FileIntake


class OrderFileIngestor(FileIntake):
    """Ingest the ``.csv`` files in ``source``, tracking progress under ``state_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        min_age: timedelta = MIN_AGE,
    ):
        super().__init__(spark, source, f"{state_dir}/intake", "*.csv", min_age)

    def account(self) -> DataFrame:
        """Return each file's ``outcome``, ``attempts``, ``lines_stored`` and ``bytes_stored``."""
        size_metrics = F.count("*"), F.sum(F.octet_length("line_text"))
        file_stats = self.lines().groupBy("file_name").agg(*size_metrics)
        file_stats = file_stats.toDF("file_name", "lines_stored", "bytes_stored")
        return self.files().join(file_stats, "file_name", "left").fillna(0)
