"""Stream deduplication that handles out-of-order data with no streaming state between batches."""

import uuid
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemill.sources.filesystem import Folder, temporary_subfolder
from tidemill.streaming.batches import cached, start

_TABLE = "table"
_DIGEST = "row_digest"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DailyDeduplicator:
    """Deduplicates a stream on all columns, which must include the date column ``day``.

    ``<output_path>/table`` is a plain Parquet table, partitioned by that date, that also serves as
    the deduplication state. Each batch is anti-joined against the row hashes stored for its own
    dates, so inactive partitions are never scanned and arbitrarily late rows are still handled
    correctly. This also makes retries idempotent: rows already written by an interrupted batch are
    dropped as duplicates.
    """

    def __init__(self, spark: SparkSession, output_path: str, schema: str, day: str):
        self._spark = spark
        self._folder = Folder(spark, output_path)
        self._schema, self._day = schema, day
        self._table = Folder(spark, self._folder.path(_TABLE))
        self._table.create()

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that appends the rows of ``stream_df`` not already in the table."""
        writer = stream_df.writeStream.foreachBatch(self._append_new)
        return start(writer, self._folder.path("checkpoint"), every)

    def read(self) -> DataFrame:
        """Read the deduplicated rows written so far."""
        return self._stored(self._table.uri).select(
            *StructType.fromDDL(self._schema).names
        )

    def _stored(self, *paths: str) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, {_DIGEST} binary")
        return reader.option("basePath", self._table.uri).parquet(*paths)

    def _append_new(self, batch: DataFrame, batch_id: int) -> None:
        row_hash = F.unhex(F.sha2(F.to_json(F.struct(*batch.columns)), 256))
        with (
            cached(batch.distinct().withColumn(_DIGEST, row_hash)) as hashed_df,
            temporary_subfolder(self._folder) as staging_dir,
        ):
            days = (
                day or _NULL_PARTITION
                for (day,) in hashed_df.select(self._day).distinct().collect()
            )
            existing_partitions = filter(
                self._table.exists, (f"{self._day}={day}" for day in days)
            )
            existing_hashes_df = self._stored(
                *map(self._table.path, existing_partitions)
            ).select(_DIGEST)
            new_df = hashed_df.join(existing_hashes_df, _DIGEST, "left_anti")
            new_df.write.parquet(f"{staging_dir}/new", partitionBy=self._day)

            # Stage and rename: a direct append could also commit files left by a crashed write.
            staged_path = f"{basename(staging_dir)}/new"
            batch_dir = f"batch=b{batch_id}-{uuid.uuid4().hex[:12]}"
            for partition in self._folder.names(staged_path):
                self._folder.rename(
                    f"{staged_path}/{partition}", f"{_TABLE}/{partition}/{batch_dir}"
                )
