"""A table maintained incrementally from a streaming aggregation.

Spark's state store holds each key's running aggregate with no watermark, so late rows are never
dropped. In update mode, a batch contains only the changed keys, and only the table partitions
containing those keys are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.sources.store import Change, TableStore
from tidemill.streaming.batches import store_batches
from tidemill.workspace import working_folder

_PARTITION_COLUMN = "part"


class StoredTotals:
    """An aggregate table with one row per combination of ``keys``. Key matching is null-safe.

    ``partition_expr`` must yield an integer that never changes for a given key. Choose it to
    colocate keys that are updated together, for example by month.
    """

    def __init__(
        self, store: TableStore, table: str, keys: Sequence[str], partition_expr: Column
    ):
        self._store = store
        self._table = table
        self._keys = keys
        self._partition = partition_expr

    def follow(self, totals_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts the changed rows of a streaming aggregation."""
        return store_batches(totals_df, self._store, self._upsert, every, mode="update")

    def read(self) -> DataFrame:
        """Read the latest committed totals."""
        return self._store.read(self._table).drop(_PARTITION_COLUMN)

    def _upsert(self, batch: DataFrame, txn: Change) -> None:
        spark = self._store.spark
        join_key = F.struct(*self._keys).alias("_key")
        batch = batch.withColumn(_PARTITION_COLUMN, F.zeroifnull(self._partition))
        with working_folder(spark) as staging_dir:
            # Stage the batch: each evaluation updates the state again, and its session disables AQE.
            batch.write.parquet(f"{staging_dir}/changed")
            upsert_df = spark.read.schema(batch.schema).parquet(
                f"{staging_dir}/changed"
            )
            if self._table in txn:
                affected_partitions = [
                    value
                    for (value,) in upsert_df.select(_PARTITION_COLUMN)
                    .distinct()
                    .collect()
                ]
                existing_df = txn[self._table].filter(
                    F.col(_PARTITION_COLUMN).isin(affected_partitions)
                )
                unchanged_df = existing_df.select("*", join_key).join(
                    upsert_df.select(join_key), "_key", "left_anti"
                )
                upsert_df = upsert_df.unionByName(unchanged_df.drop("_key"))
            txn.replace_partitions(
                self._table,
                upsert_df.hint("rebalance", _PARTITION_COLUMN),
                _PARTITION_COLUMN,
            )
