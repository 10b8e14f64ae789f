"""Joins that handle skewed join keys.

A side is broadcast only after its size is measured, by Spark or here, and is shuffled otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.aggregates import sum_by_key
from tidemill.operators.frames import Routed, unused_name
from tidemill.session import get_shuffle_partitions
from tidemill.workspace import materialize

SHARD_ROWS = 1024
BROADCAST_BYTES = 16 * 2**20

# Estimated broadcast size of a row with a few numeric columns, excluding its key.
_ROW_BYTES = 64


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, splitting hot keys across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which a table just grouped by the join key does not. Also joining on the key's hash
    forces a shuffle on each side, so the split always applies. Rows with a null key never match,
    and are salted with their source partition id so they do not all land in one partition.
    """
    key_hash = salt = F.hash(key)
    if how not in ("inner", "left_semi"):
        salt = F.when(F.isnull(key), F.spark_partition_id()).otherwise(key_hash)
    name = unused_name(rows, "_key_hash")
    joined = rows.withColumn(name, salt).join(
        table.withColumn(name, key_hash), [name, key], how
    )
    return joined.drop(name)


def fits_broadcast(table: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes


def lookup_size_aware(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Like :func:`lookup`, but broadcast a small materialized table to avoid shuffling ``rows``."""
    if fits_broadcast(table, broadcast_bytes):
        return rows.join(F.broadcast(table), key, how)
    return lookup(rows, table, key, how)


def lookup_skew_aware(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    frequency_col: str,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Run a left or inner :func:`lookup` against a materialized table with known key frequencies.

    ``frequency_col`` holds each key's row count. The most frequent keys are broadcast, up to
    ``broadcast_bytes``, and only rows with other keys are shuffled. For a distribution as skewed
    as word frequencies, that leaves few rows and no hot keys.
    """
    bucket = F.floor(F.log2(frequency_col))
    row_bytes = F.octet_length(F.col(key).cast("string")) + _ROW_BYTES
    bytes_by_bucket = dict(table.groupBy(bucket).agg(F.sum(row_bytes)).collect())
    remaining_bytes = broadcast_bytes
    for cutoff in sorted(bytes_by_bucket, reverse=True):
        remaining_bytes -= bytes_by_bucket[cutoff]
        if remaining_bytes < 0:
            frequent = F.broadcast(table.filter(bucket > cutoff))
            rare = table.filter(bucket <= cutoff)
            rare_joined = lookup(rows.join(frequent, key, "left_anti"), rare, key, how)
            return rows.join(frequent, key).unionByName(rare_joined)
    return rows.join(F.broadcast(table), key, how)


def lookup_by_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to ``table``, adding a ``found`` flag for whether the key matched."""
    joined = lookup(rows, table.withColumn("found", F.lit(True)), key)
    return joined.withColumn("found", F.col("found").isNotNull())


def split_by_match(rows: DataFrame, other: DataFrame, key: str) -> Routed:
    """Split ``rows`` by whether their key exists in ``other``. Null keys never match."""
    keys = other.select(key).distinct()
    return Routed(
        lookup(rows, keys, key, "left_semi"), lookup(rows, keys, key, "left_anti")
    )


def sum_by_attributes(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Sum the measures of ``facts`` by the non-key columns of ``dimension``.

    Facts are pre-aggregated to one row per key to avoid skew in the join. Facts with a null or
    unmatched key are dropped.
    """
    attributes = [name for name in dimension.columns if name != key]
    return sum_by_key(
        sum_by_key(facts, [key]).join(dimension, key).drop(key), attributes
    )


class ShardedTable:
    """A table salted with a ``shard`` column that splits each integer key into bounded shards.

    A many-to-many join can have small inputs and a large output, so size-based skew handling
    does not detect it. Sharding distributes such a key across many tasks.
    """

    def __init__(
        self, rows: DataFrame, key: str, shard_by: str, shard_rows: int = SHARD_ROWS
    ):
        shard_count = F.ceil(F.count("*") / shard_rows).cast("int").alias("_shards")
        self._key = key
        self._large_keys = materialize(
            rows.groupBy(key).agg(shard_count).filter("_shards > 1")
        )
        self._large_key_count = self._large_keys.count()
        shard = F.pmod(F.hash(shard_by), "_shards")
        self.rows = (
            self._with_shard_count(rows).withColumn("shard", shard).drop("_shards")
        )

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join on the key, replicating each row of ``other`` to every shard of its key."""
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        replicated = (
            self._with_shard_count(other).withColumn("shard", shard_ids).drop("_shards")
        )
        partitioned = replicated.repartition(
            get_shuffle_partitions(other.sparkSession), self._key, "shard"
        )
        return partitioned.join(self.rows, [self._key, "shard"]).drop("shard")

    def _with_shard_count(self, rows: DataFrame) -> DataFrame:
        if not self._large_key_count:
            return rows.withColumn("_shards", F.lit(1))
        can_broadcast = self._large_key_count * _ROW_BYTES <= BROADCAST_BYTES
        shard_counts = (
            F.broadcast(self._large_keys) if can_broadcast else self._large_keys
        )
        return lookup(rows, shard_counts, self._key).fillna({"_shards": 1})
