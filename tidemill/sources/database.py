"""Incremental table reads that poll for rows above a high-water mark.

The key must increase with each insert. Updates and deletes are not captured.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.workspace import materialize

JDBC_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


class Increment(NamedTuple):
    """New rows and their maximum key, to save as the high-water mark once the rows are stored."""

    rows: DataFrame
    mark: int


class PolledTable(Protocol):
    """A source that can be polled for new rows."""

    def poll(self, high_water_mark: int | None) -> Increment | None:
        """Return rows with a key above ``high_water_mark`` (all if unset), or None if none match.

        The upper bound is fixed before any row is read, so a row that is inserted concurrently, or
        seen only by a retried task, is deferred to the next poll.
        """


@dataclass(frozen=True)
class SparkTable:
    """A polled table backed by a DataFrame. The key bounds are pushed down to its scan."""

    rows: DataFrame
    key: str

    def poll(self, high_water_mark: int | None) -> Increment | None:
        """See :meth:`PolledTable.poll`."""
        key = F.col(self.key)
        new_df = (
            self.rows
            if high_water_mark is None
            else self.rows.filter(key > high_water_mark)
        )
        max_key = new_df.agg(F.max(key)).first()[0]
        return (
            None
            if max_key is None
            else Increment(new_df.filter(key <= max_key), max_key)
        )


@dataclass(frozen=True)
class ParquetTable:
    """An append-only Parquet table. Each poll refreshes the file listing."""

    spark: SparkSession
    path: str
    key: str

    def poll(self, high_water_mark: int | None) -> Increment | None:
        """See :meth:`PolledTable.poll`."""
        return SparkTable(self.spark.read.parquet(self.path), self.key).poll(
            high_water_mark
        )


@dataclass(frozen=True)
class JdbcTable:
    """Selected columns of a database table, read over parallel connections by key range.

    Identifiers are interpolated into SQL unescaped. ``options`` are Spark's JDBC options, such as
    credentials.
    """

    spark: SparkSession
    url: str
    table: str
    columns: Sequence[str]
    key: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def poll(self, high_water_mark: int | None) -> Increment | None:
        """See :meth:`PolledTable.poll`.

        The database computes the bounds from its index, and the rows are fetched only once.
        """
        where = (
            ""
            if high_water_mark is None
            else f" WHERE {self.key} > {int(high_water_mark)}"
        )
        query = f"SELECT MIN({self.key}) AS low, MAX({self.key}) AS high FROM {self.table}{where}"
        min_key, max_key = self._read(query=query).first()
        if max_key is None:
            return None
        min_key, max_key = int(min_key), int(max_key)
        df = self._read(
            dbtable=self.table,
            partitionColumn=self.key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=self.connections,
        )
        new_df = df.filter(F.col(self.key).between(min_key, max_key))
        return Increment(materialize(new_df.select(*self.columns)), max_key)

    def _read(self, **options) -> DataFrame:
        defaults = {"url": self.url, **JDBC_OPTIONS}
        return self.spark.read.load(
            format="jdbc", **{**defaults, **self.options, **options}
        )
