"""Parallel, range-partitioned reads of full database tables, regardless of key type.

Spark partitions a JDBC read only by a numeric or date column. Here the database supplies *bounds*,
evenly spaced keys in its own sort order, and each partition holds the rows between two of them.
Only the database compares keys, so its collation does not matter. A composite key spreads the rows
of a skewed leading value across many partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.frames import union_all
from tidemill.sources.database import JDBC_OPTIONS
from tidemill.sources.tables import read_table

Bound = Sequence[str | int]

_SAMPLED_KEYS_PER_PARTITION = 100


class Database(Protocol):
    """A source that supports partitioned reads. Identifiers are interpolated into SQL unescaped."""

    def count(self, table: str) -> int:
        """Return the table's row count."""

    def bounds(
        self, table: str, key_columns: Sequence[str], portions: int
    ) -> list[Bound]:
        """Return non-null keys that partition the table roughly evenly, in database sort order."""

    def fetch(
        self, table: str, columns: Sequence[str], predicates: Sequence[str]
    ) -> DataFrame:
        """Read ``columns`` from the rows matching each SQL predicate, and union the results."""


def read_partitioned(
    database: Database,
    table: str,
    columns: Sequence[str],
    key_columns: Sequence[str],
    portions: int,
) -> DataFrame:
    """Read every row exactly once. Keys consist of strings or integers and need not be unique."""
    bounds = database.bounds(table, key_columns, portions)
    return database.fetch(
        table, columns, build_partition_predicates(key_columns, bounds)
    )


def build_partition_predicates(
    key_columns: Sequence[str], bounds: Sequence[Bound]
) -> list[str]:
    """Build SQL predicates such that each row matches exactly one, given non-decreasing bounds.

    A key containing a null matches only the first predicate. Any other key that is below one bound
    is also below all later ones, so exactly one range satisfies ``lower <= key < upper``. This
    holds for any non-decreasing bounds: duplicates only produce an empty partition, and a bound
    without a portable SQL literal can safely be dropped.
    """
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    less_than = [
        _build_less_than_predicate(key_columns, bound)
        for bound in bounds
        if all(map(_is_portable_literal, bound))
    ]
    ranges = pairwise(["1 = 0", *less_than, "1 = 1"])
    return [
        f"NOT ({not_null})",
        *(f"{not_null} AND NOT ({lower}) AND ({upper})" for lower, upper in ranges),
    ]


def _build_less_than_predicate(key_columns: Sequence[str], bound: Bound) -> str:
    column, value = key_columns[0], bound[0]
    literal = (
        "'" + value.replace("'", "''") + "'"
        if isinstance(value, str)
        else str(int(value))
    )
    if len(key_columns) == 1:
        return f"{column} < {literal}"
    return f"{column} < {literal} OR {column} = {literal} AND ({_build_less_than_predicate(key_columns[1:], bound[1:])})"


def _is_portable_literal(value: str | int) -> bool:
    """Return whether the value can be written as the same SQL literal in every database.

    Databases differ on whether a backslash is an escape character, and some expand ``${name}``.
    """
    return str(value).isprintable() and not {*"\\$"} & {*str(value)}


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed over JDBC. ``options`` are Spark's JDBC options, such as credentials.

    Each partition is read by one task over its own connection.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def count(self, table: str) -> int:
        """See :meth:`Database.count`."""
        return int(
            self._read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]
        )

    def bounds(
        self, table: str, key_columns: Sequence[str], portions: int
    ) -> list[Bound]:
        """See :meth:`Database.bounds`. The database sorts the keys and returns only the bounds."""
        columns = ", ".join(key_columns)
        stride = self.count(table) // portions + 1
        row_numbers = ", ".join(
            str(stride * partition) for partition in range(portions)
        )
        query = f"""(
            SELECT key_place, {columns}
            FROM (
                SELECT {columns}, ROW_NUMBER() OVER (ORDER BY {columns}) AS key_place
                FROM {table}
                WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)}
            ) numbered
            WHERE key_place IN ({row_numbers})
        ) key_bounds"""
        return [bound for _, *bound in sorted(self._read(query).collect())]

    def fetch(
        self, table: str, columns: Sequence[str], predicates: Sequence[str]
    ) -> DataFrame:
        """See :meth:`Database.fetch`."""
        return self._read(table, list(predicates)).select(*columns)

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = {**JDBC_OPTIONS, **self.options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )


@dataclass(frozen=True)
class FolderDatabase:
    """A :class:`Database` backed by a folder of the declared Parquet tables, such as an export."""

    spark: SparkSession
    folder: str

    def count(self, table: str) -> int:
        """See :meth:`Database.count`."""
        return read_table(self.spark, self.folder, table).count()

    def bounds(
        self, table: str, key_columns: Sequence[str], portions: int
    ) -> list[Bound]:
        """See :meth:`Database.bounds`. Bounds are sampled, which affects only partition balance."""
        keys_df = (
            read_table(self.spark, self.folder, table).select(*key_columns).dropna()
        )
        stride = _SAMPLED_KEYS_PER_PARTITION
        sample_df = keys_df.orderBy(F.xxhash64(*key_columns)).limit(stride * portions)
        return sample_df.orderBy(*key_columns).collect()[stride::stride]

    def fetch(
        self, table: str, columns: Sequence[str], predicates: Sequence[str]
    ) -> DataFrame:
        """See :meth:`Database.fetch`."""
        df = read_table(self.spark, self.folder, table)
        return union_all(
            df.filter(predicate).select(*columns) for predicate in predicates
        )
