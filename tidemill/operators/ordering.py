"""Row numbering, ranking and running aggregates that never sort a whole group in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.numbers import rounded_ratio
from tidemill.operators.frames import literal_array, union_all
from tidemill.workspace import materialize

Order = Sequence[Column | str]
Aggregate = tuple[Callable[[str], Column], Column]

# monotonically_increasing_id stores the row offset in this many low bits, below the partition id.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers, sorted by ``order_by`` and from ``start``.

    Rows are range-partitioned, sorted and checkpointed, which fixes the sampled range bounds. Only
    one count per partition is collected. Ties get consecutive numbers in arbitrary order, so the
    result is deterministic if tied rows are exact duplicates.
    """
    sorted_rows = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    position = F.col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    row_number = F.get(literal_array(offsets, "bigint"), partition_id) + position
    return sorted_rows.select(row_number.alias(output_col), *rows.columns)


def aggregate_preceding(
    rows: DataFrame, by: Sequence[str], order_by: Order, **aggregates: Aggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; null for the first row.

    Each aggregate is ``name=(function, value)`` with ``F.sum``, ``F.min`` or ``F.max``. A plain
    window would process a skewed group in one task. Instead, groups are range-partitioned, and
    each partition starts with a carry-over row that aggregates the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumns({name: value for name, (_, value) in aggregates.items()})
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    preceding_ranges = Window.partitionBy(*by).orderBy("_range")
    preceding_ranges = preceding_ranges.rowsBetween(Window.unboundedPreceding, -1)
    carry_over = (
        partitioned.groupBy(*by, "_range")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_ranges) for name, expr in agg_exprs.items()}
        )
        .withColumn("_carried_from", F.max("_range").over(preceding_ranges))
        .filter("_carried_from IS NOT NULL")
    )

    preceding_rows = Window.partitionBy(*by, "_range")
    preceding_rows = preceding_rows.orderBy(
        F.asc_nulls_last("_carried_from"), *order_by
    )
    preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_all([partitioned, carry_over])
        .withColumns(
            {name: expr.over(preceding_rows) for name, expr in agg_exprs.items()}
        )
        .filter("_carried_from IS NULL")
        .drop("_range", "_carried_from")
    )


def number_within(
    rows: DataFrame, by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, sorted by ``order_by``. Scales to groups of any size."""
    counted = aggregate_preceding(rows, by, order_by, **{output_col: (F.sum, F.lit(1))})
    return counted.withColumn(output_col, F.zeroifnull(output_col) + 1)


def top_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Order, k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by``, numbered from 1.

    Spark applies this limit in every task before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so skewed groups are reduced map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(output_col, rank).filter(F.col(output_col) <= k)


def with_growth(
    periods: DataFrame, value_col: str, order_by: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``growth_pct``, the percent change in ``value_col`` from the group's previous row.

    Expects one pre-aggregated row per calendar period, which bounds the group size. The result is
    rounded to one decimal place, and is null for the first row or a zero or null previous value.
    """
    lagged = periods.withColumn(
        "_base", F.lag(value_col).over(Window.partitionBy(*by).orderBy(*order_by))
    )
    prev_value = F.col("_base")
    growth = rounded_ratio((F.col(value_col) - prev_value) * 100, prev_value, 1)
    return lagged.withColumn("growth_pct", growth.cast("double")).drop("_base")
