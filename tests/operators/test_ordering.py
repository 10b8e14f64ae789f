import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    final_plan,
    create_df,
    settings,
    collect_tuples,
)
from tidemill.operators import ordering


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE coalescing so these small inputs keep multiple range partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose hot key and null key each span several range partitions."""
    rng = random.Random(2)
    groups = rng.choices(["hot", None, "a", "b", "c"], weights=[10, 8, 1, 1, 1], k=600)
    values = [rng.choice([None, *range(9)]) for _ in groups]
    return create_df(
        spark, "id int, grp string, value int", zip(range(600), groups, values)
    )


def test_row_numbers_are_consecutive_in_code_point_order(spark):
    words = [f"w{n}" for n in range(500)]
    words += ["Z", "a", "é", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
    df = create_df(spark, "word string", [(word,) for word in words]).repartition(5)
    numbered_df = ordering.number_rows(df, ["word"], "n", start=10)
    assert_same_rows(numbered_df, enumerate(sorted(words), start=10))


def test_number_rows_handles_empty_input(spark):
    assert (
        ordering.number_rows(create_df(spark, "id int", []), ["id"], "n").count() == 0
    )


def test_number_within_matches_window_row_number(skewed):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy("grp").orderBy(*order_by)
    expected_df = skewed.withColumn("n", F.row_number().over(window))
    assert_same_rows(
        ordering.number_within(skewed, ["grp"], order_by, "n"), expected_df
    )


def test_aggregate_preceding_matches_window_aggregates(skewed):
    value = F.col("value")
    actual_df = ordering.aggregate_preceding(
        skewed,
        ["grp"],
        ["id"],
        total=(F.sum, value),
        low=(F.min, value),
        high=(F.max, value),
    )
    window = (
        Window.partitionBy("grp")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*", *(agg(value).over(window) for agg in (F.sum, F.min, F.max))
    )
    assert_same_rows(actual_df, expected_df)


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top_df = ordering.top_per_group(skewed.repartition(4), ["grp"], ["id"], 2, "place")
    assert top_df.count() == 10
    assert "row_number(), 2, Partial" in final_plan(top_df)


def test_growth_is_null_when_previous_value_is_zero_or_missing(spark):
    amounts = [
        Decimal(200),
        Decimal("200.10"),
        Decimal(0),
        Decimal(5),
        None,
        Decimal(5),
    ]
    periods_df = create_df(
        spark, "period int, amount decimal(18,2)", enumerate(amounts)
    )
    actual_df = ordering.with_growth(periods_df, "amount", ["period"]).orderBy("period")
    assert [row[-1] for row in collect_tuples(actual_df)] == [
        None,
        0.1,
        -100.0,
        None,
        None,
        None,
    ]
