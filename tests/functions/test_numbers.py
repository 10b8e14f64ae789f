from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import evaluate, create_df
from tidemill.functions import numbers
from tidemill.functions.choices import bucketize, failed_rule_names


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    texts = ["+7", "-007", "2147483648", "1.0", " 1", "1\n", "١", "", None]
    assert evaluate(spark, numbers.parse_integer, texts) == [7, -7] + [None] * 7


def test_parse_decimal_is_stricter_than_cast(spark):
    texts = ["-2.50", "3", "NaN", "Infinity", "1d", "1e3", ".5", "5.", "2,50", "3 "]
    assert evaluate(spark, numbers.parse_decimal, texts) == [-2.5, 3.0] + [None] * 8


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("641", 8, "80.13"),
        ("-641", 8, "-80.13"),
        ("641", -8, "-80.13"),
        ("2.01", 2, "1.01"),
        ("49999999999999.99", 10**16, "0.00"),
        ("9999999999999999.99", 1, "9999999999999999.99"),
        ("1", 0, None),
        (None, 3, None),
    ]
    df = create_df(
        spark, "n decimal(18,2), d bigint", [(n and Decimal(n), d) for n, d, _ in cases]
    )
    actual = df.select(numbers.rounded_ratio(F.col("n"), F.col("d"), 2)).collect()
    assert [row[0] for row in actual] == [
        ratio and Decimal(ratio) for _, _, ratio in cases
    ]


def test_bucketize_uses_inclusive_lower_bounds_in_any_order(spark):
    bounds = {"mid": 300, "high": 1000}
    actual = evaluate(
        spark, lambda x: bucketize(x, bounds, "low"), [1000, 999, 300, 299, None], "int"
    )
    assert actual == ["high", "mid", "mid", "low", "low"]


def test_null_condition_counts_as_rule_failure(spark):
    def check_rules(value):
        return failed_rule_names({"positive": value > 0, "even": value % 2 == 0})

    assert evaluate(spark, check_rules, [2, 1, None], "int") == [
        [],
        ["even"],
        ["positive", "even"],
    ]


def test_doubles_are_formatted_as_shortest_round_trip_string(spark):
    values = [
        59.0,
        1e7,
        2e23,
        1e23,
        1.5e-4,
        0.1 + 0.2,
        1.2345678901234567e30,
        1.00000000000001e-20,
    ]
    expected = (
        "59.0 1.0E7 2.0E23 1.0E23 1.5E-4 0.30000000000000004 1.2345678901234567E30"
    )
    formatted = evaluate(spark, numbers.shortest_text, values, "double")
    assert formatted == [*expected.split(), "1.00000000000001E-20"]
