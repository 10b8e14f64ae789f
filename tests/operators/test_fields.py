import csv
import random

from tests.support import evaluate
from tidemill.operators.fields import csv_fields, split_unquoted_fields


def test_csv_fields_matches_stdlib_csv_reader(spark):
    # Random strings built from CSV special characters and text; most are malformed.
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('ab",\\ é', k=rng.randint(1, 14))) for _ in range(3000)
    ]
    assert evaluate(spark, csv_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_very_long_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'a "" b, ' * 100_000 + '",2'
    assert evaluate(spark, csv_fields, [line]) == [["1", 'a " b, ' * 100_000, "2"]]


def test_unquoted_split_treats_quotes_as_text_and_keeps_trailing_empty_fields(spark):
    actual = evaluate(
        spark, lambda line: split_unquoted_fields(line, "|"), ['"a|b"||', ""]
    )
    assert actual == [['"a', 'b"', "", ""], [""]]
