import json
import random

from pyspark.sql import functions as F

from tests.support import evaluate
from tidemill.functions.json_values import parse_json, parse_text_records, typed_value
from tidemill.functions.text import letter_words, whitespace_tokens


def test_letter_words_joins_text_around_removed_characters(spark):
    texts = ["Well-known\nfact 42", "  Ünï  çødé ", "a\xa0b", "123", None]
    expected = [["wellknownfact"], ["ünï", "çødé"], ["ab"], [], []]
    assert evaluate(spark, letter_words, texts) == expected


def test_whitespace_tokens_keep_digits_and_punctuation(spark):
    texts = [" The end.\tEnd\xa042\N{EM SPACE}x\n", "", None]
    assert evaluate(spark, whitespace_tokens, texts) == [
        ["the", "end.", "end", "42", "x"],
        [],
        [],
    ]


def test_parse_json_requires_single_complete_object(spark):
    # The invalid lines are synthetic test data.
    valid = ['{"a": 1}', ' {"a": 1, "a": 2} ', "{}"]
    invalid = ['{"a": 1', '{"a": 1} x', '{"a": 1}{"a": 2}', "{'a': 1}"]
    invalid += ['[{"a": 1}]', "3", "null", ""]
    actual = evaluate(
        spark,
        lambda text: parse_json(text, "struct<a variant>").isNotNull(),
        valid + invalid,
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def is_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_json_validation_matches_standard_library_on_fuzzed_input(spark):
    # Fuzz a synthetic line by randomly deleting, replacing or inserting one or two characters.
    rng = random.Random(12)
    valid_json = '{"a": true, "b": {"c": -1.5, "d": "x"}, "e": [null, 10]}'
    texts = []
    for _ in range(4000):
        start = rng.randrange(len(valid_json))
        replacement = rng.choice(["", "NaN", *'{}[]",:0e\\ \t'])
        texts.append(
            valid_json[:start] + replacement + valid_json[start + rng.randrange(3) :]
        )

    def check_parsers(text):
        as_object = parse_json(
            text, "struct<a variant, b struct<c variant>, e struct<f variant>>"
        )
        as_array = parse_text_records(
            F.concat(F.lit("["), text, F.lit("]")), ["a", "b"]
        )
        return F.array(as_object.isNotNull(), as_array.isNotNull())

    for text, parsed_flags in zip(texts, evaluate(spark, check_parsers, texts)):
        assert parsed_flags == [is_json_object(text)] * 2, text


def test_typed_value_does_not_coerce_json_types(spark):
    values = ["7", "7.0", '"7"', "true", "null", "99999999999999999999"]

    def read_as(data_type):
        return evaluate(
            spark, lambda text: typed_value(F.parse_json(text), data_type), values
        )

    assert read_as("bigint") == [7, None, None, None, None, None]
    assert read_as("boolean") == [None, None, None, True, None, None]


def test_parse_text_records_preserves_number_formatting(spark):
    line = r'[{"a": 12.50}, {"a": -1E3, "b": 1}, {"a": "x \" 1.0, \\"}, {"a": null}, {"b2": 0}]'
    long_line = "[" + ", ".join(['{"a": 1.10}'] * 50_000) + "]"
    texts = [
        line,
        long_line,
        "[]",
        '[{"a": 01}]',
        "[{1: 2}]",
        '[{"a": 1}, 2]',
        '{"a": 1}',
    ]
    actual = evaluate(spark, lambda text: parse_text_records(text, ["a"])["a"], texts)
    assert actual[0] == ["12.50", "-1E3", 'x " 1.0, \\', None, None]
    assert actual[1:] == [["1.10"] * 50_000, [], None, None, None, None]
