"""Strict JSON parsing that distinguishes missing fields from nulls, and numbers from strings.

Fields read as ``variant`` keep their JSON type: a missing field is SQL null, while an explicit
``null`` is a variant null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "troubled",
}

_FIELD_AFTER_VALUE = r'[\]}]\s*+,\s*+"'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Matches from the end of the previous match to the next numeric value, skipping quoted strings.
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})(?!\s*:)'


def parse_json(text: Column, schema: str) -> Column:
    """Parse a string holding exactly one complete JSON object or array, else return null.

    Spark's parser ignores content after the first value and returns partial results for truncated
    input. Wrapping the input in an envelope detects both cases, because the parser never reaches
    the end marker. Spark also continues past a bad field; only then is the record parsed again, to
    distinguish a syntax error from a type mismatch.

    Trailing content could be mistaken for extra envelope fields, but cannot also be valid as array
    elements. Input that may have such content is therefore also validated inside array brackets.
    """

    def wrap_in_envelope(value: Column) -> Column:
        return F.concat(F.lit('{"value":'), value, F.lit(',"complete":true}'))

    def parses_to_end(envelope: Column) -> Column:
        return F.from_json(envelope, "complete boolean", _OPTIONS)["complete"]

    def is_valid(envelope: Column) -> Column:
        array_envelope = wrap_in_envelope(F.concat(F.lit("["), text, F.lit("]")))
        is_single_value = ~text.rlike(_FIELD_AFTER_VALUE) | parses_to_end(
            array_envelope
        )
        is_well_formed = envelope["troubled"].isNull() | parses_to_end(
            envelope["troubled"]
        )
        return envelope["complete"] & is_well_formed & is_single_value

    envelope_schema = f"value {schema}, complete boolean, troubled string"
    parsed = F.from_json(wrap_in_envelope(text), envelope_schema, _OPTIONS)
    return F.get(F.filter(F.array(parsed), is_valid), 0)["value"]


def parse_text_records(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON array of objects into structs of strings, preserving number formatting."""
    fields = ", ".join(f"`{key}` string" for key in keys)
    return parse_json(
        F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), f"array<struct<{fields}>>"
    )


def has_value(value: Column) -> Column:
    """Check whether a variant field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def typed_value(value: Column, data_type: str) -> Column:
    """Cast a variant to ``bigint`` or ``boolean`` if its JSON type matches, else return null.

    Any value can be cast to ``string``.
    """
    converted = value.try_cast(data_type)
    if data_type == "string":
        return converted
    return F.when(F.schema_of_variant(value) == data_type.upper(), converted)
