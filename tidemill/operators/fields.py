"""Parse lines of delimited text into columns."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = r'"([^"]*(?:""[^"]*)*+)"?'
# Matches a comma and the next field. A leading quote escapes commas up to the closing quote.
_CSV_FIELD = rf",({_QUOTED}[^,]*|[^,]*)"


def split_unquoted_fields(line: Column, separator: str) -> Column:
    """Split a line on every separator, treating quotes as ordinary characters."""
    return F.split(line, re.escape(separator))


def csv_fields(line: Column) -> Column:
    """Parse a single-line CSV record into an array of fields.

    Commas inside double quotes are literal, a doubled quote is an escaped quote, backslashes are
    literal and an unclosed quote extends to the end of the line. Whitespace is not trimmed.
    """
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD))
    parsed_fields = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), parsed_fields).otherwise(
        split_unquoted_fields(line, ",")
    )


def _unquote(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, rf"(?s)\A{_QUOTED}(.*)", group) for group in (1, 2)
    )
    unquoted = F.replace(field, F.lit('"'))
    only_outer_quotes = field.endswith('"') & (
        F.octet_length(field) - F.octet_length(unquoted) == 2
    )
    return (
        F.when(~field.startswith('"'), field)
        .when(only_outer_quotes, unquoted)
        .otherwise(F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix))
    )


def with_fields(
    df: DataFrame, fields: Column, column_names: Iterable[str]
) -> DataFrame:
    """Add ``field_count`` and one column per name. Missing trailing fields are null."""
    columns = {name: F.get("_fields", index) for index, name in enumerate(column_names)}
    parsed = df.withColumn("_fields", fields)
    return parsed.withColumns({"field_count": F.size("_fields"), **columns}).drop(
        "_fields"
    )
