"""Date and timestamp parsing, date keys and seasons.

All results are independent of the session and system time zone and locale.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.choices import first_match
from tidemill.functions.text import full_match

UNKNOWN_DATE_KEY = -1

# Sentinel used in place of a datetime pattern for Unix timestamps (seconds since 1970 UTC).
EPOCH_SECONDS = "epoch seconds"

# The months of each meteorological season in the northern hemisphere.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}

_FIELD_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[a-z]+",
    "MMM": "[a-z]{3}",
    "a": "[ap]m",
}
_PATTERN_TOKEN = re.compile(
    r"'(?P<quoted>[^']*)'|(?P<field>([a-zA-Z])\3*)|(?P<other>.)"
)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first ten characters strictly as ``yyyy-M-d``, returning null if invalid."""
    prefix = F.substring(text, 1, 10)
    return F.when(
        full_match(prefix, _pattern_to_regex("yyyy-M-d")), prefix.try_cast("date")
    )


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key, or ``UNKNOWN_DATE_KEY`` if it is null."""
    key = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.coalesce(key, F.lit(UNKNOWN_DATE_KEY))


def date_from_key(key: Column) -> Column:
    """Convert a ``yyyyMMdd`` key to a date, or null for ``UNKNOWN_DATE_KEY``."""
    day = F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )
    return F.when(key != UNKNOWN_DATE_KEY, day)


def season(day: Column) -> Column:
    """Return the season of a date, or null if the date is null."""
    return first_match(
        (F.month(day).isin(*months), name) for name, months in SEASONS.items()
    )


def clock_text(time: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(time.cast("string"), ".", 1)


def utc_time(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def parse_time(text: Column, patterns: Iterable[str]) -> Column:
    """Parse a ``timestamp_ntz`` using the first pattern that matches the entire string.

    Matching is case-insensitive, and unmatched or invalid timestamps return null. Checking the
    format with a regex first means each value is parsed once, whereas trying each pattern in turn
    would raise an exception for every mismatch.
    """
    cases = (
        (full_match(text, _pattern_to_regex(pattern)), _parse_instant(text, pattern))
        for pattern in patterns
    )
    return utc_time(first_match(cases))


def parse_date(text: Column, patterns: Iterable[str]) -> Column:
    """Parse a string with :func:`parse_time` and return the date part."""
    return parse_time(text, patterns).cast("date")


def detect_time_format(text: Column, formats: Mapping[str, str]) -> Column:
    """Return the name of the format that :func:`parse_time` would use, or null if none match."""
    return first_match(
        (full_match(text, _pattern_to_regex(pattern)), name)
        for name, pattern in formats.items()
    )


def _parse_instant(text: Column, pattern: str) -> Column:
    if pattern == EPOCH_SECONDS:
        return F.timestamp_seconds(text.try_cast("bigint"))
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))


def _pattern_to_regex(pattern: str) -> str:
    """Convert a Spark datetime pattern to a regex that matches strings in that format."""
    if pattern == EPOCH_SECONDS:
        return "[0-9]{1,10}"
    return "(?i)" + _PATTERN_TOKEN.sub(_token_to_regex, pattern)


def _token_to_regex(part: re.Match) -> str:
    if field := part["field"]:
        return _FIELD_REGEXES.get(field, f"[0-9]{{{len(field)},{max(len(field), 2)}}}")
    return re.escape(part["other"] or part["quoted"])
