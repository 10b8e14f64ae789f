"""Regex predicates and tokenizers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only Unicode whitespace."""
    return full_match(text, f"{WHITE_SPACE}*+")


def letter_words(text: Column) -> Column:
    """Tokenize text into lowercase alphabetic words, returning an empty array for null.

    Characters other than letters and spaces are removed, so words separated only by a hyphen or a
    line break are merged into one token.
    """
    return _pieces(F.regexp_replace(F.lower(text), r"[^\p{L} ]+", ""), " ")


def whitespace_tokens(text: Column) -> Column:
    """Lowercase the text and split it on Unicode whitespace, keeping digits and punctuation."""
    return _pieces(F.lower(text), f"{WHITE_SPACE}+")


def _pieces(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")
