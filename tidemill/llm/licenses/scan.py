"""License scanning as a per-row projection that runs in the JVM without a shuffle."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.corpus import text_or_empty
from tidemill.llm.licenses import catalogue
from tidemill.operators.frames import evaluate_once

# A sentence ends at terminal punctuation followed by whitespace, or at a line without words. A
# single line break is not a boundary, because license headers are hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.)\s|\n[^\p{L}\p{N}\n]*+\n"

# Treat a field such as "License: MIT", or a heading such as "MIT License", as a separate sentence.
_LICENSE_FIELD = (
    r"""(?m)spdx-license-identifier.*|(?:^[^\p{L}\p{N}\n]*+|")licen[sc]e["']?[ \t]*+[:=][ \t]*+"""
    r"""(?:"[^"\n]*+"|\S.*)"""
    r"|(?:\A|(?<=\n\r?\n))[^\p{L}\p{N}\n]*+(?:[\w.-]++ ){1,3}licen[sc]e$(?!\W*+(?:v|\d|as ))"
)

# Treat a "License" section whose first paragraph is a single line as a license field.
_LICENSE_SECTION = (
    r"(?m)^(?:\A|(?<=\n\r?\n)|(?=#))[^\p{L}\p{N}\n]*+licen[sc]e[^\p{L}\p{N}\n]*+\n"
    r"[^\p{L}\p{N}]*+(?=.++(?:\s*+\z|\r?\n\r?\n))"
)

_NORMALISATION = [
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?:[^a-z0-9.]|(?<!\d)\.|\.(?!\d))++", " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))(?:v|ver) ?(?=\d)", " version "),
    (r" {2,}", " "),
    (
        r"\b(?:is|are) (?!not? |never |neither )((?:[\w.]+ ){1,4}?)licensed\b"
        r"(?!(?: \w+){0,3} under| by| to)",
        "is licensed under $1license",
    ),
    # Keep the verb so that "not licensed under X but under Y" still matches Y.
    (catalogue.NEGATION_PATTERN, "$1"),
]


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = catalogue.SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = catalogue.RULES,
    keywords: Sequence[str] = catalogue.KEYWORDS,
) -> DataFrame:
    """Detect licenses declared anywhere in the text of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``has_license``, ``licenses`` (sorted SPDX identifiers), ``sentence_ids``
    (matched sentences in text order) and ``unmatched_ids`` (sentences that no rule consumed, which
    suggest a modified license). Null or empty text has no matches. Duplicate rows are preserved,
    text is never truncated, empty input returns no rows, and extra columns are ignored. See
    :mod:`~tidemill.llm.licenses.catalogue` for ``sentence_patterns``, ``rules`` and ``keywords``.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in keywords))

    lowercased_df = evaluate_once(
        docs.select("doc_id", F.lower(text_or_empty()).alias("text")), "text"
    )
    text = F.col("text")
    sections_as_fields = F.regexp_replace(text, _LICENSE_SECTION, "license: ")
    delimited_text = F.regexp_replace(sections_as_fields, _LICENSE_FIELD, "\n\n$0\n\n")
    candidate_text = F.when(has_keyword(text), delimited_text).otherwise("")
    candidate_sentences = F.filter(F.split(candidate_text, _SENTENCE_END), has_keyword)
    ids = F.transform(
        F.transform(candidate_sentences, _normalise),
        lambda s: _known_ids(s, sentence_patterns),
    )
    sentence_ids_df = lowercased_df.select(
        "doc_id", F.flatten(ids).alias("sentence_ids")
    )
    matched_df = evaluate_once(sentence_ids_df, "sentence_ids").withColumn(
        "sequence", _apply_rules(F.col("sentence_ids"), rules)
    )
    licenses = F.sort_array(
        F.array_distinct(F.regexp_extract_all("sequence", F.lit(r"\[(.+?)\]")))
    )
    return matched_df.select(
        "doc_id",
        F.col("sequence").contains("[").alias("has_license"),
        licenses.alias("licenses"),
        "sentence_ids",
        F.regexp_extract_all("sequence", F.lit("<(.+?)>")).alias("unmatched_ids"),
    )


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _known_ids(sentence: Column, sentence_patterns: Mapping[str, str]) -> Column:
    """Return the IDs of the patterns found in a normalised sentence, ordered by match position.

    Text without full stops may match several patterns.
    """
    matches = (
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
            F.lit(sentence_id).alias("id"),
        )
        for sentence_id, pattern in sentence_patterns.items()
    )
    return F.sort_array(F.filter(F.array(*matches), lambda match: match["at"] > 0))[
        "id"
    ]


def _apply_rules(sentence_ids: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Encode the IDs as ``<a><b>`` and replace each rule's matches with ``[license]``, in order."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    replacements = F.array(
        *(
            F.array(F.lit(_rule_pattern(rule)), F.lit(f"[{license_id}]"))
            for license_id, rule in rules
        )
    )
    replaced = F.aggregate(
        replacements,
        sequence,
        lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1]),
    )
    return F.when(F.size(sentence_ids) > 0, replaced).otherwise("")


def _rule_pattern(rule: str) -> str:
    tokens = (token.partition("?") for token in rule.split())
    return "".join(
        r"[^\[]*?" if name == "..." else f"(?:<{re.escape(name)}>){optional}"
        for name, optional, _ in tokens
    )
