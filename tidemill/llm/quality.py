"""Document quality filtering based on per-document rules and host-level failure rates.

Quality metrics are computed for every document and checked against a few cheap rules. Each host's
failure rate is then shrunk towards the mean across hosts with an empirical beta prior, so that two
bad pages do not get a small site rejected while two thousand do get a large one rejected. All
documents from a rejected host are dropped, even those that pass every rule.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.corpus import WORD, row_key, text_or_empty, anti_join, words
from tidemill.operators.frames import evaluate_once
from tidemill.operators.joins import lookup_size_aware
from tidemill.workspace import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = r"[#*$%&|<>]"
_TRIGRAM_FIELDS = ("first", "second", "third")

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document-level and host-level quality thresholds. Ratios are given as percentages.

    The first two are the base rules, which reject a document on their own. The other document
    rules only contribute to the host's failure rate.
    """

    min_words: int = 50
    max_repeated_words: int = 50
    max_symbols_per_word: int = 10
    max_repeated_lines: int = 30
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failures: int = 50


class BetaPrior(NamedTuple):
    """Beta prior over host failure rates."""

    mean: float
    strength: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def domain_of(url: Column | str) -> Column:
    """Return the URL's lowercased host without ``www.`` or ``m.``, or null if it has no host."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    return F.regexp_replace(host, r"^(www\d*|m)\.(?=.+\.)", "")


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality of every row of ``docs`` (``doc_id``, ``text``), including duplicates.

    Returns ``doc_id``, the :data:`METRIC_COLUMNS`, ``base_failed``, ``kept``, ``failed_rules``,
    ``host``, the smoothed ``host_failure_rate``, ``host_rejected`` and the row's ``key``. Null text
    is treated as empty and fails as too short. Rows with a null host are excluded from host
    statistics and can only be rejected by the base rules. Text is never truncated, empty input
    returns no rows, and extra columns are ignored. A host exactly at the threshold is kept.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    key = row_key("text", host).alias("key")
    keyed_docs = docs.select(
        "doc_id", key, host.alias("host"), text_or_empty().alias("text")
    )
    rule_results = materialize(
        _apply_quality_rules(_with_quality_metrics(keyed_docs), rules)
    )
    hosts = compute_host_verdicts(rule_results, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    is_host_rejected = F.col("host_rejected").eqNullSafe(True)
    return lookup_size_aware(rule_results, hosts, "host").select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~is_host_rejected).alias("kept"),
        "failed_rules",
        "host",
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
        "key",
    )


def drop_rejected(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows rejected by :func:`evaluate_documents`, preserving all input columns."""
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    rejected_keys = (
        evaluate_documents(docs, host, rules).filter(~F.col("kept")).select("key")
    )
    return anti_join(docs, row_key("text", host), materialize(rejected_keys))


def compute_host_verdicts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed rate and a rejection flag."""
    host_counts = materialize(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    rate = fit_prior(host_counts).shrink(F.col("n_failed"), F.col("n_docs"))
    return host_counts.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": rate * 100 > rules.max_host_failures,
        }
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the beta distribution of host failure rates by the method of moments.

    Hosts are weighted equally, regardless of size. The sampling variance expected from small hosts
    is subtracted, and the lower the remaining variance, the stronger the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, mean_inverse_size = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def _with_quality_metrics(docs: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    tokenized = evaluate_once(
        docs.withColumns({"words": words(), "lines": lines}), "words", "lines"
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    metrics = tokenized.select(
        "doc_id",
        "key",
        "host",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
        _sorted_trigrams(F.col("words")).alias("windows"),
    )
    n_repeat_words = _count_repeated_words(F.col("windows")).cast("long")
    return metrics.withColumn("n_repeat_words", n_repeat_words).drop("windows")


def _sorted_trigrams(word_array: Column) -> Column:
    """Return every word trigram with its ``start``, sorted so that duplicates are adjacent."""
    n_trigrams = F.size(word_array) - len(_TRIGRAM_FIELDS) + 1
    shifted = (
        F.slice(word_array, i + 1, n_trigrams).alias(name)
        for i, name in enumerate(_TRIGRAM_FIELDS)
    )
    starts = F.sequence(F.lit(1), n_trigrams).alias("start")
    return F.when(n_trigrams > 0, F.sort_array(F.arrays_zip(*shifted, starts)))


def _count_repeated_words(trigrams: Column) -> Column:
    def matches_at(trigram: Column, index: Column) -> Column:
        other = F.get(trigrams, index)
        first, second, third = (
            trigram[name].eqNullSafe(other[name]) for name in _TRIGRAM_FIELDS
        )
        return third & second & first

    duplicates = F.filter(
        trigrams, lambda t, i: matches_at(t, i - 1) | matches_at(t, i + 1)
    )
    positions = F.transform(
        duplicates,
        lambda t: F.sequence(t["start"], t["start"] + len(_TRIGRAM_FIELDS) - 1),
    )
    return F.zeroifnull(F.array_size(F.array_distinct(F.flatten(positions))))


def _apply_quality_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    min_length, max_length = rules.mean_word_length
    failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeated_words * n_words,
        "symbols": 100 * F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "repeated_lines": 100 * F.col("n_dup_lines")
        > rules.max_repeated_lines * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    failed_rules = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in failures.items()))
    )
    base_failed = failures["too_short"] | failures["repeated_words"]
    return metrics.withColumns(
        {"base_failed": base_failed, "failed_rules": failed_rules}
    )
