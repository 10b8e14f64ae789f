import random
import statistics
from collections import Counter

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    add_conflicting_columns,
    documents,
    random_text,
    words,
)
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    evaluate,
    create_df,
    run_sql,
    collect_tuples,
)
from tidemill.llm import quality, queries

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "a b",
    "a a a a",
    "x\nx\r\nx\n \n \n#é😀\xa0<|",
    "one two three " * 30_000,
]


def reference_metrics(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_brute_force(spark, small_tables):
    rows = collect_tuples(run_sql(small_tables, "SELECT doc_id, text FROM documents"))
    actual = queries.host_quality(spark, small_tables).select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed"
    )
    assert_same_rows(
        actual, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.host_quality(spark, tables), tables, queries.HOST_QUALITY_SQL
    )


def test_computes_metrics_for_edge_case_texts(spark):
    actual = quality.evaluate_documents(documents(spark, EDGE_CASE_TEXTS))
    expected = [(n, *reference_metrics(text)) for n, text in enumerate(EDGE_CASE_TEXTS)]
    assert_same_rows(
        actual.select("doc_id", *quality.METRIC_COLUMNS, "base_failed"), expected
    )


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark):
    good = random_text(0, 60)
    spam = random_text(1, 60).replace(" ", "$$$ ")
    host_counts = {f"fine {n}": (3 + n % 3, 40) for n in range(30)}
    host_counts |= {"farm": (70, 100), "unlucky": (2, 3), None: (50, 51)}
    rows = [
        (None, spam if n < n_failed else good, host)
        for host, (n_failed, n_docs) in host_counts.items()
        for n in range(n_docs)
    ]
    docs = add_conflicting_columns(
        create_df(
            spark, DOCS_SCHEMA, [*rows, (1, "too short", "fine 0"), (1, good, "fine 0")]
        )
    )
    filtered = quality.drop_rejected(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered, docs.filter("NOT source <=> 'farm' AND text != 'too short'")
    )


def test_prior_recovers_host_failure_rate_distribution(spark):
    counts = create_df(
        spark,
        "n_failed long, n_docs long",
        [(n, 10**6) for n in (10**5, 3 * 10**5) * 500],
    )
    assert quality.fit_prior(counts) == pytest.approx(
        (0.2, 0.2 * 0.8 / 0.01 - 1), rel=0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.drop_rejected(documents(spark, [])).count() == 0


def test_domain_of_strips_common_host_prefixes(spark):
    urls = ["https://WWW.Shop.example/a?b", "http://m.example", "no url", None]
    assert evaluate(spark, quality.domain_of, urls) == [
        "shop.example",
        "m.example",
        None,
        None,
    ]


def test_host_rejection_matches_reference_shrinkage(spark, tmp_path):
    rng = random.Random(5)
    failures = {
        f"host {n}": [rng.random() < rate for _ in range(rng.choice([1, 2, 3, 8, 40]))]
        for n, rate in enumerate(rng.betavariate(3, 5) for _ in range(60))
    }
    outcomes = [(host, failed) for host, flags in failures.items() for failed in flags]
    rows = [
        (n, random_text(n, 5 if failed else 50), host)
        for n, (host, failed) in enumerate(outcomes)
    ]
    append_rows(tmp_path, "documents", rows)

    rates = [statistics.mean(flags) for flags in failures.values()]
    mean = statistics.mean(rates)
    mean_inv_size = statistics.mean(1 / len(x) for x in failures.values())
    strength = (1 - mean_inv_size) / (
        statistics.variance(rates) / mean / (1 - mean) - mean_inv_size
    ) - 1
    smoothed = {
        host: (sum(x) + mean * strength) / (len(x) + strength)
        for host, x in failures.items()
    }
    assert (
        0
        < sum(rate > 0.5 for rate in smoothed.values())
        < sum(rate > 0.5 for rate in rates)
    )
    expected = [
        (smoothed[host], not failed and smoothed[host] <= 0.5)
        for host, failed in outcomes
    ]
    actual = queries.host_quality(spark, str(tmp_path)).select(
        "doc_id", "host_failure_rate", "kept"
    )
    assert_same_rows(actual, [(n, *row) for n, row in enumerate(expected)])
