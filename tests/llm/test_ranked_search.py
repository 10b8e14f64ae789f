import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import DOCS_SCHEMA, add_conflicting_columns, documents
from tests.support import assert_matches_sql, assert_same_rows, create_df
from tidemill.llm import queries
from tidemill.llm.ranked_search import Scoring, rank_documents
from tidemill.llm.ranked_search.norm_buckets import TopKRankings, build_query_vectors

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(docs, items, k, k1=20, b=50):
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in terms(text)
        }
        scored = []
        for doc_id, counts in term_counts:
            length_norm = k1 * (100 - b + b * counts.total() * n_docs // total_terms)
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
                for term in query_terms & set(counts)
            )
            scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, is_null, doc_id) in enumerate(sorted(scored)[:k], start=1):
            if score:
                yield item_id, rank, None if is_null else doc_id, -score


def random_skewed_text(rng, length):
    return " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(length))


def test_query_matches_sql(spark, tables):
    actual = queries.ranked_documents(spark, tables)
    assert_matches_sql(actual, tables, queries.RANKED_DOCUMENTS_SQL)


def test_blockwise_ranking_matches_brute_force(spark):
    rng = random.Random(0)
    docs = [(n, random_skewed_text(rng, rng.randint(1, 120))) for n in range(2000)]
    docs += [(-n, docs[7][1]) for n in range(1, 1000)]
    items = [(n, random_skewed_text(rng, rng.randint(1, 30))) for n in range(30)]
    items.append((99, docs[7][1]))
    input_dfs = create_df(spark, DOCS_SCHEMA, docs).repartition(5), create_df(
        spark, ITEMS_SCHEMA, items
    )
    actual = rank_documents(*input_dfs, k=7, scoring=Scoring(12, 75), block_bytes=6000)
    assert_same_rows(actual, brute_force_bm25(docs, items, 7, k1=12, b=75))


def test_search_prunes_buckets_by_norm_and_vectors_by_coordinate():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 100, (6000, 200)) * (rng.random((6000, 200)) < 0.1)
    dense *= np.geomspace(1000, 1, 6000).astype(int)[:, None]
    dense = dense[np.argsort(-np.linalg.norm(dense, axis=1))]
    weights = rng.geometric(0.05, (20, 200)) ** 2 * (rng.random((20, 200)) < 0.1)
    norms = np.linalg.norm(dense, axis=1)
    doc_vectors = {
        "doc_id": np.arange(6000),
        "bucket": np.log(norms) // 0.1,
        "norm": norms,
        "terms": [np.flatnonzero(row) for row in dense],
        "impacts": [row[row > 0] for row in dense],
    }
    query_vectors = build_query_vectors(*np.nonzero(weights), weights[weights > 0])
    rankings = TopKRankings(query_vectors, np.ones(20, int), k=5)
    rankings.search([pa.record_batch(doc_vectors)])

    expected_ids = np.argsort(-(weights @ dense.T), axis=1, kind="stable")[:, :5]
    assert rankings.hits()["doc_id"].to_pylist() == expected_ids.ravel().tolist()
    assert (
        rankings.compared < 20 * 6000 / 3 and rankings.rescored < rankings.compared / 10
    )


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "?!",
        "ÉCOLE école",
        "École_İ a\0b",
        "tie",
        "tie",
        "x " * 400_000 + "last",
    ]
    docs = [
        *enumerate(texts),
        (5, "tie"),
        (None, "TIE"),
        (9, "😀 a\N{NO-BREAK SPACE}b"),
    ]
    items = [
        (1, None),
        (2, "..."),
        (3, "unheard"),
        (4, "tie"),
        (4, "tie"),
        (5, "École"),
        (5, "b"),
    ]
    items += [
        (None, "LAST, last"),
        (6, "😀"),
        (7, " ".join(f"w{n}" for n in range(30_000)) + " x"),
    ]
    input_dfs = add_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, docs)
    ), add_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    actual = rank_documents(*input_dfs, k=4).collect()
    assert_same_rows(map(tuple, actual), brute_force_bm25(docs, items, 4))
    assert [row.doc_id for row in sorted(r for r in actual if r.item_id == 4)] == [
        5,
        5,
        6,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    for texts, items in (
        ([], [(1, "word")]),
        ([None, ""], [(1, "word")]),
        (["word"], []),
    ):
        actual = rank_documents(
            documents(spark, texts), create_df(spark, ITEMS_SCHEMA, items)
        )
        assert (actual.columns, actual.count()) == (
            ["item_id", "rank", "doc_id", "score"],
            0,
        )


def test_scoring_rejects_out_of_range_b_percent():
    with pytest.raises(ValueError, match="between 0 and 100"):
        Scoring(b_percent=101)
