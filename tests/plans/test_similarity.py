import itertools
import math
import random
from fractions import Fraction

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    collect_tuples,
)
from tidemill.plans.articles import queries, search
from tidemill.sources.store import TableStore


def pairwise_similarities(texts):
    """Yield each ordered ID pair with its shared word count and exact squared cosine similarity."""
    word_sets = {
        doc_id: set(
            "".join(c for c in (text or "").lower() if c.isalpha() or c == " ").split()
        )
        for doc_id, text in texts.items()
    }
    for a, b in itertools.permutations(sorted(word_sets), 2):
        overlap = len(word_sets[a] & word_sets[b])
        yield a, b, overlap, Fraction(
            overlap**2, len(word_sets[a]) * len(word_sets[b]) or 1
        )


def brute_force_pairs(texts, threshold):
    return [
        (a, b, overlap, math.sqrt(squared_cosine))
        for a, b, overlap, squared_cosine in pairwise_similarities(texts)
        if a < b and squared_cosine >= Fraction(threshold) ** 2
    ]


def brute_force_top(texts, k):
    for a, scores in itertools.groupby(
        pairwise_similarities(texts), key=lambda pair: pair[0]
    ):
        top_k = sorted(scores, key=lambda pair: -pair[3])[:k]
        for rank, (_, b, _, squared_cosine) in enumerate(top_k, start=1):
            yield a, rank, b, math.sqrt(squared_cosine)


def articles(spark, texts):
    return create_df(spark, "doc_id bigint, text string", texts.items())


@pytest.fixture(scope="module")
def corpus():
    """Build texts of varied length with many ties, near-duplicates and exact duplicates.

    Also includes texts with little or no overlap and texts with no words.
    """
    rng = random.Random(10)
    words = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=3)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    base_docs = [
        rng.choices(words, weights, k=int(1.5 ** rng.uniform(0, 14)))
        for _ in range(130)
    ]
    near_duplicates = [
        tokens[len(tokens) // 6 :] + rng.choices(words, k=len(tokens) // 9)
        for tokens in base_docs[:50]
    ]
    texts = [" ".join(tokens) for tokens in base_docs + near_duplicates]
    texts += [texts[3]] * 60 + ["lone", "lone words", "apart", "", "42", None]
    texts += ["p q r s t", "p q r s u"]
    return dict(zip(rng.sample(range(-20, 1000), len(texts)), texts))


def make_similar_groups(count, vocab_size):
    """Generate groups of four 30-word texts with a similarity of 0.3 to 0.6, or 0.9.

    Return the shuffled texts keyed by ID and each text's within-group similarity.
    """
    rng, texts = random.Random(12), []
    words = [
        "".join(letters)
        for letters in itertools.product("abcdefghijklmnopqrstuvw", repeat=4)
    ]
    for _ in range(count // 4):
        overlap = rng.choice([*range(9, 19), 27])
        sampled_words = [words[n] for n in rng.sample(range(vocab_size), 120)]
        for member in range(4):
            unique_words = sampled_words[overlap + member :: 4][: 30 - overlap]
            texts.append(
                (" ".join(sampled_words[:overlap] + unique_words), overlap / 30)
            )
    rng.shuffle(texts)
    return dict(enumerate(text for text, _ in texts)), [score for _, score in texts]


def make_dissimilar_texts(count):
    """Sample 100 of 2,000 words per text, so no word is rare and no two texts are similar."""
    rng = random.Random(14)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(2000)
    ]
    return {doc_id: " ".join(rng.sample(words, 100)) for doc_id in range(count)}


def test_search_excludes_query_article_and_returns_empty_for_unknown_id(
    spark, tmp_path
):
    articles_df = articles(spark, {1: "", 2: "a", 3: None})
    store = TableStore(spark, tmp_path)
    assert_same_rows(
        search.most_similar(articles_df, 1, 3, store), [(1, 1, 2, 0.0), (1, 2, 3, 0.0)]
    )
    assert store.read("scores").count() == 3
    assert search.most_similar(articles_df, 4, 3, store).count() == 0


def test_mean_similarity_is_zero_without_overlap_and_null_for_single_article(spark):
    actual_df = search.mean_similarity(
        articles(spark, {1: "a b c", 2: "d", 3: "d", 4: None})
    )
    assert sorted(collect_tuples(actual_df)) == [
        (1, 3, 0.0),
        (2, 1, 1 / 3),
        (3, 1, 1 / 3),
        (4, 0, 0.0),
    ]
    assert collect_tuples(search.mean_similarity(articles(spark, {1: "a"}))) == [
        (1, 1, None)
    ]
