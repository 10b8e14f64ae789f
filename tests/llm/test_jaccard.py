import itertools
import random
import string
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    add_conflicting_columns,
    documents,
    random_text,
    words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    run_sql,
    collect_tuples,
)
from tidemill.llm import jaccard, queries
from tidemill.llm.jaccard import join
from tidemill.llm.jaccard.count_tree import CountTree

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    found = words((text or "").translate(ASCII_LOWER))
    return {
        tuple(found[n : n + width])
        for n in range(max(len(found) - width + 1, bool(found)))
    }


def brute_force_clusters(texts, width, percent):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts}
    labels = {doc_id: doc_id for doc_id in sets}
    for (a, left), (b, right) in itertools.combinations(sets.items(), 2):
        shared = len(left & right)
        if shared and 100 * shared >= percent * (len(left) + len(right) - shared):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets]


def make_near_duplicate_texts():
    """A cloud of variants around the threshold, a drifting chain, shared passages and odd texts."""
    chance = random.Random(5)

    def edited(text, edits):
        found = text.split()
        for place in chance.sample(range(0, len(found), 7), edits):
            found[place] = chance.choice(
                ["new", "other", random_text(chance.random(), 1)]
            )
        return " ".join(found)

    texts = [
        edited(random_text("cloud", 130), chance.randint(2, 4)) for _ in range(160)
    ]
    texts += itertools.accumulate([2] * 30, edited, initial=random_text("chain", 150))
    texts += [f"{random_text('passage', 80)} {random_text(n, n)}" for n in range(30)]
    texts += [random_text("copy", 40)] * 20 + [
        random_text("edge", 20),
        random_text("edge", 23),
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "a b",
        "A\tB\n",
        "a b c",
        "É",
        "é",
        "a " * 50,
        "a " * 9,
    ]
    texts += [random_text("long", 40_000), random_text("long", 39_000)]
    chance.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(4, 85, 8000), (5, 80, 2**20)]
)
def test_groups_equal_brute_force_however_small_the_tiles(
    spark, width, percent, tile_shingles
):
    texts = make_near_duplicate_texts()
    found = jaccard.near_duplicate_groups(
        documents(spark, texts), width, percent / 100, tile_shingles
    )
    expected = brute_force_clusters(enumerate(texts), width, percent)
    assert_same_rows(found.select("doc_id", "n_shingles", "component_id"), expected)


def test_no_link_between_different_sets_is_lost(spark):
    texts, firsts = make_near_duplicate_texts(), {}
    sets = [frozenset(shingles(text, 5)) for text in texts]
    members = [
        (n, firsts.setdefault(each, n) if each else n) for n, each in enumerate(sets)
    ]
    expected = [
        (firsts[a], firsts[b], len(a & b), len(a | b))
        for a, b in itertools.combinations(firsts, 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    found = jaccard.similar_pairs(documents(spark, texts), tile_shingles=20_000)
    assert_same_rows(found.pairs, expected)
    assert_same_rows(found.membership, members)

    links = Counter(
        doc_id
        for (m, a), (n, b) in itertools.combinations(enumerate(sets), 2)
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
        for doc_id in (m, n)
    )
    assert_same_rows(
        found.link_counts(), [(n, first, links[n]) for n, first in members]
    )


def test_the_query_equals_brute_force_and_its_sql(spark, small_tables):
    texts = collect_tuples(run_sql(small_tables, "SELECT doc_id, text FROM documents"))
    found = queries.jaccard_groups(spark, small_tables)
    assert_same_rows(found, brute_force_clusters(texts, 4, 85))
    assert_matches_sql(found, small_tables, queries.JACCARD_GROUPS_SQL)


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    text = random_text(1, 100)
    other = random_text(2, 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, other),
        (9, None),
    ]
    docs = add_conflicting_columns(create_df(spark, DOCS_SCHEMA, [*rows, (10, None)]))
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert_same_rows(kept, docs.filter("NOT doc_id <=> 7").distinct())


def test_an_empty_table_gives_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).count() == 0


def test_the_tree_rules_out_most_sets_but_never_a_similar_one():
    chance = np.random.default_rng(0)
    bases = [
        chance.integers(-(2**63), 2**63, size) for size in chance.integers(20, 300, 100)
    ]
    sets = [base[chance.random(len(base)) < 0.92] for base in bases for _ in range(6)]
    tree = CountTree(sets, np.array([len(each) for each in sets]))
    plain = [set(each.tolist()) for each in sets]
    for members, own in zip(sets[::5], plain[::5]):
        found = set(tree.search(members, len(members), Fraction(4, 5)))
        assert {
            n
            for n, other in enumerate(plain)
            if 5 * len(own & other) >= 4 * len(own | other)
        } <= found
        assert len(found) <= 8


def test_a_templated_crowd_is_ruled_out_before_its_shingles_travel(spark, monkeypatch):
    visits = {}

    def count_visits(name, search):
        def counted(hosts, visitors, threshold):
            visits[name] = visitors.count()
            return search(hosts, visitors, threshold)

        monkeypatch.setattr(join, search.__name__, counted)

    count_visits("as counts", join.promising_visitors)
    count_visits("with shingles", join.link_clusters)
    chance = random.Random(0)
    parts = [random_text(n, 9) for n in range(12)]
    texts = [
        " ".join(f"{part} {chance.randrange(8)}" for part in parts) for _ in range(600)
    ]
    texts += [f"{text} too" for text in texts[:5]]
    groups = jaccard.near_duplicate_groups(
        documents(spark, texts), tile_shingles=50_000
    )
    found = groups.select("doc_id", "n_shingles", "component_id")
    assert_same_rows(found, brute_force_clusters(list(enumerate(texts)), 5, 80))
    assert visits["as counts"] > 5 * len(texts) and visits["with shingles"] < len(
        texts
    ), visits
