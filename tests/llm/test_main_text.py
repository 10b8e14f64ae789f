"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from tests.llm.support import add_conflicting_columns, random_text
from tests.support import assert_same_rows, create_df, run_sql, collect_tuples
from tidemill.llm import main_text, queries
from tidemill.llm.main_text.blocks import parse_leaf_blocks
from tidemill.llm.main_text.crf import LinearChainCRF

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST, SECOND, OTHER = (f"{random_text(seed, 40)}." for seed in range(3))
ARTICLE_HTML = f"<h1>Tide mills</h1><p>{FIRST}<h2>Why</h2><ul><li>Cheap<li>Steady</ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"Tide mills {FIRST} Why Cheap Steady {SECOND}"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f'<section id="comments"><article><p>{OTHER}</p></article></section></article>'
    f"<aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
    f'<div class="cookie-banner">We use cookies.</div><div id="topNav">{MENU_HTML}</div>'
    f'<div class="post-body">{ARTICLE_HTML}<div class="ad-slot">{OTHER}</div></div>'
    f'<div class="comment-list"><div><p>{OTHER * 9}</p></div></div>'
    "<form><label>Email</label><input></form>",
    f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>Related</h3>{MENU_HTML}</div></div>"
    "<div>© 2024 Mill. All rights reserved.</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><p>Copyright 2003</p>",
    f'<div>{MENU_HTML}</div><div class="x has-comments"><h1>Tide mills</h1>{FIRST}<br>Why<br>Cheap<br>'
    f"Steady<br><br>{SECOND}</div><div><div><b>Bo says:</b><p>{OTHER}</p></div></div>",
    ARTICLE_HTML,
    f"<nav>{MENU_HTML}</nav><article class='post type-post comments-open'>{ARTICLE_HTML}</article>"
    f"<footer>{OTHER}</footer>",
    f"<article><h1>Tide mills</h1><p>{FIRST}</p><section id='legal-background'><h2>Why</h2>"
    f"<p>Cheap</p></section><section id='social-impact'><h2>Steady</h2><p>{SECOND}</p></section>",
    f"<nav>{MENU_HTML}</nav><article><h1>Tide mills</h1><p>{FIRST} <span class='ad'>BUY NOW cheap pills"
    f"</span> Why Cheap Steady</p><p>{SECOND}</p></article>",
    f"<div id='top'>{MENU_HTML}</div><div class='entry sharing-enabled'>{ARTICLE_HTML}"
    f"<div class='dfp-ad'>{OTHER}</div></div><div class='disqus-comments'><p>{OTHER * 3}</div>",
    f"<header>{MENU_HTML}</header><main class='search'><h1>Tide mills</h1><section id='discussion'>"
    f"<p>{FIRST}</p></section><h2 id='cookies'>Why</h2><pre><span class='comment'>Cheap</span> "
    f"<span class='tags'>Steady</span></pre><div id='rail-travel'><p>{SECOND}</p></div></main>",
    f"<nav>{MENU_HTML}</nav><div class='content-sidebar-wrap'><main>{ARTICLE_HTML}</main>"
    f"<aside><p>{OTHER}</p></aside></div><footer>Mill News</footer>",
    f"<nav>{MENU_HTML}</nav><form id='pageForm'><div id='content'>{ARTICLE_HTML}</div></form>",
    f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<section id='reader-comments'><h3>What you say</h3>"
    f"<p>{OTHER}</p></section><div id='cookie-law-bar'>We use cookies.</div></article>",
]


@pytest.fixture(scope="module")
def field(spark):
    return main_text.train_extractor(main_text.starter_pages(spark))


def extract_texts(spark, crf, pages):
    pages_df = add_conflicting_columns(
        create_df(
            spark, PAGES_SCHEMA, [(n, None, page) for n, page in enumerate(pages)]
        )
    )
    return [
        row.text
        for row in main_text.extract_main_text(pages_df, crf)
        .orderBy("page_id")
        .collect()
    ]


def test_extracts_article_from_handwritten_layouts(spark, field):
    assert extract_texts(spark, field, LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_extracts_exact_article_text_from_sample_pages(spark, tables):
    expected = []
    for page_id, url, page in collect_tuples(run_sql(tables, "SELECT * FROM pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    actual = queries.page_main_text(spark, tables)
    assert_same_rows(actual.drop("n_blocks", "n_kept"), expected)


def test_extraction_has_high_word_overlap_on_held_out_pages(spark, field):
    pages, expected_texts = zip(
        *collect_tuples(main_text.starter_pages(spark, count=300, seed=99))
    )
    word_set_pairs = [
        (set(a.split()), set(b.split()))
        for a, b in zip(extract_texts(spark, field, pages), expected_texts)
    ]
    assert sum(len(a & b) for a, b in word_set_pairs) > 0.97 * sum(
        len(a | b) for a, b in word_set_pairs
    )


def test_handles_edge_case_pages_and_empty_input(spark, field):
    long_page = f"<article>{f'<p>{FIRST}' * 5000}"
    pages = [
        None,
        "",
        "<",
        "<script>never closed",
        "<div>" * 50_000,
        "<a href='" * 20_000,
        long_page,
    ]
    actual = extract_texts(spark, field, pages)
    assert actual[:2] + actual[3:] == [""] * 5 + [" ".join([FIRST] * 5000)]
    assert extract_texts(spark, field, []) == []
    duplicates_df = main_text.extract_main_text(
        create_df(spark, PAGES_SCHEMA, [(None, None, ARTICLE_HTML)] * 2), field
    )
    assert_same_rows(
        duplicates_df.select("page_id", "text"), [(None, ARTICLE_TEXT)] * 2
    )


def test_viterbi_breaks_ties_by_lowest_state():
    uniform_crf = LinearChainCRF({"a": 0}, np.zeros((3, 1)), np.zeros((3, 3)))
    assert uniform_crf.decode([[["a"], ["a"]]])[0].tolist() == [0, 0]


def test_parse_leaf_blocks_splits_unescapes_and_trims_text():
    page = """<title>no</title><P>a&amp;lt;<b>b</b><br>c&#233;&nbsp; <!-- <p>no --> 1 < 2
        <script>"</p>"</script><p title="a>b">d<span hidden>no</span><div>e</div>f<button>no"""
    assert [block.text for block in parse_leaf_blocks(page)] == [
        "a&lt;b cé 1 < 2",
        "d",
        "e",
        "f",
    ]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(3)
    crf = LinearChainCRF(
        {name: n for n, name in enumerate("abcd")},
        *np.hsplit(rng.normal(size=(3, 7)), [4]),
    )
    sequences = [
        [list(rng.choice(list("abcd"), 2)) for _ in range(n)] for n in (4, 0, 1, 6)
    ]

    def score_path(sequence, path):
        emission_scores = (
            crf.weights[state, crf.numbers[feature]]
            for state, features in zip(path, sequence)
            for feature in features
        )
        return sum(emission_scores) + sum(
            crf.transitions[transition] for transition in itertools.pairwise(path)
        )

    for sequence, decoded_path in zip(sequences, crf.decode(sequences)):
        best_score = max(
            score_path(sequence, path)
            for path in itertools.product(range(3), repeat=len(sequence))
        )
        assert score_path(sequence, decoded_path) == pytest.approx(best_score)
