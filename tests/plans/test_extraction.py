import html
import re

import pytest
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    run_sql,
    collect_tuples,
)
from tidemill.plans.articles import extraction, queries
from tidemill.plans.articles.markup import read_page
from tidemill.plans.statements import load_sql_statement

# Synthetic, deliberately malformed HTML mapped to its expected content.
EXPECTED_CONTENT = {
    "<p>a</p><article><P>b</P><p></p><p>c</article><article><p>d</p></article>": "b  c",
    "<p>a</p><article><h1>no paragraphs</h1></article>": "",
    "<article><p>a</p><article><p>b</p></article><p>c</p></article><p>d</p>": "a b c",
    "<div><p>a<p>b</div>outside<p>c": "a b c",
    "<p> one <em> two </em>&nbsp;three <br/> four </p>": "onetwothreefour",
    "<p><b>a<br><p>b</b>c</i>d</p>e": "a bcd",
    "<p>&amp;lt; &lt;p&gt; &#8212; &eacute; 1 < 2 &am</p>": "&lt; <p> \N{EM DASH} é 1 < 2 &am",
    '<!-- <article> --><script>x("<p>no</p>")</SCRIPT><style>p{}</style><p>a</p>': "a",
    '<pre>no</pre><p title="a>b" class=it\'s>a</p>': "a",
    "<p>a<!-- never closed <p>b": "a",
    "<p>a<a href='cut": "a",
    "<p>&#" + "9" * 5000 + ";": "\N{REPLACEMENT CHARACTER}",
    "<p>a" + "<b " * 200_000: "a",
    "<div>" * 100_000 + "</i>" * 100_000 + "<p>a": "a",
}


def reference_extract(page):
    """Extract the title and content with regexes, which is sufficient for the sample pages."""
    page = re.sub(r"(?is)<!--.*?-->|<(script|style).*?</\1>", "", page)
    title = re.search(r"(?is)<title>(.*?)</title>", page)
    article = re.search(r"(?is)<article.*?</article>", page)
    paragraphs = re.findall(
        r"(?is)<p(?: [^>]*)?>(.*?)(?=</?p[ >]|</(?:article|div)>)",
        article[0] if article else page,
    )
    content = " ".join(
        "".join(
            html.unescape(fragment).strip()
            for fragment in re.split("<[^>]*>", paragraph)
        )
        for paragraph in paragraphs
    )
    return title and html.unescape(title[1]).strip(), content or "No content found"


def reference_articles(pages):
    extracted = (
        (page_id, *reference_extract(page)) for page_id, page in collect_tuples(pages)
    )
    return [
        row
        for row in extracted
        if not re.search("404|page not found", row[1] or "", re.I)
    ]


@pytest.mark.parametrize(
    ("page", "content"), EXPECTED_CONTENT.items(), ids=range(len(EXPECTED_CONTENT))
)
def test_extracts_paragraphs_from_malformed_html(page, content):
    assert read_page(page) == (None, content)


def test_drops_error_pages_and_uses_placeholder_for_empty_content(spark):
    titled_pages = [
        "<title>Page NOT Found</title><p>a",
        "<title> A &amp; B </title><title>404</title>",
    ]
    pages_df = create_df(
        spark, "article_id int, html string", enumerate([*titled_pages, "", None])
    )
    actual_df = extraction.extract_articles(pages_df)
    assert_same_rows(
        actual_df, [(1, "A & B", "No content found"), (2, None, "No content found")]
    )


def test_article_extraction_matches_reference(spark, tables):
    pages_sql = "SELECT line_id, line_text FROM landing_lines WHERE folder = 'articles'"
    pages = run_sql(tables, pages_sql)
    assert_same_rows(
        queries.article_extraction(spark, tables), reference_articles(pages)
    )


def test_csv_round_trip_preserves_articles(spark, tables):
    actual_df = queries.article_csv_handover(spark, tables)
    assert_matches_sql(
        actual_df, tables, load_sql_statement("articles", "article_csv_handover")
    )
