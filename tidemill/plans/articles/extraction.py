"""Extract articles from saved web pages, and read and write them as CSV for downstream jobs."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.frames import evaluate_once
from tidemill.plans.articles.markup import read_page
from tidemill.sources.landing import number_in_file_order
from tidemill.sources.store import TableStore

# Lowercase title substrings that identify error pages, and the placeholder for pages without text.
NOT_FOUND_MARKERS = ("404", "page not found")
NO_CONTENT = "No content found"

_TABLE = "articles"
_FILE_HEADER = ("Id", "Title", "Content")


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file in a directory as one page's ``html``, with ``article_id`` in file order."""
    pages = number_in_file_order(
        spark.read.text(input_dir, wholetext=True), "article_id"
    )
    return pages.select("article_id", F.col("value").alias("html"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Parse ``html`` into ``title`` and ``content`` per ``article_id``, dropping error pages."""

    @F.pandas_udf("title string, content string")
    def parse_html(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(read_page, html.fillna("")), columns=["title", "content"]
        )

    parsed = pages.dropna(subset="html").select(
        "article_id", parse_html("html").alias("page")
    )
    title = F.lower(F.coalesce("page.title", F.lit("")))
    is_error_page = F.greatest(
        *(title.contains(marker) for marker in NOT_FOUND_MARKERS)
    )
    content = F.when(F.col("page.content") == "", NO_CONTENT).otherwise(
        F.col("page.content")
    )
    valid_pages = evaluate_once(parsed, "page").where(~is_error_page)
    return valid_pages.select("article_id", "page.title", content.alias("content"))


def save_articles(articles: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the output with id, title and content as CSV with a header, then read it back."""
    _article_store(articles.sparkSession, output_dir).replace(
        _TABLE, articles.toDF(*_FILE_HEADER)
    )
    return load_articles(articles.sparkSession, output_dir)


def load_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the articles written by :func:`save_articles`. Empty strings are read as null."""
    return (
        _article_store(spark, input_dir)
        .read(_TABLE)
        .toDF("article_id", "title", "content")
    )


def _article_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, formats={_TABLE: "csv"})


def filter_with_content(articles: DataFrame) -> DataFrame:
    """Return the articles that have content, as ``doc_id`` and ``text`` for the similarity jobs."""
    non_empty = articles.where(F.col("content") != NO_CONTENT)
    return non_empty.select(
        F.col("article_id").alias("doc_id"), F.col("content").alias("text")
    )
