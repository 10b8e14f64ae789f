"""Article jobs over the ``documents`` and ``pages`` tables and the ``articles`` landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.text import whitespace_tokens
from tidemill.operators.frames import spread
from tidemill.plans.articles import extraction, search
from tidemill.sources.landing import read_landed_lines
from tidemill.sources.store import TableStore
from tidemill.sources.tables import read_table
from tidemill.workspace import materialize, new_scratch_path


def _read_articles(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "documents").select("doc_id", "text"))


def _stored(df: DataFrame, table_name: str) -> DataFrame:
    spark = df.sparkSession
    return TableStore(spark, new_scratch_path(spark, "articles")).replace(
        table_name, df
    )


def article_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the title and text of each non-error page, write them as CSV and return them."""
    pages = read_landed_lines(spark, tables, "articles").select("line_id", "line_text")
    pages = spread(pages.toDF("article_id", "html"))
    articles = materialize(extraction.extract_articles(pages))
    extraction.save_articles(articles, new_scratch_path(spark, "article-files"))
    return articles


def article_csv_handover(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip all documents through CSV, using ``source`` as the title."""
    documents = read_table(spark, tables, "documents").select(
        "doc_id", "source", "text"
    )
    output_path = new_scratch_path(spark, "article-files")
    reloaded = extraction.save_articles(spread(documents), output_path)
    return reloaded.withColumnRenamed("article_id", "doc_id")


def article_similarity_search(
    spark: SparkSession, tables: str, query_id: int = 1, k: int = 3
) -> DataFrame:
    """Return the ``k`` articles most similar to the query article."""
    store = TableStore(spark, new_scratch_path(spark, "article-search"))
    return search.most_similar(_read_articles(spark, tables), query_id, k, store)


def article_mean_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each article's mean cosine similarity to all other articles."""
    return search.mean_similarity(_read_articles(spark, tables))
