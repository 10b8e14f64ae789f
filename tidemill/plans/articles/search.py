"""Similarity queries that scale linearly with corpus size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.joins import lookup_skew_aware
from tidemill.plans.articles.vectors import closeness, cosine, distinct_words
from tidemill.sources.store import TableStore
from tidemill.workspace import materialize


def scores_against(articles: DataFrame, query_id: int) -> DataFrame:
    """Compute every article's cosine ``score`` against the query article, without a shuffle.

    Returns no rows if ``query_id`` is unknown.
    """
    word_sets = distinct_words(articles)
    query_words = word_sets.filter(F.col("doc_id") == query_id).select("words").scalar()
    overlaps = word_sets.filter(query_words.isNotNull()).select(
        F.lit(query_id).cast("bigint").alias("query_id"),
        "doc_id",
        F.size(query_words).alias("query_size"),
        "size",
        F.size(F.array_intersect("words", query_words)).alias("shared"),
    )
    return overlaps.withColumn("score", cosine("shared", "query_size", "size"))


def most_similar(
    articles: DataFrame, query_id: int, k: int, store: TableStore
) -> DataFrame:
    """Write the full ``scores`` table and return the top ``k``, excluding the query article."""
    scores = store.replace("scores", scores_against(articles, query_id))
    sort_keys = closeness("shared", "size").desc(), "doc_id"
    top_k = scores.filter(F.col("doc_id") != query_id).orderBy(*sort_keys).limit(k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*sort_keys))
    return top_k.select("query_id", rank.alias("similarity_rank"), "doc_id", "score")


def mean_similarity(articles: DataFrame) -> DataFrame:
    """Compute each article's mean similarity to all others, without pairwise comparisons.

    Cosine similarity is a dot product of unit vectors, so the sum of an article's scores equals
    its dot product with the sum of all other vectors.
    """
    word_sets = materialize(distinct_words(articles))
    postings = word_sets.select(
        "doc_id", "size", F.explode_outer("words").alias("word")
    )
    weight = F.pow("size", -0.5)
    totals = postings.groupBy("word").agg(
        F.sum(weight).alias("total"), F.count("*").alias("articles")
    )
    shared_totals = materialize(totals.filter("articles > 1"))
    score_sum = F.zeroifnull(F.sum((F.col("total") - weight) * weight))
    return (
        lookup_skew_aware(postings, shared_totals, "word", "articles")
        .groupBy("doc_id", F.col("size").alias("distinct_words"))
        .agg(F.try_divide(score_sum, F.lit(word_sets.count() - 1)).alias("mean_score"))
    )
