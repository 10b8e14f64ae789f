"""BM25 ranking of a corpus for blocks of queries. Neither texts nor vectors are ever shuffled.

A score is the inner product of a query's term weights and a document's *impacts*. For each block,
one scan reduces every document to an impact vector over the block's terms. The highest-norm vectors
are searched first, and their scores set the thresholds that all tasks use to prune the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.ranked_search.norm_buckets import (
    MARGIN,
    QueryVectors,
    TopKRankings,
    build_query_vectors,
)
from tidemill.llm.ranked_search.terms import item_terms, term_counts
from tidemill.operators.frames import literal_table, union_all
from tidemill.operators.joins import lookup
from tidemill.operators.ordering import aggregate_preceding, top_per_group
from tidemill.workspace import materialize, stash, working_folder

# Size limit for the terms of a query block, which is sent to every task. May overflow by one item.
BLOCK_BYTES = 16 * 2**20
_TERM_BYTES = 24
# Minimum ratio of the smallest to the largest norm within a bucket.
_BUCKET_SPREAD = 0.9
# Minimum fraction of the vectors covered by the buckets searched in the first pass.
_LEADING_SHARE = 1 / 16


@dataclass(frozen=True)
class Scoring:
    """Integer BM25 scoring, with k1 = ``k1_tenths`` / 10 and b = ``b_percent`` / 100."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent."
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, n_terms: Column, n_docs: int, total_terms: int) -> Column:
        """Return the document length normalization in the BM25 denominator, in thousandths."""
        scaled = n_terms.cast("decimal(12)") * (self.b_percent * n_docs)
        return self.k1_tenths * (
            100 - self.b_percent + _div(scaled, F.lit(total_terms))
        )

    def impact(self, term_freq: Column, damping: Column) -> Column:
        """Return the saturated term frequency, ``tf / (tf + damping / 1000)``, in millionths."""
        return _div(
            term_freq.cast("long") * 10**9, term_freq.cast("long") * 1000 + damping
        )


class _QueryBlock(NamedTuple):
    item_ids: pa.Array
    queries: QueryVectors
    schema: str


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    scoring: Scoring = Scoring(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0 as ``item_id, rank, doc_id, score``.

    Both inputs need a ``text`` column, which is never truncated. Ties are broken by ascending
    ``doc_id``, nulls last. Null or empty text has no terms: such documents are ignored, and such
    items return no rows. ``docs`` is not deduplicated, so a duplicate row can be ranked twice.
    Rows of ``items`` with the same id, including null, are merged into one item with all their
    terms. Empty input returns no rows, and extra columns are ignored.
    """
    spark = docs.sparkSession
    id_ddl = items.select("item_id").schema.toDDL()
    results = [literal_table(spark, [], f"{id_ddl}, rank int, doc_id long, score long")]
    for terms in _iter_term_blocks(items, block_bytes):
        with working_folder(spark) as work_dir:
            vectors, item_ids, queries = _build_vectors(docs, terms, scoring, work_dir)
            block = _QueryBlock(
                item_ids, queries, f"query long, doc_id long, score long, {id_ddl}"
            )
            results.append(_rank_top_k(vectors, block, k).drop("query"))
    return union_all(results)


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _iter_term_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    terms = materialize(item_terms(items))
    sizes = terms.groupBy("item_id").agg(
        F.sum(F.octet_length("term") + _TERM_BYTES).alias("size")
    )
    offsets = aggregate_preceding(sizes, [], ["item_id"], before=(F.sum, F.col("size")))
    join_key = F.struct("item_id").alias("item")
    block = F.floor(F.zeroifnull("before") / block_bytes)
    blocks = materialize(offsets.select(join_key, block.alias("block")))
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        block_items = blocks.filter(F.col("block") == block_id)
        yield lookup(
            terms.select("*", join_key), block_items, "item", "left_semi"
        ).drop("item").toArrow()


def _build_vectors(
    docs: DataFrame, terms: pa.Table, scoring: Scoring, work_dir: str
) -> tuple[DataFrame, pa.Array, QueryVectors]:
    """Build the document impact vectors, item ids and query vectors for one block of items."""
    vocabulary = terms["term"].combine_chunks().dictionary_encode()
    items = terms["item_id"].combine_chunks().dictionary_encode("encode")
    term_freqs = stash(
        term_counts(docs, vocabulary.dictionary).filter("n_terms > 0"), work_dir
    )
    n_docs, total_terms = term_freqs.agg(F.count("*"), F.sum("n_terms")).first()

    doc_freqs = (
        term_freqs.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    idf_table = doc_freqs.select(
        "term", scoring.weight(F.col("count"), n_docs)
    ).toArrow()
    weights = np.zeros(len(vocabulary.dictionary), np.int64)
    weights[idf_table[0].to_numpy()] = idf_table[1].to_numpy()
    term_ids = vocabulary.indices.to_numpy().astype(np.int64)
    queries = build_query_vectors(items.indices.to_numpy(), term_ids, weights[term_ids])

    damping = scoring.damping(F.col("n_terms"), n_docs, total_terms or 1)
    impacts = F.zip_with(
        "counts", F.array_repeat(damping, F.size("counts")), scoring.impact
    )
    norm = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda acc, x: acc + x * x))
    vectors = term_freqs.select("doc_id", "terms", impacts.alias("impacts")).withColumn(
        "norm", norm
    )
    vectors = vectors.withColumn("bucket", F.floor(F.log(1 / _BUCKET_SPREAD, "norm")))
    return stash(vectors, work_dir).filter("norm > 0"), items.dictionary, queries


def _rank_top_k(vectors: DataFrame, block: _QueryBlock, k: int) -> DataFrame:
    thresholds = np.ones(len(block.item_ids), np.int64)
    in_first_pass = F.col("bucket") >= _last_leading_bucket(vectors)
    initial_hits = _best(
        _search(vectors.filter(in_first_pass), block, thresholds, k), k
    )

    kth_hits = (
        initial_hits.filter(F.col("rank") == k).select("query", "score").toArrow()
    )
    thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
    min_norm = float(np.min(thresholds / np.maximum(block.queries.norms, 1) / MARGIN))
    remaining = vectors.filter(~in_first_pass & (F.col("norm") >= min_norm))
    return _best(
        initial_hits.drop("rank").union(_search(remaining, block, thresholds, k)), k
    )


def _last_leading_bucket(vectors: DataFrame) -> int:
    """Return the lowest bucket to search in the first pass.

    Bucket ranges grow geometrically, so at most a few hundred counts are collected to the driver.
    """
    sizes = dict(vectors.groupBy("bucket").count().collect())
    remaining = _LEADING_SHARE * sum(sizes.values())
    for bucket in sorted(sizes, reverse=True):
        remaining -= sizes[bucket]
        if remaining <= 0:
            return bucket
    return 0


def _search(
    vectors: DataFrame, block: _QueryBlock, thresholds: np.ndarray, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = TopKRankings(block.queries, thresholds, k)
        rankings.search(batches)
        hits = rankings.hits()
        yield hits.append_column("item_id", block.item_ids.take(hits["query"]))

    return vectors.sortWithinPartitions(F.desc("norm")).mapInArrow(
        search_partition, block.schema
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    return materialize(top_per_group(hits, ["query"], order, k, "rank"))
