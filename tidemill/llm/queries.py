"""Queries that run the corpus operators with production settings on a Parquet table directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import (
    decontamination,
    jaccard,
    licenses,
    main_text,
    mixing,
    periodic_runs,
    quality,
    ranked_search,
    secret_scan,
    token_store,
    tokens,
    toxicity,
    warc,
)
from tidemill.llm.corpus import read_table, repartition_small_table
from tidemill.workspace import new_scratch_path

TRAINING_MIX = mixing.MixConfig(
    mixing.cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2
)
VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 1

# DuckDB reference SQL used to validate the results of three of the queries.
HOST_QUALITY_SQL = (files(__package__) / "sql/host_quality.sql").read_text(
    encoding="utf-8"
)
JACCARD_GROUPS_SQL = (files(__package__) / "sql/jaccard_groups.sql").read_text(
    encoding="utf-8"
)
RANKED_DOCUMENTS_SQL = (files(__package__) / "sql/ranked_documents.sql").read_text(
    encoding="utf-8"
)


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    return quality.evaluate_documents(_read_documents(spark, sf_dir)).drop("key")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back to report how each page is stored."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, sf_dir, "pages"), archive_dir)
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, payloads=False)
    )
    page_id = warc.field(F.get("metadata", 0)["head"], warc.PAGE_ID_FIELD).cast("long")
    page_captures = captures.select("capture_id", "response", page_id.alias("page_id"))
    payload_cols = ("payload_bytes", "payload_digest")
    return warc.with_originals(
        page_captures, "page_id", *(f"response.{name}" for name in payload_cols)
    ).select(
        "page_id",
        *(
            F.coalesce(f"original.{name}", f"response.{name}").alias(name)
            for name in payload_cols
        ),
        "response.record_type",
        F.col("original.page_id").alias("refers_to"),
        "response.url",
    )


def stated_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences declared in each document and the sentences that matched them."""
    return licenses.scan_licenses(_read_documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, holding out a third of labels."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    model = toxicity.train_model(read_table(spark, sf_dir, "documents"), train_labels)
    scored = toxicity.score_documents(
        _read_documents(spark, sf_dir), model, threshold=0.7
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "offending"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = tokens.count_tokens(
        _read_documents(spark, sf_dir), tokens.load_vocabulary(VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count and redacted text."""
    forest = secret_scan.train_forest(secret_scan.starter_findings(spark))
    return secret_scan.scan_documents(_read_documents(spark, sf_dir), forest)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items each document contains, verbatim or with different values."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.flag_documents(_read_documents(spark, sf_dir), benchmark)


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    groups = jaccard.near_duplicate_groups(
        _read_documents(spark, sf_dir), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.plan_mix(_read_documents(spark, sf_dir), TRAINING_MIX)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    extractor = main_text.train_extractor(main_text.starter_pages(spark))
    return main_text.extract_main_text(
        repartition_small_table(read_table(spark, sf_dir, "pages")), extractor
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each document's token ids, then read them back to report offset, count and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    store_dir = new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        docs, store_dir, token_store.load_tokenizer(VOCABULARY), EOS_TOKEN_ID
    )
    stored = token_store.fetch_tokens(docs, store_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item by BM25 score."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return ranked_search.rank_documents(_read_documents(spark, sf_dir), benchmark, k=50)


def collapsed_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's consecutive repeats and its text with those repeats collapsed."""
    return periodic_runs.find_runs(_read_documents(spark, sf_dir))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, sf_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
