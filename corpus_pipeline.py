"""Five-stage pipeline that turns raw documents into a training mix.

Each stage receives the full output of the previous one. All stages except the last preserve their
input columns, regardless of column names. Every stage processes texts of any length without
truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import decontamination, jaccard, mixing, quality, secret_scan
from tidemill.llm.corpus import read_table, repartition_small_table
from tidemill.llm.queries import TRAINING_MIX
from tidemill.operators.frames import unused_name
from tidemill.workspace import stash, working_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from sources that mostly fail.

    Duplicate rows each count towards their source's failure rate and are kept or dropped together.
    """
    return quality.drop_rejected(repartition_small_table(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by Jaccard similarity >= 0.8 on five-word shingles.

    Rows that share an id are deduplicated. Rows with a null id or no words are kept.
    """
    return jaccard.drop_near_duplicates(
        repartition_small_table(docs), width=5, threshold=0.8
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a variant of one.

    Each row is checked on its own text, so null texts are kept and duplicate rows are kept or
    dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(repartition_small_table(docs), benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update ``n_chars`` to match.

    Rows without secrets, including null texts, are unchanged. All rows are kept, even duplicates.
    """
    model = secret_scan.train_forest(secret_scan.starter_findings(spark))
    original_hash_col = unused_name(docs, "before")
    text_hash = F.xxhash64("text")
    redacted = secret_scan.redact_secrets(
        repartition_small_table(docs).withColumn(original_hash_col, text_hash), model
    )
    n_chars = F.when(text_hash != F.col(original_hash_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's copies in ``copy_no``.

    A null source is treated as its own source, and duplicate rows are sampled separately.
    """
    return mixing.mix_documents(docs, TRAINING_MIX)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_folder(spark) as staging_dir:
        for _, stage in cleaning_stages:
            docs = stash(stage(spark, docs, sf_dir), staging_dir)
        return stash(final_stage(spark, docs, sf_dir))
