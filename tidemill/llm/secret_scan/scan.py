"""Scans documents for secrets, row by row inside the JVM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.corpus import row_key, text_or_empty
from tidemill.llm.secret_scan.features import (
    CANDIDATE,
    CONTEXT_CHARS,
    CANDIDATE_PREFIX,
    feature_array,
)
from tidemill.llm.secret_scan.forest import Forest
from tidemill.operators.frames import evaluate_once, unused_name

MARKER = "[REDACTED]"
MIN_SCORE = 0.5


def scan_documents(
    docs: DataFrame,
    forest: Forest,
    path: Column | str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return scan statistics and redacted text for each row of ``docs`` (``doc_id``, ``text``).

    The output columns are ``doc_id``, ``n_candidates``, ``n_secrets``, ``has_secret``,
    ``max_score`` (0 if there are no candidates) and the redacted ``text``. Null text has no
    candidates and stays null, and a null path is treated as empty. Rows are scanned independently,
    so duplicates are preserved. Texts and values are never truncated, empty input returns no rows,
    and extra columns are ignored.
    """
    scanned_df = _score_candidates(
        docs.select("doc_id", "text", text_or_empty(path).alias("path")), forest
    )
    scan = F.col("scan")
    n_secrets = F.size(F.filter(scan["scores"], lambda score: score >= min_score))
    return scanned_df.select(
        "doc_id",
        F.size(scan["values"]).cast("long").alias("n_candidates"),
        n_secrets.cast("long").alias("n_secrets"),
        (n_secrets > 0).alias("has_secret"),
        F.zeroifnull(F.array_max(scan["scores"])).alias("max_score"),
        _redact_secrets(scan, min_score).alias("text"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    path: Column | str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace every secret in ``text`` with :data:`MARKER`, preserving all rows and columns."""
    scan_col = unused_name(docs, "scan")
    scanned_df = _score_candidates(docs, forest, text_or_empty(path), scan_col)
    return scanned_df.withColumn(
        "text", _redact_secrets(F.col(scan_col), min_score)
    ).drop(scan_col)


def list_findings(
    docs: DataFrame,
    forest: Forest,
    path: Column | str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per candidate, so ``is_secret`` can be reviewed and used as a training label.

    The output columns are ``doc_id``, ``start`` (zero-based offset in code points), ``value``, its
    ``before`` and ``after`` context, ``path``, ``score`` and ``is_secret``. Duplicate rows are
    reported once. The result contains the secrets in plaintext.
    """
    path = text_or_empty(path)
    keyed_df = docs.select(
        row_key("text", path).alias("key"), "text", path.alias("path")
    )
    gaps = F.col("scan.gaps")
    candidates = F.transform(
        "scan.values",
        lambda value, i: F.struct(
            i.alias("n"),
            F.length(F.get(gaps, i)).alias("gap"),
            value.alias("value"),
            *_candidate_context(F.col("scan"), i),
            F.get("scan.scores", i).alias("score"),
        ),
    )
    findings_df = (
        _score_candidates(keyed_df, forest)
        .select("key", "path", F.inline(candidates))
        .distinct()
    )
    end_offset = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("key").orderBy("n")
    )
    return findings_df.select(
        "key.doc_id",
        (end_offset - F.length("value")).alias("start"),
        *("value", "before", "after", "path", "score"),
        (F.col("score") >= min_score).alias("is_secret"),
    )


def _score_candidates(
    df: DataFrame, forest: Forest, path: Column | str = "path", scan_col: str = "scan"
) -> DataFrame:
    """Add a struct of the candidate ``values``, the ``gaps`` around them and their ``scores``."""
    scan = F.col(scan_col)
    features_col = unused_name(df, "features")
    df = df.withColumn(
        scan_col, F.regexp_extract_all(text_or_empty(), F.lit(CANDIDATE), 0)
    )
    gaps = F.zip_with(
        F.when(F.size(scan) > 0, F.split("text", CANDIDATE)),
        scan,
        lambda gap, match: F.concat_ws(
            "", gap, F.regexp_extract(match, CANDIDATE_PREFIX, 0)
        ),
    )
    values = F.transform(
        scan, lambda match: F.regexp_replace(match, CANDIDATE_PREFIX, "")
    )
    df = df.withColumn(scan_col, F.struct(values.alias("values"), gaps.alias("gaps")))
    df = evaluate_once(df, scan_col).withColumn(scan_col, _with_heads_and_tails(scan))
    candidates = F.transform(
        scan["values"],
        lambda value, i: F.struct(value.alias("value"), *_candidate_context(scan, i)),
    )
    features = F.transform(
        candidates,
        lambda c: feature_array(
            c["value"], c["before"], c["after"], text_or_empty(path)
        ),
    )
    df = evaluate_once(df, scan_col).withColumn(features_col, features)
    scored_df = df.withColumn(
        scan_col, scan.withField("scores", forest.scores(features_col))
    )
    return evaluate_once(scored_df.drop(features_col), scan_col)


def _with_heads_and_tails(scan: Column) -> Column:
    """Add the prefix (``heads``) and suffix (``tails``) of each gap plus its next candidate."""
    context_chars = F.lit(CONTEXT_CHARS)
    segments = F.zip_with(
        scan["gaps"], scan["values"], lambda gap, value: F.concat_ws("", gap, value)
    )
    heads = F.transform(segments, lambda segment: F.left(segment, context_chars))
    tails = F.transform(segments, lambda segment: F.right(segment, context_chars))
    return scan.withField("heads", heads).withField("tails", tails)


def _candidate_context(scan: Column, index: Column) -> tuple[Column, Column]:
    """Return the text before and after the candidate at ``index``, including other candidates.

    Taking a substring by offset would rescan the text from the start for every candidate.
    Candidates are never empty, so joining ``CONTEXT_CHARS`` adjacent segments is enough to get the
    same result.
    """
    context_chars = F.lit(CONTEXT_CHARS)
    n_preceding = F.least(index, context_chars)
    preceding_text = F.array_join(
        F.slice(scan["tails"], index - n_preceding + 1, n_preceding), ""
    )
    # Collapse alignment whitespace so it cannot push the value's name out of the context window.
    gap = F.regexp_replace(F.get(scan["gaps"], index), r"[ \t]{2,}", " ")
    before = F.right(F.concat(preceding_text, gap), context_chars)
    after = F.left(
        F.array_join(F.slice(scan["heads"], index + 2, context_chars), ""),
        context_chars,
    )
    return before.alias("before"), after.alias("after")


def _redact_secrets(scan: Column, min_score: float) -> Column:
    redacted_values = F.zip_with(
        scan["values"],
        scan["scores"],
        lambda value, score: F.when(score >= min_score, MARKER).otherwise(value),
    )
    segments = F.zip_with(
        scan["gaps"], redacted_values, lambda gap, value: F.concat_ws("", gap, value)
    )
    has_secret = F.array_max(scan["scores"]) >= min_score
    return F.when(has_secret, F.array_join(segments, "")).otherwise(F.col("text"))
