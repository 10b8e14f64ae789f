import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, run_sql, collect_tuples
from tidemill.llm import queries, tokens
from tidemill.llm.tokens.counting import token_counts

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a" * 20_001,
    random_text(1, 3000).replace(" ", ""),
    random_text(2, 40_000),
    None,
]
TEXT_FRAGMENTS = [
    *"ae's1!. \t\n\r\0\x1c\x85\xa0 　́éÅΣİßǅ中😀²",
    *[
        "the",
        "  ",
        "'ll",
        "aaa",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</w>",
    ],
]


def reference_token_counts(name, texts):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_text_counts_match_reference_tokenizer(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    texts += [
        f"a{chr(rng.randrange(0xE000, 0x20000))} {chr(code)}b" for code in range(0x3000)
    ]
    actual = token_counts(
        pa.array(["skipped", *texts])[1:], tokens.load_vocabulary(name)
    )
    assert actual.tolist() == reference_token_counts(name, texts)


def test_sample_document_counts_match_reference_tokenizer(spark, small_tables):
    ids, texts = zip(
        *collect_tuples(run_sql(small_tables, "SELECT doc_id, text FROM documents"))
    )
    counts = reference_token_counts(queries.VOCABULARY, texts)
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(ids, texts, counts)
    ]
    assert_same_rows(queries.token_counts(spark, small_tables), expected)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, texts):
    actual = tokens.count_tokens(
        documents(spark, texts), tokens.load_vocabulary(queries.VOCABULARY)
    )
    assert_same_rows(
        actual.drop("n_bytes"),
        enumerate(reference_token_counts(queries.VOCABULARY, texts)),
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.Vocabulary(Tokenizer(models.BPE()))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff62' AS string) AS text")
    actual = tokens.count_tokens(docs, tokens.load_vocabulary(queries.VOCABULARY))
    assert [actual.first().n_tokens] == reference_token_counts(
        queries.VOCABULARY, ["a\ufffdb"]
    )


def test_preserves_duplicate_rows(spark):
    docs = documents(spark, ["a tide mill", None])
    actual = tokens.count_tokens(
        docs.union(docs), tokens.load_vocabulary(queries.VOCABULARY)
    )
    assert_same_rows(actual, [(0, 11, 3), (1, 0, 0)] * 2)
