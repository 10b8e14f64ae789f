"""Tests for the corpus pipeline. The secret token in the test documents is fake."""

import pytest

import corpus_pipeline
from tests.llm.support import add_conflicting_columns, random_text
from tests.support import (
    append_parquet_file,
    create_arrow_table,
    assert_same_rows,
    create_df,
)
from tidemill.llm.corpus import SCHEMAS


def write_corpus_tables(data_dir, texts):
    rows = [(n, text, "en", "site", len(text or "")) for n, text in enumerate(texts)]
    append_parquet_file(
        data_dir, "documents", create_arrow_table(SCHEMAS["documents"], rows)
    )
    append_parquet_file(
        data_dir,
        "benchmark",
        create_arrow_table(SCHEMAS["benchmark"], [(1, random_text("item", 20))]),
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_text = random_text(0, 100)
    secret_template = random_text(1, 97) + ' token = "{}"'
    texts = [
        clean_text,
        secret_template.format("9f2c4e81d07ab35f6c1e8d94b2a7053fe6d1c480"),
    ]
    texts += [
        None,
        "too short",
        "so very long " * 50,
        f"{clean_text} again",
        f"{random_text(2, 60)} {random_text('item', 20)}",
    ]
    mix = corpus_pipeline.run(spark, write_corpus_tables(tmp_path, texts))
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy_no"]
    expected = [
        (n, text, len(text))
        for n, text in enumerate([clean_text, secret_template.format("[REDACTED]")])
    ]
    assert_same_rows(mix.select("doc_id", "text", "n_chars").distinct(), expected)
    assert mix.count() == 3


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "site", 0),
    *[(3, f"{random_text(3, 60)} [REDACTED]", "en", "site", -1)] * 2,
    (4, random_text(4, 60_000), None, None, None),
    (None, random_text(5, 60), "en", "site", 419),
]
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": EDGE_CASE_ROWS[2:],
    "near_duplicates": EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[4:],
    "decontamination": EDGE_CASE_ROWS,
    "secret_scan": EDGE_CASE_ROWS,
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_cleaning_stage_handles_edge_case_rows(spark, tmp_path, name):
    docs, expected = (
        add_conflicting_columns(create_df(spark, SCHEMAS["documents"], rows))
        for rows in (EDGE_CASE_ROWS, EXPECTED_ROWS_BY_STAGE[name])
    )
    actual = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus_tables(tmp_path, [])
    )
    assert actual.columns == docs.columns
    assert_same_rows(actual, expected)


def test_mix_sources_handles_edge_case_rows(spark, tmp_path):
    docs = add_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], EDGE_CASE_ROWS)
    )
    mix = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mix.columns == [*docs.columns, "copy_no"]
    assert mix.drop("copy_no").exceptAll(docs.union(docs)).isEmpty()
    assert docs.filter("text != ''").exceptAll(mix.drop("copy_no")).isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_tables(tmp_path, [])).count() == 0
