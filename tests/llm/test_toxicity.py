"""Toxicity scoring tests. Made-up nonsense words stand in for insults."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import add_conflicting_columns, documents, random_text
from tests.support import assert_same_rows, create_df, run_sql, collect_tuples
from tidemill.llm import queries, toxicity
from tidemill.llm.corpus import read_table
from tidemill.llm.toxicity import model as noisy_or

LABELS_SCHEMA = "doc_id bigint, toxic int"


def non_toxic_text(seed, n_sentences=6):
    return " ".join(
        f"You see {random_text(f'{seed} {n}', 4)}." for n in range(n_sentences)
    )


@pytest.fixture(scope="module")
def model(spark):
    insults = ["snarfle", "snarfled", "snarfling", "grobnik"]
    texts = [
        (
            f"{non_toxic_text(n)} You {insults[n % 4]}! {non_toxic_text(-n)}"
            if n < 40
            else non_toxic_text(n)
        )
        for n in range(300)
    ]
    labels = [
        *((n, int(n < 40)) for n in range(302)),
        (0, 0),
        (999, 1),
        (None, 1),
        (50, None),
    ]
    config = toxicity.Training(documents_per_label=100)
    docs = documents(spark, [*texts, None, ""])
    return toxicity.train_model(
        docs.union(docs),
        add_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels)),
        config,
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    texts = [
        f"😀 {non_toxic_text('a')} What a SNARFLER!\n{non_toxic_text('b')}",
        f"{non_toxic_text('c', 5000)} Grobnik.",
    ]
    texts += [non_toxic_text("d", 500), "", None, "?!"]
    rows = (
        toxicity.score_documents(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1, 1, 0, 0, 0, 0]
    assert [row.score for row in rows[3:]] == [0, 0, 0]
    sentences = [
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.offending
    ]
    assert sentences == ["What a SNARFLER!", "Grobnik."]


def test_combines_sentence_scores_with_noisy_or(spark):
    model = toxicity.NoisyOrModel(bias=math.log(1 / 9), weights={"bad": math.log(9)})
    scored = toxicity.score_documents(
        documents(spark, ["Fine. Bad bad. Bad!"]), model
    ).first()
    assert scored.score == pytest.approx(1 - 0.9 * 0.5 * 0.5)


def test_batch_scoring_matches_per_sentence_scoring(spark):
    model = toxicity.NoisyOrModel(-9.0, {"bad": 10.0, "badl-": 3.0, "é": 8.0})
    rng = random.Random(0)
    fragments = [*" \n\t.!。_,'😀\0\xa0É7", "bad", "BAD", "ly", "fine", " ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    for row in toxicity.score_documents(
        documents(spark, texts), model, threshold=2
    ).collect():
        matches = list(noisy_or.SENTENCE.finditer(texts[row.doc_id]))
        weights = [
            sum(map(model.word_weight, noisy_or.distinct_words(match[0])))
            for match in matches
        ]
        assert row.score == pytest.approx(
            1 - math.prod(1 / (1 + math.exp(x - 9)) for x in weights)
        )
        expected_spans = [
            match.span() for match, weight in zip(matches, weights) if weight > 9
        ]
        assert [span[:2] for span in row.offending] == expected_spans


def test_limits_length_bias_and_reports_ties_and_duplicates(spark):
    model = toxicity.NoisyOrModel(bias=-3.0, weights={"bad": 2.0})
    docs = documents(spark, ["Fine.", "Fine. " * 50_000, "Bad. Fine. " * 5])
    rows = toxicity.score_documents(docs.union(docs), model).orderBy("doc_id").collect()
    assert rows[::2] == rows[1::2] and rows[0].score < rows[2].score < 0.11
    assert [span.text for span in rows[4].offending] == ["Bad."] * 5


def test_gradient_matches_finite_differences(monkeypatch):
    bags = [[[0, 1], [], [2]], [[1], [1, 1]], [[]]]
    labels = [True, False, True]

    def loss(bias, *weights):
        logits = [
            [bias + sum(weights[feature] for feature in sentence) for sentence in bag]
            for bag in bags
        ]
        non_toxic_probs = [
            math.prod(1 / (1 + math.exp(logit)) for logit in bag) for bag in logits
        ]
        log_likelihood = sum(
            math.log(1 - p if toxic else p) for p, toxic in zip(non_toxic_probs, labels)
        )
        return 0.3 * sum(weights) - log_likelihood

    gradients = []
    params = np.array([-2.0, 0.5, 1.5, 0.2])
    monkeypatch.setattr(
        noisy_or,
        "descend",
        lambda grad_fn, *_: gradients.append(grad_fn(params)) or params,
    )
    columns = (
        labels,
        [1, 1, 1],
        [1, 0, 1],
        [0, 0, 1, 1],
        [0, 0, 1, 2, 3, 3],
        [0, 1, 2, 1, 1, 1],
    )
    noisy_or.fit(noisy_or.Bags(*map(np.array, columns)), list("abc"), penalty=0.3)
    expected = [
        (loss(*params + step) - loss(*params - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert gradients[0] == pytest.approx(expected, abs=1e-6)


def test_held_out_labels_have_no_effect(spark, small_tables, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, small_tables, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        queries.toxicity_scores(spark, str(path)) for path in (small_tables, tmp_path)
    )
    assert_same_rows(after.drop("offending"), before.drop("offending"))


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(spark, tables):
    labels = dict(collect_tuples(run_sql(tables, "SELECT doc_id, toxic FROM labels")))
    scored = queries.toxicity_scores(spark, tables).filter("held_out").collect()
    toxic, non_toxic = (
        [row for row in scored if labels.get(row.doc_id) == label] for label in (1, 0)
    )
    concordant_pairs = sum(a.score > b.score for a in toxic for b in non_toxic)
    assert concordant_pairs / len(toxic) / len(non_toxic) > 0.9
    assert sum(row.predicted for row in toxic) > 0.7 * len(toxic)
    assert sum(row.predicted for row in non_toxic) < 0.02 * len(non_toxic)


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = toxicity.train_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        toxicity.score_documents(documents(spark, ["Anything."]), model)
        .first()
        .predicted
        == 0
    )
    assert toxicity.score_documents(documents(spark, []), model).count() == 0
