import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, add_conflicting_columns, documents, words
from tests.support import assert_same_rows, create_df, run_sql, settings, collect_tuples
from tidemill.llm import mixing, queries


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped:
            return targets | shares
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets


def assert_valid_mix(plan, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(words(text))
    for row in plan.collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    for source, target in reference_targets(sizes).items():
        group, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert {row.copies for row in group} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.taken for row in group) - target) <= max(
            row.size for row in group
        )


def test_source_mix_meets_targets_on_sample_data(spark, tables):
    rows = collect_tuples(run_sql(tables, "SELECT doc_id, text, source FROM documents"))
    assert_valid_mix(queries.source_mix(spark, tables), rows)


def test_skewed_mix_is_independent_of_partitioning(spark):
    sources = ["hot"] * 5 + ["Z", "é", "😀", "￿", None]
    rows = [(n, "w " * (n % 37), sources[n % 10]) for n in range(3000)]
    rows += [(None, None, "wordless"), (-1, "w " * 50_000, "long")]
    docs = add_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    plan = mixing.plan_mix(docs, queries.TRAINING_MIX)
    assert_valid_mix(plan, rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            mixing.plan_mix(docs.repartition(5), queries.TRAINING_MIX), plan
        )


def test_mix_emits_one_row_per_copy(spark):
    rows = [(1, "a b", "twice")] * 2 + [
        (None, "a b c d", None),
        (2, "a b c d", "unlisted"),
    ]
    docs = add_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    mixed = mixing.mix_documents(
        docs, mixing.MixConfig(mixing.named_weights({"twice": 2, None: 1}))
    )
    assert mixed.columns == [*docs.columns, "copy_no"]
    assert_same_rows(
        mixed.select("doc_id", "copy_no"), [(1, 1), (1, 2)] * 2 + [(None, 1)]
    )


def test_duplicate_rows_are_sampled_individually(spark):
    rows = [(0, "w " * 10, "site")] * 1000 + [
        (n, "w " * 10, "site") for n in range(1, 2001)
    ]
    docs = add_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    assert_valid_mix(mixing.plan_mix(docs, queries.TRAINING_MIX), rows)
    mixed = mixing.mix_documents(
        docs.withColumn("copy_no", F.lit("old")), queries.TRAINING_MIX
    )
    assert mixed.columns == [*docs.columns, "copy_no"]
    counts = mixed.groupBy(F.col("doc_id") == 0, "copy_no").count()
    assert_same_rows(
        counts, [(True, 1, 1000), (True, 2, 500), (False, 1, 2000), (False, 2, 1000)]
    )


def test_offset_samples_single_document_sources_at_target_rate(spark):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.lit("w").alias("text")
    )
    config = mixing.MixConfig(mixing.cyclic_weights([1]), budget=0.3)
    plan = mixing.plan_mix(docs.withColumn("source", F.hex("doc_id")), config)
    assert plan.agg(F.avg("copies")).first()[0] == pytest.approx(0.3, abs=0.04)


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix_documents(documents(spark, []), queries.TRAINING_MIX).count() == 0


def test_systematic_sampling_uses_one_offset_per_source(spark, tables):
    content_hash = F.xxhash64(
        "text", "source", F.isnull("text"), F.isnull("source")
    ).alias("content")
    hashes = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", content_hash
    )
    plan = queries.source_mix(spark, tables).join(hashes, "doc_id")
    cumulative_errors = defaultdict(lambda: [0.0])
    for row in plan.orderBy(F.desc("size"), "content", "doc_id").collect():
        errors = cumulative_errors[row.source]
        errors.append(errors[-1] + row.copies - row.target / row.source_size)
    # After each document, cumulative copies equal floor(offset + cumulative expected copies).
    assert all(max(errors) - min(errors) < 1 for errors in cumulative_errors.values())
