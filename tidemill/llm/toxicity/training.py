"""Trains the noisy-or model using only document-level labels."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.batches import split_by_bytes
from tidemill.llm.corpus import sanitize_utf8
from tidemill.llm.toxicity.model import (
    SENTENCE,
    Bags,
    NoisyOrModel,
    cues_of,
    distinct_words,
    fit,
)
from tidemill.operators.aggregates import sum_by_key
from tidemill.operators.frames import union_all
from tidemill.operators.joins import lookup_size_aware
from tidemill.workspace import materialize, stash, working_folder

_CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Training:
    """Settings for sampling, feature selection and regularisation.

    Up to ``documents_per_label`` documents per label are sampled by id hash and reweighted to the
    original class distribution. A feature is selected if it occurs in at least ``min_support``
    toxic documents, at ``min_lift`` or more times its rate in non-toxic ones. The model is trained
    on as many documents as fit within ``max_mentions`` occurrences of the selected features.
    """

    documents_per_label: int = 20_000
    max_mentions: int = 4_000_000
    min_support: int = 2
    min_lift: float = 4.0
    penalty: float = 0.3


def train_model(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> NoisyOrModel:
    """Fit the model to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels with no matching document are ignored. A document with conflicting labels
    is treated as toxic. Without toxic examples the model has no features.
    """
    sampled_labels = materialize(_sample_labels(labels, config.documents_per_label))
    with working_folder(docs.sparkSession) as folder:
        texts = docs.select("doc_id", sanitize_utf8().alias("text"))
        sample = stash(
            lookup_size_aware(texts, sampled_labels, "doc_id", "inner"), folder
        )
        vocab = _select_features(sample, config)
        return fit(
            _build_bags(sample, vocab, config.max_mentions, folder),
            vocab,
            config.penalty,
        )


def _sample_labels(labels: DataFrame, per_label: int) -> DataFrame:
    labelled = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    labelled = materialize(
        labelled.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    )
    label_counts = dict(labelled.groupBy("toxic").count().collect())
    return union_all(
        labelled.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_label)
        .withColumn(
            "importance", F.lit(max(1.0, label_counts.get(label, 0) / per_label))
        )
        for label in (False, True)
    )


def _select_features(sample: DataFrame, config: Training) -> list[str]:
    label_counts = Counter(dict(sample.groupBy("toxic").count().collect()))
    feature_counts = sample.mapInArrow(
        _count_features, "cue string, toxic long, harmless long"
    )
    toxic_rate = F.col("toxic") / max(label_counts[True], 1)
    lift = toxic_rate * (label_counts[False] + 1) / (F.col("harmless") + 0.5)
    ranked = (
        sum_by_key(feature_counts, ["cue"])
        .filter((F.col("toxic") >= config.min_support) & (lift >= config.min_lift))
        .orderBy(F.desc(toxic_rate * F.log(lift)), "cue")
    )
    # The final training sample cannot contain more than max_mentions distinct features.
    return ranked.select("cue").limit(config.max_mentions).toArrow()["cue"].to_pylist()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and non-toxic documents containing each feature, per chunk."""
    for chunk in split_by_bytes(batches, "text", _CHUNK_BYTES):
        get_features = cache(cues_of)
        counts = {True: Counter(), False: Counter()}
        for text, label in zip(
            chunk["text"].to_pylist(), chunk["toxic"].to_pylist(), strict=True
        ):
            counts[label].update(
                set(chain.from_iterable(map(get_features, distinct_words(text))))
            )
        vocab = list(counts[True].keys() | counts[False].keys())
        arrays = (
            pa.array([freq.get(term, 0) for term in vocab], pa.int64())
            for freq in counts.values()
        )
        yield pa.record_batch(
            [pa.array(vocab, pa.string()), *arrays], ["cue", "toxic", "harmless"]
        )


def _build_bags(
    sample: DataFrame, vocab: list[str], max_mentions: int, folder: str
) -> Bags:
    featurize = partial(
        _featurize_batches, numbers={term: i for i, term in enumerate(vocab)}
    )
    schema = (
        f"{sample.drop('text').schema.toDDL()}, plain long, sentences array<array<int>>"
    )
    featurized = sample.mapInArrow(featurize, schema).dropDuplicates(["doc_id"])
    featurized = stash(
        featurized.withColumn("mentions", F.size(F.flatten("sentences"))), folder
    )
    running_sum = F.sum("mentions").over(Window.orderBy(F.hash("doc_id"), "doc_id"))
    selected = featurized.select("doc_id", running_sum.alias("n")).filter(
        F.col("n") <= max_mentions
    )
    table = featurized.join(selected, "doc_id", "left_semi").toArrow().sort_by("doc_id")

    by_document = table["sentences"].combine_chunks()
    by_sentence = by_document.flatten()
    return Bags(
        *(table[name].to_numpy() for name in ("toxic", "importance", "plain")),
        pc.list_parent_indices(by_document).to_numpy(),
        pc.list_parent_indices(by_sentence).to_numpy(),
        by_sentence.flatten().to_numpy().astype(np.intp),
    )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], numbers: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with per-sentence feature ids and a count of sentences without features."""
    for chunk in split_by_bytes(batches, "text", _CHUNK_BYTES):
        get_ids = cache(
            lambda word: [numbers[term] for term in cues_of(word) if term in numbers]
        )
        featureless_counts, doc_features = [], []
        for text in chunk["text"].to_pylist():
            sentences = [
                sorted(chain.from_iterable(map(get_ids, distinct_words(sentence))))
                for sentence in SENTENCE.findall(text)
            ]
            featureless_counts.append(sentences.count([]))
            doc_features.append(
                [feature_ids for feature_ids in sentences if feature_ids]
            )
        yield (
            chunk.drop_columns("text")
            .append_column("plain", pa.array(featureless_counts, pa.int64()))
            .append_column(
                "sentences", pa.array(doc_features, pa.list_(pa.list_(pa.int32())))
            )
        )
