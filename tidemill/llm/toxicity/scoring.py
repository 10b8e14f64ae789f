"""Scores every sentence of every document, a batch at a time and without a shuffle."""

import math
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import split_by_bytes
from tidemill.llm.corpus import sanitize_utf8
from tidemill.llm.ragged import group_by_row, is_run_start
from tidemill.llm.toxicity.model import (
    SENTENCE,
    SENTENCE_TERMINATORS,
    NoisyOrModel,
    distinct_words,
    hazard,
    probability,
)

_CHUNK_BYTES = 4 * 2**20
_WORD_CACHE_SIZE = 2**18
# Caps the combined toxicity probability of a document's sentences without features at 0.1.
_BASELINE_HAZARD = -math.log(0.9)
# Character classes.
_WORD, _OTHER, _END, _SPACE = range(4)

_OFFENCE_SCHEMA = "start: long, end: long, score: double, text: string"
_OFFENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64(), "text": pa.string()}
)


def score_documents(
    docs: DataFrame,
    model: NoisyOrModel,
    threshold: float = 0.7,
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= ``threshold``) and ``offending``.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``. For a document
    predicted toxic, it always includes the highest-scoring sentence and any ties. Each entry has
    ``start`` and ``end`` offsets in code points, ``score`` and ``text``.

    Null or empty text has no sentences and scores 0. Scores depend only on the text, which is never
    truncated. Duplicate rows are preserved, empty input gives no rows, and other columns are
    ignored.
    """
    char_classes = _build_char_class_table()

    def score_texts(
        texts: list[str], word_weight: Callable[[str], float]
    ) -> list[pa.Array]:
        rows, starts, weights = _score_sentences(texts, char_classes, word_weight)
        hazards = hazard(model.bias + weights)
        feature_hazards = np.bincount(rows, hazards * (weights > 0), len(texts))
        baseline = np.minimum(
            np.bincount(rows, hazards * (weights == 0), len(texts)), _BASELINE_HAZARD
        )
        doc_scores = abs(probability(feature_hazards + baseline))
        scores = probability(hazards)

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, rows, scores)
        cutoffs = np.minimum(
            sentence_threshold, np.where(doc_scores >= threshold, max_scores, 1)
        )
        flagged = np.flatnonzero(scores >= cutoffs[rows])
        matches = (
            (SENTENCE.match(texts[rows[i]], starts[i]), scores[i]) for i in flagged
        )
        offences = pa.array(
            [(*m.span(), score, m[0]) for m, score in matches], _OFFENCE_TYPE
        )
        return [pa.array(doc_scores), group_by_row(offences, rows[flagged], len(texts))]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(_WORD_CACHE_SIZE)
        def word_weight(word: str) -> float:
            return math.fsum(map(model.word_weight, distinct_words(word)))

        for chunk in split_by_bytes(batches, "text", _CHUNK_BYTES):
            columns = [
                chunk["doc_id"],
                *score_texts(chunk["text"].to_pylist(), word_weight),
            ]
            yield pa.record_batch(columns, ["doc_id", "score", "offending"])

    id_field = docs.select("doc_id").schema.toDDL()
    scored = docs.select("doc_id", sanitize_utf8().alias("text")).mapInArrow(
        score_batches,
        f"{id_field}, score double, offending array<struct<{_OFFENCE_SCHEMA}>>",
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "offending")


def _build_char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.where(np.char.isalnum(characters), _WORD, _OTHER).astype(np.uint8)
    char_classes[np.char.isspace(characters)] = _SPACE
    char_classes[[ord(char) for char in f"{SENTENCE_TERMINATORS}\n"]] = _END
    return char_classes


def _score_sentences(
    texts: list[str], classes: np.ndarray, word_weight: Callable[[str], float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sentence's row index, start offset and total weight of its distinct words."""
    content = "\n".join(texts).encode("utf-32-le")
    classes = classes[np.frombuffer(content, "<u4")]
    run_starts = np.flatnonzero(is_run_start(classes) & (classes != _SPACE))
    is_text = classes[run_starts] != _END
    starts = run_starts[is_text & is_run_start(is_text)]

    # Separators and words alternate. Only distinct words are converted to Python objects.
    offsets = np.append(
        0, np.flatnonzero(np.diff(classes == _WORD, prepend=False, append=False))
    )
    buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(content)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    raw_words = segments.take(np.arange(1, len(segments), 2)).dictionary_encode()
    unique_words = raw_words.dictionary.to_numpy(zero_copy_only=False)
    lowered = pa.array(
        [word.decode("utf-32-le").lower() for word in unique_words], pa.string()
    )
    lowered = lowered.dictionary_encode()
    weights = np.fromiter(
        map(word_weight, lowered.dictionary.to_numpy(zero_copy_only=False)), float
    )

    word_ids = lowered.indices.to_numpy()[raw_words.indices.to_numpy()]
    has_weight = weights[word_ids] > 0
    sentence_ids = starts.searchsorted(offsets[1::2][has_weight], "right") - 1
    pair_keys = np.unique(sentence_ids << 32 | word_ids[has_weight])
    sentence_weights = np.bincount(
        pair_keys >> 32, weights[pair_keys % 2**32], len(starts)
    )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    rows = text_starts.searchsorted(starts, "right") - 1
    return rows, starts - text_starts[rows], sentence_weights
