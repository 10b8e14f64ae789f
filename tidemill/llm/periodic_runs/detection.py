"""Detects and collapses periodic runs in each document. Requires no shuffle."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemill.llm.batches import split_by_bytes
from tidemill.llm.corpus import sanitize_utf8
from tidemill.llm.periodic_runs.crossing import Runs, find_maximal_runs
from tidemill.llm.ragged import group_by_row, is_run_start, factorize_pairs, split_words

MIN_LENGTH = 12

_CHUNK_BYTES = 4 * 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN_FIELDS = ("start", "length", "period")
_RESULT_TYPES = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed": "string",
}


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    A run is a maximal span in which words ``period`` positions apart are equal, using the smallest
    such period. It covers at least two periods and ``min_length`` words. Runs may overlap and are
    sorted by ``start`` (a 0-based word index), then by period. The collapsed text drops each run's
    words after its first period and joins the remaining words with single spaces.

    Null or blank text has no words or runs and collapses to an empty string. Each text is processed
    whole, so memory use grows with its length. Duplicate rows and null ids are preserved, empty
    input returns no rows, and extra columns are ignored.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_bytes(batches, "text", _CHUNK_BYTES):
            results = find_text_runs(chunk["text"], min_length)
            yield pa.record_batch(
                [chunk["doc_id"], *results], ["doc_id", *_RESULT_TYPES]
            )

    columns = [
        docs.select("doc_id").schema.toDDL(),
        *map(" ".join, _RESULT_TYPES.items()),
    ]
    return docs.select("doc_id", sanitize_utf8().alias("text")).mapInArrow(
        process_batches, ", ".join(columns)
    )


def find_text_runs(
    texts: pa.Array, min_length: int
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the word count, runs and collapsed form of each text. Texts must not be null."""
    words, rows = split_words(texts)
    runs = _find_runs(words.dictionary_encode().indices.to_numpy(), rows, min_length)
    order = np.lexsort([runs.period, runs.start])
    start, end, period = (column[order] for column in runs)

    row_starts = rows.searchsorted(np.arange(len(texts) + 1))
    fields = [start - row_starts[rows[start]], end - start, period]
    row_runs = group_by_row(
        pa.StructArray.from_arrays(fields, _RUN_FIELDS), rows[start], len(texts)
    )
    keep_mask = ~_is_covered(start + period, end, len(rows))
    collapsed = group_by_row(words.filter(keep_mask), rows[keep_mask], len(texts))
    return (
        pa.array(np.diff(row_starts)),
        row_runs,
        pc.binary_join(collapsed, pa.scalar(" ", words.type)),
    )


def _find_runs(words: np.ndarray, rows: np.ndarray, min_length: int) -> Runs:
    """Find runs, prefiltering to words in repeated windows before building the grammar.

    A run shifted by one period matches itself over at least half of ``min_length`` words, so each
    of its words lies in a window of that width that occurs at least twice in the text.
    """
    positions = np.flatnonzero(
        _in_repeated_window(words, rows, max(1, math.ceil(min_length / 2)))
    )
    sequences = np.cumsum(
        is_run_start(rows[positions], positions - np.arange(len(positions)))
    )
    runs = find_maximal_runs(
        factorize_pairs(rows[positions], words[positions]), sequences, min_length
    )
    return Runs(positions[runs.start], positions[runs.end - 1] + 1, runs.period)


def _in_repeated_window(words: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """Flag words in repeated windows. Hashing allows false positives but no false negatives."""
    n_windows = max(0, len(words) - width + 1)
    hashes = rows[:n_windows].astype(np.uint64) * _HASH_MULTIPLIER
    for offset in range(width):
        hashes = (
            hashes + words[offset : offset + n_windows].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    # Pack each position into the low bits of its hash so a plain sort groups equal windows.
    bits = np.uint64(n_windows.bit_length())
    sorted_keys = np.sort(
        hashes >> bits << bits | np.arange(n_windows, dtype=np.uint64)
    )
    is_duplicate = ~is_run_start(sorted_keys >> bits)
    starts = (sorted_keys[is_duplicate | np.roll(is_duplicate, -1)] % 2**bits).astype(
        np.int64
    )
    return _is_covered(starts, starts + width, len(words))


def _is_covered(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=count + 1) - np.bincount(
        ends, minlength=count + 1
    )
    return np.cumsum(deltas[:count]) > 0
