"""Converts texts to sets of word shingles, each stored as a 64-bit hash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tidemill.llm.batches import split_by_bytes, to_list_array

_CHUNK_BYTES = 2 * 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_shingles(df: DataFrame, width: int, sample_fraction: float = 1.0) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``digest`` and sorted ``shingles``.

    A-Z are lower-cased and words are split on ASCII whitespace. A text with fewer than ``width``
    words is one shingle, and one without words has none. With ``sample_fraction`` below 1,
    ``shingles`` is limited to that fraction of the hash space, the same range for every text.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_bytes(batches, "text", _CHUNK_BYTES):
            sets = shingle_sets(chunk["text"], width)
            sampled_sets = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
            ]
            yield (
                chunk.drop_columns("text")
                .append_column("size", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
                )
                .append_column("shingles", to_list_array(sampled_sets))
            )

    schema = f"{df.drop('text').schema.toDDL()}, size long, digest binary, shingles array<long>"
    return df.mapInArrow(shingle_batches, schema)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, word_counts = _word_hashes(texts)
    ends = np.cumsum(word_counts)
    words_left = np.repeat(ends, word_counts) - np.arange(len(hashes))
    shingles = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        mixed = shingles[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        np.copyto(
            shingles[:-step], mixed + hashes[step:], where=words_left[:-step] > step
        )

    signed = shingles.view(np.int64)
    lengths = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [
        _sorted_distinct(signed[start : start + length])
        for start, length in zip(
            (ends - word_counts).tolist(), lengths.tolist(), strict=True
        )
    ]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes of all texts, and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary())
    hashes = map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False))
    indices = encoded.indices.to_numpy()
    is_word = pc.binary_length(vocab).to_numpy()[indices] > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    vocab_hashes = np.fromiter(hashes, np.uint64, len(vocab))
    return vocab_hashes[indices[is_word]], np.bincount(
        text_indices, minlength=len(texts)
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first_occurrence = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first_occurrence[1:])
    return sorted_values[is_first_occurrence]
