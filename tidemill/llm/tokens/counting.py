"""Counts tokens per document without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import split_by_bytes
from tidemill.llm.corpus import sanitize_utf8
from tidemill.llm.tokens.vocabulary import Vocabulary

# Segments are deduplicated within each chunk of text, then BPE-merged in smaller batches.
_CHUNK_BYTES = 16 * 2**20
_MERGE_BATCH_BYTES = 2**19

_ASCII_SPACES = " \t\n\v\f\r"
_SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]
_IS_ASCII_SPACE = np.isin(np.arange(256), list(_ASCII_SPACES.encode()))
_MAY_END_SPACE = np.isin(np.arange(256), [space.encode()[-1] for space in _SPACES])


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, adding no BOS or EOS token.

    Null text is treated as empty and has no tokens. Duplicate rows are preserved. Text is never
    truncated, empty input returns no rows, and extra columns are ignored.
    """

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_bytes(batches, "text", _CHUNK_BYTES):
            counts = pa.array(token_counts(chunk["text"], vocabulary))
            yield chunk.drop_columns("text").append_column("n_tokens", counts)

    text = sanitize_utf8()
    df = docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return df.mapInArrow(
        count_partition_tokens, f"{df.drop('text').schema.toDDL()}, n_tokens long"
    )


def token_counts(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the token count of each text. ``texts`` must not contain nulls."""
    segments, text_offsets = split_at_whitespace(texts)
    dict_encoded = segments.dictionary_encode()
    distinct_segments = pa.record_batch([dict_encoded.dictionary], ["text"])
    counts = [
        vocabulary.count(batch["text"].to_numpy(zero_copy_only=False))
        for batch in split_by_bytes([distinct_segments], "text", _MERGE_BATCH_BYTES)
    ]
    tokens_per_segment = np.concatenate([np.zeros(0, np.int64), *counts])[
        dict_encoded.indices.to_numpy()
    ]
    return np.diff(np.append(0, np.cumsum(tokens_per_segment))[text_offsets])


def split_at_whitespace(
    texts: pa.Array, punctuation: str = ""
) -> tuple[pa.Array, np.ndarray]:
    """Split where whitespace unambiguously starts, or a ``punctuation`` character follows a-z.

    Returns the zero-copy segments and an offsets array: the index of each text's first segment,
    followed by the total segment count.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    byte_offsets = np.frombuffer(
        offset_buffer, np.int64, len(texts) + 1, texts.offset * 8
    )
    content = np.frombuffer(data_buffer, np.uint8)[byte_offsets[0] : byte_offsets[-1]]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = _IS_ASCII_SPACE[content[1:]] & ~_MAY_END_SPACE[content[:-1]]
    for byte in punctuation.encode():
        indices = np.flatnonzero(content[1:] == byte)
        is_boundary[indices + 1] = (content[indices] >= ord("a")) & (
            content[indices] <= ord("z")
        )
    is_boundary[byte_offsets - byte_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + byte_offsets[0]
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return segments, boundaries.searchsorted(byte_offsets)
