"""Tokenization and term counting for queries and documents.

A term is a maximal run of ASCII letters, digits and non-ASCII characters. Only A to Z are
lowercased, so that scores do not depend on the locale or Unicode version.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import split_by_bytes
from tidemill.llm.corpus import sanitize_utf8
from tidemill.llm.ragged import group_by_row, split_words

_TERM = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_CHUNK_BYTES = 16 * 2**20
# Maps each UTF-8 byte to its lowercase form if it can be part of a term, and otherwise to a space.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


def item_terms(items: DataFrame) -> DataFrame:
    """Return one row per distinct (``item_id``, ``term``) pair."""
    lowercased = F.translate(
        sanitize_utf8(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = F.regexp_extract_all(lowercased, F.lit(_TERM), 0)
    return items.select("item_id", F.explode(terms).alias("term")).distinct()


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each row's ``doc_id``, total ``n_terms``, and ``counts`` of in-vocabulary terms.

    ``terms`` holds the corresponding vocabulary indices in ascending order.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_bytes(batches, "text", _CHUNK_BYTES):
            terms, row_indices = split_words(_normalize_texts(chunk["text"]))
            term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            keys, counts = np.unique(
                (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_terms": np.bincount(row_indices, minlength=len(chunk)),
                    "terms": group_by_row(
                        (keys % 2**32).astype(np.int32), keys >> 32, len(chunk)
                    ),
                    "counts": group_by_row(
                        counts.astype(np.int32), keys >> 32, len(chunk)
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    return texts.mapInArrow(
        count_terms, "doc_id long, n_terms long, terms array<int>, counts array<int>"
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    _, offsets, data = pa.concat_arrays([texts]).buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_CASE_FOLD_TABLE))
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
