"""Writes a corpus to a token store, using one sort of the texts and one shuffle of their keys."""

import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemill.llm.batches import split_by_bytes
from tidemill.llm.corpus import sanitize_utf8
from tidemill.llm.ragged import iter_run_slices
from tidemill.llm.token_store import layout
from tidemill.llm.token_store.encoding import WorkerEncoderCache
from tidemill.llm.token_store.perfect_hash import build_hash
from tidemill.operators.frames import literal_array, union_all
from tidemill.sources.filesystem import Folder, get_arrow_filesystem
from tidemill.workspace import stash, working_folder

SHARD_TOKENS = 2**27
PART_KEYS = 2**18

_CHUNK_BYTES = 8 * 2**20
_SHARDS_PER_RANGE = 10**6
_LOCATION_SCHEMA = (
    "digest binary, range_no int, before long, shard long, offset long, n_tokens long"
)


class _WriteTarget(NamedTuple):
    uri: str
    encoders: WorkerEncoderCache
    id_type: str
    shard_tokens: int


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    part_keys: int = PART_KEYS,
) -> layout.Manifest:
    """Encode every ``text``, append ``end_id``, and store the ids by ``doc_id`` in a new folder.

    A shard holds up to ``shard_tokens`` ids plus at most one more document. An index partition
    holds about ``part_keys`` keys. Keys are integers or strings.

    Null or empty text is stored as just the end id, and text is never truncated. Every row is
    stored: rows with duplicate keys are written consecutively, ordered by text hash, and a lookup
    returns the first. Null is a valid key and sorts first. Empty input produces an empty store, and
    extra columns are ignored.
    """
    if not 0 < shard_tokens <= 2**32 or not 0 <= end_id < 2**31:
        raise ValueError("Offsets in a shard must fit into 32 bits, and ids into 31.")
    store = Folder(docs.sparkSession, folder)
    if store.names():
        raise FileExistsError(f"{store.uri} is not empty.")
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    encoders = WorkerEncoderCache(docs.sparkSession, tokenizer, end_id)
    target = _WriteTarget(store.uri, encoders, id_type, shard_tokens)

    with working_folder(docs.sparkSession) as work_dir:
        locations_df = stash(
            _sort_documents(docs).mapInArrow(
                partial(_write_range, target), _LOCATION_SCHEMA
            ),
            work_dir,
        )
        encoders.release()
        locations_df, n_documents, n_tokens = _with_start_offsets(locations_df)
        parts = max(1, math.ceil(n_documents / part_keys))
        n_keys = _write_index(locations_df, store.uri, parts)
    manifest = layout.Manifest(id_type, end_id, parts, n_documents, n_keys, n_tokens)
    store.publish_text(layout.MANIFEST, json.dumps(manifest._asdict()))
    return manifest


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents by key, text hash and source partition.

    Including the source partition reduces skew by letting a heavily duplicated row span ranges.
    """
    df = docs.select(
        "doc_id", sanitize_utf8().alias("text"), F.spark_partition_id().alias("origin")
    )
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.select(layout.key_digest("doc_id").alias("digest"), "text")


def _write_range(
    target: _WriteTarget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the shards of one sorted range partition and yield each document's location."""
    folder = get_arrow_filesystem(target.uri)
    range_no = TaskContext.get().partitionId()
    chunks_by_shard = groupby(_encode_shard_chunks(target, batches), itemgetter(0))
    for shard, (_, chunks) in enumerate(
        chunks_by_shard, start=range_no * _SHARDS_PER_RANGE
    ):
        with layout.new_file(folder, layout.shard_name(shard)) as file:
            tokens_written = 0
            for _, digests, range_offsets, ids in chunks:
                file.write(ids.flatten().to_numpy().astype(target.id_type))
                yield pa.record_batch(
                    {
                        "digest": digests,
                        "range_no": np.full(len(ids), range_no, np.int32),
                        "before": range_offsets,
                        "shard": np.full(len(ids), shard),
                        "offset": range_offsets - range_offsets[0] + tokens_written,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                    }
                )
                tokens_written += len(ids.flatten())


def _encode_shard_chunks(
    target: _WriteTarget, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield single-shard chunks as (shard key, digests, token offsets in the range, token ids)."""
    encoder, total_tokens = target.encoders.own(), 0
    for chunk in split_by_bytes(batches, "text", _CHUNK_BYTES):
        ids = encoder.encode(chunk["text"])
        range_offsets = total_tokens + ids.offsets.to_numpy()[:-1].astype(np.int64)
        total_tokens += len(ids.values)
        shards = range_offsets // target.shard_tokens
        for rows in iter_run_slices(shards):
            yield shards[rows.start], chunk["digest"][rows], range_offsets[rows], ids[
                rows
            ]


def _with_start_offsets(locations_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Add ``start`` and count all documents and tokens. Only one row per range is collected."""
    range_stats = (
        locations_df.groupBy("range_no").agg(F.count("*"), F.sum("n_tokens")).collect()
    )
    range_sizes = {range_no: n_tokens for range_no, _, n_tokens in range_stats}
    range_starts = accumulate(
        (range_sizes.get(n, 0) for n in range(max(range_sizes, default=0))), initial=0
    )
    start = F.get(literal_array(range_starts, "long"), "range_no") + F.col("before")
    n_documents = sum(count for _, count, _ in range_stats)
    return (
        locations_df.withColumn("start", start),
        n_documents,
        sum(range_sizes.values()),
    )


def _write_index(locations_df: DataFrame, uri: str, parts: int) -> int:
    """Write all index partitions, including empty ones, and return the number of distinct keys."""

    def write_part(group_key: tuple, entries: pa.Table) -> pa.Table:
        entries = entries.drop_null()
        keys = layout.digests_to_hash_keys(entries["digest"].combine_chunks())
        perfect_hash = build_hash(keys)
        header = np.array(
            [(perfect_hash.seed, len(perfect_hash.blocks), len(keys))], layout.HEADER
        )
        slots = np.zeros(len(keys), layout.SLOT)
        slot_indices = perfect_hash.slots(keys)
        slots["fingerprint"][slot_indices] = keys[:, 1]
        for name in layout.LOCATION_FIELDS:
            slots[name][slot_indices] = entries[name].to_numpy()
        with layout.new_file(
            get_arrow_filesystem(uri), layout.part_name(group_key[0].as_py())
        ) as file:
            file.writelines(
                section.tobytes() for section in (header, perfect_hash.blocks, slots)
            )
        return pa.table({"keys": [len(keys)]})

    deduped_df = locations_df.groupBy("digest").agg(
        *(F.min_by(name, "start").alias(name) for name in layout.LOCATION_FIELDS)
    )
    deduped_df = deduped_df.withColumn("part", layout.index_part("digest", parts))
    by_part = union_all(
        [deduped_df, locations_df.sparkSession.range(parts).toDF("part")]
    ).groupBy("part")
    return (
        by_part.applyInArrow(write_part, "keys long").agg(F.sum("keys")).first()[0] or 0
    )
