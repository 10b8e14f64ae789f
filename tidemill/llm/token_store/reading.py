"""Token store lookups by key, either in bulk with Spark or one at a time in a data loader."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.ragged import iter_run_slices
from tidemill.llm.token_store import layout
from tidemill.llm.token_store.perfect_hash import BLOCK, PerfectHash
from tidemill.session import get_shuffle_partitions
from tidemill.sources.filesystem import Folder, get_arrow_filesystem

# Documents that start in the same token window of a shard go to one task and may share a read.
_WINDOW_TOKENS = 2**21
# The approximate overhead of one read, expressed in bytes transferred.
_SEEK_BYTES = 2**14


class TokenReader:
    """Reads a token store at a URI or absolute path, without using Spark or loading the index."""

    def __init__(self, folder: str):
        self._folder = get_arrow_filesystem(str(folder))
        with self._folder.open_input_stream(layout.MANIFEST) as file:
            self.manifest = layout.Manifest(**json.loads(file.read()))

    def get(self, key: int | str | None) -> np.ndarray | None:
        """Return a document's ids, or None if missing, in at most six reads at any store size."""
        (slot,), (is_found,) = self.locate(
            *layout.address(key, self.manifest.index_parts)
        )
        return (
            self.read(slot["shard"], slot["offset"], slot["n_tokens"])
            if is_found
            else None
        )

    def locate(self, part: int, digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each digest's slot in an index partition, and whether its fingerprint matches."""
        keys = layout.digests_to_hash_keys(digests)
        with self._folder.open_input_file(layout.part_name(part)) as file:
            seed, block_count, slot_count = (
                _FileBackedArray(file, 0, layout.HEADER, 1).read(0, 1)[0].item()
            )
            if not slot_count:
                return np.zeros(len(keys), layout.SLOT), np.zeros(len(keys), bool)
            blocks = _FileBackedArray(file, layout.HEADER.itemsize, BLOCK, block_count)
            slot_indices = np.minimum(
                PerfectHash(seed, blocks).slots(keys), slot_count - 1
            )
            slots = _FileBackedArray(file, blocks.end, layout.SLOT, slot_count)[
                slot_indices
            ]
        return slots, slots["fingerprint"] == keys[:, 1]

    def read(self, shard: int, offset: int, count: int) -> np.ndarray:
        """Read ``count`` token ids from ``shard``, starting at ``offset``."""
        with self._folder.open_input_file(layout.shard_name(int(shard))) as file:
            ids = _FileBackedArray(
                file, 0, np.dtype(self.manifest.id_type), int(offset) + int(count)
            )
            return ids.read(int(offset), int(count))


class _FileBackedArray:
    """A file-backed array that is read in full only when that is cheaper than seeking."""

    def __init__(self, file: pa.NativeFile, start: int, dtype: np.dtype, count: int):
        self._file = file
        self._start = start
        self._record = dtype
        self._count = count
        self.end = start + count * dtype.itemsize

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if indices.size * _SEEK_BYTES >= self.end - self._start:
            return self.read(0, self._count)[indices]
        records = [self.read(index, 1) for index in indices.ravel().tolist()]
        return np.concatenate(records).reshape(indices.shape)

    def read(self, first: int, count: int) -> np.ndarray:
        """Read ``count`` records starting at index ``first``. Raises if the file is truncated."""
        record_size = self._record.itemsize
        content = self._file.read_at(
            count * record_size, self._start + first * record_size
        )
        return np.frombuffer(content, self._record, count)


def fetch_tokens(keys: DataFrame, folder: str, packed: bool = False) -> DataFrame:
    """Look up ``start``, ``n_tokens`` and ``ids`` for each distinct ``doc_id`` in ``keys``.

    All three are null for keys missing from the store. ``ids`` is an array, or binary little-endian
    32-bit integers if ``packed`` is set. Only keys are shuffled, and only the requested ids are
    read. Empty input returns no rows, and extra columns are ignored.
    """
    spark = keys.sparkSession
    reader = TokenReader(Folder(spark, folder).uri)
    distinct_keys_df = keys.select("doc_id").distinct()
    key_ddl = distinct_keys_df.schema.toDDL()

    def locate_keys(group_key: tuple, group: pa.Table) -> pa.Table:
        slots, is_found = reader.locate(
            group_key[0].as_py(), group["digest"].combine_chunks()
        )
        locations = {
            name: pa.array(slots[name].astype(np.int64), mask=~is_found)
            for name in layout.LOCATION_FIELDS
        }
        return pa.table({"doc_id": group["doc_id"], **locations})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _split_contiguous_runs(batch):
                ids = _read_token_ids(reader, run, packed)
                yield run.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", ids
                )

    locations_df = (
        distinct_keys_df.withColumn("digest", layout.key_digest("doc_id"))
        .withColumn("part", layout.index_part("digest", reader.manifest.index_parts))
        .groupBy("part")
        .applyInArrow(
            locate_keys,
            ", ".join([key_ddl, *(f"{name} long" for name in layout.LOCATION_FIELDS)]),
        )
    )
    window = F.coalesce(F.floor(F.col("offset") / _WINDOW_TOKENS), F.xxhash64("doc_id"))
    partitioned_df = locations_df.repartition(
        get_shuffle_partitions(spark), "shard", window
    ).sortWithinPartitions("start")
    ids_type = "binary" if packed else "array<int>"
    return partitioned_df.mapInArrow(
        read_partition, f"{key_ddl}, start long, n_tokens long, ids {ids_type}"
    )


def _split_contiguous_runs(locations: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted locations into runs of documents that are contiguous within a shard window."""
    _, shard, offset, n_tokens = (
        locations[name].fill_null(0).to_numpy() for name in layout.LOCATION_FIELDS
    )
    skipped_tokens = offset + n_tokens - np.cumsum(n_tokens)
    return (
        locations[rows]
        for rows in iter_run_slices(
            n_tokens > 0, shard, skipped_tokens, offset // _WINDOW_TOKENS
        )
    )


def _read_token_ids(reader: TokenReader, run: pa.RecordBatch, packed: bool) -> pa.Array:
    if run["shard"].null_count:
        return pa.nulls(len(run), pa.binary() if packed else pa.list_(pa.int32()))
    token_offsets = np.append(0, np.cumsum(run["n_tokens"].to_numpy())).astype(np.int32)
    shard, offset = (run[name][0].as_py() for name in ("shard", "offset"))
    ids = reader.read(shard, offset, token_offsets[-1]).astype("<i4")
    if packed:
        buffers = [None, pa.py_buffer(token_offsets * 4), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(run), buffers)
    return pa.ListArray.from_arrays(token_offsets, ids)
