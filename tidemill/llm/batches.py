"""Arrow helpers that split batches by byte size so task memory does not grow with text length."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``limit`` bytes of ``column``, plus one extra value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // limit
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow ``ListArray``."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
