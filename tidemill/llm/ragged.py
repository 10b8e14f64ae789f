"""Vectorized operations on ragged arrays: many short sequences stored in one flat NumPy array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return mask


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal keys."""
    positions = np.arange(len(keys))
    return positions - np.maximum.accumulate(positions * is_run_start(keys))


def iter_run_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal keys."""
    return (
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_run_start(*keys)), len(keys[0])])
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size exceeds ``limit`` by at most one element."""
    return iter_run_slices((np.cumsum(sizes) - sizes) // limit)


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct pair of 31-bit values as a zero-based integer id."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def group_by_row(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted."""
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(row_count + 1)), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with their row indices."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    row_indices = pc.list_parent_indices(tokens).filter(is_word)
    return tokens.flatten().filter(is_word), row_indices.to_numpy()
