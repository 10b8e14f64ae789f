"""Cosine similarity join between two bounded blocks of word sets, run within a single task.

Uses prefix filtering: a set that must share all but ``m`` of its words shares more than ``e`` of
any ``m + 1 + e``. Only the *prefix* of its rarest words is probed against the other block, and only
candidates with enough prefix overlap are fully compared. See Bayardo, Ma and Srikant, "Scaling Up
All Pairs Similarity Search" (2007), and Wang, Li and Feng, "Can We Beat the Prefix Filtering?"
(2012).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidemill.plans.articles import tiles
from tidemill.plans.articles.tiles import STRIP_ROWS, Side

# A set whose prefix has more inverted index hits than this is compared with the whole block.
MAX_COMPARISONS = 2**14


def iter_threshold_matches(
    left: Side, right: Side, threshold: float
) -> Iterator[pa.Table]:
    """Yield batches of unique pairs with a cosine similarity of at least ``threshold``.

    Either both sides are the same packed block, or no left set is larger than any right set.
    """
    left_mask, right_mask = _find_candidates(left, right, threshold)
    if not left_mask.any():
        return
    smaller = _only(left, left_mask)
    larger = _only(right, right_mask)
    for start, overlap in tiles.shared_counts(smaller, larger):
        sizes = smaller.sizes[start : start + len(overlap)]
        required = np.outer(threshold * np.sqrt(sizes), np.sqrt(larger.sizes))
        rows, cols = np.nonzero(overlap >= required)
        matches = np.stack([rows + start, cols, overlap[rows, cols].astype(int)])
        if left is right:
            size_diff = larger.sizes[cols] - sizes[rows]
            has_lower_id = smaller.ids[rows + start] < larger.ids[cols]
            matches = matches[:, (size_diff > 0) | ((size_diff == 0) & has_lower_id)]
        yield tiles.as_matches(smaller, larger, *matches)


def _find_candidates(
    left: Side, right: Side, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return left and right candidate masks, for pairs whose right set is at least as large."""
    n_left = len(left.ids)
    n_right = len(right.ids)
    sizes = left.sizes.astype(np.int64)
    required = np.ceil(
        threshold * np.sqrt(sizes * np.maximum(sizes, right.sizes.min()))
    ).astype(int)
    # Each extra required hit prunes most false positives, but adds more common words to the prefix.
    extra_hits = np.minimum(required - 1, 2 + sizes // 32)
    prefix_lengths = np.where(required > sizes, 0, sizes - required + 1 + extra_hits)
    offsets = np.append(0, np.cumsum(prefix_lengths))
    set_idx = np.repeat(np.arange(n_left), prefix_lengths)
    words = left.word[
        np.arange(len(set_idx)) + (np.cumsum(sizes) - sizes - offsets[:-1])[set_idx]
    ]

    postings = tiles.UserLists(right, tiles.count_words(left, right))
    over_limit = np.bincount(set_idx, postings.lengths[words], n_left) > MAX_COMPARISONS
    left_mask = over_limit.copy()
    right_mask = np.full(n_right, over_limit.any())
    for start in range(0, n_left, STRIP_ROWS):
        probes = np.arange(offsets[start], offsets[min(start + STRIP_ROWS, n_left)])
        probes = probes[~over_limit[set_idx[probes]]]
        pairs = np.sort(postings.meetings(words[probes], set_idx[probes] * n_right))
        min_extra = extra_hits[start : start + STRIP_ROWS].min()
        repeats = pairs[min_extra:][
            pairs[min_extra:] == pairs[: max(len(pairs) - min_extra, 0)]
        ]
        pairs, counts = np.unique(repeats, return_counts=True)
        rows, cols = np.divmod(pairs, n_right)
        is_candidate = (min_extra + counts > extra_hits[rows]) & (
            left.ids[rows] != right.ids[cols]
        )
        left_mask[rows[is_candidate]] = right_mask[cols[is_candidate]] = True
    return left_mask, right_mask


def _only(side: Side, mask: np.ndarray) -> Side:
    sizes = side.sizes[mask]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    words = side.word[np.repeat(mask, side.sizes)]
    return Side(side.ids[mask], sizes, side.floors[mask], set_idx, words)
