"""An R-tree over sets, each represented as a vector of its member counts per hash bucket.

In each bucket, two sets share at most the smaller of their counts, so the sum of element-wise
minima is an upper bound on their overlap. Against a bounding box's upper corner, the same sum
bounds the overlap with every set in the box. See Zhang et al., "An Efficient Framework for Exact
Set Similarity Search Using Tree Structure Indexes" (2017).
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 16

_MEMBERS_PER_GROUP = 2
_GROUP_COUNT_BOUNDS = (16, 4096)
_SATURATED_COUNT = 255


def meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes.

    Uses exact integer arithmetic, and accepts scalars, arrays and Spark columns.
    """
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def group_count(total_size: int, sets: int) -> int:
    """Choose the number of hash buckets from the average set size."""
    return int(np.clip(total_size // sets // _MEMBERS_PER_GROUP, *_GROUP_COUNT_BOUNDS))


def count_vector(members: np.ndarray, groups: int) -> np.ndarray:
    """Count a set's members in each of ``groups`` hash buckets."""
    return np.bincount(members % groups, minlength=groups).astype(np.int32)


def packed(point: np.ndarray) -> bytes:
    """Encode a count vector as one byte per bucket. The maximum value means that count or more."""
    return np.minimum(point, _SATURATED_COUNT).astype(np.uint8).tobytes()


class _Level(NamedTuple):
    """One tree level, with each bounding box's maximum counts and minimum set size.

    At the leaf level, each box is a single point.
    """

    highest_counts: np.ndarray
    lowest_sizes: np.ndarray


class CountTree:
    """A packed R-tree: box ``n`` of a level covers the ``n``-th ``FANOUT`` boxes of the next.

    A set may omit members that are unique to it; ``sizes`` still includes them. Sets may also be
    passed as :func:`packed` count vectors, provided that all of them are.
    """

    def __init__(self, sets: Sequence[np.ndarray | bytes], sizes: np.ndarray):
        self._groups = group_count(sizes.sum(), len(sizes))
        points = np.stack([self._point(members) for members in sets])
        self._order = _packing_order(
            np.column_stack([sizes, points]), np.arange(len(sets))
        )
        self._levels = [_Level(points[self._order], sizes[self._order])]
        while len((children := self._levels[0]).lowest_sizes) > FANOUT:
            starts = np.arange(0, len(children.lowest_sizes), FANOUT)
            corners = np.maximum.reduceat(children.highest_counts, starts)
            self._levels.insert(
                0, _Level(corners, np.minimum.reduceat(children.lowest_sizes, starts))
            )

    def search(
        self, members: np.ndarray | bytes, size: int, threshold: Fraction
    ) -> np.ndarray:
        """Return the indices of sets whose similarity bound meets the threshold, highest first."""
        point = self._point(members)
        boxes = np.zeros(1, np.intp)
        for level in self._levels:
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(level.lowest_sizes)]
            bounds = np.minimum(level.highest_counts[boxes], point).sum(axis=1)
            size_sums = level.lowest_sizes[boxes] + size
            is_candidate = meets_threshold(bounds, size_sums, threshold)
            boxes = boxes[is_candidate]
        return self._order[
            boxes[
                np.argsort(
                    -bounds[is_candidate] / size_sums[is_candidate], kind="stable"
                )
            ]
        ]

    def _point(self, members: np.ndarray | bytes) -> np.ndarray:
        if not isinstance(members, bytes):
            return count_vector(members, self._groups)
        point = np.frombuffer(members, np.uint8).astype(np.int32)
        return np.where(point < _SATURATED_COUNT, point, np.iinfo(np.int32).max)


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting the highest-variance axis at box boundaries."""
    if len(indices) <= FANOUT:
        return indices
    axis = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    split_at = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(points, half) for half in np.split(indices, [split_at])]
    )
