"""Finds all maximal runs in a sequence using its grammar.

Any two consecutive periods of a run have a lowest enclosing nonterminal and cross the boundary
between its two children. It is therefore enough to search across each rule's boundary once, however
often the rule occurs. Matches are copied to every occurrence of the rule, and overlapping matches
from the same run are merged.
"""

from typing import NamedTuple

import numpy as np

from tidemill.llm.periodic_runs.grammar import Nonterminals, derive_grammar
from tidemill.llm.ragged import is_run_start, factorize_pairs, concat_ranges


class Runs(NamedTuple):
    """Word spans from ``start`` to ``end`` (exclusive), each with its smallest ``period``."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def find_maximal_runs(
    words: np.ndarray, sequences: np.ndarray, min_length: int
) -> Runs:
    """Find runs of at least two periods and ``min_length`` words within each sequence."""
    lce_index = _CommonExtensionIndex(words)
    matches = [np.zeros((3, 0), np.int64)]
    for step in derive_grammar(words, sequences):
        is_long = step.end - step.start >= min_length
        if is_long.any():
            long_rules = Nonterminals(*(column[is_long] for column in step))
            matches.append(_find_derived_runs(long_rules, lce_index, min_length))
    return _merged(Runs(*np.hstack(matches)), len(words))


class _CommonExtensionIndex:
    """Answers exact longest common extension (LCE) queries in logarithmic time.

    Level k assigns an id to each window of 2**k words, so that equal ids mean equal windows.
    """

    def __init__(self, words: np.ndarray):
        self.words = ids = words
        self._levels = [(1, words)]
        width = 1
        while len(ids) > max(width, ids.max(initial=0) + 1):
            ids = factorize_pairs(ids[:-width], ids[width:])
            width = 2 * width
            self._levels.append((width, ids))

    def reach(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, way: int
    ) -> np.ndarray:
        """Return forward (``way=1``) or backward (``way=-1``) LCE lengths, capped at ``limit``."""
        length = np.zeros_like(limit)
        for width, ids in reversed(self._levels):
            active = np.flatnonzero(length + width <= limit)
            offset = length[active] if way > 0 else -length[active] - width
            length[
                active[ids[left[active] + offset] == ids[right[active] + offset]]
            ] += width
        return length


def _find_derived_runs(
    step: Nonterminals, lce_index: _CommonExtensionIndex, min_length: int
) -> np.ndarray:
    """Find runs in the first occurrence of each rule and copy them to all its occurrences."""
    _, first_indices, occurrence_rules = np.unique(
        step.rule, return_index=True, return_inverse=True
    )
    rules = Nonterminals(*(column[first_indices] for column in step))
    run_rules, runs = _find_crossing_runs(rules, lce_index, min_length)

    counts = np.bincount(run_rules, minlength=len(first_indices))[occurrence_rules]
    indices = concat_ranges(run_rules.searchsorted(occurrence_rules), counts)
    offset = np.repeat(step.start - rules.start[occurrence_rules], counts)
    return np.stack(
        [runs.start[indices] + offset, runs.end[indices] + offset, runs.period[indices]]
    )


def _find_crossing_runs(
    rules: Nonterminals, lce_index: _CommonExtensionIndex, min_length: int
) -> tuple[np.ndarray, Runs]:
    """Find runs that cross each rule's boundary, clipped to the rule's span and sorted by rule.

    In such a run the first word after the boundary recurs a period earlier, or the last word before
    it recurs a period later.
    """
    max_period = (rules.end - rules.start) // 2
    n_backward = np.minimum(max_period, rules.boundary - rules.start)
    n_forward = np.minimum(max_period, rules.end - rules.boundary)
    counts = np.concatenate([n_backward, n_forward])
    rule, period = np.repeat(
        np.arange(len(counts)) % len(max_period), counts
    ), concat_ranges(1, counts)
    left = rules.boundary[rule] - np.where(
        np.arange(len(rule)) < n_backward.sum(), period, 1
    )
    is_match = lce_index.words[left] == lce_index.words[left + period]
    rule, period, left = rule[is_match], period[is_match], left[is_match]

    right = left + period
    start = left - lce_index.reach(left, right, left - rules.start[rule], way=-1)
    end = right + lce_index.reach(left, right, rules.end[rule] - right, way=1)
    indices = np.flatnonzero(end - start >= np.maximum(min_length, 2 * period))
    # Multiples of a period match the same span, so deduplicate and keep the smallest period.
    indices = indices[
        np.lexsort([column[indices] for column in (period, end, start, rule)])
    ]
    indices = indices[is_run_start(start[indices], end[indices])]
    return rule[indices], Runs(start[indices], end[indices], period[indices])


def _merged(runs: Runs, word_count: int) -> Runs:
    """Merge runs that have the same period and overlap by at least one full period."""
    order = np.lexsort([runs.start, runs.period])
    start, end, period = (column[order] for column in runs)
    group_offset = period * (word_count + 1)
    max_end = np.maximum.accumulate(end + group_offset) - group_offset
    is_new = is_run_start(period)
    is_new[1:] |= max_end[:-1] - start[1:] < period[1:]
    return Runs(start[is_new], max_end[np.roll(is_new, -1)], period[is_new])
