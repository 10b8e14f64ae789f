"""Re-Pair (Larsson and Moffat, 2000), vectorized over multiple sequences of word ids.

Re-Pair replaces the most frequent pair of symbols with a nonterminal until no pair occurs twice. A
pair that outranks every pair overlapping it is unaffected by earlier replacements, so all such
pairs are replaced in the same step. The remaining symbols of each sequence are combined into a
balanced binary tree, so that every rule has two children.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tidemill.llm.ragged import factorize_pairs, positions_in_runs

# An odd multiplier, which breaks ties between pairs in an order unrelated to their positions.
_HASH_MULTIPLIER = 2654435761


class Nonterminals(NamedTuple):
    """All occurrences of the rules created in one step. Occurrences never overlap.

    The left child spans the words in ``[start, boundary)`` and the right child ``[boundary, end)``.
    """

    rule: np.ndarray
    start: np.ndarray
    boundary: np.ndarray
    end: np.ndarray


def derive_grammar(words: np.ndarray, sequences: np.ndarray) -> Iterator[Nonterminals]:
    """Yield the grammar's nonterminals bottom-up. ``sequences`` holds each word's sequence id."""
    symbols, bounds = words.astype(np.int64), np.arange(len(words) + 1)
    for select_pairs in (_locally_most_frequent_pairs, _every_other_pair):
        while len(starts := select_pairs(symbols, sequences)):
            rules = factorize_pairs(symbols[starts], symbols[starts + 1])
            yield Nonterminals(
                rules, bounds[starts], bounds[starts + 1], bounds[starts + 2]
            )
            symbols[starts] = symbols.max() + 1 + rules
            symbols, bounds, sequences = (
                np.delete(values, starts + 1) for values in (symbols, bounds, sequences)
            )


def _locally_most_frequent_pairs(
    symbols: np.ndarray, sequences: np.ndarray
) -> np.ndarray:
    """Return the start indices of repeated pairs that never overlap a more frequent pair."""
    pairs = factorize_pairs(symbols[:-1], symbols[1:])
    same_sequence = sequences[:-1] == sequences[1:]
    # Pairs overlap within a run of identical symbols, so count only every other one.
    is_counted = same_sequence & (
        positions_in_runs(np.where(same_sequence, pairs, -1)) % 2 == 0
    )
    counts = np.bincount(pairs[is_counted], minlength=len(pairs))[pairs] * same_sequence
    ranks = counts << 32 | pairs.astype(np.int64) * _HASH_MULTIPLIER % 2**32
    is_outranked = np.zeros(len(pairs), bool)
    is_outranked[pairs[:-1][same_sequence[:-1] & (ranks[:-1] < ranks[1:])]] = True
    is_outranked[pairs[1:][same_sequence[1:] & (ranks[1:] < ranks[:-1])]] = True
    return np.flatnonzero(is_counted & (counts > 1) & ~is_outranked[pairs])


def _every_other_pair(_symbols: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        (sequences[:-1] == sequences[1:]) & (positions_in_runs(sequences)[:-1] % 2 == 0)
    )
