"""Byte-pair merging on a ragged array: one flat array of symbols, and each sequence's length."""

from collections.abc import Sequence

import numpy as np

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules as ``(left, right, merged)`` symbol ids, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_symbols: int):
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        # Sentinel that never merges. It terminates each sequence, so merges cannot cross sequences.
        self.stop = n_symbols
        # The (stop, stop) pair sorts last and has no merge, which keeps searchsorted in bounds.
        pairs = self._pair_keys(np.append(left, self.stop), np.append(right, self.stop))
        self._pairs, ranks = np.unique(pairs, return_index=True)
        self._ranks = np.append(ranks[:-1], _NO_MERGE).astype(np.int32)

        creation_rank = np.full(n_symbols, -1)
        np.maximum.at(creation_rank, self._merged, np.arange(len(left)))
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(left))
        ).any():
            raise ValueError(
                "A merge must rank after all merges that make its two parts."
            )

    def count_survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each sequence after applying all merges.

        Every sequence ends in ``stop``, which is counted in ``lengths`` but not in the result. Each
        iteration merges all occurrences of each sequence's lowest-ranked pair and drops finished
        sequences. Ranks are recomputed only for pairs adjacent to a newly merged symbol.
        """
        token_counts = np.zeros(len(lengths), np.int64)
        active_rows = np.arange(len(lengths))
        symbols = symbols.copy()
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_rows):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_done = min_ranks == _NO_MERGE
            token_counts[active_rows[is_done]] = lengths[is_done] - 1

            target_ranks = np.repeat(min_ranks, lengths)
            keep = target_ranks != _NO_MERGE
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep & (ranks == target_ranks))
            )
            symbols[positions] = self._merged[ranks[positions]]
            keep[positions + 1] = False
            ranks[positions] = -1

            lengths = np.add.reduceat(keep, starts, dtype=np.int64)[~is_done]
            symbols = symbols[keep]
            ranks = ranks[keep]
            active_rows = active_rows[~is_done]
            positions = np.flatnonzero(ranks < 0)
            for pair_starts in (positions - 1, positions):
                ranks[pair_starts] = self._rank(
                    symbols[pair_starts], symbols[pair_starts + 1]
                )
        return token_counts

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.stop + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pair_keys(left, right)
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, where pairs overlap in a run like ``aaaaa``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
