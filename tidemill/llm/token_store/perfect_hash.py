"""A minimal perfect hash that maps n known keys to slots 0 to n - 1 in under four bits per key.

Based on Botelho, Pagh and Ziviani (2007). A key hashes to three vertices. Each vertex holds a
two-bit code, and the sum of a key's codes selects its assigned vertex. The key's slot is that
vertex's rank: the number of assigned vertices before it. A lookup therefore reads three blocks of
codes regardless of the number of keys. Unknown keys also map to a slot, and can only be detected by
checking a fingerprint stored there.
"""

import math
from typing import NamedTuple

import numpy as np

# The number of assigned vertices in earlier blocks, and the codes of 32 vertices (0 = unassigned).
BLOCK = np.dtype([("owned_before", "<u4"), ("codes", "<u8")])

_BLOCK_VERTICES = 32
# Above about 1.23 vertices per key, a random 3-uniform hypergraph is almost always peelable.
_VERTICES_PER_KEY = 1.25
_MAX_SEED_ATTEMPTS = 1000
# The increment and multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_MIX_ONE = 0xBF58476D1CE4E5B9
_MIX_TWO = 0x94D049BB133111EB


class PerfectHash(NamedTuple):
    """A hash over pairs of random 64-bit integers. ``blocks`` may be in memory or file-backed."""

    seed: int
    blocks: np.ndarray

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys get an arbitrary slot from 0 to n inclusive."""
        vertices = _hash_to_vertices(keys, self.seed, len(self.blocks))
        blocks = self.blocks[vertices // _BLOCK_VERTICES]
        shifts = (2 * (vertices % _BLOCK_VERTICES)).astype(np.uint64)
        selected = np.arange(len(keys)), (
            (blocks["codes"] >> shifts & 3).sum(axis=1) % 3
        ).astype(int)
        preceding_codes = blocks["codes"][selected] & (
            np.uint64(1) << shifts[selected]
        ) - np.uint64(1)
        rank_in_block = np.bitwise_count(
            (preceding_codes | preceding_codes >> 1) & np.uint64(0x5555555555555555)
        )
        return blocks["owned_before"][selected].astype(np.int64) + rank_in_block


def build_hash(keys: np.ndarray) -> PerfectHash:
    """Build a perfect hash for ``keys``, which must be unique. Key order does not matter."""
    block_count = 3 * (
        1 + math.floor(len(keys) * _VERTICES_PER_KEY / (3 * _BLOCK_VERTICES))
    )
    for seed in range(_MAX_SEED_ATTEMPTS):
        if (layers := _peel(_hash_to_vertices(keys, seed, block_count))) is not None:
            return PerfectHash(seed, _assign_codes(layers, block_count))
    raise ValueError("The keys of a perfect hash must all differ.")


def _hash_to_vertices(keys: np.ndarray, seed: int, block_count: int) -> np.ndarray:
    """Hash each key to three vertices, one in each third of the table."""
    segment_size = block_count // 3 * _BLOCK_VERTICES
    salts = np.arange(3 * seed, 3 * seed + 3, dtype=np.uint64) * np.uint64(_STEP)
    hashes = _mix_bits(keys[:, :1] + _mix_bits(keys[:, 1:] + salts))
    return (hashes % np.uint64(segment_size)).astype(
        np.int64
    ) + segment_size * np.arange(3)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(_MIX_ONE)
    values = (values ^ values >> 27) * np.uint64(_MIX_TWO)
    return values ^ values >> 31


def _peel(vertices: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Remove keys with a degree-one vertex, layer by layer. Return None if any cannot be removed.

    Each layer holds its keys' vertices and the position (0 to 2) of each key's assigned vertex.
    """
    layers = []
    while len(vertices):
        is_degree_one = np.bincount(vertices.ravel())[vertices] == 1
        is_peelable = is_degree_one.any(axis=1)
        if not is_peelable.any():
            return None
        layers.append(
            (vertices[is_peelable], is_degree_one[is_peelable].argmax(axis=1))
        )
        vertices = vertices[~is_peelable]
    return layers


def _assign_codes(
    layers: list[tuple[np.ndarray, np.ndarray]], block_count: int
) -> np.ndarray:
    """Assign vertex codes and pack them into blocks.

    In reverse peeling order, a key's assigned vertex is always the last of its three to be set.
    """
    codes = np.zeros(block_count * _BLOCK_VERTICES, np.int64)
    for vertices, positions in reversed(layers):
        codes[vertices[np.arange(len(positions)), positions]] = (
            positions - codes[vertices].sum(axis=1) - 1
        ) % 3 + 1

    block_codes = codes.astype(np.uint64).reshape(block_count, _BLOCK_VERTICES)
    assigned_counts = np.count_nonzero(block_codes, axis=1)
    blocks = np.zeros(block_count, BLOCK)
    blocks["owned_before"] = np.cumsum(assigned_counts) - assigned_counts
    blocks["codes"] = (
        block_codes << 2 * np.arange(_BLOCK_VERTICES, dtype=np.uint64)
    ).sum(axis=1)
    return blocks
