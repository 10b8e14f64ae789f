"""Top-k inner product search over sparse vectors, based on LEMP (Teflioudi et al., SIGMOD 2015).

Vectors arrive in descending norm order, in buckets of similar norm. Each query has a *threshold*,
the minimum score needed to enter its top k.

1. By Cauchy-Schwarz, a query can skip a bucket if the product of the norms is below its threshold.
2. Within a bucket, only the query's high-weight *focus* coordinates are scored exactly. The others
   are bounded by the bucket's per-coordinate maximum, and by the residual norms of both vectors.
3. Vectors whose upper bound meets the threshold are scored in full, in integer arithmetic.

Bounds are floating-point values with a safety margin, so rounding never prunes a valid candidate.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemill.llm.ragged import (
    positions_in_runs,
    slice_by_size,
    concat_ranges,
    iter_run_slices,
)

MARGIN = 1 + 1e-9

# Approximate number of entries per bucket, and the fixed overhead counted for each vector.
_BUCKET_ENTRIES, _VECTOR_ENTRIES = 2**19, 128
# Query chunk size, fixed overhead per query, and rescoring chunk size, all measured in entries.
_STRIP_ENTRIES = 2**10
_QUERY_ENTRIES = 4
_RESCORED_ENTRIES = 2**20
# Maximum fraction of the threshold that non-focus coordinates can contribute to a score.
_UNFOCUSED_SHARE = 0.5

_HIT = np.dtype([("score", np.int64), ("is_unnamed", bool), ("doc_id", np.int64)])


class QueryVectors(NamedTuple):
    """Flattened query vectors, delimited by ``starts`` and ``sizes``, each by ascending weight."""

    starts: np.ndarray
    sizes: np.ndarray
    norms: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def build_query_vectors(
    query_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> QueryVectors:
    """Build query vectors from coordinate-format (COO) entries with zero-based query ids."""
    order = np.lexsort([weights, query_ids])
    sizes = np.bincount(query_ids)
    norms = np.sqrt(np.bincount(query_ids, np.square(weights, dtype=float)))
    return QueryVectors(
        np.cumsum(sizes) - sizes, sizes, norms, terms[order], weights[order]
    )


class _NormBucket:
    """Inverted index over vectors of similar norm, with entries sorted by term."""

    def __init__(self, vectors: pa.RecordBatch):
        self.size = len(vectors)
        self.norms = vectors["norm"].to_numpy()
        self.hits = np.zeros(self.size, _HIT)
        self.hits["doc_id"] = vectors["doc_id"].fill_null(0).to_numpy()
        self.hits["is_unnamed"] = (
            vectors["doc_id"].is_null().to_numpy(zero_copy_only=False)
        )

        terms = vectors["terms"].flatten().to_numpy().astype(np.int64)
        keys = terms * self.size + pc.list_parent_indices(vectors["terms"]).to_numpy()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = vectors["impacts"].flatten().to_numpy()[order]
        self._greatest = np.zeros(terms.max() + 2, np.int64)
        np.maximum.at(self._greatest, terms[order], self._values)

    def greatest(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's maximum value across the bucket's vectors."""
        return self._greatest.take(terms, mode="clip")

    def holders(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the terms' posting lists as list lengths, vector ids and values."""
        starts, ends = (
            self._keys.searchsorted((terms + step) * self.size) for step in (0, 1)
        )
        entries = concat_ranges(starts, ends - starts)
        return ends - starts, self._keys[entries] % self.size, self._values[entries]

    def values(self, terms: np.ndarray, vector_ids: np.ndarray) -> np.ndarray:
        """Look up the value of each (term, vector) pair, or zero if the term is absent."""
        keys = terms * self.size + vector_ids
        entries = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
        return self._values[entries] * (self._keys[entries] == keys)


class TopKRankings:
    """Running top ``k`` vectors for each query, among those that meet its score threshold.

    ``compared`` counts the (query, vector) pairs left after norm-based bucket pruning, and
    ``rescored`` counts those also left after coordinate-based pruning.
    """

    def __init__(self, queries: QueryVectors, thresholds: np.ndarray, k: int):
        self._queries = queries
        self._floors = thresholds.copy()
        self._best = np.zeros((len(thresholds), k), _HIT)
        self.compared = self.rescored = 0

    def search(self, batches: Iterable[pa.RecordBatch]) -> None:
        """Search batches with ``doc_id``, ``bucket``, ``norm``, ``terms`` and ``impacts``."""
        for batch in batches:
            sizes = pc.list_value_length(batch["terms"]).to_numpy() + _VECTOR_ENTRIES
            for rows in iter_run_slices(
                batch["bucket"].to_numpy(), np.cumsum(sizes) // _BUCKET_ENTRIES
            ):
                self._search_bucket(batch[rows])

    def hits(self) -> pa.RecordBatch:
        """Return the ``query``, ``doc_id`` and ``score`` of all ranked vectors."""
        query_ids, ranks = np.nonzero(self._best["score"])
        hits = self._best[query_ids, ranks]
        doc_ids = pa.array(hits["doc_id"].copy(), mask=hits["is_unnamed"].copy())
        return pa.record_batch(
            {"query": query_ids, "doc_id": doc_ids, "score": hits["score"].copy()}
        )

    def _search_bucket(self, vectors: pa.RecordBatch) -> None:
        max_norm = pc.max(vectors["norm"]).as_py()
        active_queries = np.flatnonzero(
            self._queries.norms * max_norm * MARGIN >= self._floors
        )
        if not len(active_queries):
            return
        bucket = _NormBucket(vectors)
        sizes = self._queries.sizes
        self.compared += len(active_queries) * bucket.size
        for query_chunk in slice_by_size(
            sizes[active_queries] + _QUERY_ENTRIES, _STRIP_ENTRIES
        ):
            query_ids, candidates = self._survivors(bucket, active_queries[query_chunk])
            for pair_chunk in slice_by_size(sizes[query_ids], _RESCORED_ENTRIES):
                self._rescore(bucket, query_ids[pair_chunk], candidates[pair_chunk])

    def _survivors(
        self, bucket: _NormBucket, query_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) pairs whose upper bound meets the query's threshold."""
        sizes = self._queries.sizes[query_ids]
        thresholds = self._floors[query_ids]
        rows, terms, weights = self._coordinates(query_ids)
        term_bounds = weights * bucket.greatest(terms)
        prefix_sums = np.cumsum(term_bounds)
        prefix_sums -= np.repeat(
            (prefix_sums - term_bounds)[np.cumsum(sizes) - sizes], sizes
        )
        in_focus = prefix_sums >= _UNFOCUSED_SHARE * thresholds[rows]

        counts, vector_ids, values = bucket.holders(terms[in_focus])
        pair_indices = np.repeat(rows[in_focus] * bucket.size, counts) + vector_ids
        partial_scores, focus_sq_norms = (
            np.bincount(pair_indices, products, len(query_ids) * bucket.size).reshape(
                len(query_ids), -1
            )
            for products in (
                values * np.repeat(weights[in_focus], counts),
                values * values,
            )
        )
        coordinate_bounds = np.bincount(rows, term_bounds * ~in_focus)
        residual_sq_norms = np.bincount(rows, weights * weights * ~in_focus)
        norm_bounds = np.sqrt(
            residual_sq_norms[:, None]
            * (np.square(bucket.norms) * MARGIN - focus_sq_norms)
        )
        upper_bounds = partial_scores + np.minimum(
            coordinate_bounds[:, None], norm_bounds
        )

        # Coordinates are non-negative, so the k-th largest partial score is also a valid threshold.
        k = self._best.shape[1]
        if bucket.size >= k:
            thresholds = np.maximum(
                thresholds, np.partition(partial_scores, -k, axis=1)[:, -k]
            )
        rows, vector_ids = np.nonzero(upper_bounds * MARGIN >= thresholds[:, None])
        return query_ids[rows], vector_ids

    def _rescore(
        self, bucket: _NormBucket, query_ids: np.ndarray, vector_ids: np.ndarray
    ) -> None:
        self.rescored += len(query_ids)
        pair_indices, terms, weights = self._coordinates(query_ids)
        products = weights * bucket.values(terms, vector_ids[pair_indices])
        hits = bucket.hits[vector_ids]
        hits["score"] = np.add.reduceat(
            products, pair_indices.searchsorted(np.arange(len(query_ids)))
        )
        meets_threshold = hits["score"] >= self._floors[query_ids]

        k = self._best.shape[1]
        updated_ids = np.unique(query_ids[meets_threshold])
        hit_query_ids = np.concatenate(
            [np.repeat(updated_ids, k), query_ids[meets_threshold]]
        )
        hits = np.concatenate([self._best[updated_ids].ravel(), hits[meets_threshold]])
        order = np.lexsort(
            [hits["doc_id"], hits["is_unnamed"], -hits["score"], hit_query_ids]
        )
        self._best[updated_ids] = hits[
            order[positions_in_runs(hit_query_ids[order]) < k]
        ].reshape(-1, k)
        self._floors[updated_ids] = np.maximum(
            self._floors[updated_ids], self._best["score"][updated_ids, -1]
        )

    def _coordinates(
        self, query_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``query_ids``, term and weight of each entry of these queries."""
        sizes = self._queries.sizes[query_ids]
        entries = concat_ranges(self._queries.starts[query_ids], sizes)
        rows = np.repeat(np.arange(len(query_ids)), sizes)
        return rows, self._queries.terms[entries], self._queries.weights[entries]
