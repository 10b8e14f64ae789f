"""Jaccard similarity search within tiles (bounded batches of documents that share one R-tree)."""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.jaccard.count_tree import (
    CountTree,
    count_vector,
    group_count,
    packed,
    meets_threshold,
)

_ROWS_PER_BATCH = 10_000


class _Entry(NamedTuple):
    tile: int
    is_visitor: bool
    doc_id: int
    cluster: int
    size: int
    shingles: np.ndarray | bytes


_TileSearch = Callable[
    [CountTree, list[_Entry], Iterable[_Entry]], Iterable[tuple[int, ...]]
]


def link_clusters(
    members: DataFrame, visitors: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (``cluster``, ``linked_to``) edges connecting all clusters that share a similar pair.

    Both inputs have ``tile``, ``doc_id``, ``size``, ``shingles`` and ``cluster``, a label shared
    by documents already known to be connected. In each tile, the members are indexed and queried
    against each other, then the visitors are streamed as queries against that index. Pairs already
    in the same cluster are skipped, so n near-duplicates need only O(n) verifications. Every
    cluster connected to a tile's last visitor has that visitor's cluster as its ``linked_to``.
    """
    return _search(
        members,
        visitors,
        partial(_link_tile_clusters, threshold=threshold),
        "cluster",
        "linked_to",
    )


def list_pairs(
    members: DataFrame, visitors: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the document IDs, ``intersection`` size and ``union`` size of every similar pair.

    Takes the same inputs as :func:`link_clusters`.
    """
    columns = "doc_id_a", "doc_id_b", "intersection", "union"
    return _search(
        members, visitors, partial(_find_tile_pairs, threshold=threshold), *columns
    )


def promising_visitors(
    members: DataFrame, visitors: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``tile`` and ``doc_id`` of visitors with a candidate match in another cluster.

    Only count vectors are shuffled, at 1/16 the size of the shingles. Every row must also include
    its tile's member count (``tile_members``) and total member size (``tile_size``), so that all
    vectors in a tile use the same groups.
    """

    def prefilter(
        tree: CountTree, member_entries: list[_Entry], visitor_entries: Iterable[_Entry]
    ) -> Iterator[tuple]:
        clusters = np.array([member.cluster for member in member_entries])
        for visitor in visitor_entries:
            candidates = tree.search(visitor.shingles, visitor.size, threshold)
            if (clusters[candidates] != visitor.cluster).any():
                yield visitor.tile, visitor.doc_id

    return _search(
        _to_count_vectors(members),
        _to_count_vectors(visitors),
        prefilter,
        "tile",
        "doc_id",
    )


def _to_count_vectors(df: DataFrame) -> DataFrame:
    passthrough_cols = ["tile", "doc_id", "cluster", "size"]

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_counts = map(
                group_count, batch["tile_size"].tolist(), batch["tile_members"].tolist()
            )
            shingle_sets = (
                shingles.values.to_numpy() for shingles in batch["shingles"]
            )
            vectors = pa.array(
                map(packed, map(count_vector, shingle_sets, group_counts)), pa.binary()
            )
            yield batch.select(passthrough_cols).append_column("shingles", vectors)

    schema = f"{df.select(*passthrough_cols).schema.toDDL()}, shingles binary"
    return df.select(
        *passthrough_cols, "shingles", "tile_size", "tile_members"
    ).mapInArrow(vectorize, schema)


def _search(
    members: DataFrame, visitors: DataFrame, search_fn: _TileSearch, *columns: str
) -> DataFrame:
    def search_tile(entries: Iterator[_Entry]) -> Iterable[tuple[int, ...]]:
        sides = groupby(entries, attrgetter("is_visitor"))
        member_entries = list(next(sides)[1])
        tree = CountTree(
            [e.shingles for e in member_entries],
            np.array([e.size for e in member_entries]),
        )
        return search_fn(tree, member_entries, next(sides, (True, ()))[1])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(_iter_entries(batches), attrgetter("tile"))
        rows = chain.from_iterable(search_tile(entries) for _, entries in tiles)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(np.array(batch_rows, np.int64).T), list(columns))

    members, visitors = (
        df.withColumn("is_visitor", F.lit(is_visitor)).select(*_Entry._fields)
        for df, is_visitor in ((members, False), (visitors, True))
    )
    partitioned_df = members.union(visitors).repartition("tile")
    sorted_df = partitioned_df.sortWithinPartitions("tile", "is_visitor", "doc_id")
    return sorted_df.mapInArrow(
        search_partition, ", ".join(f"`{name}` long" for name in columns)
    )


def _iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[_Entry]:
    for batch in batches:
        scalar_cols = (batch[name].to_pylist() for name in _Entry._fields[:-1])
        if pa.types.is_list(batch["shingles"].type):
            shingle_data = (
                np.sort(shingles.values.to_numpy()) for shingles in batch["shingles"]
            )
        else:
            shingle_data = batch["shingles"].to_pylist()
        yield from map(_Entry, *scalar_cols, shingle_data)


def _find_tile_pairs(
    tree: CountTree,
    members: list[_Entry],
    visitors: Iterable[_Entry],
    threshold: Fraction,
) -> Iterator[tuple[int, ...]]:
    for entry in chain(members, visitors):
        for idx in tree.search(entry.shingles, entry.size, threshold).tolist():
            candidate = members[idx]
            if entry.is_visitor or entry.doc_id < candidate.doc_id:
                overlap = _intersection_size(entry, candidate)
                total_size = entry.size + candidate.size
                if meets_threshold(overlap, total_size, threshold):
                    yield *sorted(
                        (entry.doc_id, candidate.doc_id)
                    ), overlap, total_size - overlap


def _link_tile_clusters(
    tree: CountTree,
    members: list[_Entry],
    visitors: Iterable[_Entry],
    threshold: Fraction,
) -> list[tuple[int, int]]:
    clusters = np.array([member.cluster for member in members])
    parents: dict[int, int] = {}

    def find_root(cluster: int) -> int:
        while (parent := parents.get(cluster, cluster)) != cluster:
            parents[cluster] = parents.get(parent, parent)
            cluster = parents[cluster]
        return cluster

    def merge_clusters(source: int, target: int) -> None:
        parents[source] = parents[target] = target
        clusters[clusters == source] = target

    for entry in chain(members, visitors):
        if (entry_root := find_root(entry.cluster)) != entry.cluster:
            merge_clusters(entry_root, entry.cluster)
        if (clusters == entry.cluster).all():
            continue
        candidates = tree.search(entry.shingles, entry.size, threshold)
        for idx in candidates[clusters[candidates] != entry.cluster].tolist():
            candidate = members[idx]
            in_other_cluster = clusters[idx] != entry.cluster
            if in_other_cluster and meets_threshold(
                _intersection_size(entry, candidate),
                entry.size + candidate.size,
                threshold,
            ):
                merge_clusters(int(clusters[idx]), entry.cluster)
    return [
        (cluster, root)
        for cluster in parents
        if (root := find_root(cluster)) != cluster
    ]


def _intersection_size(left: _Entry, right: _Entry) -> int:
    return len(np.intersect1d(left.shingles, right.shingles, assume_unique=True))
