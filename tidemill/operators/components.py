"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a component's
size, not with its diameter, and the edge count never increases. Leaf nodes are pruned along the
way, so each iteration is smaller than the last. Between iterations, each task contracts the edges
in its partition. This speeds up convergence but is not required for correctness.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by_key
from tidemill.operators.frames import Routed, route
from tidemill.operators.joins import lookup
from tidemill.workspace import materialize

# Maximum number of contracted edges a task holds in memory before flushing them.
MAX_CONTRACTED_EDGES = 500_000


def connected_components(
    edges: DataFrame, buffer_size: int = MAX_CONTRACTED_EDGES
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the lowest node of its ``component``.

    Isolated nodes and the lowest node of each component get no row.
    """
    graph = edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
        "high", "low"
    )
    graph = graph.filter("high != low").distinct()
    contract = partial(_contract_edges, limit=buffer_size)
    pruned_leaves = []
    while True:
        stars, core = _split_leaves(
            materialize(graph.mapInArrow(contract, graph.schema))
        )
        if core.isEmpty():
            break
        pruned_leaves.append(stars)
        graph = _small_star(materialize(_large_star(core)))

    for leaves in reversed(pruned_leaves):
        stars = materialize(
            stars.union(_relink_edges(leaves, stars.toDF("low", "lowest")))
        )
    return stars.toDF("node", "component")


def _split_leaves(edges: DataFrame) -> Routed:
    """Split edges into those whose ``high`` node has degree 1 and the rest."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("high"))
    with_degree = materialize(
        lookup(edges, count_by_key(endpoints, ["high"], "degree"), "high")
    )
    return Routed(
        *(df.drop("degree") for df in route(with_degree, F.col("degree") == 1))
    )


def _relink_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with its ``lowest`` value in ``targets``, if any."""
    return lookup(edges, targets, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    return _relink_edges(edges, _lowest_neighbours(edges, "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's lower neighbours to the lowest of them."""
    with_lowest = lookup(edges, _lowest_neighbours(edges, "high"), "high")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_lowest.select(
        high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Link each node to its lowest reachable node by union-find, never raising the edge count."""
    parents = {}

    def find_root(node):
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    def flush(schema: pa.Schema) -> pa.RecordBatch:
        stars = pa.record_batch(
            [list(parents), list(map(find_root, parents))], schema=schema
        )
        parents.clear()
        return stars

    for batch in batches:
        for endpoints in zip(*batch.to_pydict().values(), strict=True):
            low, high = sorted(map(find_root, endpoints))
            if low != high:
                parents[high] = low
            if len(parents) >= limit:
                yield flush(batch.schema)
    if parents:
        yield flush(batch.schema)
