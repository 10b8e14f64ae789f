import random

import pytest

from tests.support import create_df, collect_tuples
from tidemill.operators.components import connected_components


def propagate_min_labels(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: label for node, label in labels.items() if node != label}


@pytest.mark.parametrize("contracted", [1, 40, 10_000], ids=["none", "some", "all"])
def test_labels_chains_hubs_and_cycles_at_any_contraction_limit(spark, contracted):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, spoke) for spoke in range(200, 280)),
        *((rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    actual = collect_tuples(
        connected_components(create_df(spark, "a int, b int", edges), contracted)
    )
    assert sorted(actual) == sorted(propagate_min_labels(edges).items())


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(create_df(spark, "a string, b string", [])).count() == 0
