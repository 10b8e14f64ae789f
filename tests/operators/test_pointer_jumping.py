import random
from unittest.mock import Mock

from tests.support import assert_same_rows, create_df
from tidemill.operators import pointer_jumping

POINTERS_SCHEMA = "node bigint, parent bigint, flips boolean"


def test_deep_forest_converges_in_logarithmic_iterations(spark, monkeypatch):
    lookup_spy = Mock(wraps=pointer_jumping.lookup)
    monkeypatch.setattr(pointer_jumping, "lookup", lookup_spy)
    rng, pointers, expected = random.Random(0), [], {}
    for node in range(3000):
        parent = node - rng.choice([1, 1, 1, 2, 7])
        flips = rng.random() < 0.5
        root, parent_parity = expected.get(parent, (parent, False))
        if node % 1000:
            pointers.append((node, parent, flips))
            expected[node] = root, flips != parent_parity
    actual_df = pointer_jumping.jump_to_roots(
        create_df(spark, POINTERS_SCHEMA, pointers)
    )
    assert_same_rows(
        actual_df, [(node, *root_pointer) for node, root_pointer in expected.items()]
    )
    assert lookup_spy.call_count <= 11
    assert pointer_jumping.jump_to_roots(
        create_df(spark, POINTERS_SCHEMA, [])
    ).isEmpty()
