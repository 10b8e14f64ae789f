import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, settings, collect_tuples
from tidemill.operators import conditional_writes
from tidemill.operators.conditional_writes import STORED_SEQ, refused_requests

WRITES_SCHEMA = "seq bigint, cell string, token string"
CHECKS_SCHEMA = (
    "seq bigint, rank int, token string, held boolean, cell string, reason string"
)


def sequential_rejections(writes, checks):
    cells, rejections = {}, {}
    for seq in sorted({row[0] for row in writes + checks}):
        for _, _, token, held, own_cell, reason in (
            check for check in checks if check[0] == seq
        ):
            if (
                any(
                    value == token and cell != own_cell for cell, value in cells.items()
                )
                != held
            ):
                rejections[seq] = reason
                break
        else:
            cells.update(
                (cell, token) for write_seq, cell, token in writes if write_seq == seq
            )
    return rejections


def assert_matches_sequential(spark, writes, checks, hot_events):
    log_dfs = create_df(spark, WRITES_SCHEMA, writes), create_df(
        spark, CHECKS_SCHEMA, checks
    )
    actual_df = refused_requests(*log_dfs, hot_events)
    assert sorted(collect_tuples(actual_df)) == sorted(
        sequential_rejections(writes, checks).items()
    )


def make_unique_token_log(requests):
    """Build writes and checks for requests that each claim unique tokens for one row."""
    writes, checks = [], []
    for seq, (row_key, *tokens) in enumerate(requests):
        for rank, token in enumerate(tokens):
            writes.append((seq, f"{row_key}.{rank}", token))
            checks.append(
                (seq, rank, token, False, f"{row_key}.{rank}", f"taken {rank}")
            )
    return writes, checks


def random_request_log(seed, worlds, length):
    """Generate interleaved requests over disjoint key spaces small enough to conflict often."""
    rng = random.Random(seed)
    writes = [
        (
            STORED_SEQ,
            f"{key_space}/cell {cell}",
            f"{key_space}/token {rng.randrange(8)}",
        )
        for key_space in range(worlds)
        for cell in range(3)
    ]
    checks = []
    for seq in range(worlds * length):
        key_space = rng.randrange(worlds)
        cell, other_cell = (f"{key_space}/cell {n}" for n in rng.sample(range(6), 2))
        claimed_token, condition_token = (
            f"{key_space}/token {rng.randrange(8)}" for _ in range(2)
        )
        kind = rng.choice(
            ["claim", "claim", "claim if held", "clear if held", "clear if free"]
        )
        if kind.startswith("claim"):
            writes.append((seq, cell, claimed_token))
            checks.append((seq, 0, claimed_token, False, cell, "taken"))
        else:
            writes += [(seq, cell, None), (seq, other_cell, None)]
        if kind != "claim":
            checks.append((seq, 1, condition_token, kind.endswith("held"), None, kind))
    return writes, checks


def test_random_logs_match_sequential_in_single_replay(spark):
    assert_matches_sequential(
        spark, *random_request_log(4, worlds=40, length=30), hot_events=100_000
    )


def test_random_logs_match_sequential_after_multiple_passes(spark):
    assert_matches_sequential(
        spark, *random_request_log(5, worlds=12, length=14), hot_events=4
    )


def test_random_logs_match_sequential_with_pointer_jumping(spark, monkeypatch):
    jump_spy = Mock(wraps=conditional_writes.jump_to_roots)
    monkeypatch.setattr(conditional_writes, "jump_to_roots", jump_spy)
    assert_matches_sequential(
        spark, *random_request_log(6, worlds=120, length=25), hot_events=30
    )
    assert jump_spy.call_args.args[0].count() > 300


def test_long_alternating_chain_resolves_without_replay(spark, monkeypatch):
    monkeypatch.setattr(conditional_writes, "_walk", None)
    requests = [(n, f"name {n // 2}", f"mail {(n + 1) // 2}") for n in range(400)]
    assert_matches_sequential(spark, *make_unique_token_log(requests), hot_events=1)


@pytest.mark.parametrize("head_is_free", [True, False])
def test_long_rename_chain_is_distributed_across_partitions(
    spark, monkeypatch, head_is_free
):
    jump_spy = Mock(wraps=conditional_writes.jump_to_roots)
    monkeypatch.setattr(conditional_writes, "jump_to_roots", jump_spy)
    monkeypatch.setattr(conditional_writes, "_walk", None)
    writes, checks = make_unique_token_log(
        [(n, f"name {n - 1}") for n in range(1, 5000)]
    )
    writes += [(STORED_SEQ, f"{n}.0", f"name {n}") for n in range(head_is_free, 5000)]
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        assert_matches_sequential(spark, writes, checks, hot_events=100)
    sizes_df = jump_spy.call_args.args[0].groupBy(F.spark_partition_id()).count()
    assert (
        sizes_df.count() == 8
        and max(count for _, count in collect_tuples(sizes_df)) < 1000
    )


def test_long_chain_replays_only_multi_dependency_requests(spark, monkeypatch):
    walk_spy = Mock(wraps=conditional_writes._walk)
    monkeypatch.setattr(conditional_writes, "_walk", walk_spy)
    requests = [
        (n, f"name {n // 2}", f"mail {(n + 1) // 2}", f"phone {n}") for n in range(900)
    ]
    for seq, earlier_seq in [(200, 4), (500, 302), (701, 601)]:
        requests[seq] = (*requests[seq][:3], f"phone {earlier_seq}")
    assert_matches_sequential(spark, *make_unique_token_log(requests), hot_events=100)
    assert walk_spy.call_args.args[0].count() < 30


def make_blocked_deletes(count):
    """Build repeated requests to delete an existing row that is still referenced."""
    writes = [(STORED_SEQ, "row", "exists"), (STORED_SEQ, "child", "link")]
    checks = []
    for seq in range(count):
        writes.append((seq, "row", None))
        checks += [
            (seq, 0, "exists", True, None, "gone"),
            (seq, 1, "link", False, None, "in use"),
        ]
    return writes, checks


HOT_KEY_LOGS = {
    "one token": make_unique_token_log([(n, "hot", f"mail {n}") for n in range(300)]),
    "one cell": make_unique_token_log(
        [("hot row", f"name {n % 7}") for n in range(300)]
    ),
    "copies of a refused request": make_unique_token_log(
        [(0, "first", "mail")] + [(n, "name", "mail") for n in range(1, 300)]
    ),
    "copies of a claim to a freed token": make_unique_token_log(
        [(0, "old"), (0, "new")] + [(1, "old")] * 300
    ),
    "copies of a blocked delete": make_blocked_deletes(300),
}


@pytest.mark.parametrize("name", HOT_KEY_LOGS)
def test_hot_keys_resolve_without_replay(spark, monkeypatch, name):
    monkeypatch.setattr(conditional_writes, "_walk", None)
    assert_matches_sequential(spark, *HOT_KEY_LOGS[name], hot_events=20)
