import json
import random
from collections import Counter
from functools import partial

import pytest

from tests.plans.tracker_by_hand import FIELDS, ReferenceTracker, parse_json_objects
from tests.support import (
    ARRIVAL_TIME,
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    create_lines_df,
    run_sql,
    collect_tuples,
)
from tidemill.operators.conditional_writes import refused_requests
from tidemill.plans.statements import load_sql_statement
from tidemill.plans.tracker import changes, queries
from tidemill.plans.tracker.model import (
    REQUEST_LOG,
    PROJECTS,
    RESOURCES,
    SUCCESS_OUTCOMES,
    TASKS,
    USERS,
)
from tidemill.plans.tracker.stored import Tracker
from tidemill.sources.landing import read_landed_lines
from tidemill.sources.store import TableStore

QUERIES = [
    "tracker_task_labels",
    "tracker_project_labels",
    "tracker_lookup",
    "tracker_insert_projects",
    "tracker_insert_tasks",
    "tracker_patch_projects",
    "tracker_patch_tasks",
]


def random_conflicting_lines(rng):
    """Yield a small synthetic dataset and enough valid and malformed requests that most conflict."""

    def random_value(name):
        default = (
            rng.randrange(60)
            if name.endswith(("id", "_to"))
            else f"text {rng.random()}"
        )
        valid_value = {
            "username": f"user{rng.randrange(70)}",
            "email": f"mail{rng.randrange(70)}@shop.example",
            "is_active": rng.random() < 0.5,
        }.get(name, default)
        return rng.choice([valid_value] * 16 + [None, "7", ""])

    def random_fields(resource, probability):
        return {
            name: random_value(name)
            for name in FIELDS[resource]
            if rng.random() < probability
        }

    for resource in FIELDS:
        for _ in range(40):
            yield resource, json.dumps(
                {"id": rng.randrange(30), **random_fields(resource, 0.95)}
            )
        malformed_lines = (
            '{"id": 3, "tit',
            '{"id": "4"}',
            "[]",
            "",
            '{"id": 77},"email":"x"',
        )
        yield from ((resource, text) for text in malformed_lines)
    for _ in range(900):
        method = rng.choice(["POST", "PUT", "DELETE"] * 2 + ["PUT", "GET", "put"])
        resource = rng.choice(["users", *FIELDS])
        body = (
            random_fields(resource, 0.95 if method == "POST" else 0.5)
            if rng.random() < 0.95
            else []
        )
        text = json.dumps(
            {
                "method": method,
                "resource": resource,
                "id": random_value("id"),
                "body": body,
            }
        )
        yield "requests", text if rng.random() < 0.98 else text[:-1]


@pytest.fixture(scope="module", params=["sample", "crowded"])
def source(request, tables, tmp_path_factory):
    if request.param == "sample":
        return tables
    folder = tmp_path_factory.mktemp("tracker")
    lines = enumerate(random_conflicting_lines(random.Random(11)))
    rows = [(n, name, "a.jsonl", ARRIVAL_TIME, n, text) for n, (name, text) in lines]
    append_rows(folder, "landing_lines", rows)
    append_rows(folder, "tracker_requests", [])
    return str(folder)


def build_reference_tracker(source, **options):
    lines = run_sql(source, "SELECT line_id, folder, line_text FROM landing_lines")
    return ReferenceTracker(collect_tuples(lines), **options)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, source, name):
    assert_matches_sql(
        getattr(queries, name)(spark, source),
        source,
        load_sql_statement("tracker", name),
    )


def test_user_inserts_match_sequential_reference(spark, source):
    reference = build_reference_tracker(source)
    bodies = {
        line_id: request.get("body") or {} for line_id, request in reference.requests
    }
    expected = [
        (
            line_id,
            outcome,
            new_id,
            *map(bodies[line_id].get, ("username", "email")),
            new_id and True,
        )
        for line_id, _, _, new_id, outcome in reference.run(["POST"], ["users"])
    ]
    assert_same_rows(queries.tracker_insert_users(spark, source), expected)


def test_user_patches_match_sequential_reference(spark, source):
    reference = build_reference_tracker(source)
    patch_counts = Counter(
        row[3] for row in reference.run(["PUT"], ["users"]) if row[4] == "updated"
    )
    expected = [(*row, patch_counts[row[0]]) for row in reference.rows("users")]
    assert_same_rows(queries.tracker_patch_users(spark, source), expected)


def test_deletes_match_sequential_reference(spark, source):
    expected = [
        (line_id, *rest)
        for line_id, _, *rest in build_reference_tracker(source).run(["DELETE"])
    ]
    assert_same_rows(queries.tracker_delete_restricted(spark, source), expected)


def test_full_log_replay_matches_sequential_reference(spark, source):
    reference = build_reference_tracker(source, sequence_ids=True)
    prior_lines = collect_tuples(
        run_sql(source, "SELECT line_id, 'log', line_text FROM tracker_requests")
    )
    logs = {
        "tracker_requests": parse_json_objects(prior_lines, "log"),
        "landing_lines": reference.requests,
    }
    reference.requests = [
        ((name, n), request) for name in logs for n, request in logs[name]
    ]
    reference.last_ids = dict.fromkeys(FIELDS, queries.FIRST_NEW_ID - 1)
    put_outcomes = {name: name for name in ("updated", "not_found", "invalid")} | {
        "bad_email": "invalid"
    }
    expected = []
    fields = dict.fromkeys(sum(FIELDS.values(), ()))
    for line_key, method, resource, row_id, outcome in reference.run(
        ["POST", "PUT", "DELETE"]
    ):
        reported_outcome = (
            put_outcomes.get(outcome, "refused") if method == "PUT" else outcome
        )
        final_values = map(reference.tables[resource].get(row_id, {}).get, fields)
        expected.append(
            (*line_key, method, resource, row_id, reported_outcome, *final_values)
        )
    assert_same_rows(queries.tracker_request_replay(spark, source), expected)


@pytest.mark.parametrize("source", ["crowded"], indirect=True)
def test_incremental_replay_matches_sequential_reference(spark, source, tmp_path):
    reference = build_reference_tracker(source, sequence_ids=True)
    expected_outcomes = reference.run(["POST", "PUT", "DELETE"])
    tracker = Tracker(spark, tmp_path)
    tracker.load(
        {
            resource: read_landed_lines(spark, source, resource.name)
            for resource in RESOURCES
        }
    )
    requests_df = read_landed_lines(spark, source, "requests")
    tracker.apply(changes.replay, requests_df.filter("line_id < 400"))
    tracker.apply(changes.replay, requests_df)
    assert_same_rows(tracker.request_log().drop("line_text"), expected_outcomes)
    for resource in RESOURCES:
        assert_same_rows(tracker.table(resource), reference.rows(resource.name))


def test_inserts_are_idempotent_on_rerun(spark, tmp_path):
    def make_post_request(username):
        body = {
            "username": username,
            "email": f"{username}@shop.example",
            "is_active": False,
        }
        return json.dumps({"method": "POST", "resource": "users", "body": body})

    tracker = Tracker(spark, tmp_path)
    for requests in (
        [make_post_request("a"), make_post_request("a")],
        [make_post_request("a"), make_post_request("a"), make_post_request("b")],
    ):
        tracker.load({USERS: create_lines_df(spark, "users.jsonl", [])})
        tracker.apply(
            partial(changes.insert_rows, USERS),
            create_lines_df(spark, "log.jsonl", requests),
        )
    assert_same_rows(
        tracker.table(USERS).drop("email"), [(1, "a", True), (2, "b", True)]
    )
    rejected_df = tracker.rejected_requests().select("line_id", "outcome")
    assert_same_rows(rejected_df, [(2, "username_taken")])


def test_incremental_run_does_not_read_request_log_or_reuse_ids(spark, tmp_path):
    body = {"username": "ada", "email": "ada@shop.example"}
    post = {"method": "POST", "body": body}
    delete = {"method": "DELETE", "id": 1}
    request_lines = [
        json.dumps({"resource": "users", **request}) for request in (post, delete, post)
    ]
    tracker = Tracker(spark, tmp_path)
    tracker.load(dict.fromkeys(RESOURCES, create_lines_df(spark, "export.jsonl", [])))
    tracker.apply(
        changes.replay,
        create_lines_df(spark, "log.jsonl", request_lines[:2]),
        rising_ids=True,
    )
    # Corrupt the request log so the next run fails if it reads it.
    for file in (tmp_path / "tables" / REQUEST_LOG).rglob("*.parquet"):
        file.write_bytes(b"ruined")
    processed_df = tracker.apply(
        changes.replay,
        create_lines_df(spark, "log.jsonl", request_lines),
        rising_ids=True,
    )
    assert_same_rows(
        processed_df.select("line_id", "id", "outcome"),
        [(3, 2, SUCCESS_OUTCOMES["POST"])],
    )


def test_replay_rewrites_only_changed_partitions(spark, tmp_path):
    def to_lines_df(records):
        return create_lines_df(
            spark, "a.jsonl", [json.dumps(record) for record in records]
        )

    renamed_id, deleted_id, owner_id, unchanged_id = ids = [1, 70_000, 140_000, -1]
    users = [
        {"id": n, "username": f"user {n}", "email": f"u{n}@shop.example"} for n in ids
    ]
    projects = [{"id": 1, "title": "Mill", "owner_id": owner_id}]
    tracker = Tracker(spark, tmp_path)
    store = TableStore(spark, tmp_path)
    tracker.load(
        {
            USERS: to_lines_df(users),
            PROJECTS: to_lines_df(projects),
            TASKS: to_lines_df([]),
        },
        id_groups=4,
    )
    snapshot_before = store.snapshot()

    requests = [
        {
            "method": "PUT",
            "id": renamed_id,
            "body": {"username": f"user {unchanged_id}"},
        },
        {"method": "DELETE", "id": owner_id},
        {"method": "DELETE", "id": deleted_id},
        {"method": "PUT", "id": renamed_id, "body": {"username": f"user {deleted_id}"}},
    ]
    tracker.apply(
        changes.replay,
        to_lines_df({"resource": "users", **request} for request in requests),
    )
    expected = [
        (renamed_id, f"user {deleted_id}"),
        (owner_id, f"user {owner_id}"),
        (unchanged_id, f"user {unchanged_id}"),
    ]
    assert_same_rows(tracker.table(USERS).select("id", "username"), expected)
    old_dirs, new_dirs = (
        set(snapshot.folders("users"))
        for snapshot in (snapshot_before, store.snapshot())
    )
    assert (len(old_dirs), len(old_dirs & new_dirs), len(new_dirs - old_dirs)) == (
        4,
        2,
        1,
    )
    assert store.snapshot().folders("projects") == snapshot_before.folders("projects")


def test_long_rename_and_signup_chain_avoids_sequential_fallback(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidemill.operators.conditional_writes._walk", None)
    patched_refused_requests = partial(refused_requests, hot_events=10_000)
    monkeypatch.setattr(
        "tidemill.plans.tracker.ordered_checks.refused_requests",
        patched_refused_requests,
    )

    def make_user(name, mailbox):
        return {"username": f"user {name}", "email": f"{mailbox}@shop.example"}

    # Each user requests the previous user's old username, except one who is never renamed.
    # Each signup conflicts with the previous one on either username or email.
    lines = [("users", {"id": n, **make_user(n, n)}) for n in range(1, 4001)]
    for n in range(1, 4001):
        rename_request = {
            "method": "PUT",
            "id": n,
            "body": {"username": f"user {n - 1}"},
        }
        signup_request = {
            "method": "POST",
            "body": make_user(f"new {n // 2}", f"new{(n + 1) // 2}"),
        }
        requests = [signup_request] if n == 3000 else [rename_request, signup_request]
        lines += [
            ("requests", {"resource": "users", **request}) for request in requests
        ]
    rows = [
        (n, name, "a", None, n, json.dumps(line))
        for n, (name, line) in enumerate(lines)
    ]
    append_rows(tmp_path, "landing_lines", rows)

    tracker = Tracker(spark, tmp_path / "tracker")
    reference = build_reference_tracker(tmp_path, sequence_ids=True)
    tracker.load(
        {
            resource: read_landed_lines(spark, tmp_path, resource.name)
            for resource in RESOURCES
        }
    )
    tracker.apply(changes.replay, read_landed_lines(spark, tmp_path, "requests"))
    assert_same_rows(
        tracker.request_log().drop("line_text"), reference.run(["POST", "PUT"])
    )
    assert_same_rows(tracker.table(USERS), reference.rows("users"))
