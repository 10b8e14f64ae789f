import random
from datetime import date

import pytest

from tests.support import assert_same_rows, create_df
from tidemill.operators import history
from tidemill.workspace import materialize

UPDATES_SCHEMA = "row_id bigint, key string, name string, start_date date"
VERSIONS_SCHEMA = f"{UPDATES_SCHEMA}, end_date date, is_current string"
NAMES = ["x", "y", None]


def may_date(day):
    return date(2025, 5, day)


@pytest.fixture(scope="module")
def seeds():
    rng = random.Random(6)
    keys = [None, *"abcdefghijklmnop"]
    flags = ["1", "1", "0", "Y", None]
    return [
        (n, rng.choice(keys), rng.choice(NAMES), may_date(1), None, rng.choice(flags))
        for n in range(40)
    ]


@pytest.fixture(scope="module")
def updates():
    rng = random.Random(7)
    return [
        (n, rng.choice("aaaaefghijklmnopqrs"), rng.choice(NAMES), may_date(2 + n % 5))
        for n in range(100, 220)
    ]


def merge_day_by_day(seeds, updates, skip_unchanged=False):
    rows = [list(row) for row in seeds]
    latest_updates = {
        (day, key): (row_id, name) for row_id, key, name, day in sorted(updates)
    }
    for (day, key), (row_id, name) in sorted(latest_updates.items()):
        current_rows = [row for row in rows if row[1] == key and row[5] == "1"]
        if not (skip_unchanged and [row[2] for row in current_rows] == [name]):
            for row in current_rows:
                row[4:] = day, "0"
            rows.append([row_id, key, name, day, None, "1"])
    return map(tuple, rows)


@pytest.mark.parametrize("skip_unchanged", [False, True])
def test_single_merge_matches_daily_merges(spark, seeds, updates, skip_unchanged):
    history_df = history.seed_history(create_df(spark, VERSIONS_SCHEMA, seeds))
    updates_df = create_df(spark, UPDATES_SCHEMA, updates)
    merged_df = history.apply_updates(
        history_df, updates_df, "key", ["name"], skip_unchanged
    )
    assert_same_rows(
        merged_df.drop(history.ORIGIN), merge_day_by_day(seeds, updates, skip_unchanged)
    )


def test_late_and_replayed_batches_produce_same_history(spark, seeds, updates):
    shuffled = random.Random(8).sample(updates, len(updates))
    merged_df = history.seed_history(create_df(spark, VERSIONS_SCHEMA, seeds))
    for batch in (shuffled[:30], shuffled[30:], shuffled[20:50]):
        merged_df = history.apply_updates(
            merged_df, create_df(spark, UPDATES_SCHEMA, batch), "key", ["name"]
        )
        merged_df = materialize(merged_df)
    assert_same_rows(merged_df.drop(history.ORIGIN), merge_day_by_day(seeds, updates))


def test_as_of_returns_new_version_on_change_date(spark):
    versions = [
        (1, "a", "old", may_date(1), may_date(12), "0"),
        (2, "a", "new", may_date(12), None, "1"),
        (3, "b", "undated", None, None, "1"),
        (4, "c", "first copy", may_date(1), may_date(13), "0"),
        (5, "c", "second copy", may_date(1), may_date(13), "0"),
    ]
    actual_df = history.as_of(
        create_df(spark, VERSIONS_SCHEMA, versions), "key", may_date(12)
    )
    assert_same_rows(actual_df.select("name"), [("new",), ("second copy",)])
