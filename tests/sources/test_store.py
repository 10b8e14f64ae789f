import pytest

from tests.support import assert_same_rows, create_df
from tidemill.sources.catalog import BucketSpec
from tidemill.sources.store import TableLayout, TableStore


def test_failed_transaction_leaves_tables_and_marks_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.change() as txn:
        txn.replace("numbers", spark.range(3))
        txn.marks["step"] = 1

    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace("numbers", spark.range(5))
        txn.append("extra", spark.range(1))
        txn.marks["step"] = 2 / 0

    snapshot = store.snapshot()
    assert (list(snapshot), snapshot["numbers"].count(), snapshot.marks) == (
        ["numbers"],
        3,
        {"step": 1},
    )
    assert len(store.unused_folders()) == 2


def test_overwriting_table_from_itself_does_not_affect_existing_readers(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path, formats={"numbers": "orc"})
    with store.change() as txn:
        original_df = txn.replace("numbers", spark.range(4))
    with store.change() as txn:
        txn.replace("numbers", txn["numbers"].filter("id > 1"))
    assert (
        original_df.count(),
        TableStore(spark, tmp_path).read("numbers").count(),
    ) == (4, 2)
    assert all(name.endswith(".orc") for name in original_df.inputFiles())


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.marks["writer"] = "slow"
        with store.change() as quick_txn:
            quick_txn.marks["writer"] = "quick"
    assert store.snapshot().marks == {"writer": "quick"}


def test_replace_partitions_overwrites_only_written_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for rows in ([], [(1, "a"), (2, "b"), (None, "c")], [(2, "d"), (3, "e")], []):
        with store.change() as txn:
            txn.replace_partitions(
                "days", create_df(spark, "day int, note string", rows), "day"
            )
        assert store.read("days").columns == ["day", "note"]
    assert_same_rows(store.read("days"), [(1, "a"), (2, "d"), (3, "e"), (None, "c")])
    assert [folder[-5:] for folder in store.unused_folders() if "/day=" in folder] == [
        "day=2"
    ]


@pytest.mark.parametrize(
    "layout",
    [TableLayout(), TableLayout("odd"), TableLayout("odd", BucketSpec("id", 2))],
)
def test_rewrite_compacts_appended_files(spark, tmp_path, layout):
    store = TableStore(spark, tmp_path / "a b")
    for end in range(0, 16, 4):
        df = spark.range(max(0, end - 4), end).selectExpr("id", "id % 2 AS odd")
        with store.change() as txn:
            txn.append("ids", df, layout)
        assert store.read("ids").count() == end
    original_df = store.read("ids")
    store.rewrite("ids")
    assert_same_rows(store.read("ids"), original_df)
    assert original_df.count() == 12 and len(store.read("ids").inputFiles()) <= 4
    assert store.snapshot().layout("ids") == layout
