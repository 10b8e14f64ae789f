import os
import random
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader

from tests.support import assert_same_rows, final_plan, settings, collect_tuples
from tidemill.sources import splits
from tidemill.sources.filesystem import Folder
from tidemill.sources.intake import FileIntake
from tidemill.sources.landing import read_file_lines
from tidemill.sources.store import TableStore
from tidemill.streaming.batches import store_batches

NOON = datetime(2025, 6, 2, 12, tzinfo=UTC)
MINUTE = timedelta(minutes=1)


def write_landing_file(folder, name, text, modified_at=NOON):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())
    os.utime(folder / name, (modified_at.timestamp(),) * 2)


def process_available_files(stream, store):
    query = store_batches(
        stream, store, lambda batch_df, txn: txn.append("lines", batch_df)
    )
    query.awaitTermination()
    return store.read("lines")


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    write_landing_file(
        tmp_path, "big file+.txt", "".join(f"line {n}\n" for n in range(1, 3001))
    )
    write_landing_file(tmp_path, "after.txt", "\nlast", NOON + timedelta(hours=1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines_df = read_file_lines(spark, str(tmp_path))
    noon = NOON.replace(tzinfo=None)
    expected = [(n, "big file+.txt", noon, n, f"line {n}") for n in range(1, 3001)]
    for line_no, text in enumerate(["", "last"], start=1):
        expected.append(
            (3000 + line_no, "after.txt", datetime(2025, 6, 2, 13), line_no, text)
        )
    assert_same_rows(lines_df, expected)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "in"


@pytest.fixture
def intake(spark, source, tmp_path):
    return FileIntake(spark, source, tmp_path / "intake", "*.{csv,json}", MINUTE)


def taken(ingestor):
    return [line.line_text for line in ingestor.lines().orderBy("line_id").collect()]


def test_stream_ingests_each_completed_file_once(spark, intake, source, tmp_path):
    store = TableStore(spark, tmp_path / "out")
    write_landing_file(source, "a.csv", "\N{BYTE ORDER MARK}head\r\n\r\nrow\r\n")
    write_landing_file(source, "b.tmp", "unfinished")
    write_landing_file(source, "empty.csv", "")
    intake.collect()
    process_available_files(intake.stream(), store)
    write_landing_file(source, "b [1].csv", "moved in", NOON - 99 * MINUTE)
    write_landing_file(source, "c.json", "[\n  {}\n]\n")
    intake.collect()
    expected = [("a.csv", 1, "head"), ("a.csv", 2, ""), ("a.csv", 3, "row")]
    expected += [("b [1].csv", 1, "moved in"), ("c.json", 1, "[\n  {}\n]")]
    lines_df = process_available_files(intake.stream(), store)
    assert_same_rows(lines_df.select("file_name", "line_no", "line_text"), expected)


def test_ingestor_waits_for_minimum_file_age(intake, source):
    write_landing_file(source, "settled.csv", "a\nb\n", NOON - MINUTE)
    write_landing_file(source, "growing.csv", "c\n")
    assert intake.collect(NOON)
    write_landing_file(source, "growing.csv", "c\nd\n", NOON + MINUTE)
    assert intake.collect(NOON + MINUTE)
    assert not intake.collect(NOON + 2 * MINUTE)
    assert sorted(collect_tuples(intake.lines().select("line_id", "line_text"))) == [
        *enumerate("abcd", 1)
    ]


def test_modified_file_is_ingested_without_loss_or_duplicates(intake, source):
    versions = ["a\nb", "a\nbc\nd\n", "a\nbc\nd\ne\n", "a\nbc\nd\ne\n", "x\nd\n"]
    for minutes, text in enumerate(versions):
        write_landing_file(source, "log.csv", text, NOON + minutes * MINUTE)
        intake.collect()
    assert taken(intake) == ["a", "b", "c", "d", "e", "x", "d"]


def test_recovers_from_crash_before_publish_and_ingests_in_batches(
    intake, source, monkeypatch
):
    for name in "abc":
        write_landing_file(source, f"{name}.csv", name)
    monkeypatch.setattr("tidemill.sources.intake.FILES_PER_DELIVERY", 2)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(intake._lines, "rename", None)
        intake.collect()
    assert taken(intake) == []
    intake.collect()
    assert taken(intake) == ["a", "b", "c"]


def test_poll_lists_folder_once_and_each_batch_scans_only_its_files(
    intake, source, monkeypatch
):
    names = ["a*.csv", "ab.csv", "c {1,2}?.csv", "d%20+é#.csv", "e[\\].csv"]
    for name in names:
        write_landing_file(source, name, f"{name}\n")
    listing_spy = Mock(wraps=intake._listing)
    summarise_spy = Mock(wraps=splits.summarise)
    monkeypatch.setattr(intake, "_listing", listing_spy)
    monkeypatch.setattr(splits, "summarise", summarise_spy)
    monkeypatch.setattr("tidemill.sources.intake.FILES_PER_DELIVERY", 2)
    intake.collect()
    assert taken(intake) == names and listing_spy.call_count == 1
    assert [
        len(call.args[0].inputFiles()) for call in summarise_spy.call_args_list
    ] == [2, 2, 1]


def test_files_deleted_or_appended_during_poll_do_not_block_others(
    intake, source, monkeypatch
):
    for name in "abc":
        write_landing_file(source, f"{name}.csv", f"{name}\n")

    def modify_files_and_summarise(lines_df, summarise=splits.summarise):
        (source / "b.csv").unlink(missing_ok=True)
        write_landing_file(source, "c.csv", "c\nd\n")
        return summarise(lines_df)

    monkeypatch.setattr(splits, "summarise", modify_files_and_summarise)
    monkeypatch.setattr("tidemill.sources.intake.FILES_PER_DELIVERY", 1)
    intake.collect()
    assert taken(intake) == ["a", "c", "d"] and intake.failures().isEmpty()


def test_unterminated_last_line_is_deferred(intake, source):
    write_landing_file(source, "log.csv", "a\nb")
    assert intake.collect(NOON + MINUTE) and taken(intake) == ["a"]
    write_landing_file(source, "log.csv", "a\nbc\r\nd", NOON + 2 * MINUTE)
    assert intake.collect(NOON + 3 * MINUTE) and taken(intake) == ["a", "bc"]
    assert not intake.collect(NOON + 8 * MINUTE) and taken(intake) == ["a", "bc", "d"]
    write_landing_file(source, "log.csv", "a\nbc\r\ndé", NOON + 9 * MINUTE)
    assert intake.collect(NOON + 10 * MINUTE) and len(taken(intake)) == 3
    write_landing_file(source, "log.csv", "a\nbc\r\ndéf\rg\n", NOON + 11 * MINUTE)
    assert not intake.collect(NOON + 12 * MINUTE)
    expected = [(1, 1, "a"), (2, 2, "bc"), (3, 3, "d"), (4, 3, "éf"), (5, 4, "g")]
    assert_same_rows(intake.lines().select("line_id", "line_no", "line_text"), expected)


def test_append_to_large_file_avoids_sort_and_shuffle(
    spark, intake, source, monkeypatch
):
    lines = [f"line {n}" for n in range(1, 3002)]
    plans = []
    original_draft_rows = Folder.draft_rows

    def draft_rows_spy(folder, df):
        plans.append(final_plan(df))
        return original_draft_rows(folder, df)

    monkeypatch.setattr(Folder, "draft_rows", draft_rows_spy)
    for count, split_size in [(3000, "4k"), (3001, "7k")]:
        write_landing_file(
            source, "big.csv", "".join(f"{line}\r\n" for line in lines[:count])
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            intake.collect()
    assert_same_rows(
        intake.lines().select("line_no", "line_text"), enumerate(lines, start=1)
    )
    assert len(plans) == 2 and not any(
        operator in plans[1] for operator in ("Sort", "Shuffle")
    )

    random.Random(0).shuffle(lines)
    write_landing_file(
        source, "big.csv", "".join(f"{line}\r\n" for line in lines), NOON + MINUTE
    )
    intake.collect()
    assert taken(intake)[3001:] == lines


@pytest.mark.parametrize("fails_the_job", [False, True])
def test_unreadable_file_is_retried_without_blocking_others(
    spark, source, tmp_path, monkeypatch, fails_the_job
):
    if fails_the_job:
        monkeypatch.setattr(DataFrameReader, "options", lambda reader, **_: reader)

    def poll():
        ingestor = FileIntake(spark, source, tmp_path / "intake", retries=2)
        ingestor.collect()
        return ingestor

    # Deliberately corrupt: Spark infers gzip from the extension and fails to decompress these files.
    for name in ("mended.gz", "ruined.gz"):
        write_landing_file(source, name, "not what the name says\n")
    write_landing_file(source, "sound.csv", "a\n\na\n")
    assert taken(poll()) == ["a", "", "a"]
    (source / "mended.gz").rename(source / "mended.csv")
    *_, ingestor = (poll() for _ in range(3))

    assert taken(ingestor) == ["a", "", "a", "not what the name says"]
    expected = [
        ("sound.csv", "stored", 1),
        ("mended.csv", "stored", 1),
        ("ruined.gz", "failed", 3),
    ]
    assert_same_rows(ingestor.files(), [*expected, ("mended.gz", "retrying", 1)])
    failures_df = ingestor.failures().filter("file_name = 'ruined.gz' AND error != ''")
    assert_same_rows(failures_df.select("attempts"), zip([1, 2, 3]))
    assert (source / "ruined.gz").exists()
