import random

from tests.support import assert_same_rows, create_df, settings
from tidemill.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    read_text_csv,
    split_malformed,
)
from tidemill.sources.store import TableStore


def test_round_trip_preserves_special_characters(spark, tmp_path):
    # Build random strings from characters that CSV readers often mishandle.
    rng = random.Random(9)
    tokens = [
        *'a",\\ \t\n\r#é\0',
        "\r\n",
        '""',
        "null",
        "\N{BYTE ORDER MARK}",
        "\N{GRINNING FACE}",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)]
    rows = [
        *zip(texts, range(len(texts)), reversed(texts)),
        ("long\n" * 100_000, -1, None),
    ]
    store = TableStore(spark, tmp_path, formats={"texts": "csv"})
    stored_df = store.replace(
        "texts", create_df(spark, "first string, n int, last string", rows)
    )
    assert_same_rows(stored_df, rows)


def test_replace_overwrites_output_and_empty_strings_read_as_null(spark, tmp_path):
    store = TableStore(spark, tmp_path, formats={"names": "csv"})
    store.replace("names", create_df(spark, "name string, n int", [("earlier", 1)]))
    store.replace(
        "names", create_df(spark, "name string, n int", [("name", 2), ("", 3)])
    )
    assert_same_rows(store.read("names"), [("name", 2), (None, 3)])


def test_reads_crlf_line_endings_and_quoted_commas(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'Id,Address\r\n007,"1 Mill Lane, ""Annex"""\r\n-4021,\r\n'
    )
    valid_df, _ = split_malformed(
        read_text_csv(spark, str(tmp_path / "in.csv"), ["id", "address"])
    )
    assert_same_rows(valid_df, [("007", '1 Mill Lane, "Annex"'), ("-4021", None)])


def test_separates_malformed_rows_in_multi_partition_read(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Id,City\n" + "1,Elm\n" * 2000 + "2\n3,Elm,more\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        raw_df = read_text_csv(spark, str(tmp_path / "in.csv"), ["id", "city"])
        assert raw_df.rdd.getNumPartitions() > 1
        valid_df, malformed_df = split_malformed(raw_df)
        assert_same_rows(valid_df.select("id"), [("1",)] * 2000)
        assert_same_rows(
            malformed_df.select("id", CORRUPT_RECORD_COLUMN),
            [("2", "2"), ("3", "3,Elm,more")],
        )
