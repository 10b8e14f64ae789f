import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    ARRIVAL_TIME,
    append_parquet_file,
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_lines_df,
)
from tidemill.plans.ingest import cleaning, mixed_files, queries
from tidemill.plans.ingest.jobs import SalesIngest, IncrementalTableCopy
from tidemill.plans.statements import load_sql_statement
from tidemill.sources.database import ParquetTable, SparkTable
from tidemill.sources.filesystem import Folder
from tidemill.sources.intake import FileIntake
from tidemill.sources.landing import stream_landed_lines
from tidemill.sources.store import TableStore
from tidemill.sources.tables import SCHEMAS

QUERIES = [
    "mixed_files_scan",
    "mixed_files_unreadable",
    "multi_source_ingest",
    "multi_source_reconciliation",
    "multi_source_daily_sales",
]


def sales_table(spark, *ids):
    sold_at = datetime(2025, 6, 1, 8, 0, 0, 500_000)
    rows = [
        (n, "Ola", "port ELM", "lamp", 2, Decimal("450.50"), "Completed", sold_at)
        for n in ids
    ]
    return SparkTable(create_df(spark, SCHEMAS["sales_orders"], rows), "id")


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        getattr(queries, name)(spark, tables),
        tables,
        load_sql_statement("ingest", name),
    )


def test_json_line_must_be_complete_array_of_objects(spark):
    # The malformed lines are synthetic test data.
    malformed = [
        '[{"name": "a"}, {"na',
        '{"name": "a"}',
        '[{"name": "a"}, null]',
        "[1]",
        "[] x",
        "",
    ]
    malformed += [
        '[{"name": "a"}],"total":1',
        '[{}] , "complete":true}',
        '[{}]],"x":[1',
    ]
    lines_df = create_lines_df(
        spark, "a.json", ['[{}, {"price": 1.50, "age": ""}]', "[]", *malformed]
    )
    parsed_df = mixed_files.parse_lines(lines_df)
    records_df = mixed_files.file_records(parsed_df).select(
        "element_no", "price", "age"
    )
    assert_same_rows(records_df, [(1, None, None), (2, "1.50", None)])
    assert_same_rows(
        mixed_files.unreadable_lines(parsed_df).select("line_text"), zip(malformed)
    )


def test_cleaning_normalizes_case_rounds_prices_and_flags_missing_values(spark):
    lines = [
        "ola|+30|o'NEIL-town  éAST|N/A|127.275|5|x",
        "n/a|old||n/a|100000000|2.0|None",
        "None|1|a|b|-0.005|-3|",
    ]
    records_df = mixed_files.file_records(
        mixed_files.parse_lines(create_lines_df(spark, "a.txt", lines))
    )
    cleaned_df = cleaning.clean_sales(cleaning.normalize_file_records(records_df))
    expected = [
        ("ola", 30, "O'neil-town  Éast", None, Decimal("636.40"), []),
        ("n/a", None, None, "N/a", None, ["price", "quantity"]),
        (None, 1, "A", "B", Decimal("0.03"), ["customer_name"]),
    ]
    columns = (
        "customer_name",
        "age",
        "city",
        "product",
        "total_amount",
        "missing_columns",
    )
    assert_same_rows(cleaned_df.select(*columns), expected)


def test_ingest_resumes_and_polls_database_without_new_files(spark, tmp_path):
    ingest = SalesIngest(spark, tmp_path / "target")

    def run_ingest(source_table, *files):
        for name, text in files:
            append_rows(
                tmp_path, "landing_lines", [(0, "ingest", name, ARRIVAL_TIME, 1, text)]
            )
        ingest.run(stream_landed_lines(spark, str(tmp_path), "ingest"), source_table)

    sale = "Ola|30||lamp|1.00|1|"
    run_ingest(
        sales_table(spark, 1), ("a.txt", sale), ("a.txt", "short"), ("a.log", sale)
    )
    run_ingest(
        sales_table(spark, 1), ("a.txt", sale), ("b.txt", sale), ("b.txt", "||||||")
    )
    run_ingest(sales_table(spark, 1, 5))
    run_ingest(sales_table(spark, 1, 5))

    assert_same_rows(
        ingest.sales().select("record_id"), zip(["a.txt", "b.txt", "1", "5"])
    )
    failures_df = ingest.failures().select("record_id", "problem")
    assert_same_rows(failures_df, [("a.txt", "unreadable"), ("b.txt", "incomplete")])
    for file_uri in ingest.sales().inputFiles():
        for line in Path(urlparse(file_uri).path).read_text().splitlines():
            assert tuple(json.loads(line)) == cleaning.SALE_COLUMNS


def test_failure_between_write_and_commit_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    copy_job = IncrementalTableCopy(spark, tmp_path)
    copy_job.poll(sales_table(spark))
    assert copy_job.read() is None
    copy_job.poll(sales_table(spark, -4, 0))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "publish_text", None)
        copy_job.poll(sales_table(spark, -4, 0, 7))
    copy_job.poll(sales_table(spark, -4, 0, 7, 9))
    copy_job.poll(sales_table(spark, -4, 0, 7, 9))
    assert_same_rows(
        copy_job.read().select("id", "poll_no"), [(-4, 2), (0, 2), (7, 3), (9, 3)]
    )


def test_streaming_ingest_processes_new_files_and_rows_until_stopped(spark, tmp_path):
    (tmp_path / "in").mkdir()
    append_rows(tmp_path, "sales_orders", [])
    file_ingestor = FileIntake(
        spark, tmp_path / "in", tmp_path / "intake", min_age=timedelta(0)
    )
    source_table = ParquetTable(spark, str(tmp_path / "sales_orders.parquet"), "id")
    ingest = SalesIngest(spark, tmp_path / "target")
    with ingest.follow(
        file_ingestor, source_table, every=timedelta(milliseconds=50)
    ) as stream:
        stream.catch_up()
        assert ingest.sales().count() == 0
        append_parquet_file(
            tmp_path / "draft", "sales_orders", sales_table(spark, 4).rows.toArrow()
        )
        next((tmp_path / "draft").rglob("*.parquet/*")).rename(
            Path(source_table.path) / "new.parquet"
        )
        stream.catch_up()
        assert ingest.sales().count() == 1
        (tmp_path / "in" / "a.txt").write_text("Ola|30||lamp|1.00|1|\n")
        stream.catch_up()
        stream.catch_up()
        assert [query.runId for query in spark.streams.active] == [stream.query.runId]
    assert_same_rows(ingest.sales().select("record_id"), [("4",), ("a.txt",)])
    assert TableStore(spark, tmp_path / "target").snapshot().version == 3

    ingest.run(file_ingestor.stream(), sales_table(spark, 4, 6))
    assert_same_rows(ingest.sales().select("record_id"), zip(["4", "6", "a.txt"]))


def test_catch_up_propagates_poll_failure(spark, tmp_path):
    file_ingestor = FileIntake(spark, tmp_path, tmp_path / "intake")
    missing_table = ParquetTable(spark, str(tmp_path / "missing"), "id")
    stream = SalesIngest(spark, tmp_path / "target").follow(
        file_ingestor, missing_table, timedelta(hours=1)
    )
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        stream.catch_up()


def test_reconciliation_and_daily_sales_match_expected_values(spark, tmp_path):
    lines = [
        ("a.txt", "Ola|30|port elm|lamp|1.50|2|01/06/2025"),
        ("a.txt", "Ola|30|PORT ELM|lamp|1.50|2|01/06/2025"),
        ("a.txt", "N/A|30|port elm|lamp|1.50|2|01/06/2025"),
        ("a.csv", "Bo,,port elm,lamp,4,1,06-01-2025 10:00"),
        ("a.csv", "short"),
        (
            "a.json",
            '[{"name": "Cy", "price": 7, "quantity": 3, "timestamp": "soon"}, {}]',
        ),
    ]
    append_rows(
        tmp_path,
        "landing_lines",
        [(1, "ingest", name, ARRIVAL_TIME, 2, text) for name, text in lines],
    )
    append_parquet_file(
        tmp_path, "sales_orders", sales_table(spark, 1, 2).rows.toArrow()
    )
    expected_counts = [
        ("txt", 0, 3, 1, 1, 1),
        ("csv", 1, 1, 0, 0, 1),
        ("json", 0, 2, 1, 0, 1),
    ]
    expected_counts.append(("database", 0, 2, 0, 0, 2))
    assert_same_rows(
        queries.multi_source_reconciliation(spark, tmp_path), expected_counts
    )
    expected_sales = [
        (date(2025, 6, 1), "Port Elm", "Lamp", 2, 2, 7, 1809),
        (None, None, None, 1, 0, 3, 21),
    ]
    assert_same_rows(queries.multi_source_daily_sales(spark, tmp_path), expected_sales)
