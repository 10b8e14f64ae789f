import itertools

import pytest

from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    create_df,
    run_sql,
)
from tidemill.plans.cafe import conversion, queries, repair
from tidemill.plans.statements import load_sql_statement
from tidemill.sources.store import TableStore
from tidemill.sources.tables import SCHEMAS, read_table

QUERIES = [
    "cafe_sales_clean",
    "cafe_column_profile",
    "cafe_dropped_rows",
    "cafe_season_sales",
    "cafe_strict_conversion",
]


@pytest.fixture(scope="module")
def every_gap(tmp_path_factory):
    """Write synthetic sales with every combination of valid, missing and corrupt values."""
    tables_dir = tmp_path_factory.mktemp("cafe")
    numbers = ["2", "3.0", "0", "-1.5", "2,50", "ERROR", None]
    column_values = (
        ["T1", ""],
        ["Tea", "Cake", "tea", "UNKNOWN"],
        *[numbers] * 3,
        ["ERROR"],
        [' "Quay", 1 '],
        ["2024-12-01", "2024-02-30", "2024-1-5"],
    )
    append_rows(tables_dir, "cafe_sales", itertools.product(*column_values))
    return str(tables_dir)


@pytest.mark.parametrize("source", ["tables", "every_gap"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, request, source, name):
    tables = request.getfixturevalue(source)
    assert_matches_sql(
        getattr(queries, name)(spark, tables), tables, load_sql_statement("cafe", name)
    )


def test_imputes_item_from_price_unless_ambiguous(spark):
    rows = [
        (n, None, "2", None, total, None, None, "2024-07-01")
        for n, total in ("a4", "b6")
    ]
    stages = repair.repair_stages(create_df(spark, SCHEMAS["cafe_sales"], rows))
    cleaned_df = repair.cleaned_sales(stages).drop("transaction_date")
    assert_same_rows(
        cleaned_df, [("a", "Coffee", 2.0, 2.0, 4.0, "Unknown", "Unknown", "Summer")]
    )
    assert_same_rows(
        repair.dropped_rows(stages).select("missing_columns"), [(["item"],)]
    )


def test_profile_collected_during_write_counts_all_rows(spark, tables, tmp_path):
    result = repair.clean_export(
        read_table(spark, tables, "cafe_sales"), str(tmp_path / "out")
    )
    expected = run_sql(tables, load_sql_statement("cafe", "cafe_column_profile"))
    assert_same_rows([tuple(entry.values()) for entry in result.profile], expected)


def test_repair_needs_no_shuffle(spark, small_tables):
    assert "Exchange" not in final_plan(queries.cafe_dropped_rows(spark, small_tables))


def test_season_sales_and_profile_match_expected_values(spark, tmp_path):
    rows = [
        ("a", "Tea", "2", "1.5", "3", "Cash", "Quay", "2024-02-29"),
        ("b", "Tea", "ERROR", None, "6", "Cash", "Quay", "2024-12-01"),
        ("c", "Tea", "1", "1.5", "9", "Cash", "Quay", "2024-03-01"),
        ("d", "Cake", "", "3", "a few", "Cash", "Quay", "2024-03-01"),
    ]
    append_rows(tmp_path, "cafe_sales", rows)
    expected_sales = [
        ("Winter", "Tea", 2, 1, 6.0, 9.0),
        ("Spring", "Tea", 1, 0, 1.0, 9.0),
    ]
    assert_same_rows(queries.cafe_season_sales(spark, tmp_path), expected_sales)
    profile_df = queries.cafe_column_profile(spark, tmp_path).filter(
        "column_name = 'quantity'"
    )
    expected_profile = [
        ("raw", 4, 1),
        ("typed", 4, 2),
        ("repaired", 4, 1),
        ("final", 3, 0),
    ]
    assert_same_rows(
        profile_df.select("stage", "row_count", "null_count"), expected_profile
    )


def test_rejected_export_preserves_existing_typed_table(spark, tmp_path):
    def convert(*records):
        rows = [("T", "junk", *numbers, None, None, day) for *numbers, day in records]
        return conversion.convert_export(
            create_df(spark, SCHEMAS["cafe_sales"], rows), str(tmp_path)
        )

    assert convert(("2", "ERROR", "", "2024-02-29")).isEmpty()
    errors_df = convert(
        ("error", "2,50", "1", "2024-02-30"), ("error", "NaN", " 1", None)
    )
    expected = [
        ("quantity", "error", 2),
        ("price_per_unit", "2,50", 1),
        ("price_per_unit", "NaN", 1),
    ]
    expected += [("total_spent", " 1", 1), ("transaction_date", "2024-02-30", 1)]
    assert_same_rows(errors_df, expected)
    stored_df = TableStore(spark, tmp_path).read(conversion.TYPED_SALES)
    assert_same_rows(stored_df.select("quantity", "price_per_unit"), [(2.0, None)])
