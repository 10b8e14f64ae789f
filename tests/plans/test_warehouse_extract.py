import random
import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrameReader

from tests.support import (
    append_rows,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    create_df,
    collect_tuples,
)
from tidemill.operators.frames import union_all
from tidemill.plans.statements import load_sql_statement
from tidemill.plans.warehouse import extract, queries
from tidemill.plans.warehouse.refresh import refresh_warehouse
from tidemill.sources.portions import (
    FolderDatabase,
    JdbcDatabase,
    build_partition_predicates,
    read_partitioned,
)
from tidemill.sources.tables import Tables

CONTROL_TOTALS_SQL = load_sql_statement("warehouse", "source_control_totals")
ITEMS_SCHEMA = "order_id string, order_item_id int"
KEY_COLUMNS = ["order_id", "order_item_id"]


def make_edge_case_keys(count):
    """Generate keys with quotes, mixed case, accents, nulls, duplicates and a hot key (1/3 of rows)."""
    rng = random.Random(count)
    tokens = [*"aAbBéEZ '\\\n%😀", "${x}", "' OR '1' = '1"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(count)]
    keys = [
        (rng.choice([text] * 9 + [None]), rng.choice([None, -1, 1, 1]))
        for text in texts
    ]
    return keys + [("hot", n) for n in range(count // 2)]


@pytest.fixture(params=["", "COLLATE NOCASE", "COLLATE NOCASE.NOACCENT"])
def run_on_items(request):
    """Yield a SQL runner over a view of edge-case keys, parametrized by collation."""
    with duckdb.connect() as connection:
        connection.register(
            "raw_items", create_arrow_table(ITEMS_SCHEMA, make_edge_case_keys(2000))
        )
        columns = f"order_id {request.param} AS order_id, order_item_id"
        connection.sql(f"CREATE VIEW items AS SELECT {columns} FROM raw_items")
        yield lambda sql: connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize("width", [1, 2])
def test_each_row_matches_exactly_one_partition_predicate(run_on_items, width):
    key_columns = KEY_COLUMNS[:width]
    rng = random.Random(width)
    keys = collect_tuples(
        run_on_items(f"SELECT {', '.join(key_columns)} FROM items ORDER BY ALL")
    )
    for num_bounds in (0, 1, 2, 40):
        bounds = (
            keys[index] for index in sorted(rng.choices(range(len(keys)), k=num_bounds))
        )
        predicates = build_partition_predicates(
            key_columns, [bound for bound in bounds if None not in bound]
        )
        match_count_sql = " + ".join(
            f"(({predicate}) IS TRUE)::INT" for predicate in predicates
        )
        assert collect_tuples(
            run_on_items(f"SELECT DISTINCT {match_count_sql} FROM items")
        ) == [(1,)]


def test_partitioned_read_fetches_each_row_once_and_splits_hot_key(
    spark, run_on_items, monkeypatch
):
    partitions = []

    def fake_jdbc(_reader, _url, table, predicates, properties):
        partitions[:] = [
            run_on_items(f"FROM {table} WHERE {predicate}")
            for predicate in predicates or [True]
        ]
        return union_all(map(spark.createDataFrame, partitions))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = read_partitioned(
        JdbcDatabase(spark, "jdbc:example"),
        "items",
        KEY_COLUMNS,
        KEY_COLUMNS,
        portions=15,
    )
    assert_same_rows(df, make_edge_case_keys(2000))
    assert (
        sum("hot" in partition["order_id"].to_pylist() for partition in partitions) >= 5
    )


def test_control_totals_match_source(spark, tables):
    totals_df = queries.warehouse_database_extract(spark, tables)
    assert_matches_sql(totals_df, tables, CONTROL_TOTALS_SQL)


def test_control_totals_aggregate_each_column_separately(spark):
    max_long = 2**63 - 1
    df = create_df(
        spark,
        "name string, number bigint",
        [("é", max_long), ("é", max_long), (None, -1)],
    )
    totals_df = extract.compute_control_totals({"t": df})
    expected = [("t", "name", 3, 1, 1, 4), ("t", "number", 3, 0, 2, 2 * max_long - 1)]
    assert sorted(collect_tuples(totals_df)) == expected
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", final_plan(totals_df))
    assert grouping_keys and not any("," in key for key in grouping_keys)


def test_extract_matches_source_replaces_atomically_and_feeds_refresh(
    spark, small_tables, tmp_path, monkeypatch
):
    source = tmp_path / "database"
    target = str(tmp_path / "copy")
    rows_by_table = {
        "order_items": [
            (*key, "", None, None, Decimal("0.01")) for key in make_edge_case_keys(2000)
        ],
        "order_reviews": [(2**63 - 1 - n, "é") for n in range(3)],
        "products": [
            (str(n), "", x) for n, x in enumerate([0.0, -0.0, *[float("nan")] * 2])
        ],
    }
    for name in extract.KEYS:
        append_rows(source, name, rows_by_table.get(name, []))
    extracted = extract.extract_sources(
        spark, FolderDatabase(spark, str(source)), target
    )
    for name in rows_by_table:
        assert_same_rows(extracted[name], Tables(spark, str(source))[name])
    assert_matches_sql(
        extract.compute_control_totals(extracted), source, CONTROL_TOTALS_SQL
    )

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="were fetched"
    ):
        patch.setattr(FolderDatabase, "count", lambda *_: 1)
        extract.extract_sources(
            spark, FolderDatabase(spark, small_tables), target, portions=1
        )
    counts = dict(
        collect_tuples(refresh_warehouse(spark, target, str(tmp_path / "warehouse")))
    )
    assert (
        counts["fact_order_items"],
        counts["dim_product"],
        counts["dim_seller"],
    ) == (3000, 4, 0)
