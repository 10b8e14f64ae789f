import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    ARRIVAL_TIME,
    append_parquet_file,
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    split_into_batches,
    final_plan,
    uncommit_last_batch,
    create_lines_df,
    run_sql,
    collect_tuples,
)
from tidemill.plans.orders import flows, queries, validation
from tidemill.plans.orders.buyers import frequent_buyers
from tidemill.plans.orders.files import OrderFileIngestor
from tidemill.plans.orders.totals import DailySales, FileAudit
from tidemill.plans.statements import load_sql_statement
from tidemill.sources.filesystem import Folder
from tidemill.sources.landing import read_landed_lines, stream_landed_lines
from tidemill.sources.store import TableStore
from tidemill.streaming.topics import FolderTopic

QUERIES = [
    "order_feed_schema_check",
    "order_feed_rule_check",
    "order_feed_timestamps",
    "order_stream_publish",
    "order_stream_consume",
    "order_stream_to_dated_folders",
    "order_stream_quarantine",
    "order_stream_file_audit",
    "order_stream_daily_sales",
    "order_stream_dedupe",
]

# This customer and the invalid variants of the order below are synthetic test data.
VALID_ORDER = {
    "order_id": "1",
    "customer_name": "Ada Vale",
    "email": "ada@shop.example",
    "product": '"Shelf 24"", oak"',
    "quantity": "2",
    "price": "59",
    "order_date": "2025-06-01",
    "shipping_address": "1 Mill Lane\\",
    "status": "shipped",
}


def order(**overrides):
    return ",".join({**VALID_ORDER, **overrides}.values())


def sql(name):
    return load_sql_statement("orders", name)


def feed(spark, source):
    return stream_landed_lines(spark, str(source), "order_feed")


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, tables, name):
    assert_matches_sql(getattr(queries, name)(spark, tables), tables, sql(name))


def test_validation_reports_failure_stage_and_reasons(spark):
    cases = {
        order(): (None, []),
        order(customer_name="  ", email="@no.user", quantity="50000", order_date="?"): (
            None,
            [],
        ),
        order(status='"shipped'): (None, []),
        "": ("schema", ["field_count"]),
        order() + ",": ("schema", ["field_count"]),
        order(product='"cut off'): ("schema", ["field_count"]),
        order(email='""', quantity="two"): ("schema", ["missing_field"]),
        order(quantity="two"): ("schema", ["bad_number"]),
        order(quantity="2147483648"): ("schema", ["bad_number"]),
        order(price="NaN"): ("schema", ["bad_number"]),
        order(quantity="-3"): ("rules", ["quantity"]),
        order(email="a.b@c"): ("rules", ["email"]),
        order(email="a@@b.c", price="0"): ("rules", ["email", "price"]),
        order(customer_name="N/A", status="canceled"): (
            "rules",
            ["customer_name", "status"],
        ),
    }
    validated_df = validation.validate(create_lines_df(spark, "orders.csv", cases))
    actual = collect_tuples(validated_df.select("line_text", "stage", "reasons"))
    assert {text: (stage, reasons) for text, stage, reasons in actual} == cases


def test_order_serializes_to_compact_json_with_unquoted_numbers(spark):
    orders_df = validation.accepted_orders(
        create_lines_df(spark, "orders.csv", ["header", order()])
    )
    assert collect_tuples(orders_df.select(flows.serialize_order()))[0][0] == (
        '{"order_id":1,"customer_name":"Ada Vale","email":"ada@shop.example",'
        r'"product":"Shelf 24\", oak","quantity":2,"price":59.0,"order_date":"2025-06-01",'
        r'"shipping_address":"1 Mill Lane\\","status":"shipped"}'
    )


def test_validation_pushes_down_filter_and_parses_each_line_once(spark, small_tables):
    plan = final_plan(
        validation.accepted_orders(read_landed_lines(spark, small_tables, "order_feed"))
    )
    assert "EqualTo(folder,order_feed)" in plan
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


def test_producer_and_consumer_resume_without_loss_or_duplicates(
    spark, small_tables, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    target = tmp_path / "dated"
    topic = FolderTopic(spark, tmp_path / "topic")
    store = TableStore(spark, tmp_path / "producer")
    first_batch, second_batch = split_into_batches(small_tables, "landing_lines", 2)

    append_parquet_file(source, "landing_lines", first_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", None)
        flows.start_producer(feed(spark, source), topic, store).awaitTermination()
    assert topic.messages().count() > 0 and not store.snapshot()
    flows.start_consumer(topic, str(target)).awaitTermination()
    uncommit_last_batch(target / "_checkpoint")

    append_parquet_file(source, "landing_lines", second_batch)
    flows.start_producer(feed(spark, source), topic, store).awaitTermination()
    flows.start_consumer(topic, str(target)).awaitTermination()

    stored_df = flows.read_stored_orders(spark, str(target))
    assert_matches_sql(stored_df, small_tables, sql("order_stream_to_dated_folders"))
    assert_matches_sql(
        store.read(flows.QUARANTINE), small_tables, sql("order_stream_quarantine")
    )
    part_file = next(target.glob("year=2025/month=0?/day=??/part-*"))
    assert list(json.loads(part_file.read_text().splitlines()[0])) == list(VALID_ORDER)


def test_polling_producer_ingests_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    ingestor = OrderFileIngestor(
        spark, tmp_path / "in", tmp_path / "state", min_age=timedelta(0)
    )
    topic = FolderTopic(spark, tmp_path / "topic")
    store = TableStore(spark, tmp_path / "state")
    with flows.start_polling_producer(
        ingestor, topic, store, timedelta(milliseconds=50)
    ) as producer:
        producer.catch_up()
        (tmp_path / "in" / "a.csv").write_text(f"header\n{order()}\njunk\n")
        producer.catch_up()
        producer.catch_up()
    assert (topic.messages().count(), store.read(flows.QUARANTINE).count()) == (1, 1)
    assert store.snapshot().version == 2


def test_feed_without_valid_orders_stores_no_rows(spark, tmp_path):
    append_rows(
        tmp_path, "landing_lines", [(1, "order_feed", "a.csv", ARRIVAL_TIME, 2, "junk")]
    )
    assert queries.order_stream_to_dated_folders(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("totals", "name"),
    [(FileAudit, "order_stream_file_audit"), (DailySales, "order_stream_daily_sales")],
)
def test_totals_do_not_double_count_after_restart(
    spark, small_tables, tmp_path, totals, name
):
    source = tmp_path / "source"
    target = tmp_path / "totals"
    for batch in split_into_batches(small_tables, "landing_lines", 2):
        append_parquet_file(source, "landing_lines", batch)
        totals(spark, target).follow(feed(spark, source)).awaitTermination()
        uncommit_last_batch(target / "checkpoint")
    assert_matches_sql(totals(spark, target).read(), small_tables, sql(name))


def test_late_order_rewrites_only_its_month_partition(spark, tmp_path):
    sales = DailySales(spark, tmp_path / "totals")

    def ingest_orders(*order_dates):
        lines = [
            (0, "order_feed", "a.csv", ARRIVAL_TIME, 2, order(order_date=day))
            for day in order_dates
        ]
        append_rows(tmp_path, "landing_lines", lines)
        query = sales.follow(feed(spark, tmp_path))
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0], set(sales.read().inputFiles())

    _, files_before = ingest_orders("2025-04-01", "2025-04-02", "2025-05-01", "soon")
    state_metrics, files_after = ingest_orders("2025-04-01T11:00:00")
    assert (
        state_metrics["numRowsUpdated"],
        len(files_before),
        len(files_before & files_after),
    ) == (1, 3, 2)
    ingest_orders("never")
    counts_df = sales.read().orderBy("order_day").select("order_lines")
    assert collect_tuples(counts_df) == [(2,), (2,), (1,), (1,)]


def test_validation_routes_each_line_to_exactly_one_table_across_batches(
    spark, small_tables, tmp_path
):
    for batch in split_into_batches(small_tables, "landing_lines", 3):
        append_parquet_file(tmp_path, "landing_lines", batch)
    store = TableStore(spark, tmp_path / "triage")
    lines_df = stream_landed_lines(spark, str(tmp_path), "order_feed", batch_bytes=1)
    flows.start_validation(lines_df, store).awaitTermination()
    accepted_df, rejected_df = (
        df.select("line_id") for df in store.snapshot().values()
    )
    assert store.snapshot().version == 3
    expected_ids = run_sql(small_tables, sql("checked_lines")).select(["line_id"])
    assert_same_rows(accepted_df.union(rejected_df), expected_ids)


def test_dedupe_survives_restart_and_far_future_arrival_without_data_loss(
    spark, tmp_path
):
    target = str(tmp_path / "distinct")

    def ingest_and_count(offset_days, *texts):
        arrival_time = ARRIVAL_TIME + timedelta(days=offset_days)
        lines = [(0, "order_feed", "a.csv", arrival_time, 2, text) for text in texts]
        append_rows(tmp_path, "landing_lines", lines)
        query = flows.start_dedupe(feed(spark, tmp_path), target)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
        return flows.read_deduplicated_orders(spark, target).count()

    assert ingest_and_count(0, order(), order()) == 1
    assert ingest_and_count(9000, order()) == 2
    assert ingest_and_count(0, order(), order(quantity="3")) == 3
    assert ingest_and_count(2, order()) == 4
    partition_df = spark.read.parquet(f"{target}/table").filter(
        F.col("arrival_date") == ARRIVAL_TIME.date()
    )
    assert (
        partition_df.count() == 2
        and "PartitionFilters: [isnotnull(arrival_date" in final_plan(partition_df)
    )

    # Corrupt another date's partition so the next batch fails if it reads those files.
    for file in (tmp_path / "distinct/table/arrival_date=2025-06-04").rglob(
        "*.parquet"
    ):
        file.write_bytes(b"ruined")
    append_rows(
        tmp_path,
        "landing_lines",
        [(0, "order_feed", "a.csv", ARRIVAL_TIME, 2, order())],
    )
    flows.start_dedupe(feed(spark, tmp_path), target).awaitTermination()


def test_dedupe_recovers_from_partially_written_batch(
    spark, small_tables, tmp_path, monkeypatch
):
    original_rename = Folder.rename
    allowed_renames = iter(range(2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Folder,
            "rename",
            lambda *args: (next(allowed_renames), original_rename(*args)),
        )
        flows.start_dedupe(feed(spark, small_tables), str(tmp_path)).awaitTermination()
    partial_df = flows.read_deduplicated_orders(spark, str(tmp_path))
    assert partial_df.select("arrival_date").distinct().count() == 2
    flows.start_dedupe(feed(spark, small_tables), str(tmp_path)).awaitTermination()
    actual_df = flows.read_deduplicated_orders(spark, str(tmp_path))
    assert_matches_sql(actual_df, small_tables, sql("order_stream_dedupe"))


def test_dedupe_matches_sql_with_out_of_order_files_small_batches_and_restart(
    spark, tables, tmp_path
):
    target = tmp_path / "distinct"
    batches = split_into_batches(tables, "landing_lines", 6)
    for batch_group in (batches[:3], batches[3:]):
        for batch in batch_group:
            append_parquet_file(tmp_path, "landing_lines", batch)
        lines_df = stream_landed_lines(
            spark, str(tmp_path), "order_feed", batch_bytes=1
        )
        flows.start_dedupe(lines_df, str(target)).awaitTermination()
        uncommit_last_batch(target / "checkpoint")
    assert len(list((target / "checkpoint/offsets").glob("[0-9]*"))) == 6
    actual_df = flows.read_deduplicated_orders(spark, str(target))
    assert_matches_sql(actual_df, tables, sql("order_stream_dedupe"))


@pytest.mark.parametrize(
    ("name", "passes", "table"),
    [
        ("order_feed_schema_check", "reason IS NULL", "/tables/orders/"),
        ("order_feed_rule_check", "passed", "/tables/passing_orders/"),
    ],
)
def test_check_writes_valid_and_invalid_rows_to_separate_tables(
    spark, small_tables, name, passes, table
):
    result_df = getattr(queries, name)(spark, small_tables)
    routing_df = result_df.select(
        F.expr(passes), F.input_file_name().contains(table)
    ).distinct()
    assert_same_rows(routing_df, [(True, True), (False, False)])


def test_large_price_serializes_to_shortest_representation(spark):
    lines_df = create_lines_df(
        spark, "orders.csv", ["header", order(price="2" + "0" * 23)]
    )
    [(message,)] = collect_tuples(
        validation.accepted_orders(lines_df).select(flows.serialize_order())
    )
    assert '"quantity":2,"price":2.0E23,"order_date"' in message


def test_frequent_buyer_estimates_are_within_error_bounds(spark, tables):
    exact_counts = Counter(run_sql(tables, sql("accepted_orders"))["email"].to_pylist())
    total = exact_counts.total()
    actual = collect_tuples(queries.approx_frequent_buyers(spark, tables))
    assert {email for email, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for email, estimate, line_count in actual:
        assert exact_counts[email] >= 0.004 * total and line_count == total
        assert estimate == pytest.approx(exact_counts[email], abs=0.0005 * total)


def test_frequent_buyers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    email = (
        F.when(bucket < 5, "frequent")
        .when(bucket < 8, "occasional")
        .otherwise(F.hex("id"))
    )
    orders_df = spark.range(10**6).withColumn("email", email)
    [(buyer_email, estimate, total)] = collect_tuples(frequent_buyers(orders_df))
    assert (buyer_email, total) == ("frequent", 10**6) and estimate == pytest.approx(
        5000, abs=500
    )
