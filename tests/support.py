"""Helpers for building small tables and for comparing results."""

import math
import random
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.sources.landing import LINE_SCHEMA
from tidemill.sources.tables import SCHEMAS

ARRIVAL_TIME = datetime(2025, 6, 2, 9, 30)


def create_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def evaluate(
    spark: SparkSession, column_fn, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in order."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(df.value)).collect()]


def create_lines_df(
    spark: SparkSession, file_name: str, lines: Iterable[str]
) -> DataFrame:
    """Build a DataFrame of one landing file's lines, with ``line_id`` equal to ``line_no``."""
    rows = [
        (n, file_name, ARRIVAL_TIME, n, text) for n, text in enumerate(lines, start=1)
    ]
    return create_df(spark, LINE_SCHEMA, rows)


def append_rows(folder: Path, table_name: str, rows: Iterable) -> None:
    """Append the rows to a table in ``folder`` as a single Parquet file."""
    append_parquet_file(
        folder, table_name, create_arrow_table(SCHEMAS[table_name], rows)
    )


def append_parquet_file(folder: Path, table_name: str, table: pa.Table) -> None:
    target = Path(folder) / f"{table_name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, target / f"{uuid.uuid4().hex}.parquet")


def split_into_batches(
    folder: str, table_name: str, num_batches: int
) -> list[pa.Table]:
    """Shuffle a sample table deterministically and split it into batches."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    table = table.take(random.Random(0).sample(range(len(table)), len(table)))
    batch_size = math.ceil(len(table) / num_batches)
    return [
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    ]


def uncommit_last_batch(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing a batch."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, folder: str | Path, sql: str, ordered=False
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(folder, sql)
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(collect_tuples(actual), collect_tuples(expected), ordered)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order unless ``ordered``."""
    actual, expected = (
        collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else list(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive (AQE) physical plan as a string."""
    return executed_plan(df).toString().split("== Initial Plan ==")[0]


def executed_plan(df: DataFrame):
    """Run the query and return the root of its physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def bytes_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write, disk spill and output bytes of its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages = map(scala_sc.statusStore().lastStageAttempt, retained_stage_ids)
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )


def walk_plan(node) -> Iterator:
    """Yield a physical plan node and its descendants, including those inside AQE query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from walk_plan(node.plan())
    elif node.nodeName() == "ReusedExchange":
        yield from walk_plan(node.child())
    for index in range(node.children().size()):
        yield from walk_plan(node.children().apply(index))


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
