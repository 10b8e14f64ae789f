"""Command-line interface with one subcommand per job.

Each command is a function below. Its positional parameters become the command's arguments, and
its keyword-only parameters become options. Durations are given in seconds.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill import plans
from tidemill.operators.frames import literal_table
from tidemill.operators.profile import PROFILE_SCHEMA
from tidemill.plans.articles import extraction, search
from tidemill.plans.cafe import conversion, repair
from tidemill.plans.customers.dimension import CustomerDimension
from tidemill.plans.customers.extracts import stage_initial_file
from tidemill.plans.employees import staff
from tidemill.plans.gradebook.stored import Gradebook
from tidemill.plans.ingest.cleaning import DATABASE_COLUMNS
from tidemill.plans.ingest.jobs import SalesIngest
from tidemill.plans.orders import flows
from tidemill.plans.orders.files import OrderFileIngestor
from tidemill.plans.tracker import changes
from tidemill.plans.tracker.model import RESOURCES
from tidemill.plans.tracker.stored import Tracker
from tidemill.plans.warehouse import extract, loads, refresh
from tidemill.plans.warehouse.reports import REPORTS
from tidemill.session import build_session
from tidemill.sources.csv_files import read_text_csv
from tidemill.sources.database import JdbcTable, ParquetTable
from tidemill.sources.intake import MIN_AGE, STORED, FileIntake
from tidemill.sources.landing import read_file_lines
from tidemill.sources.portions import FolderDatabase, JdbcDatabase
from tidemill.sources.store import TableStore
from tidemill.streaming.batches import interval
from tidemill.streaming.topics import FolderTopic, KafkaTopic, Topic

_MAX_DISPLAY_ROWS = 50
_RUN_ONCE = timedelta(0)
_ANY = -1
_CONVERTERS = {
    date: date.fromisoformat,
    timedelta: lambda text: timedelta(seconds=float(text)),
}


def extract_sources(
    spark: SparkSession,
    database: str,
    target: str,
    *,
    portions: int = extract.NUM_PARTITIONS,
) -> None:
    """Extract the operational tables from a JDBC URL or a folder and show control totals."""
    source = (JdbcDatabase if database.startswith("jdbc:") else FolderDatabase)(
        spark, database
    )
    _show(
        extract.compute_control_totals(
            extract.extract_sources(spark, source, target, portions)
        )
    )


def refresh_warehouse(
    spark: SparkSession, source: str, target: str, *, buckets: int = 0
) -> None:
    """Rebuild the star schema from an extract or a folder of operational tables."""
    _show(refresh.refresh_warehouse(spark, source, target, buckets))


def extend_warehouse(
    spark: SparkSession, source: str, load_no: int, target: str, *, buckets: int = 0
) -> None:
    """Incrementally load one period's operational tables into the star schema."""
    _show(
        loads.run_incremental_load(
            spark, extract.open_sources(spark, source), target, load_no, buckets
        )
    )


def report(
    spark: SparkSession,
    name: str,
    warehouse: str,
    *,
    year: int = _ANY,
    quarter: int = _ANY,
    days: str = "",
    output: str = "",
) -> None:
    """Run a warehouse report; --days filters it with a SQL predicate on the date dimension."""
    star_schema = refresh.open_warehouse(spark, warehouse)
    period = {"year": year, "quarter": quarter}
    conditions = [
        f"{column} = {value}" for column, value in period.items() if value != _ANY
    ]
    if conditions or days:
        star_schema = star_schema.during(
            " AND ".join([*conditions, f"({days or 'true'})"])
        )
    _show_or_write(_choose(name, REPORTS)(star_schema), output)


def collect_orders(
    spark: SparkSession, files: str, state: str, *, min_age: timedelta = MIN_AGE
) -> None:
    """Poll a folder of order files once, then show any files not stored and the failure log."""
    ingestor = OrderFileIngestor(spark, files, state, min_age)
    ingestor.collect()
    _show(ingestor.account().filter(F.col("outcome") != STORED), ingestor.failures())


def produce_orders(
    spark: SparkSession,
    files: str,
    topic: str,
    state: str,
    *,
    kafka: str = "",
    min_age: timedelta = MIN_AGE,
    every: timedelta = _RUN_ONCE,
) -> None:
    """Validate new order files, publish valid orders and quarantine invalid lines."""
    ingestor = OrderFileIngestor(spark, files, state, min_age)
    store = TableStore(spark, state)
    destination = _open_topic(spark, topic, kafka)
    if every:
        flows.start_polling_producer(
            ingestor, destination, store, every
        ).query.awaitTermination()
    else:
        ingestor.collect_patiently()
        flows.start_producer(ingestor.stream(), destination, store).awaitTermination()


def consume_orders(
    spark: SparkSession,
    topic: str,
    target: str,
    *,
    kafka: str = "",
    every: timedelta = _RUN_ONCE,
) -> None:
    """Consume messages from a topic and write them to date-partitioned folders."""
    trigger = interval(every) if every else None
    flows.start_consumer(
        _open_topic(spark, topic, kafka), target, trigger
    ).awaitTermination()


def ingest_sales(
    spark: SparkSession,
    files: str,
    table: str,
    target: str,
    *,
    jdbc: str = "",
    min_age: timedelta = MIN_AGE,
    every: timedelta = _RUN_ONCE,
) -> None:
    """Ingest new sales files and new rows from a JDBC or Parquet table."""
    if jdbc:
        database = JdbcTable(spark, jdbc, table, DATABASE_COLUMNS, "id")
    else:
        database = ParquetTable(spark, table, "id")
    ingestor = FileIntake(spark, files, f"{target}/intake", "*.{csv,json,txt}", min_age)
    job = SalesIngest(spark, target)
    if every:
        job.follow(ingestor, database, every).query.awaitTermination()
    else:
        ingestor.collect_patiently()
        job.run(ingestor.stream(), database)


def load_customers(spark: SparkSession, file: str, target: str) -> None:
    """Run the initial load of the customer dimension from a CSV file."""
    CustomerDimension(spark, target).load_initial(stage_initial_file(spark, file))


def merge_customers(
    spark: SparkSession,
    file: str,
    load_date: date,
    target: str,
    *,
    skip_unchanged: bool = False,
    min_age: timedelta = MIN_AGE,
) -> None:
    """Merge an update file into the customer dimension and show the audit results."""
    dimension = CustomerDimension(spark, target)
    dimension.merge_file(file, load_date, skip_unchanged, min_age)
    _show(*dimension.audit())


def clean_cafe(spark: SparkSession, file: str, target: str) -> None:
    """Clean a point-of-sale export, write it as CSV and show missing values at each stage."""
    cleaned = repair.clean_export(read_text_csv(spark, file, repair.COLUMNS), target)
    _show(literal_table(spark, cleaned.profile, PROFILE_SCHEMA))


def convert_cafe(spark: SparkSession, file: str, target: str) -> None:
    """Write a point-of-sale export with typed columns, or reject it and show the invalid values."""
    invalid_df = conversion.convert_export(
        read_text_csv(spark, file, repair.COLUMNS), target
    )
    if not invalid_df.isEmpty():
        _show(invalid_df)
        raise SystemExit("The export was refused, and nothing was stored.")


def report_departments(spark: SparkSession, file: str, target: str) -> None:
    """Show headcount and mean salary per department, and store the invalid lines."""
    _show(
        staff.report_departments(
            read_file_lines(spark, file), TableStore(spark, target)
        )
    )


def extract_articles(spark: SparkSession, pages: str, target: str) -> None:
    """Extract articles from a folder of saved HTML pages and write them as CSV."""
    articles = extraction.extract_articles(extraction.read_pages(spark, pages))
    extraction.save_articles(articles, target)


def find_similar(
    spark: SparkSession, articles: str, article_id: int, target: str, *, top: int = 3
) -> None:
    """Show the articles most similar to ARTICLE_ID and store all of its similarity scores."""
    articles_df = extraction.load_articles(spark, articles)
    store = TableStore(spark, target)
    top_df = search.most_similar(
        extraction.filter_with_content(articles_df), article_id, top, store
    )
    ranked_df = top_df.join(
        articles_df, top_df.doc_id == articles_df.article_id
    ).orderBy("similarity_rank")
    _show(ranked_df.select("similarity_rank", "article_id", "title", "score"))


def update_gradebook(
    spark: SparkSession,
    grades: str,
    target: str,
    *,
    rosters: str = "",
    min_age: timedelta = MIN_AGE,
) -> None:
    """Add new grades, and new students from ROSTERS, to the gradebook saved in TARGET."""
    grade_lines = _ingest_lines(spark, grades, f"{target}/intake/grades", min_age)
    roster_lines = (
        _ingest_lines(spark, rosters, f"{target}/intake/rosters", min_age)
        if rosters
        else None
    )
    Gradebook(spark, target).update(grade_lines, roster_lines, rising_ids=True)


def remove_students(spark: SparkSession, ids: str, gradebook: str) -> None:
    """Remove students from a saved gradebook, given a file with one student ID per line."""
    _show(
        Gradebook(spark, gradebook)
        .remove(_read_student_ids(spark, ids))
        .orderBy("line_id")
    )


def find_students(
    spark: SparkSession, ids: str, gradebook: str, *, output: str = ""
) -> None:
    """Look up students in a saved gradebook, given a file with one student ID per line."""
    _show_or_write(
        Gradebook(spark, gradebook).find(_read_student_ids(spark, ids)), output
    )


def replay_tracker(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    first_id: int = 1,
    min_age: timedelta = MIN_AGE,
) -> None:
    """Apply new requests in SOURCE/requests to the exports in SOURCE and show rejection counts."""
    tracker = Tracker(spark, target)
    tracker.load(
        {
            resource: read_file_lines(spark, f"{source}/{resource.name}")
            for resource in RESOURCES
        }
    )
    requests = _ingest_lines(spark, f"{source}/requests", f"{target}/intake", min_age)
    tracker.apply(partial(changes.replay, first_id=first_id), requests, rising_ids=True)
    _show(tracker.rejected_requests().groupBy("method", "resource", "outcome").count())


def locate(spark: SparkSession, target: str, *, unused: bool = False) -> None:
    """List the folders that hold a job's current tables, or those that are no longer used."""
    store = TableStore(spark, target)
    tables = store.snapshot()
    current_folders = (folder for name in tables for folder in tables.folders(name))
    for folder in store.unused_folders() if unused else current_folders:
        print(folder)


def rewrite(spark: SparkSession, target: str, table: str) -> None:
    """Compact a table into a few large files. The job that writes it must be stopped."""
    TableStore(spark, target).rewrite(table)


def query(spark: SparkSession, name: str, tables: str, *, output: str = "") -> None:
    """Run a query over a folder of tables; show the result or write it to a new Parquet folder."""
    _show_or_write(_choose(name, find_queries())(spark, tables), output)


COMMANDS = (
    extract_sources,
    refresh_warehouse,
    extend_warehouse,
    report,
    collect_orders,
    produce_orders,
    consume_orders,
    ingest_sales,
    load_customers,
    merge_customers,
    clean_cafe,
    convert_cafe,
    report_departments,
    extract_articles,
    find_similar,
    update_gradebook,
    remove_students,
    find_students,
    replay_tracker,
    locate,
    rewrite,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="tidemill", description="Run a Tidemill job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        doc = command.__doc__
        _add_parameters(subparsers.add_parser(name, help=doc, description=doc), command)
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.pop("command")(build_session(), **args)


def _add_parameters(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        converter = _CONVERTERS.get(parameter.annotation, parameter.annotation)
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(
                parameter.name, type=converter, metavar=parameter.name.upper()
            )
        elif converter is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(option, type=converter, default=parameter.default)


def find_queries() -> dict[str, Callable]:
    """Return the public functions in each plan package's ``queries`` module, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            module = importlib.import_module(f"{module_info.name}.queries")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries_by_name[name] = function
    return queries_by_name


def _choose(name: str, choices: dict[str, Callable]) -> Callable:
    if name not in choices:
        raise SystemExit(
            f"Unknown name {name!r}. Choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]


def _ingest_lines(
    spark: SparkSession, files: str, state_dir: str, min_age: timedelta
) -> DataFrame:
    ingestor = FileIntake(spark, files, state_dir, min_age=min_age, whole_suffix=None)
    ingestor.collect_patiently()
    return ingestor.lines()


def _read_student_ids(spark: SparkSession, file: str) -> DataFrame:
    return read_file_lines(spark, file).withColumn("student_id", F.trim("line_text"))


def _open_topic(spark: SparkSession, topic: str, kafka_servers: str) -> Topic:
    return (
        KafkaTopic(spark, kafka_servers, topic)
        if kafka_servers
        else FolderTopic(spark, topic)
    )


def _show(*dfs: DataFrame) -> None:
    for df in dfs:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _show_or_write(df: DataFrame, output: str) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)
