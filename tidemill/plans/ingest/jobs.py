"""Resumable jobs that ingest sales into JSON Lines and incrementally copy an append-only table."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.frames import literal_table, union_all
from tidemill.plans.ingest import cleaning, mixed_files
from tidemill.sources.database import PolledTable
from tidemill.sources.intake import FileIntake
from tidemill.sources.store import Change, TableStore
from tidemill.streaming.batches import cached, interval, store_batches
from tidemill.streaming.polling import PollingQuery, with_heartbeat
from tidemill.workspace import materialize, run_concurrently

_HIGH_WATER_MARK = "highest_id"
_FILE_SOURCE_FILTER = "source_type = 'file'"


class SalesIngest:
    """Write cleaned sales as JSON Lines, routing rejected records to a failures table.

    Sales, failures, the file stream offset and the database high-water mark are committed
    atomically, so an interrupted run neither loses nor duplicates records.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._store = TableStore(
            spark, target, formats={"sales": "json", "failures": "json"}
        )

    def run(self, lines: DataFrame, database: PolledTable) -> None:
        """Ingest all new data from a stream of file lines and the database, blocking until done."""
        poll = partial(self._poll, database)
        store_batches(with_heartbeat(lines), self._store, poll).awaitTermination()

    def follow(
        self,
        file_source: FileIntake | DataFrame,
        database: PolledTable,
        every: timedelta,
    ) -> PollingQuery:
        """Start a query that polls both sources until stopped. Output is readable while it runs.

        ``file_source`` is either an externally populated stream of lines or a ``FileIntake``.
        Files that the ingestor discovers in one poll are stored by the next.
        """
        ingestor = file_source if isinstance(file_source, FileIntake) else None

        def poll(batch: DataFrame, change: Change) -> None:
            self._poll(database, batch, change)
            if ingestor:
                ingestor.collect()

        lines = with_heartbeat(ingestor.stream() if ingestor else file_source)
        return PollingQuery(store_batches(lines, self._store, poll, interval(every)))

    def sales(self) -> DataFrame:
        """Return all sales stored so far."""
        if snapshot := self._store.snapshot():
            return snapshot["sales"]
        return literal_table(self._store.spark, [], cleaning.SALE_SCHEMA)

    def failures(self) -> DataFrame:
        """Return malformed lines and incomplete records, with ``problem`` and raw ``content``."""
        return self._store.read("failures")

    def _poll(self, database: PolledTable, lines: DataFrame, change: Change) -> None:
        db_rows = _poll_new_rows(database, change)
        if db_rows is not None or "sales" not in change or not lines.isEmpty():
            self._ingest(lines, db_rows, change)

    def _ingest(
        self, lines: DataFrame, db_rows: DataFrame | None, change: Change
    ) -> None:
        with cached(mixed_files.parse_lines(lines)) as parsed:
            normalized = cleaning.normalize_file_records(
                mixed_files.file_records(parsed)
            )
            if db_rows is not None:
                normalized = normalized.unionByName(
                    cleaning.normalize_database_rows(db_rows)
                )
            raw_record = F.struct(*cleaning.RAW_COLUMNS)
            cleaned = cleaning.clean_sales(normalized.withColumn("raw", raw_record))
            sales = _drop_stored_duplicates(
                materialize(cleaning.deduplicate_complete_sales(cleaned)), change
            )
            digests = sales.filter(_FILE_SOURCE_FILTER).select(
                "record_id", _hash_sale()
            )
            run_concurrently(
                self._store.spark,
                lambda: change.append("sales", sales),
                lambda: change.append("digests", digests),
                lambda: change.append(
                    "failures", _build_failure_records(parsed, cleaned)
                ),
            )


def _poll_new_rows(database: PolledTable, change: Change) -> DataFrame | None:
    """Fetch rows above the high-water mark. The new mark is saved only when ``change`` commits."""
    increment = database.poll(change.marks.get(_HIGH_WATER_MARK))
    if increment is None:
        return None
    change.marks[_HIGH_WATER_MARK] = increment.mark
    return increment.rows


def _hash_sale() -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*cleaning.SALE_COLUMNS)), 256)).alias(
        "digest"
    )


def _drop_stored_duplicates(sales: DataFrame, change: Change) -> DataFrame:
    """Drop sales already stored from a file that spans multiple batches or was redelivered.

    Only digests within the batch's file name range are read, so very few are scanned when
    file names contain the export timestamp.
    """
    if "digests" not in change:
        return sales
    file_name_range = (
        sales.filter(_FILE_SOURCE_FILTER)
        .agg(F.min("record_id"), F.max("record_id"))
        .first()
    )
    stored_digests = change["digests"].filter(
        F.col("record_id").between(*file_name_range)
    )
    new_sales = sales.select("*", _hash_sale()).join(
        stored_digests, "digest", "left_anti"
    )
    return materialize(new_sales.drop("digest"))


def _build_failure_records(parsed: DataFrame, cleaned: DataFrame) -> DataFrame:
    malformed = mixed_files.unreadable_lines(parsed).select(
        F.col("file_format").alias("source_format"),
        F.col("file_name").alias("record_id"),
        F.lit("unreadable").alias("problem"),
        F.col("line_text").alias("content"),
    )
    incomplete = cleaned.filter(F.size("missing_columns") > 0).select(
        "source_format",
        "record_id",
        F.lit("incomplete").alias("problem"),
        F.to_json("raw").alias("content"),
        "missing_columns",
    )
    return union_all([malformed, incomplete])


class IncrementalTableCopy:
    """A stored copy of an append-only table, updated incrementally on each poll."""

    def __init__(self, spark: SparkSession, target: str):
        self._store = TableStore(spark, target)

    def poll(self, table: PolledTable) -> None:
        """Append rows above the high-water mark, tagged with ``poll_no``, and advance the mark."""
        with self._store.change() as change:
            poll_no = change.marks["polls"] = change.marks.get("polls", 0) + 1
            if (new_rows := _poll_new_rows(table, change)) is not None:
                change.append("rows", new_rows.withColumn("poll_no", F.lit(poll_no)))

    def read(self) -> DataFrame | None:
        """Return the rows copied so far, or None if no poll has found any."""
        return self._store.snapshot().get("rows")
