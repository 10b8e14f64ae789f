"""Exactly-once ingestion of lines from incoming text files, however the producer writes them.

Spark's file stream source reads a file as soon as it appears and never revisits it. This module
waits until a file has been unmodified for a minimum age, and tracks progress in a state table:

- A file is new if it is not in the state table, regardless of its modification time.
- If a file has been appended to, only the new lines are ingested. Earlier lines are read to verify
  their digest, but are not sorted, shuffled or stored again.
- A file whose earlier lines have changed is treated as replaced and is reingested in full.
- An unterminated last line may be partial, so it waits several times as long. If it is extended
  after being ingested, only the remainder is ingested, under the same line number.
- A file that cannot be read completely yields no lines and does not block other files. Later polls
  retry it, and once retries are exhausted it is skipped until it changes. Compressed files count
  as unreadable.

Line ids increase monotonically, so jobs can use them to track what they have processed. Source
files are never moved or modified. Each poll lists the folder once, and each of its batches
(deliveries) opens its own files by path.
"""

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.dates import utc_time
from tidemill.operators.frames import literal_table, record_table, union_all
from tidemill.session import clone_session
from tidemill.sources import splits
from tidemill.sources.filesystem import Folder, load_files
from tidemill.sources.landing import LINE_COLUMNS, LINE_SCHEMA, get_source_file_name
from tidemill.sources.store import Change, Snapshot, TableStore
from tidemill.sources.tables import BATCH_BYTES

MIN_AGE = timedelta(seconds=10)
# An unterminated last line is deferred for this multiple of the minimum age.
PARTIAL_LINE_AGE_FACTOR = 6
MAX_RETRIES = 3
# Maximum files per batch. Larger backlogs are ingested in several batches.
FILES_PER_DELIVERY = 10_000
# Estimated cost of opening a file when packing partitions. Spark's default caps a task at 32 files.
_OPEN_COST = "128k"

# Ingestion outcomes for the latest version of a file.
STORED = "stored"
LAST_LINE_WAITING = "last_line_waiting"
RETRYING = "retrying"
FAILED = "failed"

_PATH_NOT_FOUND = "PATH_NOT_FOUND"
_FILES, _FAILURES = "files", "failures"
_SCHEMAS = {
    # ``open_bytes`` is the length of the last ingested line, if that line was unterminated.
    _FILES: """file_path string, file_name string, version string, outcome string, attempts int,
        lines bigint, digest bigint, open_bytes int""",
    _FAILURES: "file_name string, attempts int, outcome string, error string",
}

log = logging.getLogger(__name__)


class FileIntake:
    """Incrementally ingests lines from the files under ``source`` whose names match ``pattern``.

    Large files are split across tasks. The exception is a file whose name ends in ``whole_suffix``,
    which is ingested as a single line regardless of any line breaks in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        root: str,
        pattern: str = "*",
        min_age: timedelta = MIN_AGE,
        whole_suffix: str | None = ".json",
        retries: int = MAX_RETRIES,
    ):
        self._spark = self._reading = spark
        self._source = str(source)
        self._pattern = pattern
        self._min_age = min_age
        self._whole_suffix = whole_suffix
        self._retries = retries
        self._store = TableStore(spark, root)
        self._lines = Folder(spark, self._store.folder.path("lines"))
        self._lines.create()

    def collect(self, now: datetime | None = None) -> bool:
        """Try once to ingest each file that is old enough. Return whether any data was too new."""
        now = now or datetime.now(UTC)
        file_cutoff, line_cutoff = (
            (now - factor * self._min_age).timestamp() * 1000
            for factor in (1, PARTIAL_LINE_AGE_FACTOR)
        )

        def is_ready(file: Row) -> bool:
            return file.changed <= (
                line_cutoff if file.outcome == LAST_LINE_WAITING else file_cutoff
            )

        self._reading = _create_small_file_session(self._spark)
        self._publish()
        has_pending, cursor = False, None
        while True:
            with closing(self._pages(cursor)) as pages:
                for page in pages:
                    ready = list(filter(is_ready, page))
                    with self._store.change() as change:
                        outcomes = (
                            self._take(ready, line_cutoff, change) if ready else set()
                        )
                    if outcomes is None:
                        break
                    self._publish()
                    has_pending |= (
                        len(ready) < len(page) or LAST_LINE_WAITING in outcomes
                    )
                    cursor = page[-1]
                else:
                    return has_pending

    def collect_patiently(self) -> None:
        """Run a one-off ingestion that also waits for recent files, unless they keep changing."""
        for factor in (0, 1, PARTIAL_LINE_AGE_FACTOR - 1):
            time.sleep(factor * self._min_age.total_seconds())
            if not self.collect():
                return
        log.warning("Files in %s are still being written, and were left.", self._source)

    def lines(self) -> DataFrame:
        """Return all lines ingested so far."""
        reader = self._spark.read.schema(LINE_SCHEMA)
        return reader.parquet(self._lines.uri, recursiveFileLookup=True)

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Return a streaming DataFrame of all lines ingested so far and in the future."""
        reader = self._spark.readStream.schema(LINE_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self._lines.uri, recursiveFileLookup=True)

    def files(self) -> DataFrame:
        """Return each tracked ``file_name`` with its last version's ``outcome`` and ``attempts``."""
        state_df = self._table(self._store.snapshot(), _FILES)
        return state_df.select("file_name", "outcome", "attempts")

    def failures(self) -> DataFrame:
        """Return each failure's ``file_name``, ``attempts`` so far, ``outcome`` and ``error``."""
        return self._table(self._store.snapshot(), _FAILURES)

    def _table(self, snapshot: Snapshot, name: str) -> DataFrame:
        return (
            snapshot[name]
            if name in snapshot
            else literal_table(self._spark, [], _SCHEMAS[name])
        )

    def _lister(self) -> DataFrameReader:
        return self._reading.read.format("binaryFile").option(
            "ignoreMissingFiles", True
        )

    def _listing(self) -> DataFrame:
        """List the non-empty source files without opening them."""
        listing_df = self._lister().load(self._source, pathGlobFilter=self._pattern)
        return listing_df.filter("length > 0").select(
            "_metadata.file_path",
            get_source_file_name().alias("file_name"),
            _build_file_version().alias("version"),
            F.unix_millis("modificationTime").alias("changed"),
            F.col("length").alias("size"),
            self._is_whole().alias("is_whole"),
        )

    def _unsettled(self, snapshot: Snapshot) -> DataFrame:
        """Return the pending files (new, modified or unfinished), joined with their saved state."""
        state_df = (
            self._table(snapshot, _FILES)
            .drop("file_name")
            .withColumnRenamed("version", "seen")
        )
        is_unchanged = F.col("version") == F.col("seen")
        status_columns = {
            name: F.when(is_unchanged, F.col(name)) for name in ("outcome", "attempts")
        }
        files_df = (
            self._listing()
            .join(state_df, "file_path", "left")
            .withColumns(status_columns)
        )
        is_finished = F.col("outcome").isin(STORED, FAILED).eqNullSafe(True)
        return files_df.filter(~is_finished).fillna(0, ["attempts", "lines"])

    def _pages(self, cursor: Row | None) -> Iterator[list[Row]]:
        """Yield batches of pending files after ``cursor``, oldest first, from a single listing."""
        pending_df = self._unsettled(self._store.snapshot()).persist()
        try:
            while page := _get_oldest_files_after(pending_df, cursor):
                yield page
                if len(page) < FILES_PER_DELIVERY:
                    return
                cursor = page[-1]
        finally:
            pending_df.unpersist()

    def _have_changed(self, files: Sequence[Row]) -> bool:
        try:
            listing_df = load_files(self._lister(), (file.file_path for file in files))
        except AnalysisException as error:
            if error.getCondition() != _PATH_NOT_FOUND:
                raise
            return True
        current_versions = {
            version for (version,) in listing_df.select(_build_file_version()).collect()
        }
        return any(file.version not in current_versions for file in files)

    def _take(
        self, files: Sequence[Row], line_cutoff: float, change: Change
    ) -> set[str] | None:
        """Stage the new lines in a hidden folder, and commit its name together with the file state.

        Return the files' outcomes, or None if the batch is discarded because a file changed
        concurrently.
        """
        errors = {}
        while True:
            readable = [file for file in files if file.version not in errors]
            try:
                records, marks = self._deliver(
                    readable, line_cutoff, errors, change.marks
                )
                break
            except AnalysisException as error:
                if error.getCondition() != _PATH_NOT_FOUND:
                    raise
                return None
            except Py4JJavaError as error:
                # Spark skips most unreadable files, but a permission error fails the job.
                message = (error.java_exception.getMessage() or "").replace(
                    ":///", ":/"
                )
                failed_files = [
                    file for file in readable if f"{file.file_path}. " in message
                ]
                if not failed_files:
                    raise
                errors |= {file.version: message for file in failed_files}

        if self._have_changed(files):
            return None
        if marks:
            staged_df = self._spark.read.parquet(
                self._lines.path(f"{marks['draft']}/part-*")
            )
            if staged_df.count() != marks["last_id"] - change.marks.get("last_id", 0):
                raise OSError(
                    f"A file in {self._source} could be read once, but not again."
                )
        change.marks |= marks
        failures = [
            self._failure(file, errors) for file in files if file.version in errors
        ]
        if failures:
            failures_df = record_table(self._spark, failures, _SCHEMAS[_FAILURES])
            change.append(_FAILURES, failures_df.coalesce(1))
        updates_df = record_table(self._spark, records + failures, _SCHEMAS[_FILES])
        unchanged_df = self._table(change, _FILES).join(
            updates_df, "file_path", "left_anti"
        )
        change.replace(_FILES, unchanged_df.unionByName(updates_df).hint("rebalance"))
        return {record["outcome"] for record in records + failures}

    def _failure(self, file: Row, errors: Mapping[str, str]) -> dict:
        outcome = RETRYING if file.attempts < self._retries else FAILED
        error = errors[file.version]
        log.warning("Try %d at %s failed: %s", file.attempts + 1, file.file_path, error)
        return file.asDict() | {
            "outcome": outcome,
            "attempts": file.attempts + 1,
            "error": error,
        }

    def _deliver(
        self,
        files: Sequence[Row],
        line_cutoff: float,
        errors: dict[str, str],
        marks: Mapping,
    ) -> tuple[list[dict], dict]:
        """Stage the new lines, update ``errors``, and return the state records and new marks."""
        if not files:
            return [], {}
        lines_df = self._placed(files)
        summaries = splits.summarise(lines_df)
        for file in files:
            summary = summaries.get(file.version, splits.ScannedFile(file.version, []))
            if not (summary.lines and summary.is_complete(file.size)):
                errors[file.version] = (
                    f"It gave {summary.bytes_read} bytes instead of {file.size}."
                )
        files = [file for file in files if file.version not in errors]
        offsets = _find_resume_offsets(
            lines_df, [(summaries[f.version], f) for f in files if f.lines]
        )

        records, last_id = [], marks.get("last_id", 0)
        for file in files:
            record = _record(
                file, summaries[file.version], offsets.get(file.version), line_cutoff
            )
            records.append(record | {"id_shift": last_id + 1 - record["first_line"]})
            last_id += max(0, record["last_line"] + 1 - record["first_line"])
        if last_id == marks.get("last_id", 0):
            return records, {}
        new_df = _select_new_lines(
            lines_df, [(summaries[record["version"]], record) for record in records]
        )
        temp_name = self._lines.draft_rows(new_df)
        batch_id = marks.get("delivery", 0) + 1
        return records, {"last_id": last_id, "draft": temp_name, "delivery": batch_id}

    def _placed(self, files: Sequence[Row]) -> DataFrame:
        def read_lines(is_whole: bool) -> DataFrame:
            urls = [file.file_path for file in files if file.is_whole == is_whole]
            return splits.to_lines_with_splits(
                self._scan(urls, is_whole), _build_file_version(), is_whole
            )

        return union_all(map(read_lines, sorted({file.is_whole for file in files})))

    def _scan(self, urls: list[str], is_whole: bool) -> DataFrame:
        """Read the files as text. An unreadable file yields truncated output, not an error."""
        reader = self._reading.read.options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        reader = (
            reader.format("text").option("wholetext", is_whole).option("lineSep", "\n")
        )
        return load_files(reader, urls)

    def _is_whole(self) -> Column:
        return F.endswith("_metadata.file_name", F.lit(self._whole_suffix)).eqNullSafe(
            True
        )

    def _publish(self) -> None:
        """Publish the last committed batch, even if an interrupted run left it staged."""
        marks = self._store.snapshot().marks
        if "draft" in marks and self._lines.exists(marks["draft"]):
            self._lines.rename(marks["draft"], f"{marks['delivery']:010d}")


def _create_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned to list and read many small files per task."""
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": _OPEN_COST,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }
    return clone_session(spark, settings)


def _get_oldest_files_after(files_df: DataFrame, cursor: Row | None) -> list[Row]:
    if cursor:
        tiebreaker = (F.col("changed") == cursor.changed) & (
            F.col("version") > cursor.version
        )
        files_df = files_df.filter((F.col("changed") > cursor.changed) | tiebreaker)
    return files_df.orderBy("changed", "version").head(FILES_PER_DELIVERY)


def _build_file_version() -> Column:
    modified_at = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_at)


def _find_resume_offsets(
    lines_df: DataFrame, files: Sequence[tuple[splits.ScannedFile, Row]]
) -> dict[str, int]:
    """Return the line to resume from for each file version whose ingested prefix is unchanged."""
    if not files:
        return {}
    file_states = [(summary, file.asDict()) for summary, file in files]
    numbered_df = splits.with_line_numbers(
        lines_df, file_states, "lines bigint, digest bigint, open_bytes int"
    )
    text = F.col("line_text").cast("binary")
    ingested_bytes = F.col("open_bytes")
    is_extended = (F.col("line_no") == F.col("lines")) & (
        F.octet_length(text) > ingested_bytes
    )
    ingested_text = F.when(is_extended, F.substring(text, 1, ingested_bytes)).otherwise(
        text
    )
    prefixes = numbered_df.filter("line_no <= lines").groupBy(
        "version", "lines", "digest"
    )
    digests_df = prefixes.agg(
        splits.aggregate_line_digest(ingested_text).alias("found"),
        F.count_if(is_extended).alias("reopened"),
    )
    offsets_df = digests_df.filter("found = digest").selectExpr(
        "version", "lines + 1 - reopened"
    )
    return dict(offsets_df.collect())


def _record(
    file: Row, summary: splits.ScannedFile, first_line: int | None, line_cutoff: float
) -> dict:
    """Build a scanned file's new state record, with the line range to ingest and bytes to skip."""
    is_unterminated = summary.is_open(file.size) and not file.is_whole
    defer_last_line = is_unterminated and file.changed > line_cutoff
    record = file.asDict() | {
        "outcome": LAST_LINE_WAITING if defer_last_line else STORED,
        "attempts": file.attempts + (file.outcome != LAST_LINE_WAITING),
        "first_line": first_line or 1,
        "last_line": summary.lines - defer_last_line,
        "skipped": file.open_bytes if first_line == file.lines else 0,
    }
    if first_line and record["last_line"] < file.lines:
        return record
    open_bytes = summary.last_bytes if is_unterminated and not defer_last_line else None
    progress = {
        "lines": record["last_line"],
        "digest": summary.digest(with_last=not defer_last_line),
    }
    return record | progress | {"open_bytes": open_bytes}


def _select_new_lines(
    lines_df: DataFrame, files: Sequence[tuple[splits.ScannedFile, dict]]
) -> DataFrame:
    schema = """file_name string, changed bigint, id_shift bigint, first_line bigint,
        last_line bigint, skipped int"""
    numbered_df = splits.with_line_numbers(lines_df, files, schema)
    line_no = F.col("line_no")
    skip_bytes = F.when(line_no == F.col("first_line"), F.col("skipped")).otherwise(0)
    columns = {
        "line_id": line_no + F.col("id_shift"),
        "arrived_at": utc_time(F.timestamp_millis("changed")),
        "line_text": F.substr(F.col("line_text").cast("binary"), skip_bytes + 1).cast(
            "string"
        ),
    }
    new_df = numbered_df.filter("line_no BETWEEN first_line AND last_line")
    return new_df.withColumns(columns).select(*LINE_COLUMNS)
