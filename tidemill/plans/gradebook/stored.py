"""A persistent gradebook that is updated incrementally across runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by_key
from tidemill.operators.frames import union_all
from tidemill.operators.joins import lookup, lookup_by_key, split_by_match
from tidemill.plans.gradebook import records, standings
from tidemill.sources.served import filter_unprocessed_lines
from tidemill.sources.store import Change, Snapshot, TableStore
from tidemill.workspace import materialize, run_concurrently

_BOOK = "gradebook"
_REJECTED = "rejected"
_SERVED = "served_lines"


class Gradebook:
    """Student records stored as CSV with a header, with grade arrays serialized as JSON.

    The gradebook, rejected lines and processed line ids are committed atomically, so an
    interrupted run loses no grades and replaying a line is idempotent.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._store = TableStore(spark, target, {_BOOK: "csv", _REJECTED: "csv"})

    def load(self) -> DataFrame:
        """Load each student's last saved id, class, name, grades, average and letter grade."""
        return _load_gradebook(self._store.snapshot())

    def rejected_lines(self) -> DataFrame:
        """Return the rejected roster and grade lines from all runs, with their reasons."""
        return self._store.read(_REJECTED)

    def update(
        self,
        grade_lines: DataFrame,
        roster_lines: DataFrame | None = None,
        rising_ids: bool = False,
    ) -> DataFrame:
        """Enroll new students and append new grades in one commit; return the saved gradebook.

        Set ``rising_ids`` if line ids never decrease, to avoid rereading earlier lines.
        """
        if roster_lines is None:
            roster_lines = grade_lines.filter("false")
        with self._store.change() as change:
            roster_lines = _get_unprocessed_lines(
                roster_lines, "roster", change, rising_ids
            )
            grade_lines = _get_unprocessed_lines(
                grade_lines, "grade", change, rising_ids
            )
            roster = records.validate_roster(roster_lines)
            grades = records.check_grades(grade_lines)
            students = materialize(
                _merge_with_stored_students(
                    records.get_enrolled_students(roster), change
                )
            )
            accepted = split_by_match(
                records.filter_valid_grades(grades), students, "student_id"
            ).passed
            processed_lines = union_all([roster_lines, grade_lines]).select(
                "line_kind", "line_id"
            )
            run_concurrently(
                self._store.spark,
                partial(
                    _save_gradebook,
                    records.graded_students(students, accepted).drop("line_id"),
                    change,
                ),
                partial(
                    change.append,
                    _REJECTED,
                    records.rejected_lines(roster, grades, students),
                ),
                partial(change.append, _SERVED, processed_lines),
            )
        return self.load()

    def remove(self, requests: DataFrame) -> DataFrame:
        """Delete students as if the requests (``line_id``, ``student_id``) ran sequentially.

        Returns each request with its ``outcome``. Successful requests also include the student's
        class, along with its ``students_left`` and ``class_average`` after all removals.
        """
        requests = requests.select("line_id", "student_id")
        first_requests = requests.groupBy("student_id").agg(
            F.min("line_id").alias("line_id")
        )
        with self._store.change() as change:
            gradebook = _load_gradebook(change)
            enrolled = gradebook.select("student_id", "class_name")
            removals = materialize(first_requests.join(enrolled, "student_id"))
            _save_gradebook(gradebook.join(removals, "student_id", "left_anti"), change)
        students_left = F.zeroifnull("students").alias("students_left")
        class_stats = lookup(
            removals, standings.class_averages(_load_gradebook(change)), "class_name"
        )
        class_stats = class_stats.select(
            "line_id", "class_name", students_left, "class_average"
        )
        outcome = F.when(F.isnull("students_left"), "not_found").otherwise("removed")
        return requests.join(class_stats, "line_id", "left").select(
            "line_id", "student_id", outcome.alias("outcome"), *class_stats.columns[1:]
        )

    def find(self, searches: DataFrame) -> DataFrame:
        """Return the search count and student record per ``student_id``, aliased ``wanted_id``."""
        search_counts = count_by_key(searches, ["student_id"], "searches")
        return lookup_by_key(search_counts, self.load(), "student_id").select(
            F.col("student_id").alias("wanted_id"),
            *(
                "searches",
                "found",
                "class_name",
                "student_name",
                "grades",
                "average",
                "letter",
            ),
        )


def _load_gradebook(snapshot: Snapshot) -> DataFrame:
    return snapshot[_BOOK].withColumn("grades", F.from_json("grades", "array<int>"))


def _save_gradebook(book: DataFrame, change: Change) -> None:
    change.replace(_BOOK, book.withColumn("grades", F.to_json("grades")))


def _get_unprocessed_lines(
    lines: DataFrame, line_kind: str, change: Change, rising_ids: bool
) -> DataFrame:
    def read_processed_lines() -> DataFrame:
        return change[_SERVED].filter(F.col("line_kind") == line_kind)

    new_lines = filter_unprocessed_lines(
        lines, read_processed_lines, change.marks, f"last_{line_kind}_line", rising_ids
    )
    return new_lines.withColumn("line_kind", F.lit(line_kind))


def _merge_with_stored_students(enrolled: DataFrame, change: Change) -> DataFrame:
    """Union the stored students with newly enrolled students whose id is not already stored."""
    if _BOOK not in change:
        return enrolled
    stored = (
        _load_gradebook(change)
        .drop("average", "letter")
        .withColumnRenamed("grades", "saved_grades")
    )
    return union_all([stored, enrolled.join(stored, "student_id", "left_anti")])
