"""Parse and validate roster and grade lines, and combine them into student records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.choices import bucketize, first_match
from tidemill.functions.numbers import rounded_ratio
from tidemill.functions.text import full_match
from tidemill.operators.aggregates import first_per_key
from tidemill.operators.fields import csv_fields, with_fields
from tidemill.operators.frames import evaluate_once, union_all
from tidemill.operators.joins import split_by_match

# Minimum average for each letter grade; anything lower is a failing grade.
LETTER_BOUNDS = {"A": 90, "B": 80, "C": 70, "D": 60}
FAILING_LETTER = "F"

AVERAGE_TYPE = "decimal(5,2)"

_GRADE_PATTERN = "0*(?:100|[0-9]{1,2})(?![0-9])"
_GRADE_LIST_PATTERN = rf"\[ *+(?:{_GRADE_PATTERN} *+(?:, *+{_GRADE_PATTERN} *+)*+)?\]"


def validate_roster(lines: DataFrame) -> DataFrame:
    """Parse roster lines and add a rejection ``reason``, which is null for valid lines."""
    parsed = _parse_trimmed_fields(lines, "student_name", "student_id", "saved_grades")
    rejection_rules = [
        (F.col("field_count") != 3, "field_count"),
        (F.col("student_name") == "", "missing_name"),
        (F.col("student_id") == "", "missing_id"),
        (~full_match(F.col("saved_grades"), _GRADE_LIST_PATTERN), "bad_grade_list"),
    ]
    return evaluate_once(
        parsed.withColumn("reason", first_match(rejection_rules)),
        "student_id",
        "reason",
    )


def check_grades(lines: DataFrame) -> DataFrame:
    """Parse grade lines and add a rejection ``reason``, which is null for valid lines."""
    parsed = _parse_trimmed_fields(lines, "student_id", "grade")
    rejection_rules = [
        (F.col("field_count") != 2, "field_count"),
        (~full_match(F.col("grade"), _GRADE_PATTERN), "bad_grade"),
    ]
    return evaluate_once(
        parsed.withColumn("reason", first_match(rejection_rules)),
        "student_id",
        "reason",
    )


def _parse_trimmed_fields(lines: DataFrame, *names: str) -> DataFrame:
    parsed = with_fields(
        lines.filter(F.col("line_no") != 1), csv_fields(F.col("line_text")), names
    )
    return parsed.withColumns({name: F.trim(name) for name in names})


def get_enrolled_students(roster: DataFrame) -> DataFrame:
    """Deduplicate the valid roster lines by student id, keeping the first line for each."""
    saved_grades = F.regexp_extract_all("saved_grades", F.lit("[0-9]+"), 0).cast(
        "array<int>"
    )
    valid_rows = roster.filter(F.isnull("reason")).select(
        "student_id",
        F.col("file_name").alias("class_name"),
        "student_name",
        saved_grades.alias("saved_grades"),
        "line_id",
    )
    return first_per_key(valid_rows, ["student_id"], "line_id")


def filter_valid_grades(grades: DataFrame) -> DataFrame:
    """Return the grade lines that passed validation, with ``grade`` as an integer from 0 to 100."""
    valid_rows = grades.filter(F.isnull("reason"))
    return valid_rows.select("student_id", "line_id", F.col("grade").cast("int"))


def graded_students(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Add each student's ``grades`` (saved grades first), ``average`` and ``letter``.

    The average is computed from a sum and a count rather than from the array, so Spark can
    prune the ``collect_list`` aggregation when the caller does not select ``grades``.
    """
    new_grades = grades.groupBy("student_id").agg(
        F.sort_array(F.collect_list(F.struct("line_id", "grade")))["grade"].alias(
            "new_grades"
        ),
        F.sum("grade").alias("new_sum"),
        F.count("*").alias("new_count"),
    )
    grade_sum = F.aggregate(
        "saved_grades", F.zeroifnull("new_sum"), lambda acc, grade: acc + grade
    )
    grade_count = F.size("saved_grades") + F.zeroifnull("new_count")
    student_averages = students.join(new_grades, "student_id", "left").select(
        "student_id",
        "class_name",
        "student_name",
        "line_id",
        F.concat("saved_grades", F.coalesce("new_grades", F.array())).alias("grades"),
        rounded_ratio(grade_sum, grade_count, 2).cast(AVERAGE_TYPE).alias("average"),
    )
    return student_averages.withColumn("letter", letter(F.col("average")))


def letter(average: Column) -> Column:
    """Map an average to its letter grade, or to null if the student has no grades."""
    return F.when(
        average.isNotNull(), bucketize(average, LETTER_BOUNDS, FAILING_LETTER)
    )


def rejected_lines(
    roster: DataFrame, grades: DataFrame, students: DataFrame
) -> DataFrame:
    """Return invalid lines, duplicate roster entries and unmatched grades, each with a reason."""
    is_valid = F.isnull("reason")
    duplicate_students = roster.filter(is_valid).join(students, "line_id", "left_anti")
    unmatched_grades = split_by_match(
        grades.filter(is_valid), students, "student_id"
    ).failed
    rejected = [
        ("roster", roster.filter(~is_valid)),
        ("roster", duplicate_students.withColumn("reason", F.lit("repeated_id"))),
        ("grade", grades.filter(~is_valid)),
        ("grade", unmatched_grades.withColumn("reason", F.lit("unknown_student"))),
    ]
    return union_all(
        df.select(
            "line_id",
            F.lit(line_kind).alias("line_kind"),
            "file_name",
            "reason",
            "line_text",
        )
        for line_kind, df in rejected
    )
