"""Gradebook jobs that read the ``rosters`` and ``grades`` folders of the landing table."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.gradebook import records, standings
from tidemill.plans.gradebook.stored import Gradebook
from tidemill.sources.landing import read_landed_lines
from tidemill.workspace import new_scratch_path


def _read_validated_lines(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return (
        records.validate_roster(read_landed_lines(spark, tables, "rosters")),
        records.check_grades(read_landed_lines(spark, tables, "grades")),
    )


def _build_students(spark: SparkSession, tables: str) -> DataFrame:
    roster, grades = _read_validated_lines(spark, tables)
    return records.graded_students(
        records.get_enrolled_students(roster), records.filter_valid_grades(grades)
    )


def gradebook_update(spark: SparkSession, tables: str) -> DataFrame:
    """Merge new grades into the rosters, save the gradebook and return the saved table."""
    gradebook = Gradebook(spark, new_scratch_path(spark, "gradebook"))
    return gradebook.update(
        *(read_landed_lines(spark, tables, folder) for folder in ("grades", "rosters"))
    )


def gradebook_rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rejected roster and grade lines with their rejection reasons."""
    roster, grades = _read_validated_lines(spark, tables)
    return records.rejected_lines(roster, grades, records.get_enrolled_students(roster))


def student_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the students in each class by average grade."""
    return standings.rank_students(_build_students(spark, tables))


def class_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean of the student averages for each class."""
    return standings.class_averages(_build_students(spark, tables))


def grade_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count students by class and letter grade."""
    return standings.grade_distribution(_build_students(spark, tables))


def class_best_and_worst(spark: SparkSession, tables: str) -> DataFrame:
    """Return the students with the highest and lowest average in each class."""
    return standings.get_top_and_bottom_students(_build_students(spark, tables))
