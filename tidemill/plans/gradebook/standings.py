"""Per-class reports on student averages. Ties are broken by roster order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import rounded_mean
from tidemill.operators.ordering import number_within
from tidemill.plans.gradebook.records import AVERAGE_TYPE, FAILING_LETTER, LETTER_BOUNDS


def rank_students(students: DataFrame) -> DataFrame:
    """Rank graded students per class by descending average. Large classes span multiple tasks."""
    output_columns = ("student_id", "student_name", "average")
    graded = students.select("class_name", "line_id", *output_columns).dropna(
        subset="average"
    )
    ranked = number_within(
        graded, ["class_name"], [F.desc("average"), "line_id"], "class_rank"
    )
    return ranked.select("class_name", F.col("class_rank").cast("int"), *output_columns)


def class_averages(students: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the student averages for each class."""
    return students.groupBy("class_name").agg(
        F.count("*").alias("students"),
        F.count("average").alias("graded_students"),
        rounded_mean("average", 2).cast(AVERAGE_TYPE).alias("class_average"),
    )


def grade_distribution(students: DataFrame) -> DataFrame:
    """Count students by class and letter grade, including zero counts."""
    letters = (*LETTER_BOUNDS, FAILING_LETTER)
    count_exprs = (
        F.count_if(F.col("letter") == letter).alias(letter) for letter in letters
    )
    class_counts = students.groupBy("class_name").agg(*count_exprs)
    return class_counts.unpivot("class_name", letters, "letter", "students")


def get_top_and_bottom_students(students: DataFrame) -> DataFrame:
    """Return the graded students with the highest and lowest average in each class."""

    def select_first_student(sort_key: Column, label: str) -> Column:
        output_columns = ("student_id", "student_name", "average")
        student = F.struct(
            *(F.col(name).alias(f"{label}_{name}") for name in output_columns)
        )
        return F.min_by(student, F.struct(sort_key, "line_id")).alias(label)

    average = F.col("average")
    by_class = students.dropna(subset="average").groupBy("class_name")
    extremes = by_class.agg(
        select_first_student(-average, "top"), select_first_student(average, "lowest")
    )
    return extremes.select("class_name", "top.*", "lowest.*")
