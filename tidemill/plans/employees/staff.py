"""Parse, validate and aggregate the employee file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import INTEGER, SCIENTIFIC
from tidemill.functions.text import WHITE_SPACE, is_blank
from tidemill.operators.aggregates import count_by_key
from tidemill.operators.fields import split_unquoted_fields, with_fields
from tidemill.operators.frames import Routed, evaluate_once, route
from tidemill.sources.store import TableStore
from tidemill.workspace import run_concurrently

FIELDS = (
    "emp_id",
    "employee_name",
    "department",
    "job_title",
    "salary",
    "work_location",
    "hire_date",
    "performance_rating",
    "years_exp",
)

# Validation regex and Spark SQL type for each numeric field.
_NUMERIC_FIELDS = {
    "emp_id": (INTEGER, "bigint"),
    "salary": (SCIENTIFIC, "double"),
    "performance_rating": (SCIENTIFIC, "double"),
    "years_exp": (INTEGER, "int"),
}


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and all copies of the header (first line); split the rest into fields."""
    text = F.col("line_text")
    header = lines.agg(F.min_by(text, "line_id")).scalar()
    records = lines.filter((text != header) & ~is_blank(text)).select(
        "line_id", "line_text"
    )
    return with_fields(records, split_unquoted_fields(text, ","), FIELDS)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with an ``is_valid`` flag and its typed fields (null if invalid).

    A valid line has nine fields and well-formed numeric values, optionally padded with whitespace.
    """
    numeric_text = {
        name: F.regexp_extract(
            name, rf"\A{WHITE_SPACE}*+({pattern}){WHITE_SPACE}*+\z", 1
        )
        for name, (pattern, _) in _NUMERIC_FIELDS.items()
    }
    is_valid = (F.col("field_count") == len(FIELDS)) & ~F.array_contains(
        F.array(*_NUMERIC_FIELDS), ""
    )
    validated = (
        filter_data_lines(lines)
        .withColumns(numeric_text)
        .withColumn("is_valid", is_valid)
    )
    casts = {
        name: F.col(name).try_cast(data_type)
        for name, (_, data_type) in _NUMERIC_FIELDS.items()
    }
    fields = (
        F.when(F.col("is_valid"), casts.get(name, F.col(name))).alias(name)
        for name in FIELDS
    )
    return evaluate_once(validated, "is_valid").select(
        "line_id", "line_text", "field_count", "is_valid", *fields
    )


def split_by_validity(lines: DataFrame) -> Routed:
    """Split the input into typed employee records and invalid lines."""
    valid, invalid = route(validate_lines(lines), F.col("is_valid"))
    return Routed(valid.select("line_id", *FIELDS), invalid.drop("is_valid", *FIELDS))


def count_names(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each employee name across both valid and invalid lines."""
    lines_with_name = filter_data_lines(lines).filter(F.col("line_text").contains(","))
    return count_by_key(lines_with_name, ["employee_name"], "occurrences")


def summarize_departments(employees: DataFrame) -> DataFrame:
    """Compute headcount and unrounded mean salary per department."""
    return employees.groupBy("department").agg(
        F.count("*").alias("employee_count"), F.avg("salary").alias("avg_salary")
    )


def report_departments(lines: DataFrame, store: TableStore) -> DataFrame:
    """Write the ``departments`` summary and the excluded ``invalid_lines``; return the summary."""
    employees, invalid = split_by_validity(lines)
    with store.change() as txn:
        summary, _ = run_concurrently(
            store.spark,
            lambda: txn.replace("departments", summarize_departments(employees)),
            lambda: txn.replace("invalid_lines", invalid),
        )
    return summary
