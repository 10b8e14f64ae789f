"""Employee jobs over the ``employees`` folder of the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.frames import route, union_all
from tidemill.plans.employees import staff
from tidemill.sources.landing import read_landed_lines
from tidemill.sources.store import TableStore
from tidemill.workspace import new_scratch_path

_FOLDER = "employees"


def department_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report headcount and mean salary per department, writing invalid lines to a separate table."""
    store = TableStore(spark, new_scratch_path(spark, "departments"))
    return staff.report_departments(read_landed_lines(spark, tables, _FOLDER), store)


def employee_line_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Write typed valid records and invalid lines to separate tables and return their union."""
    outputs = route(
        staff.validate_lines(read_landed_lines(spark, tables, _FOLDER)),
        F.col("is_valid"),
    )
    store = TableStore(spark, new_scratch_path(spark, "employee-routing"))
    return union_all(store.deliver(outputs, "employees", "invalid_lines"))


def employee_name_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each employee name before validation."""
    return staff.count_names(read_landed_lines(spark, tables, _FOLDER))
