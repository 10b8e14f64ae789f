import pytest

from tests.support import assert_matches_sql, assert_same_rows, create_lines_df
from tidemill.plans.employees import queries, staff
from tidemill.plans.statements import load_sql_statement
from tidemill.sources.store import TableStore

# Synthetic employee records, including deliberately invalid lines.
HEADER = "id,name,department,title,salary,location,hired,rating,years"
VALID_LINES = [
    "1,Ada,Sales,Lead,100000,Elm,2020-01-01,4.5,3",
    " 2 ,Bo,Sales,Clerk,\t9.5e4\xa0,Elm,,.5,+1",
    "99999999999999999999,Ada,sales ,Clerk,1.,,,4,1",
]
INVALID_LINES = [
    "4,Cy,Sales,Clerk,Elm,2020-01-01,4.5,3,1",
    '5,"Dee, Jr",Sales,Clerk,1,Elm,2020-01-01,4.5,3',
    "6,,Sales,Clerk,NaN,Elm,2020-01-01,4.5,3",
    "7,Eve,Sales,Clerk,12d,Elm,2020-01-01,4.5,3",
    "8,Eve,Sales,Clerk,1,Elm,2020-01-01,4.5,3.0",
    "a note",
]
FILE_LINES = [HEADER, *VALID_LINES, "", " \t", HEADER, *INVALID_LINES]


@pytest.mark.parametrize(
    "name", ["department_report", "employee_line_routing", "employee_name_counts"]
)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        getattr(queries, name)(spark, tables),
        tables,
        load_sql_statement("employees", name),
    )


def test_department_report_quarantines_invalid_lines(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    report_df = staff.report_departments(
        create_lines_df(spark, "staff.txt", FILE_LINES), store
    )
    assert_same_rows(report_df, [("Sales", 2, 97_500.0), ("sales ", 1, 1.0)])
    assert_same_rows(
        store.read("invalid_lines").select("line_text"), zip(INVALID_LINES)
    )


def test_names_are_counted_before_validation(spark):
    expected = [("Ada", 2), ("Bo", 1), ("Cy", 1), ('"Dee', 1), ("", 1), ("Eve", 2)]
    assert_same_rows(
        staff.count_names(create_lines_df(spark, "staff.txt", FILE_LINES)), expected
    )


def test_valid_and_invalid_lines_are_written_to_separate_tables(spark, small_tables):
    routed_df = queries.employee_line_routing(spark, small_tables)
    locations_df = routed_df.selectExpr(
        "is_valid", "contains(input_file_name(), '/tables/employees/')"
    )
    assert_same_rows(locations_df.distinct(), [(True, True), (False, False)])
