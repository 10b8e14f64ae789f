from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    ARRIVAL_TIME,
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    create_df,
    create_lines_df,
)
from tidemill.plans.gradebook import queries, records
from tidemill.plans.gradebook.stored import Gradebook
from tidemill.plans.statements import load_sql_statement
from tidemill.sources.filesystem import Folder

QUERIES = [
    "gradebook_update",
    "gradebook_rejected_lines",
    "student_ranking",
    "class_averages",
    "grade_distribution",
    "class_best_and_worst",
]

# Synthetic student records, including deliberately invalid lines.
FILES = {
    ("rosters", "a.csv"): [
        "Ada,s1,[100]",
        '"Bo, Jr ", s2 ,"[ 60 ,060]"',
        "Cy,s3,[ ]",
        "X,s4,[101]",
    ],
    ("rosters", "b.csv"): [
        "Late,s1,[1]",
        'Dee,s5,"[80,80,80,80,80,80,80,81]"',
        'Y,s6,"[1,]"',
    ],
    ("rosters", "c.csv"): ["Eve,S1,[]", " ,s7,[1]", "Z,,[1]", "Z,s8"],
    ("grades", "g.csv"): [
        "s2, 60",
        "s1,101",
        "s1,-1",
        "s1,9.5",
        "s4,50",
        "s1",
        "s1,1,1",
    ],
}


@pytest.fixture(scope="module")
def school(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("school")
    lines = [
        (*path_parts, ARRIVAL_TIME, line_no, text)
        for path_parts, texts in FILES.items()
        for line_no, text in enumerate(["header", *texts], start=1)
    ]
    append_rows(
        tables_dir,
        "landing_lines",
        [(line_id, *line) for line_id, line in enumerate(lines)],
    )
    return str(tables_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        getattr(queries, name)(spark, tables),
        tables,
        load_sql_statement("gradebook", name),
    )


def test_only_valid_lines_are_saved_to_gradebook(spark, school):
    expected = [
        ("s1", "a.csv", "Ada", [100], Decimal("100.00"), "A"),
        ("s2", "a.csv", "Bo, Jr", [60, 60, 60], Decimal("60.00"), "D"),
        ("s3", "a.csv", "Cy", [], None, None),
        ("s5", "b.csv", "Dee", [80] * 7 + [81], Decimal("80.13"), "B"),
        ("S1", "c.csv", "Eve", [], None, None),
    ]
    assert_same_rows(queries.gradebook_update(spark, school), expected)
    rejected_df = queries.gradebook_rejected_lines(spark, school)
    assert_matches_sql(
        rejected_df, school, load_sql_statement("gradebook", "gradebook_rejected_lines")
    )


def test_class_average_weights_students_equally(spark, school):
    expected = [
        ("a.csv", 3, 2, 80),
        ("b.csv", 1, 1, Decimal("80.13")),
        ("c.csv", 1, 0, None),
    ]
    assert_same_rows(queries.class_averages(spark, school), expected)


def test_grade_distribution_avoids_collect_list(spark, school):
    assert "collect_list" not in final_plan(queries.grade_distribution(spark, school))


def test_update_resumes_from_saved_state_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    graded_students_spy = Mock(wraps=records.graded_students)
    monkeypatch.setattr(records, "graded_students", graded_students_spy)
    grades = ["header", '"s,1",50', "nobody,1", ",2", '"s,1",70', "s2,90"]
    roster = ["header", '"Zoë ""Z"", Jr","s,1",[100]', "Bo,s2,[]", 'Late,"s,1",[0]']
    Gradebook(spark, tmp_path).update(
        create_lines_df(spark, "g", grades[:4]), create_lines_df(spark, "a", roster[:2])
    )
    assert_same_rows(
        graded_students_spy.call_args.args[1].select("student_id"), [("s,1",)]
    )

    gradebook = Gradebook(spark, tmp_path)
    next_batch = (
        create_lines_df(spark, "g", grades),
        create_lines_df(spark, "a", roster),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "publish_text", None)
        gradebook.update(*next_batch)
    expected = [("s,1", 'Zoë "Z", Jr', [100, 50, 70], "C"), ("s2", "Bo", [90], "A")]
    for _ in range(2):
        assert_same_rows(
            gradebook.update(*next_batch).drop("class_name", "average"), expected
        )
    reasons_df = gradebook.rejected_lines().select("reason")
    assert_same_rows(
        reasons_df, [("unknown_student",), ("unknown_student",), ("repeated_id",)]
    )


def test_update_reads_only_lines_above_high_water_mark(spark, tmp_path, monkeypatch):
    check_grades_spy = Mock(wraps=records.check_grades)
    monkeypatch.setattr(records, "check_grades", check_grades_spy)
    gradebook = Gradebook(spark, tmp_path / "book")
    landing_path = str(tmp_path / "landed")
    grades_df = create_lines_df(spark, "g", ["header", "s1,50", "s1,70"])
    for batch_filter in ("line_id <= 2", "line_id = 3"):
        grades_df.filter(batch_filter).write.parquet(landing_path, mode="append")
        roster_df = create_lines_df(spark, "a", ["header", "Ada,s1,[]"])
        saved_df = gradebook.update(
            spark.read.parquet(landing_path), roster_df, rising_ids=True
        )
    plan = final_plan(check_grades_spy.call_args.args[0])
    assert "GreaterThan(line_id,2)" in plan and "Join" not in plan
    assert saved_df.first().grades == [50, 70]

    late_df = create_lines_df(spark, "g", ["header", "s1,90"]).withColumn(
        "line_id", -F.col("line_id")
    )
    assert gradebook.update(grades_df.union(late_df)).first().grades == [50, 70, 90]


def test_bulk_student_removal_and_lookup(spark, tmp_path):
    gradebook = Gradebook(spark, tmp_path)
    roster = ["header", "Ada,s1,[90]", "Bo,s2,[61]", "Cy,s3,[]", "Other Ada,s1,[1]"]
    gradebook.update(
        create_lines_df(spark, "g", []), create_lines_df(spark, "a", roster)
    )
    requests_df = create_df(
        spark, "line_id long, student_id string", enumerate(["s1", "S2", "s1", ""])
    )
    not_found = [
        (n, student_id, "not_found", None, None, None)
        for n, student_id in [(1, "S2"), (2, "s1"), (3, "")]
    ]
    assert_same_rows(
        gradebook.remove(requests_df), [(0, "s1", "removed", "a", 2, 61), *not_found]
    )

    actual_df = gradebook.find(
        create_df(spark, "student_id string", zip(["s1", "s3", "s3", "s2"]))
    )
    expected = [
        ("s1", 1, False, None, None, None, None, None),
        ("s2", 1, True, "a", "Bo", [61], 61, "D"),
        ("s3", 2, True, "a", "Cy", [], None, None),
    ]
    assert_same_rows(actual_df, expected)


def test_class_reports_handle_ties_and_letter_grade_boundaries(spark, tmp_path):
    classes = {"a": ["Ada,1,[90]", "Bo,2,[60]", "Cy,3,[90]", "Dee,4,[60]", "Eve,5,[]"]}
    classes["b"] = ['Fay,6,"[59,60]"']
    lines = [(name, text) for name, texts in classes.items() for text in texts]
    rows = [
        (n, "rosters", name, ARRIVAL_TIME, 2, text)
        for n, (name, text) in enumerate(lines)
    ]
    append_rows(tmp_path, "landing_lines", rows)

    ranks = [
        ("a", 1, "Ada"),
        ("a", 2, "Cy"),
        ("a", 3, "Bo"),
        ("a", 4, "Dee"),
        ("b", 1, "Fay"),
    ]
    assert_same_rows(
        queries.student_ranking(spark, tmp_path).drop("student_id", "average"), ranks
    )
    counts = [("a", *grade_count) for grade_count in zip("ABCDF", [2, 0, 0, 2, 0])]
    counts += [("b", *grade_count) for grade_count in zip("ABCDF", [0, 0, 0, 0, 1])]
    assert_same_rows(queries.grade_distribution(spark, tmp_path), counts)
    fay = ("6", "Fay", Decimal("59.50"))
    best_and_worst = [("a", "1", "Ada", 90, "2", "Bo", 60), ("b", *fay, *fay)]
    assert_same_rows(queries.class_best_and_worst(spark, tmp_path), best_and_worst)
