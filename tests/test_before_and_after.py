"""Schools that hold a migration back, values it changed, and class streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from schemashift.plans import runner
from schemashift.plans.blocking import blocking_schools
from schemashift.plans.comparison import compare_values
from schemashift.plans.school import SchoolMigration
from schemashift.plans.streams import STEP, load_streams
from schemashift.plans.target import roll_back
from schemashift.session import new_run_dir
from tests.school_tables import mark, parent, school, student, tables, teacher


@pytest.fixture(scope="module")
def plan(spark, data_root):
    moved = student("e", "s1", classId="c2", streamId="blue")
    return SchoolMigration(tables(
        spark, data_root,
        school=[
            school("s1", 1, schoolCode=None, phone="0700000001"), school("bad", 2, schoolName=None, schoolLevel="?"), school("idle", 3, email=None),
            school("gone", 4, isDeleted=True), school("void", 5, isDeleted=None), school("unused", 6, isDeleted=True),
        ],
        teacher=[
            teacher("t1", "s1", email="both@mail.test", phoneNumber="0711 111 111", gender="F"), teacher("t2", "gone"), teacher("t3", ""),
            teacher("t4", None), teacher("t5", "bad", isDeleted=True), teacher("t6", "S1"),
        ],
        parent=[parent("p1", "s1", email="both@mail.test", phoneNumber="none", middleName=" "), parent("p2", "void")],
        student=[
            student("a", "s1", streamId="blue"), student("b", "s1", streamId="blue"), student("b", "s1", streamId="blue"),
            student("c", "s1", streamId=" "), student("d", "s1", streamId="Blue"), moved, student("x", "bad"), student("x", "bad"), student("y", "bad"),
        ],
        class_register=[mark("m1", "x", "t1"), mark("m1", "x", "t1"), mark("m2", "x", "t1"), mark("m3", "y", "t1"), mark("m4", "a", "t1"), mark("m5", "?", "t1")],
    ))


@pytest.fixture(scope="module")
def run_dir(spark, plan):
    folder = new_run_dir(spark, "test-after")
    runner.write_steps(spark, plan, folder, runner.STEPS, "first")
    return folder


def test_schools_that_hold_people_back(plan):
    found = blocking_schools(plan, plan.t["class_register"]).collect()
    assert sorted(tuple(row) for row in found) == [
        ("", "missing", [], 2, 0, 0, 0),
        ("S1", "unknown", [], 1, 0, 0, 0),
        ("bad", "quarantined", ["schoolName", "schoolLevel"], 0, 0, 2, 3),
        ("gone", "deleted", [], 1, 0, 0, 0),
        ("idle", "quarantined", ["email"], 0, 0, 0, 0),
        ("void", "deleted", [], 0, 1, 0, 0),
    ]
    failed = {row.entity: row["count"] for row in plan.outcomes.where("status = 'failed'").groupBy("entity").count().collect()}
    assert failed == {"teacher": sum(row.teachers for row in found), "parent": sum(row.parents for row in found), "student": sum(row.students for row in found)}


def test_fate_of_values(spark, plan, run_dir):
    found = {row[:2]: row[2:] for row in map(tuple, compare_values(spark, plan, run_dir).collect())}
    assert len(found) == 30
    migrated = {"school": 1, "teacher": 1, "parent": 1, "student": 5}
    assert all(sum(counts) == migrated[entity] for (entity, _), counts in found.items())
    kept, altered, added, lost, empty = [tuple(int(i == n) for i in range(5)) for n in range(5)]
    assert found["school", "schoolName"] == kept and found["school", "schoolCode"] == added and found["school", "logo"] == empty
    # The country code is new.
    assert found["school", "phone"] == altered
    assert found["teacher", "phoneNumber"] == kept and found["teacher", "gender"] == lost and found["teacher", "experience"] == empty
    assert found["parent", "email"] == altered and found["parent", "phoneNumber"] == lost and found["parent", "middleName"] == empty
    assert found["student", "studentAdmissionNumber"] == (5, 0, 0, 0, 0)


def test_nothing_migrated_gives_zeros(spark, data_root):
    nothing, folder = SchoolMigration(tables(spark, data_root)), new_run_dir(spark, "test-after")
    runner.write_steps(spark, nothing, folder, runner.STEPS, "first")
    found = compare_values(spark, nothing, folder).collect()
    assert len(found) == 30 and all(tuple(row)[2:] == (0, 0, 0, 0, 0) for row in found)
    assert load_streams(spark, nothing, folder).isEmpty()
    assert blocking_schools(nothing, nothing.t["class_register"]).isEmpty()


def test_students_are_placed_in_streams(spark, plan):
    run_dir = new_run_dir(spark, "test-streams")
    runner.write_steps(spark, plan, run_dir, runner.STEPS, "first")
    c1, c2, year = "Migrated Class - c1", "Migrated Class - c2", "2024/2025"
    expected = [
        ("a", "s1", c1, "blue", 2, year), ("b", "s1", c1, "blue", 2, year), ("c", "s1", c1, None, None, year),
        ("d", "s1", c1, "Blue", 1, year), ("e", "s1", c2, "blue", 1, year),
    ]

    def table(name, steps=STEP):
        return runner.read_step_table(spark, run_dir, name, steps)

    def check(streams: int) -> None:
        assert table("streams").count() == table("streams").select("name", "school_class_id").distinct().count() == streams
        students = table("students", runner.STEPS).select(F.col("id").alias("student_id"), "school_class_id", "stream_id")
        assert students.count() == students.select("student_id").distinct().count() == 5
        histories = table("student_class_histories").where("is_active").select("student_id", "school_class_id", "stream_id")
        assert sorted(map(str, histories.collect())) == sorted(map(str, students.collect()))

    # A second call adds nothing.
    for _ in range(2):
        assert sorted(map(tuple, load_streams(spark, plan, run_dir).collect())) == expected
        check(3)
        assert len(runner.committed_changes(spark, run_dir)) == 1

    # A student who changes class takes the history along.
    classes = table("school_classes", runner.STEPS)
    other = classes.where(F.col("name") == c2).select(F.col("id").alias("_other"))
    first = runner.read_crosswalk(spark, run_dir).where("entity = 'student' and source_id = 'a'").select(F.col("target_id").alias("id"))
    students = table("students", runner.STEPS)
    changed = students.join(first, "id").join(other).withColumn("school_class_id", F.col("_other")).select(*students.columns)
    runner.write_changes(spark, run_dir, {"students": changed})
    places = {row.source_id: (row.class_name, row.stream_students) for row in load_streams(spark, plan, run_dir).collect()}
    assert places["a"] == places["e"] == (c2, 2) and places["b"] == (c1, 1)
    check(3)

    roll_back(spark, plan.t, run_dir)
    assert table("streams") is None and table("student_class_histories") is None
