"""The target after a migration: checks, rollback, attendance and descriptions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from schemashift.operators import reconcile as R
from schemashift.operators.groups import connected_components, group_by_shared_values
from schemashift.plans import runner
from schemashift.plans.attendance import load_attendance
from schemashift.plans.school import SchoolMigration
from schemashift.plans.target import checked_tables, describe_crosswalk, made_up_values, migration_report, roll_back, verify_target
from schemashift.session import new_run_dir
from tests.school_tables import mark, parent, school, student, tables, teacher


def rows(df, *columns) -> set[tuple]:
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def plan(spark, data_root):
    return SchoolMigration(tables(
        spark, data_root,
        school=[
            school("s1", 1, schoolCode=" ", county=None),
            school("s2", 2, type="charter", email="held@school.test"),
            school("s3", 3, isDeleted=True),
        ],
        teacher=[teacher("t1", "s1", email="both@mail.test", phoneNumber="0711 111 111"), teacher("t2", "s3")],
        parent=[parent("p1", "s1", email="both@mail.test", phoneNumber="0711111111", relationship="Dad"), parent("p2", "s1", firstName=None)],
        student=[
            student("a", "s1", parentId="p1"), student("b", "s1", gender="girl", classId=None), student("b", "s1", gender="girl", classId=None),
            student("c", "s3"), student("d", "s1", studentAdmissionNumber=" "),
        ],
        target_schools=[{"id": 7, "name": "Earlier", "email": "held@school.test", "curriculum_id": 77, "level_id": 9, "is_active": True, "is_deleted": True}],
        target_users=[{"id": 70, "email": "x@mail.test", "type": "TEACHER", "school_id": 99}],
    ))


@pytest.fixture(scope="module")
def run_dir(spark, plan):
    folder = new_run_dir(spark, "test-target")
    runner.write_steps(spark, plan, folder, runner.STEPS, "first")
    return folder


def test_only_earlier_rows_break_a_check(spark, plan, run_dir):
    found = verify_target(spark, checked_tables(spark, plan, run_dir))
    assert found.count() == 28
    assert rows(found.where("violations > 0")) == {
        ("users", "reference", "school_id", 1),
        ("schools", "reference", "curriculum_id", 1),
        ("schools", "reference", "level_id", 1),
    }


def test_repeated_values_and_lost_references_are_counted(spark, plan, run_dir):
    found = checked_tables(spark, plan, run_dir)
    found["student_parents"] = spark.createDataFrame([(1, 2), (1, 2), (1, 2), (None, 2)], "student_id long, parent_id long")
    checks = verify_target(spark, found).where("table_name = 'student_parents'")
    assert rows(checks, "kind", "checked", "violations") == {
        ("unique", "student_id,parent_id", 2), ("reference", "student_id", 3), ("reference", "parent_id", 4),
    }


def test_values_without_a_source_are_recorded(plan):
    assert rows(made_up_values(plan)) == {
        ("school", "s1", "government_code", "S1SCH0615", "imputed"),
        ("school", "s1", "county", "Nairobi", "imputed"),
        ("school", "s2", "type", "PRIVATE", "imputed"),
        ("school", "s2", "email", "held+schools2@school.test", "renamed"),
        ("parent", "p1", "email", "both+parent1@mail.test", "renamed"),
        ("parent", "p1", "phone_number", "07111111111", "renamed"),
        ("parent", "p2", "type", "GUARDIAN", "imputed"),
        ("student", "b", "gender", "MALE", "imputed"),
        *((entity, key, field, value, "imputed") for entity, key in (("student", "a"), ("student", "b"))
          for field, value in (("date_of_birth", "2012-01-01"), ("enrollment_date", "2024-06-15"))),
    }


def test_every_migrated_record_is_described(spark, plan, run_dir):
    found = describe_crosswalk(spark, plan, run_dir)
    assert rows(found.drop("target_id")) == {
        ("school", "s1", "s1 School", None, " ", None, None, None),
        ("school", "s2", "s2 School", None, "C2", None, None, None),
        ("teacher", "t1", "t1 Doe", "both@mail.test", None, None, "s1 School", "s1"),
        ("parent", "p1", "p1 Doe", "both@mail.test", None, None, "s1 School", "s1"),
        ("parent", "p2", " Doe", None, None, None, "s1 School", "s1"),
        ("student", "a", "a Doe", None, None, "A-a", "s1 School", "s1"),
        ("student", "b", "b Doe", None, None, "A-b", "s1 School", "s1"),
    }


def test_report_counts_the_whole_target(spark, plan, run_dir):
    stats = R.step_stats(plan.outcomes, ("school", "teacher", "parent", "student"), plan.derive_admins, plan.student_parents)
    rollup = spark.createDataFrame([("s1", 1, 1, 2, 2), ("s2", None, 0, 0, 0)], "s string, curriculum_id int, teachers int, parents int, students int")
    found = {row[:3]: row[3] for row in rows(migration_report(spark, plan, run_dir, stats, rollup))}
    assert found["step", "student", "invalid"] == 1 and found["step", "teacher", "success_rate"] == 50
    assert found["clashes", "users", "email_clashes"] == 1 and found["clashes", "users", "phone_clashes"] == 1
    assert [found["coverage", "schools", m] for m in ("mapped", "with_curriculum", "with_teachers")] == [2, 1, 1]
    # The earlier school is active and deleted.
    assert [found["target", "schools", m] for m in ("total", "active", "deleted")] == [3, 3, 1]
    assert found["target", "TEACHER", "total"] == 2 and found["verdict", "run", "success"] == 0


def test_rollback_removes_the_run_and_nothing_else(spark, plan):
    run_dir = new_run_dir(spark, "test-rollback")
    first = rows(runner.write_run(spark, plan, run_dir, "quarantine"))
    found = {row[0]: row[1:] for row in rows(roll_back(spark, plan.t, run_dir))}
    assert len(found) == 13
    assert found["schools"] == (3, 2, 1) and found["users"] == (8, 7, 1) and found["students"] == (2, 2, 0)
    assert found["curriculums"][1] == 0 and found["class_levels"] == (5, 5, 0)
    assert runner.read_crosswalk(spark, run_dir).isEmpty()
    assert all(removed == 0 for _, _, removed, _ in rows(roll_back(spark, plan.t, run_dir)))
    again = SchoolMigration(plan.t)
    assert rows(runner.write_run(spark, again, run_dir, "quarantine")) == first
    assert runner.read_step_table(spark, run_dir, "schools").count() == 2


def test_rollback_takes_out_merged_rows(spark, plan):
    run_dir = new_run_dir(spark, "test-rollback")
    runner.write_steps(spark, plan, run_dir, ("reference", "schools"), "first")
    merged = runner.target_table(spark, plan.t, run_dir, "schools")
    found = roll_back(spark, dict(plan.t) | {"target_schools": merged}, run_dir).where("table_name = 'schools'")
    assert rows(found) == {("schools", 3, 2, 1)}


def test_attendance_marks(spark, plan, run_dir):
    later, day = dt.datetime(2024, 2, 9), dt.datetime(2023, 11, 1)
    kept = [mark("m1", "a", "t1"), mark("m1", "a", "t1"), mark("m3", "a", "t1", updatedAt=later, status="LATE"), mark("m2", "a", "t1", updatedAt=later)]
    others = [mark("m4", "a", "t1", attendancePeriod="AFTERNOON"), mark("m5", "b", "t1", attendanceDate=day), mark("m6", "c", "t2"), mark("m7", "b", "t2")]
    register = spark.createDataFrame([tuple(r.get(c) for c in plan.t["class_register"].columns) for r in kept + others], plan.t["class_register"].schema)
    found = load_attendance(spark, plan, register, run_dir)
    assert rows(found, "source_id", "outcome") == {
        ("m1", "superseded"), ("m2", "superseded"), ("m3", "migrated"), ("m4", "migrated"),
        ("m5", "migrated"), ("m6", "no_student"), ("m7", "no_teacher"),
    }

    def table(name):
        return runner.read_step_table(spark, run_dir, name, ("attendance",))

    marks = table("attendances")
    assert rows(marks, "source_id", "status") == {("m3", "LATE"), ("m4", "PRESENT"), ("m5", "PRESENT")}
    sessions = marks.join(table("school_class_sessions").withColumnRenamed("id", "session_id"), ["session_id", "date"])
    terms = sessions.join(table("terms").withColumnRenamed("id", "term_id"), "term_id").where("date between start_date and end_date")
    assert rows(terms, "source_id", "term_number") == {("m3", 1), ("m4", 1), ("m5", 3)}
    assert table("school_class_sessions").count() == 2
    # Loading again adds nothing, and a new mark joins the session it belongs to.
    load_attendance(spark, plan, register, run_dir)
    assert table("attendances").count() == 3
    new = register.limit(1).withColumns({"id": F.lit("m8"), "attendancePeriod": F.lit("FULL_DAY")})
    load_attendance(spark, plan, register.unionByName(new), run_dir)
    assert table("attendances").select("id").distinct().count() == 4
    assert table("school_class_sessions").count() == 2 and table("terms").count() == 2


def test_chains_are_one_group(spark):
    links = spark.range(0, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links)
    assert rows(found) == {(i, 0) for i in range(301)}


def test_shared_values_group_people(spark):
    people = [("t:1", "x", None), ("p:2", "x", "7"), ("p:1", "y", "7"), ("t:2", "7", None), ("t:3", None, None)]
    found = group_by_shared_values(spark.createDataFrame(people, "key string, email string, phone string"), "key", ["email", "phone"], "group")
    assert rows(found, "key", "group") == {("t:1", "p:1"), ("p:2", "p:1"), ("p:1", "p:1"), ("t:2", "t:2"), ("t:3", "t:3")}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).isEmpty()
