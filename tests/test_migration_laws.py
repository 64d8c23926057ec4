"""Laws a school migration must keep, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from schemashift.plans import runner
from schemashift.plans.school import SchoolMigration
from schemashift.sources.tables import SOURCE_TABLES, TARGET_TABLES, read_tables
from tests.school_tables import parent, school, student, tables, teacher


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def plan(request, spark, data_root):
    tables = read_tables(spark, os.path.join(data_root, request.param), SOURCE_TABLES + TARGET_TABLES)
    return SchoolMigration(tables)


def test_outcomes_cover_every_active_row_once(plan):
    t = plan.t
    out = {(r.entity): r.n for r in plan.outcomes.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).collect()}
    distinct = plan.outcomes.select("entity", "source_id").distinct().count()
    assert distinct == plan.outcomes.count()
    for entity in ("school", "teacher", "parent", "student"):
        active = t[entity].where(F.col("isDeleted") == F.lit(False)).select("id").distinct().count()
        assert out.get(entity, 0) == active
    statuses = {r.status for r in plan.outcomes.select("status").distinct().collect()}
    assert statuses <= {"migrated", "invalid", "failed"}


def test_crosswalk_keys_are_unique_and_fresh(plan):
    cw = plan.build_crosswalk
    assert cw.select("entity", "source_id").distinct().count() == cw.count()
    schools = cw.where(F.col("entity") == "school")
    users = cw.where(F.col("entity") != "school")
    assert schools.select("target_id").distinct().count() == schools.count()
    assert users.select("target_id").distinct().count() == users.count()
    assert schools.join(plan.t["target_schools"], schools.target_id == plan.t["target_schools"].id, "left_semi").count() == 0
    assert users.join(plan.t["target_users"], users.target_id == plan.t["target_users"].id, "left_semi").count() == 0
    # A person's school is the new id of its old school.
    school_ids = schools.select(F.col("target_id").alias("sid"))
    assert users.join(school_ids, users.school_id == school_ids.sid, "left_anti").count() == 0
    migrated = plan.outcomes.where(F.col("status") == "migrated").count()
    assert cw.where(F.col("entity") != "school_admin").count() == migrated


def test_final_contacts_are_unique_with_the_target(plan):
    users = plan.users
    target = plan.t["target_users"]
    for col in ("email", "phone_number"):
        mine = users.where(F.col(col).isNotNull())
        assert mine.select(col).distinct().count() == mine.count()
        assert mine.join(target.where(F.col(col).isNotNull()), col, "left_semi").count() == 0


def test_each_user_has_one_role_row(plan):
    users = plan.users
    for table, role in ((plan.teachers, "TEACHER"), (plan.parents, "PARENT"), (plan.students, "STUDENT"), (plan.school_admins, "SCHOOL_ADMIN")):
        ids = sorted(r.id for r in users.where(F.col("type") == role).select("id").collect())
        role_users = sorted(r.user_id for r in table.select("user_id").collect())
        assert ids == role_users


def test_links_and_classes(plan):
    links = plan.student_parents
    assert links.distinct().count() == links.count()
    st = plan.students
    assert st.select("user_id").distinct().count() == st.count()
    classes = plan.school_classes.select(F.col("id").alias("cid"), F.col("school_id").alias("csid"))
    joined = st.join(classes, st.school_class_id == classes.cid)
    assert joined.count() == st.count()
    assert joined.where(F.col("school_id") != F.col("csid")).count() == 0


def test_ids_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        tables = read_tables(spark, folder, SOURCE_TABLES + TARGET_TABLES)
        tables = {k: v.repartition(int(parts)) for k, v in tables.items()}
        results.append(sorted(map(tuple, SchoolMigration(tables).build_crosswalk.collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_resume_loads_what_is_missing_and_nothing_twice(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tables = read_tables(spark, folder, SOURCE_TABLES + TARGET_TABLES)
    base = tempfile.mkdtemp(prefix="resume-test-")
    runner.write_run(spark, SchoolMigration(tables), f"{base}/whole", on_error="quarantine")
    run = f"{base}/stopped"

    # The first sitting loads the schools, when half of the teachers are not there yet.
    late = F.crc32(F.col("id")) % 2 == 0
    early = {**tables, "teacher": tables["teacher"].where(~late)}
    runner.write_school_step(spark, SchoolMigration(early), run, on_error="quarantine")
    # Meanwhile its rows are merged into the target.
    merged = {**early, "target_schools": runner.with_written(spark, tables["target_schools"], run, "schools")}
    runner.write_run(spark, SchoolMigration(merged), run, on_error="quarantine")
    outcomes = runner.write_run(spark, SchoolMigration({**merged, "teacher": tables["teacher"]}), run, on_error="quarantine")

    def keys(crosswalk):
        return sorted(map(tuple, crosswalk.select("entity", "source_id").collect()))

    crosswalk = runner.read_crosswalk(spark, run)
    assert keys(crosswalk) == keys(runner.read_crosswalk(spark, f"{base}/whole"))
    assert outcomes.where("status = 'migrated'").count() == crosswalk.where("entity != 'school_admin'").count()
    users, schools = (runner.read_step_table(spark, run, name) for name in ("users", "schools"))
    assert users.select("id").distinct().count() == users.count()
    for role in ("teachers", "parents", "students", "school_admins", "school_classes"):
        rows = runner.read_step_table(spark, run, role)
        assert rows.select("id").distinct().count() == rows.count()
    assert users.join(schools.select(F.col("id").alias("school_id")), "school_id", "left_anti").count() == 0

    again = runner.write_run(spark, SchoolMigration({**merged, "teacher": tables["teacher"]}), run, on_error="quarantine")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, outcomes.collect()), key=repr)
    assert runner.read_step_table(spark, run, "users").count() == users.count()

    # A loaded school's level is the one its text names.
    levels = runner.read_step_table(spark, run, "class_levels").select(F.col("id").alias("level_id"), F.col("name").alias("level"))
    named = schools.join(levels, "level_id").join(runner.read_crosswalk(spark, run).where("entity = 'school'"), F.col("id") == F.col("target_id"))
    named = named.join(tables["school"].select(F.col("id").alias("source_id"), "schoolLevel"), "source_id")
    assert {r.level for r in named.where(F.upper("schoolLevel") == "PRIMARY").select("level").collect()} == {"PRIMARY"}


def test_abort_mode_stops_before_writing(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tables = read_tables(spark, folder, SOURCE_TABLES + TARGET_TABLES)
    run = tempfile.mkdtemp(prefix="abort-test-") + "/run"
    with pytest.raises(runner.PreflightError):
        runner.write_run(spark, SchoolMigration(tables), run, on_error="abort")
    assert runner.committed_attempts(spark, run) == {}


def test_shared_results_are_computed_once(spark, data_root, capsys):
    rows = {"school": [school("s1", 1)], "teacher": [teacher("t1", "s1")], "parent": [parent("p1", "s1")], "student": [student("a", "s1")]}
    plan = SchoolMigration(tables(spark, data_root, **rows))
    for shared in (plan.school_map, plan.project_students, plan.student_clashes, plan.people, plan.people_outcomes):
        shared.explain()
        # All that is left to do is to read the written rows.
        shown = capsys.readouterr().out
        assert "FileScan parquet" in shown and "Join" not in shown and "Exchange" not in shown
