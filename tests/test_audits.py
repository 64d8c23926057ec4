"""Audits, seeds and run statistics on small hand-built frames with planted
faults, empty inputs and repeated rows; the issue sample against a plain
sort of every issue."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from schemashift.operators import dimensions as D
from schemashift.operators import quality as Q
from schemashift.operators import reconcile as R
from schemashift.plans import jobs

CROSSWALK = "entity string, source_id string, target_id long, school_id long"


def test_crosswalk_audit_counts_planted_faults(spark):
    crosswalk = spark.createDataFrame(
        [
            ("school", "s1", 101, 101),
            ("school", "s2", 102, 102),
            ("teacher", "t1", 501, 101),
            ("teacher", "t2", 502, 999),  # planted: school 999 was never mapped
            ("teacher", "t3", 503, 998),  # planted
            ("parent", "p1", 504, 102),
            ("parent", "p2", 505, None),  # planted: no school at all
            ("student", "x1", 506, 101),
        ],
        CROSSWALK,
    )
    schools = spark.createDataFrame([("s1", 1), ("s2", None), ("s3", None)], "source_id string, curriculum_id long")
    got = sorted(tuple(r) for r in Q.crosswalk_audit(crosswalk, schools).collect())
    assert got == [("parent", "error", 1), ("school", "warning", 2), ("teacher", "error", 2)]


def test_crosswalk_audit_is_empty_on_a_clean_run(spark):
    crosswalk = spark.createDataFrame([("school", "s1", 101, 101), ("student", "x1", 506, 101)], CROSSWALK)
    schools = spark.createDataFrame([("s1", 1)], "source_id string, curriculum_id long")
    assert Q.crosswalk_audit(crosswalk, schools).count() == 0


def test_multi_fk_audit_flags_each_broken_reference(spark):
    curricula = spark.createDataFrame([(1, 1), (2, 1)], "id long, grade_system_id long")
    schools = spark.createDataFrame(
        [(10, 1, 2, 1), (11, 7, 2, None), (12, 2, 9, 1), (13, 1, None, 5)],
        "id long, curriculum_id long, level_id long, grade_system_id long",
    )
    rows = Q.multi_fk_audit(schools, curricula).collect()
    got = sorted((r["school_id"], r["check"], r["value"]) for r in rows)
    assert got == [(11, "curriculum", 7), (12, "level", 9), (13, "grade_system", 5), (13, "level", None)]


def test_seeds_skip_what_the_target_has(spark):
    with_default = spark.createDataFrame([(1, "kenya_8_4_4_system")], "id long, name string")
    without = spark.createDataFrame([(4, "other")], "id long, name string")
    levels = spark.createDataFrame([("PRIMARY", 1), ("PRIMARY", 2)], "name string, curriculum_id long")

    def tables(df):
        return sorted((r.table_name, r.name) for r in df.collect())

    seeded = tables(D.seed_reference_data(spark, with_default))
    assert ("curriculums", "kenya_8_4_4_system") not in seeded
    assert [n for t, n in seeded if t == "grades"] == ["A", "B", "C", "D", "E"]
    assert len([n for t, n in seeded if t == "class_levels"]) == 5
    seeded = tables(D.seed_reference_data(spark, without, class_levels=levels))
    assert ("curriculums", "kenya_8_4_4_system") in seeded
    assert sorted(n for t, n in seeded if t == "class_levels") == ["JUNIOR SECONDARY", "NURSERY", "PRE PRIMARY", "SENIOR SECONDARY"]


def test_step_stats_and_verdict_on_empty_and_mixed_outcomes(spark):
    outcome_schema = "entity string, source_id string, status string"
    none = spark.createDataFrame([], outcome_schema)
    no_admins = spark.createDataFrame([], "source_id string")
    no_links = spark.createDataFrame([], "student_id long, parent_id long")
    entities = ("school", "teacher", "parent", "student")
    stats = R.step_stats(none, entities, no_admins, no_links)
    assert [tuple(r) for r in stats.collect()] == [(e, 0, 0, 0, 0, 0, 0, 0.0) for e in entities]
    assert [tuple(r) for r in R.run_verdict(stats).collect()] == [(0, 0, False)]

    outcomes = spark.createDataFrame(
        [("school", "s1", "migrated"), ("school", "s2", "invalid"), ("teacher", "t1", "migrated"),
         ("teacher", "t2", "failed"), ("student", "x1", "invalid")],
        outcome_schema,
    )
    admins = spark.createDataFrame([("school_admin_s1",)], "source_id string")
    links = spark.createDataFrame([(7, 8)], "student_id long, parent_id long")
    stats = {r.entity: tuple(r)[1:] for r in R.step_stats(outcomes, entities, admins, links).collect()}
    assert stats["school"] == (1, 1, 0, 2, 1, 0, 100.0)
    assert stats["teacher"] == (1, 0, 1, 2, 0, 0, 50.0)
    assert stats["student"] == (0, 1, 0, 1, 0, 1, 0.0)
    verdict = R.run_verdict(R.step_stats(outcomes, entities, admins, links)).collect()
    assert [tuple(r) for r in verdict] == [(2, 1, False)]


def test_issue_sample_is_the_first_issues_of_each_severity(spark, data_root):
    folder = os.path.join(data_root, "odd")
    plan = jobs._plan(spark, folder)
    created = plan.active_schools.select(F.col("id").alias("source_id"), F.col("CreatedAt").alias("created"))
    issues = plan.school_issues.join(created, "source_id").collect()
    want = []
    for severity in ("error", "warning"):
        mine = [r for r in issues if r.severity == severity]
        mine.sort(key=lambda r: (r.created is None, r.created or 0, r.source_id, r.rule_pos))
        want += [(severity, k + 1, r.source_id, r.rule) for k, r in enumerate(mine[:10])]
    got = sorted((r.severity, r.sample_rank, r.source_id, r.rule) for r in jobs.issue_sample(spark, folder).collect())
    assert got == sorted(want)
