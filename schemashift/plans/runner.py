"""Persisting a migration: step folders, commit markers, resume and dry run.

A run folder holds one sub-folder per step and attempt::

    <run>/preflight/                     issue counts and verdict
    <run>/steps/<step>/<attempt>/<table>/ rows the step adds to a target table
    <run>/steps/<step>/<attempt>/_crosswalk/  written last: the step's commit
    <run>/outcomes, issues, quarantine, audits/, reconcile
    <run>/_manifest                       written last: the run is complete
    <run>/changes/<number>/<table>/       later versions of rows the run wrote
    <run>/rollbacks/<attempt>/            target tables without the run's rows

Tables are written parents before children. A step counts as done only
when its crosswalk part is committed, so users and their role rows land
together or not at all: an attempt that died half-way is ignored, and the
rerun writes a fresh attempt folder (nothing is ever deleted). A rerun reads
the crosswalk of all committed attempts and loads only the rows it lacks,
whether the run stopped before them or they arrived since. They refer to the
ids the crosswalk holds, and new ids continue after those. Nothing that a
rollback lists counts as committed any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.operators import quality as Q
from schemashift.operators import reconcile as R
from schemashift.operators.dimensions import CLASS_LEVEL_IDS, SEED_CLASS_LEVELS, SEED_CURRICULUM, SEED_GRADE_SYSTEM, SEED_GRADES, seed_reference_data
from schemashift.plans.school import SchoolMigration
from schemashift.sources.sinks import path_exists, publish_manifest

STEPS = ("reference", "schools", "people")
# Steps that may follow, each run by a job of its own.
LATER_STEPS = ("attendance", "streams")
# The target tables that the steps write.
WRITTEN_TABLES = (
    "grade_systems", "grades", "curriculums", "class_levels", "schools", "academic_years", "users",
    "school_admins", "teachers", "parents", "school_classes", "students", "student_parents",
)
CROSSWALK_SCHEMA = "entity string, source_id string, target_id long, school_id long"


class PreflightError(RuntimeError):
    """The source data has errors and the run was asked to abort on them."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under ``path`` in the order of their names."""
    hpath, fs = _fs(spark, path)
    return sorted(status.getPath().toString() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def rolled_back(spark: SparkSession, run_dir: str) -> set[str]:
    """Folders whose rows a rollback took out of the target again."""
    done = [f"{f}/_undone" for f in subfolders(spark, f"{run_dir}/rollbacks") if path_exists(spark, f"{f}/_undone/_SUCCESS")]
    # One row per committed step folder.
    return {row.folder for path in done for row in spark.read.schema("folder string").parquet(path).collect()}


def committed_attempts(spark: SparkSession, run_dir: str, steps: Sequence[str] = STEPS) -> dict[str, list[str]]:
    """Step name to the folders of its committed attempts."""
    undone, done = rolled_back(spark, run_dir), {}
    for step in steps:
        for folder in subfolders(spark, f"{run_dir}/steps/{step}"):
            if folder not in undone and path_exists(spark, f"{folder}/_crosswalk/_SUCCESS"):
                done.setdefault(step, []).append(folder)
    return done


def committed_changes(spark: SparkSession, run_dir: str) -> list[str]:
    """Folders of changed rows, oldest first."""
    undone = rolled_back(spark, run_dir)
    folders = subfolders(spark, f"{run_dir}/changes")
    return [f for f in folders if f not in undone and path_exists(spark, f"{f}/_done/_SUCCESS")]


def write_changes(spark: SparkSession, run_dir: str, tables: Mapping[str, DataFrame]) -> None:
    """Write later versions of rows that the run wrote, by table name."""
    out = f"{run_dir}/changes/{len(subfolders(spark, f'{run_dir}/changes')) + 1:06d}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    # Written last: readers skip a folder without it.
    spark.range(1).write.parquet(f"{out}/_done")


def _folders(spark: SparkSession, run_dir: str, steps: Sequence[str] = STEPS) -> list[str]:
    return [folder for folders in committed_attempts(spark, run_dir, steps).values() for folder in folders]


def with_written(spark: SparkSession, table: DataFrame | None, run_dir: str, name: str) -> DataFrame | None:
    """A target table and the rows this run folder adds to it. Rows that have
    been merged into the target already count once."""
    written = read_step_table(spark, run_dir, name)
    if table is None or written is None:
        return table or written
    return table.unionByName(written.join(table.select("id"), "id", "left_anti"), allowMissingColumns=True)


def resumed_plan(spark: SparkSession, plan: SchoolMigration, run_dir: str, mapped: DataFrame | None = None) -> SchoolMigration:
    """The plan for what ``run_dir`` still lacks, or ``plan`` for a new run.
    ``mapped`` are the rows of its crosswalk that new rows may refer to, all
    unless given."""
    if not committed_attempts(spark, run_dir):
        return plan
    tables = dict(plan.t)
    for name in ("users", "schools", "curriculums", "academic_years"):
        tables[f"target_{name}"] = with_written(spark, plan.t[f"target_{name}"], run_dir, name)
    for name in ("school_classes", "students"):
        written = read_step_table(spark, run_dir, name)
        if written is not None:
            tables[name] = written
    return plan.resumed(tables, read_crosswalk(spark, run_dir) if mapped is None else mapped)


def read_crosswalk(spark: SparkSession, run_dir: str) -> DataFrame:
    """The persisted crosswalk: the union of committed steps' parts."""
    parts = [spark.read.schema(CROSSWALK_SCHEMA).parquet(f"{f}/_crosswalk") for f in _folders(spark, run_dir)]
    out = spark.createDataFrame([], CROSSWALK_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


def read_step_table(spark: SparkSession, run_dir: str, table: str, steps: Sequence[str] = STEPS) -> DataFrame | None:
    """Rows that all committed steps added to ``table``, in their latest
    version, or None."""

    def parts(folders: list[str]) -> list[DataFrame]:
        return [spark.read.parquet(f"{f}/{table}") for f in folders if path_exists(spark, f"{f}/{table}/_SUCCESS")]

    frames = parts(_folders(spark, run_dir, steps))
    if not frames:
        return None
    out = reduce(DataFrame.unionByName, frames)
    for changed in parts(committed_changes(spark, run_dir)):
        out = out.join(changed.select("id"), "id", "left_anti").unionByName(changed)
    return out


def target_table(spark: SparkSession, tables: Mapping[str, DataFrame], run_dir: str, name: str) -> DataFrame | None:
    """A table of the target as the run left it: earlier rows and the run's."""
    earlier = f"target_{name}"
    return with_written(spark, tables[earlier] if earlier in tables else None, run_dir, name)


def reference_tables(spark: SparkSession, plan: SchoolMigration) -> dict[str, DataFrame]:
    """Seeded rows the target lacks, in dependency order."""
    seeds = seed_reference_data(spark, plan.t["target_curriculums"])
    wanted = {r.table_name: True for r in seeds.select("table_name").distinct().collect()}
    out: dict[str, DataFrame] = {}
    gs = SEED_GRADE_SYSTEM
    if wanted.get("grade_systems"):
        out["grade_systems"] = spark.createDataFrame(
            [(gs["id"], gs["name"], None, gs["grade_type"], gs["country"], gs["is_default"], gs["is_predefined"])],
            "id long, name string, description string, grade_type string, country string, is_default boolean, is_predefined boolean",
        )
    if wanted.get("grades"):
        out["grades"] = spark.createDataFrame(
            [(i + 1, gs["id"], g, lo, hi, remark) for i, (g, lo, hi, remark) in enumerate(SEED_GRADES)],
            "id long, grade_system_id long, name string, min_score double, max_score double, remark string",
        )
    if wanted.get("curriculums"):
        c = SEED_CURRICULUM
        out["curriculums"] = spark.createDataFrame(
            [(c["id"], c["name"], c["alias"], c["country"], c["grade_system_id"], c["is_active"])],
            "id long, name string, alias string, country string, grade_system_id long, is_active boolean",
        )
    if wanted.get("class_levels"):
        out["class_levels"] = spark.createDataFrame(
            [(CLASS_LEVEL_IDS[n], n, lo, hi, SEED_CURRICULUM["id"]) for n, lo, hi in SEED_CLASS_LEVELS],
            "id long, name string, min_age int, max_age int, curriculum_id long",
        )
    return out


def step_tables(spark: SparkSession, plan: SchoolMigration, step: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables a step writes (parents first) and its crosswalk part."""
    cw = plan.build_crosswalk
    if step == "reference":
        return reference_tables(spark, plan), spark.createDataFrame([], CROSSWALK_SCHEMA)
    if step == "schools":
        tables = {
            "schools": plan.loaded_schools.drop("source_id"),
            "academic_years": plan.academic_years.drop("school_ref"),
            "users": plan.users.where(F.col("type") == "SCHOOL_ADMIN"),
            "school_admins": plan.school_admins,
        }
        return tables, cw.where(F.col("entity").isin("school", "school_admin"))
    tables = {
        "users": plan.users.where(F.col("type") != "SCHOOL_ADMIN"),
        "teachers": plan.teachers,
        "parents": plan.parents,
        "school_classes": plan.school_classes,
        "students": plan.students,
        "student_parents": plan.student_parents,
    }
    return tables, cw.where(F.col("entity").isin("teacher", "parent", "student"))


def preflight_report(t: Mapping[str, DataFrame]) -> DataFrame:
    """Issue counts per (entity, rule, severity) from the five source
    checks, with the overall go/stop verdict."""
    school_issues = Q.required_fields(t["school"], "id", [("schoolName", "error"), ("email", "warning"), ("schoolCode", "warning")])
    school_rules = school_issues.select(
        F.lit("School").alias("entity"), "source_id",
        F.when(F.col("field") == "schoolName", "missing_name").when(F.col("field") == "email", "missing_email").otherwise("missing_code").alias("rule"),
        "severity",
    )
    orphans = Q.orphan_check({"Teacher": t["teacher"], "Parent": t["parent"], "Student": t["student"]}, t["school"])
    orphans = orphans.where(F.col("school_status") != "valid").select(
        "entity", F.col("id").alias("source_id"),
        F.when(F.col("school_status") == "no_school", "no_school").otherwise("dangling_school").alias("rule"),
        F.lit("error").alias("severity"),
    ).dropDuplicates(["entity", "source_id", "rule"])
    parents = Q.optional_orphan_check(t["student"], t["parent"]).select(
        F.lit("Student").alias("entity"), F.col("student_id").alias("source_id"), F.lit("missing_parent").alias("rule"), F.lit("error").alias("severity")
    )
    issues = school_rules.unionByName(orphans).unionByName(parents)
    counts = issues.groupBy("entity", "rule", "severity").agg(F.count(F.lit(1)).cast("long").alias("issue_count"))
    return Q.preflight_verdict(counts)


def write_steps(spark: SparkSession, plan: SchoolMigration, run_dir: str, steps: tuple[str, ...], attempt: str) -> dict[str, str]:
    """Write the given steps' new rows, each table in its own folder and the
    step's crosswalk part last. A committed step without new rows is not
    written again. Returns the steps skipped for that reason, with their last
    folder."""
    done, skipped = committed_attempts(spark, run_dir), {}
    for step in STEPS:
        if step not in steps:
            continue
        folder = f"{run_dir}/steps/{step}/{attempt}"
        tables, crosswalk = step_tables(spark, plan, step)
        if step in done and crosswalk.isEmpty():
            skipped[step] = done[step][-1]
            continue
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        crosswalk.write.mode("errorifexists").parquet(f"{folder}/_crosswalk")
    return skipped


def run_preflight(spark: SparkSession, plan: SchoolMigration, run_dir: str, attempt: str, on_error: str) -> DataFrame:
    """Write the preflight report; in abort mode, stop on any error."""
    if on_error not in ("abort", "quarantine"):
        raise ValueError(f"unknown on_error {on_error!r}")
    pre = preflight_report(plan.t)
    path = f"{run_dir}/preflight/{attempt}"
    pre.write.mode("errorifexists").parquet(path)
    report = spark.read.parquet(path)
    if on_error == "abort" and not report.where(F.col("verdict") == "stop").isEmpty():
        raise PreflightError("preflight found errors; rerun with on_error='quarantine' to load the valid rows")
    return report


def write_school_step(spark: SparkSession, plan: SchoolMigration, run_dir: str, on_error: str = "abort") -> DataFrame:
    """The school step alone: preflight, seeds, schools, admin users and
    admin rows, academic years, quarantined schools with their issues, and
    the foreign-key audit of the loaded schools. Returns the outcomes of
    schools and admins."""
    attempt = uuid.uuid4().hex[:12]
    run_preflight(spark, plan, run_dir, attempt, on_error)
    plan = resumed_plan(spark, plan, run_dir)
    write_steps(spark, plan, run_dir, ("reference", "schools"), attempt)
    out = f"{run_dir}/attempts/{attempt}"
    plan.quarantined_schools.write.mode("errorifexists").parquet(f"{out}/quarantine")
    plan.school_issues.write.mode("errorifexists").parquet(f"{out}/issues")
    schools = read_step_table(spark, run_dir, "schools")
    Q.multi_fk_audit(schools, with_written(spark, plan.t["target_curriculums"], run_dir, "curriculums")).write.mode("errorifexists").parquet(f"{out}/audits/multi_fk")
    outcomes = plan.school_outcomes.select("entity", "source_id", "status").unionByName(plan.admin_outcomes)
    outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def write_run(
    spark: SparkSession,
    plan: SchoolMigration,
    run_dir: str,
    on_error: str = "abort",
) -> DataFrame:
    """Run (or resume) a migration into ``run_dir`` and return the outcome
    of every active source row, as persisted."""
    t = plan.t
    attempt = uuid.uuid4().hex[:12]
    run_preflight(spark, plan, run_dir, attempt, on_error)
    plan = resumed_plan(spark, plan, run_dir)
    skipped = write_steps(spark, plan, run_dir, STEPS, attempt)

    out = f"{run_dir}/attempts/{attempt}"
    plan.outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")
    plan.issues.write.mode("errorifexists").parquet(f"{out}/issues")
    plan.quarantined_schools.write.mode("errorifexists").parquet(f"{out}/quarantine")

    all_schools = with_written(spark, t["target_schools"], run_dir, "schools")
    curricula = with_written(spark, t["target_curriculums"], run_dir, "curriculums")
    Q.multi_fk_audit(all_schools, curricula).write.mode("errorifexists").parquet(f"{out}/audits/multi_fk")
    crosswalk = read_crosswalk(spark, run_dir)
    Q.crosswalk_audit(crosswalk, plan.loaded_schools).write.mode("errorifexists").parquet(f"{out}/audits/crosswalk")
    reconcile_written(spark, t, run_dir).write.mode("errorifexists").parquet(f"{out}/reconcile")

    manifest = spark.createDataFrame(
        [(attempt, s, s in skipped) for s in STEPS], "attempt string, step string, skipped boolean"
    )
    publish_manifest(spark, manifest, out)
    return spark.read.parquet(f"{out}/outcomes")


def reconcile_written(spark: SparkSession, t: Mapping[str, DataFrame], run_dir: str) -> DataFrame:
    """Active source rows against target rows (existing plus written)."""
    active = {n: t[n].where(F.col("isDeleted") == F.lit(False)) for n in ("school", "teacher", "parent", "student")}
    active["student"] = active["student"].dropDuplicates(["id"])
    src = None
    for entity, name in (("schools", "school"), ("teachers", "teacher"), ("parents", "parent"), ("students", "student")):
        part = active[name].agg(F.count(F.lit(1)).alias("count")).select(F.lit(entity).alias("entity"), "count")
        src = part if src is None else src.unionByName(part)
    all_schools = with_written(spark, t["target_schools"], run_dir, "schools")
    all_users = with_written(spark, t["target_users"], run_dir, "users")
    tgt = all_schools.agg(F.count(F.lit(1)).alias("count")).select(F.lit("schools").alias("entity"), "count")
    by_type = all_users.groupBy("type").agg(F.count(F.lit(1)).alias("count"))
    for entity, typ in (("teachers", "TEACHER"), ("parents", "PARENT"), ("students", "STUDENT")):
        tgt = tgt.unionByName(by_type.where(F.col("type") == typ).select(F.lit(entity).alias("entity"), "count"))
    tgt = tgt.unionByName(all_users.agg(F.count(F.lit(1)).alias("count")).select(F.lit("users").alias("entity"), "count"))
    return R.reconcile_counts(src, tgt, ("users", ["teachers", "parents", "students"]))
