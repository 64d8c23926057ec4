"""The target after a migration: checks, rollback and descriptions.

Functions take the plan of a migration and the run folder it was written to,
and read the target tables as the run left them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.functions import cleanse as C
from schemashift.operators import reconcile as R
from schemashift.plans import runner
from schemashift.plans.school import SchoolMigration

# Columns whose values no two rows of a table may share.
UNIQUE_KEYS = {
    "schools": ("email", "government_code"),
    "users": ("email", "phone_number"),
    "teachers": ("user_id",),
    "parents": ("user_id",),
    "students": ("user_id", "school_id,admission_number"),
    "school_admins": ("user_id",),
    "student_parents": ("student_id,parent_id",),
    "school_classes": ("name,school_id,academic_year_id",),
}
# Columns that refer to the id of another table.
REFERENCES = {
    "users": {"school_id": "schools"},
    "teachers": {"school_id": "schools", "user_id": "users"},
    "parents": {"user_id": "users"},
    "students": {"school_id": "schools", "user_id": "users", "school_class_id": "school_classes"},
    "school_admins": {"school_id": "schools", "user_id": "users"},
    "school_classes": {"school_id": "schools", "academic_year_id": "academic_years"},
    "academic_years": {"school_id": "schools"},
    "student_parents": {"student_id": "students", "parent_id": "parents"},
    "schools": {"curriculum_id": "curriculums", "level_id": "class_levels", "grade_system_id": "grade_systems"},
}


def verify_target(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that break each unique key and each reference, 0 where none does.

    ``tables`` holds the target tables by name. Returns table_name, kind
    (unique or reference), checked (column names) and violations. Of several
    holders of a unique value all but one count; NULL never clashes and refers
    to nothing.

    All values of a table are stacked in one scan of it and counted together,
    a value that very many rows refer to only once per scanned part.
    """
    parts, checks = [], []
    for name, df in tables.items():
        values = []
        for checked in UNIQUE_KEYS.get(name, ()):
            columns = checked.split(",")
            filled = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
            value = F.to_json(F.struct(*columns)) if len(columns) > 1 else F.col(checked).cast("string")
            values.append((checked, "unique", "", F.when(filled, value)))
        for column, other in REFERENCES.get(name, {}).items():
            values.append((column, "reference", other, F.col(column).cast("string")))
        checks += [(name, kind, checked) for checked, kind, _, _ in values]
        if values:
            structs = [
                F.struct(F.lit(kind).alias("kind"), F.lit(checked).alias("checked"), F.lit(other).alias("other"), value.alias("value"))
                for checked, kind, other, value in values
            ]
            parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*structs))))
    stacked = reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull())
    counted = stacked.groupBy("table_name", "kind", "checked", "other", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    named = {other for columns in REFERENCES.values() for other in columns.values()}
    ids = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("other"), F.col("id").cast("string").alias("value")) for name in sorted(named)
    ]).distinct()
    broken = counted.where("kind = 'reference'").join(ids, ["other", "value"], "left_anti").select("table_name", "kind", "checked", "n")
    repeated = counted.where("kind = 'unique' and n > 1").select("table_name", "kind", "checked", (F.col("n") - 1).alias("n"))
    found = broken.unionByName(repeated).groupBy("table_name", "kind", "checked").agg(F.sum("n").alias("n"))
    every = spark.createDataFrame(checks, "table_name string, kind string, checked string")
    return every.join(found, ["table_name", "kind", "checked"], "left").select(
        "table_name", "kind", "checked", F.coalesce("n", F.lit(0)).cast("long").alias("violations")
    )


def checked_tables(spark: SparkSession, plan: SchoolMigration, run_dir: str) -> dict[str, DataFrame]:
    """The target tables that ``verify_target`` reads, as the run left them.

    Class levels and grade systems that earlier curriculums refer to exist in
    the target although no table of them was extracted.
    """
    found = {name: runner.target_table(spark, plan.t, run_dir, name) for name in {*REFERENCES, "curriculums"}}
    levels = sorted(lid for _, lid in C.LEVEL_NAMES)
    found["class_levels"] = spark.createDataFrame([(lid,) for lid in levels], "id long")
    found["grade_systems"] = found["curriculums"].select(F.col("grade_system_id").alias("id"))
    return {name: df for name, df in found.items() if df is not None}


def roll_back(spark: SparkSession, tables: Mapping[str, DataFrame], run_dir: str) -> DataFrame:
    """Take every row that a run wrote out of the target again.

    The run folder tells which rows those are. Each target table is written
    without them as a new version, and the run's steps, with their part of the
    crosswalk, count as undone from then on: a later run into the same folder
    starts afresh, and a second rollback removes nothing. No file is removed.

    Returns table_name, rows_before, rows_removed and rows_after.
    """
    out, counts = f"{run_dir}/rollbacks/{uuid.uuid4().hex[:12]}", []

    def size(df: DataFrame | None) -> Column:
        return F.lit(0).cast("long") if df is None else df.agg(F.count(F.lit(1))).scalar()

    for name in runner.WRITTEN_TABLES:
        earlier = tables[f"target_{name}"] if f"target_{name}" in tables else None
        written = runner.read_step_table(spark, run_dir, name)
        before, kept = runner.target_table(spark, tables, run_dir, name), earlier
        if written is not None:
            # Rows that were merged into the target's own table go as well.
            kept = written.limit(0) if earlier is None else earlier.join(written.select("id"), "id", "left_anti")
        if kept is not None:
            kept.write.mode("errorifexists").parquet(f"{out}/{name}")
            kept = spark.read.parquet(f"{out}/{name}")
        counts.append(spark.range(1).select(F.lit(name).alias("table_name"), size(before).alias("rows_before"), size(kept).alias("rows_after")))
    report = reduce(DataFrame.unionByName, counts).select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after"
    )
    report.write.mode("errorifexists").parquet(f"{out}/report")
    steps = runner.STEPS + runner.LATER_STEPS
    folders = [f for found in runner.committed_attempts(spark, run_dir, steps).values() for f in found]
    folders += runner.committed_changes(spark, run_dir)
    # Written last: from here on the run is undone.
    spark.createDataFrame([(f,) for f in folders], "folder string").write.mode("errorifexists").parquet(f"{out}/_undone")
    return spark.read.parquet(f"{out}/report")


def describe_crosswalk(spark: SparkSession, plan: SchoolMigration, run_dir: str) -> DataFrame:
    """Every migrated school, teacher, parent and student with the values it
    had in the source, stored beside the run's crosswalk."""
    school, nothing = plan.t["school"], F.lit(None).cast("string")
    name = F.concat(F.coalesce("firstName", F.lit("")), F.lit(" "), F.coalesce("lastName", F.lit("")))
    rows = [school.select(
        F.lit("school").alias("entity"), F.col("id").alias("source_id"), F.col("schoolName").alias("name"), nothing.alias("email"),
        F.col("schoolCode").alias("code"), nothing.alias("admission_number"), nothing.alias("school_source_id"),
    )]
    for entity in ("teacher", "parent", "student"):
        is_student = entity == "student"
        people = plan.t[entity].dropDuplicates(["id"]) if is_student else plan.t[entity]
        rows.append(people.select(
            F.lit(entity).alias("entity"), F.col("id").alias("source_id"), name.alias("name"),
            (nothing if is_student else F.col("email")).alias("email"), nothing.alias("code"),
            (F.col("studentAdmissionNumber") if is_student else nothing).alias("admission_number"), F.col("schoolId").alias("school_source_id"),
        ))
    described = runner.read_crosswalk(spark, run_dir).drop("school_id").join(reduce(DataFrame.unionByName, rows), ["entity", "source_id"])
    names = school.select(F.col("id").alias("school_source_id"), F.col("schoolName").alias("school_name"))
    path = f"{run_dir}/attempts/{uuid.uuid4().hex[:12]}/directory"
    described.join(names, "school_source_id", "left").select(
        "entity", "source_id", "target_id", "name", "email", "code", "admission_number", "school_name", "school_source_id"
    ).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def made_up_values(plan: SchoolMigration) -> DataFrame:
    """Values of loaded rows that the source does not have.

    One row per entity, source_id and field (the target column), with the value
    as written and a reason: imputed where the source had none that could be
    used, renamed where another row held the source's value.
    """

    def values(df: DataFrame, entity: Column, fields: list[tuple[str, Column, Column | None, Column | None]]) -> DataFrame:
        """``fields`` lists name, written value, whether it was imputed, and the value it had before."""
        rows = []
        for name, value, imputed, before in fields:
            reason = F.when(F.lit(False) if imputed is None else imputed, "imputed")
            if before is not None:
                reason = reason.when(value.isNotNull() & ~value.eqNullSafe(before), "renamed")
            rows.append(F.struct(F.lit(name).alias("field"), value.cast("string").alias("value"), reason.alias("reason")))
        return df.select(entity.alias("entity"), "source_id", F.inline(F.array(*rows))).where(F.col("reason").isNotNull())

    source = plan.active_schools.select(F.col("id").alias("source_id"), *[F.col(c).alias(f"_{c}") for c in ("type", "schoolCode", "country", "county")])
    schools = plan.uniquify_by_id.join(source, "source_id")
    people = plan.people.where("migrated").select("type", "source_id", "_email_v", "email_final", "phone_number", "phone_final")
    admins = plan.derive_admins.select("source_id", F.col("_base_email").alias("_school_email"))
    people = people.where(F.col("type") != "STUDENT").join(admins, "source_id", "left")
    email = F.when(F.col("type") == "SCHOOL_ADMIN", F.col("_school_email")).otherwise(F.col("_email_v"))
    relationship = plan.active_parents.select(F.col("id").alias("source_id"), "relationship")
    students = plan.people.where(F.col("migrated") & (F.col("type") == "STUDENT")).select("source_id")
    gender_read = plan.active_students.select(F.col("id").alias("source_id"), F.lower("gender").alias("_read"))
    students = plan.project_students.join(students, "source_id").join(gender_read, "source_id")
    told = F.coalesce(F.col("_read").contains("female") | F.col("_read").isin("f", "m", "male"), F.lit(False))
    always = F.lit(True)
    return values(schools, F.lit("school"), [
        ("type", F.col("type"), C.enum_status(F.col("_type")) == "imputed", None),
        ("government_code", F.col("government_code_final"), C.is_blank(F.col("_schoolCode")), F.col("government_code")),
        ("country", F.col("country"), F.col("_country").isNull(), None),
        ("county", F.col("county"), F.col("_county").isNull(), None),
        ("email", F.col("email_final"), None, F.col("email")),
    ]).unionByName(values(people, F.lower("type"), [
        ("email", F.col("email_final"), None, email),
        ("phone_number", F.col("phone_final"), None, F.col("phone_number")),
    ])).unionByName(values(plan.project_parents.join(relationship, "source_id"), F.lit("parent"), [
        ("type", F.col("type"), C.is_blank(F.col("relationship")), None),
    ])).unionByName(values(students, F.lit("student"), [
        ("date_of_birth", F.date_format("date_of_birth", "yyyy-MM-dd"), always, None),
        ("enrollment_date", F.date_format("enrollment_date", "yyyy-MM-dd"), always, None),
        ("gender", F.col("gender"), ~told, None),
    ]))


def migration_report(spark: SparkSession, plan: SchoolMigration, run_dir: str, stats: DataFrame, rollup: DataFrame) -> DataFrame:
    """Figures of a finished run as one table: section, entity, metric, value.

    Step results, clashing contacts, loaded schools with people, the target's
    schools and users with its earlier rows, and the verdict. ``stats`` are the
    step statistics and ``rollup`` counts the people of each loaded school.
    """

    def metrics(df: DataFrame, section: str, entity: Column, names: list[str]) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
        return df.select(F.lit(section).alias("section"), entity.alias("entity"), F.inline(rows))

    clashes = R.collision_stats(plan.unique_contacts, "_email_v", "email_final", "phone_number", "phone_final")
    coverage = rollup.agg(
        F.count(F.lit(1)).alias("mapped"), F.count("curriculum_id").alias("with_curriculum"),
        *[F.count_if(F.col(people) > 0).alias(f"with_{people}") for people in ("teachers", "parents", "students")],
    )
    schools = runner.target_table(spark, plan.t, run_dir, "schools").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("is_active").alias("active"), F.count_if("is_deleted").alias("deleted")
    )
    users = runner.target_table(spark, plan.t, run_dir, "users").groupBy("type").agg(F.count(F.lit(1)).alias("total"))
    step = ["migrated", "invalid", "failed", "total", "admins", "links", "success_rate"]
    return reduce(DataFrame.unionByName, [
        metrics(stats, "step", F.col("entity"), step),
        metrics(clashes, "clashes", F.lit("users"), ["email_clashes", "phone_clashes"]),
        metrics(coverage, "coverage", F.lit("schools"), coverage.columns),
        metrics(schools, "target", F.lit("schools"), schools.columns),
        metrics(users, "target", F.col("type"), ["total"]),
        metrics(R.run_verdict(stats), "verdict", F.lit("run"), ["success"]),
    ])
