"""Loading the attendance register after the people it is about.

The old register has one row per mark. The new schema files marks under a
session of a class, held by a teacher on a day of a school term, so sessions,
terms and the academic years they need are derived from the marks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.functions import cleanse as C
from schemashift.operators import keys as K
from schemashift.plans import runner
from schemashift.plans.school import SchoolMigration, highest_id

STEP = ("attendance",)
MARK = ("studentId", "attendanceDate", "attendancePeriod")
# Terms of a calendar year, of four months each.
TERMS = 3


def mark_outcomes(register: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every register row once, with what becomes of it.

    Rows equal in id are copies. Of rows that report the same student, day and
    period, the one updated last counts (then the greatest id) and the others
    are ``superseded``. A row that counts is ``no_student`` or ``no_teacher`` if
    that person was not migrated, else ``migrated``, with both new ids.
    """
    latest = register.groupBy(*MARK).agg(F.max(F.struct("updatedAt", "id")).alias("_last")).select(F.col("_last.id").alias("id"), F.lit(True).alias("_counts"))
    people = {
        role: crosswalk.where(F.col("entity") == role).select(F.col("source_id").alias(f"{role}Id"), F.col("target_id").alias(f"{role}_id"), *extra)
        for role, extra in (("student", ["school_id"]), ("teacher", []))
    }
    marks = register.dropDuplicates(["id"]).join(latest, "id", "left").join(people["student"], "studentId", "left").join(people["teacher"], "teacherId", "left")
    outcome = (
        F.when(F.col("_counts").isNull(), "superseded")
        .when(F.col("student_id").isNull(), "no_student")
        .when(F.col("teacher_id").isNull(), "no_teacher")
        .otherwise("migrated")
    )
    return marks.select(
        F.col("id").alias("source_id"), outcome.alias("outcome"), F.col("studentId").alias("student_source_id"),
        F.col("attendanceDate").alias("attendance_date"), F.col("attendancePeriod").alias("period"), F.col("status").alias("attendance_status"),
        "student_id", "teacher_id", "school_id",
    )


def _added(wanted: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """``wanted`` rows that ``existing`` lacks, with ids after its highest."""
    if existing is not None:
        wanted = wanted.join(existing.select(*keys), keys, "left_anti")
    ranked = K.dense_rank(wanted, keys, "id")
    return ranked if existing is None else ranked.withColumn("id", F.col("id") + highest_id(existing))


def _written(spark: SparkSession, df: DataFrame, path: str, existing: DataFrame | None) -> DataFrame:
    """Write new rows and return them together with the existing ones."""
    df.write.parquet(path)
    rows = spark.read.parquet(path)
    return rows if existing is None else existing.unionByName(rows, allowMissingColumns=True)


def load_attendance(spark: SparkSession, plan: SchoolMigration, register: DataFrame, run_dir: str) -> DataFrame:
    """Load all marks of migrated students by migrated teachers.

    Writes academic years, terms, sessions and marks in this order, and the
    marks without a student or teacher aside with their reason. Marks that the
    run folder already holds are not written again. Returns the outcome of
    every register row, see ``mark_outcomes``.
    """
    attempt = uuid.uuid4().hex[:12]
    out, aside = f"{run_dir}/steps/{STEP[0]}/{attempt}", f"{run_dir}/attempts/{attempt}"
    outcomes = mark_outcomes(register, runner.read_crosswalk(spark, run_dir))
    outcomes.write.parquet(f"{aside}/attendance_outcomes")
    outcomes = spark.read.parquet(f"{aside}/attendance_outcomes")
    outcomes.where(F.col("outcome").isin("no_student", "no_teacher")).write.parquet(f"{aside}/attendance_unplaced")

    def earlier(name: str) -> DataFrame | None:
        return runner.read_step_table(spark, run_dir, name, STEP)

    classes = runner.read_step_table(spark, run_dir, "students").select(F.col("id").alias("student_id"), "school_class_id")
    date, result = F.col("attendance_date"), outcomes.select("source_id", "outcome", "student_source_id", "attendance_date", "period", "attendance_status")
    marks = outcomes.where("outcome = 'migrated'").join(classes, "student_id")
    marks = marks.withColumns({"_year": F.year(date), "term_number": F.ceil(F.month(date) * TERMS / F.lit(12)).cast("int")})
    loaded = earlier("attendances")
    if loaded is not None:
        marks = marks.join(loaded.select("student_id", F.col("date").alias("attendance_date"), "period"), ["student_id", "attendance_date", "period"], "left_anti")
        if marks.isEmpty():
            return result

    def day(month: Column, number: int = 1) -> Column:
        return F.make_date("_year", month, F.lit(number)).cast("timestamp_ntz")

    used = marks.select("school_id", "_year", "term_number").distinct().checkpoint()
    years = runner.target_table(spark, plan.t, run_dir, "academic_years")
    if earlier("academic_years") is not None:
        years = years.unionByName(earlier("academic_years"), allowMissingColumns=True)
    started = years.withColumn("_year", F.year("start_date"))
    new_years = _added(used.select("school_id", "_year").distinct(), started, ["school_id", "_year"]).select(
        "id", F.concat_ws("/", F.col("_year"), F.col("_year") + 1).alias("name"), day(F.lit(1)).alias("start_date"),
        C.end_of_year(day(F.lit(1))).alias("end_date"), "school_id", F.lit(False).alias("is_active"),
    )
    years = _written(spark, new_years, f"{out}/academic_years", years)
    # A school's oldest year that started in the mark's calendar year.
    year_ids = years.groupBy("school_id", F.year("start_date").alias("_year")).agg(F.min("id").alias("academic_year_id"))

    months, first = 12 // TERMS, (F.col("term_number") - 1) * (12 // TERMS) + 1
    new_terms = _added(used.join(year_ids, ["school_id", "_year"]), earlier("terms"), ["academic_year_id", "term_number"]).select(
        "id", F.concat(F.lit("Term "), "term_number").alias("name"), "term_number", day(first).alias("start_date"),
        (F.add_months(day(first), months).cast("timestamp_ntz") - F.expr("interval 1 second")).alias("end_date"), "school_id", "academic_year_id",
    )
    terms = _written(spark, new_terms, f"{out}/terms", earlier("terms"))
    term_ids = terms.join(year_ids, ["school_id", "academic_year_id"]).select("school_id", "_year", "term_number", F.col("id").alias("term_id"))

    session = ["school_class_id", "teacher_id", "date"]
    marks = marks.withColumnRenamed("attendance_date", "date")
    held = marks.select(*session, "school_id", "_year", "term_number").distinct().join(term_ids, ["school_id", "_year", "term_number"])
    new_sessions = _added(held, earlier("school_class_sessions"), session).select("id", *session, "term_id")
    sessions = _written(spark, new_sessions, f"{out}/school_class_sessions", earlier("school_class_sessions"))

    placed = marks.join(sessions.select(*session, F.col("id").alias("session_id")), session)
    ranked = K.dense_rank(placed, ["student_id", "date", "period"], "id")
    if loaded is not None:
        ranked = ranked.withColumn("id", F.col("id") + highest_id(loaded))
    ranked.select(
        "id", "student_id", "session_id", "date", "period", F.col("attendance_status").alias("status"), F.col("teacher_id").alias("marked_by"),
        plan.as_of.alias("created_at"), plan.as_of.alias("updated_at"), "source_id",
    ).write.parquet(f"{out}/attendances")
    # Written last: the step's commit.
    spark.createDataFrame([], runner.CROSSWALK_SCHEMA).write.parquet(f"{out}/_crosswalk")
    return result
