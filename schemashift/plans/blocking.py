"""What keeps people from being migrated, to be repaired before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.operators.profile import is_active
from schemashift.plans.school import SchoolMigration


def blocking_schools(plan: SchoolMigration, register: DataFrame) -> DataFrame:
    """Schools that will not be loaded, with the people and attendance marks
    that wait for them.

    Returns one row per school_source_id with a reason:

    - ``quarantined``: active, but with errors; ``faults`` lists their fields
    - ``deleted`` or ``unknown``: gone or never there, but people name it
    - ``missing``: no school at all; these people share the row of the id ''

    teachers, parents and students count active people, marks the entries of
    ``register`` about those students. Rows that are equal in id count once.
    """
    errors = F.filter("issues", lambda issue: issue["severity"] == "error")
    no_faults = F.array().cast("array<string>")
    checked = plan.school_validation.select(
        F.col("id").alias("school_source_id"),
        F.when(F.col("is_valid"), "loaded").otherwise("quarantined").alias("reason"),
        F.array_distinct(F.transform(errors, lambda issue: issue["field"])).alias("faults"),
    )
    deleted = plan.t["school"].where(~F.coalesce(is_active(), F.lit(False))).select("id", F.lit("deleted"), no_faults)
    schools = checked.union(deleted).where("school_source_id != ''")

    school = F.coalesce("schoolId", F.lit("")).alias("school_source_id")
    roles = {"teachers": plan.active_teachers, "parents": plan.active_parents, "students": plan.active_students}
    people = None
    for role, rows in roles.items():
        part = rows.select(F.lit(role).alias("role"), school)
        people = part if people is None else people.unionByName(part)
    waiting = people.groupBy("school_source_id").agg(*[F.count_if(F.col("role") == role).alias(role) for role in roles])

    reason = F.when(F.col("school_source_id") == "", "missing").otherwise(F.coalesce("reason", F.lit("unknown")))
    named = F.col("students").isNotNull()
    blocking = schools.join(waiting, "school_source_id", "full").withColumn("reason", reason)
    blocking = blocking.where((F.col("reason") == "quarantined") | ((F.col("reason") != "loaded") & named))

    students = plan.active_students.select(F.col("id").alias("studentId"), school).join(blocking, "school_source_id", "left_semi")
    # Copies of a mark are about the same student, so they meet where the join put them.
    marks = register.select("studentId", "id").join(students, "studentId").dropDuplicates(["studentId", "id"])
    marks = marks.groupBy("school_source_id").agg(F.count(F.lit(1)).alias("marks"))
    return blocking.join(marks, "school_source_id", "left").select(
        "school_source_id", "reason", F.coalesce("faults", no_faults).alias("faults"),
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in (*roles, "marks")],
    )
