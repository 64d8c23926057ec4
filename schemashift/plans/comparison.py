"""Comparing a written target with its source, value by value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.functions import cleanse as C
from schemashift.plans import runner
from schemashift.plans.school import SchoolMigration

_NAMES = {"firstName": "first_name", "middleName": "middle_name", "lastName": "last_name", "profileImage": "profile_picture"}
_CONTACTS = {"email": "email", "phoneNumber": "phone_number"}
# Source columns and the target columns that take their values, None where there is none.
FIELDS = {
    "school": {
        "schoolName": "name", "email": "email", "phone": "phone_number", "schoolCode": "government_code", "country": "country",
        "county": "county", "schoolAddress": "address", "schoolMotto": "motto", "schoolVision": "vision_statement", "logo": "logo",
    },
    "teacher": _NAMES | _CONTACTS | {"gender": None, "experience": None},
    "parent": _NAMES | _CONTACTS | {"secondaryPhoneNumber": None},
    "student": _NAMES | {"studentAdmissionNumber": "admission_number"},
}
PHONES = ("phone", "phoneNumber")


def _counts(field: str, before: Column, after: Column) -> Column:
    """How often a value was kept, altered, added, lost or never there."""
    had, has = ~C.is_blank(before), ~C.is_blank(after)
    same = C.phone_digits(before).eqNullSafe(C.phone_digits(after)) if field in PHONES else before == after
    found = {"kept": had & has & same, "altered": had & has & ~same, "added": ~had & has, "lost": had & ~has, "empty": ~had & ~has}
    return F.struct(F.lit(field).alias("field"), *[F.count_if(holds).alias(name) for name, holds in found.items()])


def compare_values(spark: SparkSession, plan: SchoolMigration, run_dir: str) -> DataFrame:
    """Fate of the values of every migrated row, by entity and source column.

    Returns kept, altered, added, lost and empty, which add up to the entity's
    migrated rows. NULL and blank text count as no value. Phones are equal if
    their digits are, all other text compares exactly.
    """
    schools = runner.target_table(spark, plan.t, run_dir, "schools")
    users = runner.target_table(spark, plan.t, run_dir, "users")
    numbers = runner.target_table(spark, plan.t, run_dir, "students").select("id", "admission_number")
    targets = {"school": schools, "teacher": users, "parent": users, "student": users.join(numbers, "id")}
    crosswalk, parts = runner.read_crosswalk(spark, run_dir), []
    for entity, fields in FIELDS.items():
        source = plan.t[entity].dropDuplicates(["id"]) if entity == "student" else plan.t[entity]
        before = source.select(F.col("id").alias("source_id"), *[F.col(c).cast("string").alias(f"old_{c}") for c in fields])
        after = targets[entity].select(
            F.col("id").alias("target_id"), *[(F.col(c) if c else F.lit(None)).cast("string").alias(f"new_{name}") for name, c in fields.items()]
        )
        rows = crosswalk.where(F.col("entity") == entity).select("source_id", "target_id")
        rows = rows.join(before, "source_id", "left").join(after, "target_id", "left")
        counted = rows.agg(F.array(*[_counts(name, F.col(f"old_{name}"), F.col(f"new_{name}")) for name in fields]).alias("fields"))
        parts.append(counted.select(F.lit(entity).alias("entity"), F.inline("fields")))
    return reduce(DataFrame.unionByName, parts)
