"""Ready-to-run jobs before, beside and after a full migration.

Each function takes a session and the folder of tables (see
``schemashift.plans.jobs``). Those about the target migrate into a fresh run
folder under the session's shared folder first, and work on what was written
there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.functions import cleanse as C
from schemashift.operators import profile as P
from schemashift.operators import reconcile as R
from schemashift.operators.groups import group_by_shared_values
from schemashift.plans import attendance, blocking, comparison, runner, streams, target
from schemashift.plans.school import SchoolMigration
from schemashift.session import new_run_dir
from schemashift.sources.tables import SOURCE_TABLES, TARGET_TABLES, read_table, read_tables, table_path
from schemashift.streaming import cutover


def _migrated(spark: SparkSession, root: str, job: str) -> tuple[SchoolMigration, str]:
    """A migration of the folder's tables, and the run folder it was written to."""
    plan = SchoolMigration(read_tables(spark, root, SOURCE_TABLES + TARGET_TABLES))
    run_dir = new_run_dir(spark, job)
    runner.write_steps(spark, plan, run_dir, runner.STEPS, "first")
    return plan, run_dir


def match_people(spark: SparkSession, root: str) -> DataFrame:
    """Active teachers and parents who share an email or phone, directly or
    through others, with the group each belongs to. Nobody is merged."""
    people = None
    for entity in ("teacher", "parent"):
        rows = read_table(spark, root, entity).where(P.is_active()).select(
            F.lit(entity).alias("entity"), "id", F.concat(F.lit(f"{entity}:"), "id").alias("_key"),
            F.lower(C.email_clean(F.col("email"))).alias("_email"), C.phone_repair(F.col("phoneNumber"), "always").alias("_phone"),
        )
        people = rows if people is None else people.unionByName(rows)
    grouped = group_by_shared_values(people, "_key", ["_email", "_phone"], "group_key")
    sizes = grouped.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("group_size"), (F.min("entity") != F.max("entity")).alias("both_roles")
    )
    return grouped.join(sizes, "group_key").select("entity", "id", "group_key", "group_size", "both_roles")


def verify_target(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the whole target that break each unique key and reference."""
    plan, run_dir = _migrated(spark, root, "verify_target")
    return target.verify_target(spark, target.checked_tables(spark, plan, run_dir))


def rollback_run(spark: SparkSession, root: str) -> DataFrame:
    """A migration undone: rows of each target table before and after."""
    plan, run_dir = _migrated(spark, root, "rollback_run")
    return target.roll_back(spark, plan.t, run_dir)


def migrate_attendance(spark: SparkSession, root: str) -> DataFrame:
    """The attendance register loaded after the people, one outcome per row."""
    plan, run_dir = _migrated(spark, root, "migrate_attendance")
    return attendance.load_attendance(spark, plan, plan.t["class_register"], run_dir)


def crosswalk_directory(spark: SparkSession, root: str) -> DataFrame:
    """Old and new id of every migrated record with its name and school."""
    plan, run_dir = _migrated(spark, root, "crosswalk_directory")
    return target.describe_crosswalk(spark, plan, run_dir)


def made_up_values(spark: SparkSession, root: str) -> DataFrame:
    """Values a migration made up or altered to avoid a clash, written as a
    record of their own."""
    plan = SchoolMigration(read_tables(spark, root, SOURCE_TABLES + TARGET_TABLES))
    path = f"{new_run_dir(spark, 'made_up_values')}/made_up_values"
    target.made_up_values(plan).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def migration_report(spark: SparkSession, root: str) -> DataFrame:
    """Figures of a full migration and of the target after it in one table."""
    plan, run_dir = _migrated(spark, root, "migration_report")
    outcomes = plan.outcomes.checkpoint()
    stats = R.step_stats(outcomes, ("school", "teacher", "parent", "student"), plan.derive_admins, plan.student_parents).checkpoint()
    schools_of = plan.remap_foreign_key.select("entity", F.col("id").alias("source_id"), "school_source_id")
    people = outcomes.where("status = 'migrated' and entity != 'school'").join(schools_of, ["entity", "source_id"])
    schools = plan.project_schools.select(F.col("source_id").alias("school_source_id"), "curriculum_id")
    rollup = R.school_rollup(schools, people.select("entity", "source_id", "school_source_id"), plan.bridge_links)
    return target.migration_report(spark, plan, run_dir, stats, rollup)


def blocking_schools(spark: SparkSession, root: str) -> DataFrame:
    """Faulty or missing schools with the people and marks they hold back."""
    plan = SchoolMigration(read_tables(spark, root, SOURCE_TABLES + TARGET_TABLES))
    return blocking.blocking_schools(plan, plan.t["class_register"])


def migrate_streams(spark: SparkSession, root: str) -> DataFrame:
    """Class streams and class histories loaded after the people, one row per
    migrated student."""
    plan, run_dir = _migrated(spark, root, "migrate_streams")
    return streams.load_streams(spark, plan, run_dir)


def compare_values(spark: SparkSession, root: str) -> DataFrame:
    """Values that a migration kept, altered, added or lost, by field."""
    plan, run_dir = _migrated(spark, root, "compare_values")
    return comparison.compare_values(spark, plan, run_dir)


def cutover_watch(spark: SparkSession, root: str) -> DataFrame:
    """Use of the old system per school and day, from the files of marks that
    arrive in the folder, such as class_register-2.parquet."""
    entries = cutover.take_in_entries(spark, table_path(root, "class_register*"), new_run_dir(spark, "cutover_watch"))
    return cutover.use_by_day(entries)
