"""Ready-to-run jobs over a database folder.

Each function takes a session and the folder holding the old-schema tables
(``school``, ``teacher``, ``parent``, ``student``, ``class_register``) and the
already-loaded target tables (``target_users``, ``target_schools``,
``target_curriculums``, ``target_academic_years``), one Parquet table each,
and returns a DataFrame. Jobs that persist something write into a fresh run
folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.functions import cleanse as C
from schemashift.operators import dimensions as D
from schemashift.operators import keys as K
from schemashift.operators import profile as P
from schemashift.operators import quality as Q
from schemashift.operators import reconcile as R
from schemashift.plans import runner
from schemashift.plans.school import AS_OF, SchoolMigration, ts
from schemashift.session import new_run_dir
from schemashift.sources import sinks
from schemashift.sources.tables import SOURCE_TABLES, TARGET_TABLES, read_table, read_tables

log = logging.getLogger(__name__)

PEOPLE = {"Teacher": "teacher", "Parent": "parent", "Student": "student"}
ROLES = ("TEACHER", "PARENT", "STUDENT")
SCHOOL_SPEC_NOT_NULL = ("name", "email", "phone_number", "government_code", "type", "country", "address")


def _all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, SOURCE_TABLES + TARGET_TABLES)


def _plan(spark: SparkSession, root: str) -> SchoolMigration:
    return SchoolMigration(_all(spark, root))


def _read(spark: SparkSession, root: str, names: tuple[str, ...], tables: Mapping[str, DataFrame] | None) -> dict[str, DataFrame]:
    """The named tables: from ``tables`` when a caller already read them
    (a report built from several profiles reads each table once), else
    from the folder."""
    return {n: tables[n] for n in names} if tables is not None else read_tables(spark, root, names)


def _people(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    t = _read(spark, root, tuple(PEOPLE.values()), tables)
    return {entity: t[name] for entity, name in PEOPLE.items()}


# ------------------------------------------------------------------ cleansing


def repair_emails(spark: SparkSession, root: str) -> DataFrame:
    """Every school email validated; only invalid ones are repaired."""
    s = read_table(spark, root, "school")
    return s.select("id", "email", C.email_clean(F.col("email")).alias("email_clean"), C.email_status(F.col("email")).alias("status"))


def normalize_phones(spark: SparkSession, root: str, repair: str = "if_invalid") -> DataFrame:
    """School phones cleaned and converted to +254 form where invalid."""
    s = read_table(spark, root, "school").select("id", "phone", C.phone_repair(F.col("phone"), repair).alias("phone_clean"))
    return s.withColumn("status", C.phone_status(F.col("phone"), F.col("phone_clean")))


def phone_digits(spark: SparkSession, root: str) -> DataFrame:
    """Teacher phones reduced to their digits (the stored, compared form)."""
    t = read_table(spark, root, "teacher")
    return t.select("id", "phoneNumber", C.phone_digits(F.col("phoneNumber")).alias("phone_digits"))


def map_levels(spark: SparkSession, root: str) -> DataFrame:
    """Free-text school levels mapped to level ids, exact names first."""
    s = read_table(spark, root, "school").select("id", "schoolLevel", C.level_id(F.col("schoolLevel"), True).alias("level_id"))
    return s.withColumn("status", C.level_status(F.col("schoolLevel"), F.col("level_id")))


def coerce_enum(spark: SparkSession, root: str) -> DataFrame:
    """School type coerced into the allowed set, defaulting to PRIVATE."""
    s = read_table(spark, root, "school")
    return s.select("id", "type", C.enum_clean(F.col("type")).alias("type_clean"), C.enum_status(F.col("type")).alias("status"))


def generate_codes(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Blank school codes filled from the school name and the run date."""
    s = read_table(spark, root, "school")
    blank = C.is_blank(F.col("schoolCode"))
    return s.select(
        "id", "schoolCode",
        F.when(blank, C.generated_code(F.col("schoolName"), ts(as_of))).otherwise(F.col("schoolCode")).alias("code"),
        blank.alias("generated"),
    )


def classify_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Parent relationship text classified as FATHER, MOTHER or GUARDIAN."""
    p = read_table(spark, root, "parent")
    return p.select("id", "relationship", C.relationship_type(F.col("relationship")).alias("type"))


def normalize_gender(spark: SparkSession, root: str) -> DataFrame:
    """Student gender text mapped to FEMALE or MALE, untrimmed."""
    s = read_table(spark, root, "student").select("id", "gender").dropDuplicates(["id"])
    return s.select("id", "gender", C.gender_class(F.col("gender")).alias("gender_clean"))


def impute_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Unusable student genders guessed from first-name keywords."""
    s = read_table(spark, root, "student").select("id", "firstName", "gender").dropDuplicates(["id"])
    return s.select(
        "id", "firstName", "gender",
        C.gender_imputed(F.col("gender"), F.col("firstName")).alias("gender_clean"),
        (~C.gender_usable(F.col("gender"))).alias("imputed"),
    )


def impute_dates(spark: SparkSession, root: str, as_of: str = AS_OF, student_age: int = 12) -> DataFrame:
    """Imputed student birth and enrolment dates and teacher employment
    dates, each marked as imputed or not."""
    a = ts(as_of)
    st = read_table(spark, root, "student").select("id").dropDuplicates(["id"])
    births = st.select(F.lit("student").alias("entity"), F.col("id").alias("source_id"), F.lit("date_of_birth").alias("field"),
                       C.start_of_year(a, student_age).alias("value"), F.lit(True).alias("imputed"))
    enrol = st.select(F.lit("student").alias("entity"), F.col("id").alias("source_id"), F.lit("enrollment_date").alias("field"),
                      a.alias("value"), F.lit(True).alias("imputed"))
    t = read_table(spark, root, "teacher")
    employ = t.select(F.lit("teacher").alias("entity"), F.col("id").alias("source_id"), F.lit("employment_date").alias("field"),
                      F.coalesce(F.col("createdAt"), a).alias("value"), F.col("createdAt").isNull().alias("imputed"))
    return births.unionByName(enrol).unionByName(employ)


def flatten_list(spark: SparkSession, root: str) -> DataFrame:
    """Teacher subject lists joined into one text value."""
    t = read_table(spark, root, "teacher")
    return t.select("id", C.flatten_list(F.col("subjects"), t.schema["subjects"].dataType).alias("subject_specialization"))


def first_token(spark: SparkSession, root: str) -> DataFrame:
    """The admin first name derived from each school name."""
    s = read_table(spark, root, "school")
    return s.select("id", "schoolName", C.first_token(F.col("schoolName")).alias("admin_first_name"))


# ------------------------------------------------------------------ sources and sinks


def table_scan(spark: SparkSession, root: str, table: str = "class_register", predicate: str = "status = 'ABSENT'", limit: int = 0) -> DataFrame:
    """A table read with an optional predicate and row limit (0 = all)."""
    return P.table_scan(read_table(spark, root, table), F.expr(predicate) if predicate else None, limit)


# The statement the source query runs; the flag is a bound parameter.
TEACHER_EMAILS_STATEMENT = "SELECT id, email FROM {teacher} WHERE isDeleted = :flag"


def query_source(spark: SparkSession, root: str) -> DataFrame:
    """A parameterised statement over the registered source tables."""
    return P.query_source(spark, TEACHER_EMAILS_STATEMENT, {"flag": False}, {"teacher": read_table(spark, root, "teacher")})


def constrained_append(spark: SparkSession, root: str) -> DataFrame:
    """Loadable schools appended to the target school table; each row that
    breaks a constraint is rejected while the rest land."""
    plan = _plan(spark, root)
    t = plan.t
    rows = plan.school_rank
    spec = sinks.TableSpec(
        name="schools",
        not_null=SCHOOL_SPEC_NOT_NULL,
        enums={"type": C.SCHOOL_TYPES},
        unique=("email", "government_code"),
        foreign_keys={"curriculum_id": (t["target_curriculums"], "id")},
    )
    out = new_run_dir(spark, "constrained_append")
    return sinks.constrained_append(rows, t["target_schools"], spec, "load_pos", f"{out}/schools")


def bulk_append(spark: SparkSession, root: str) -> DataFrame:
    """Projected parent rows appended at once to an empty parents table."""
    plan = _plan(spark, root)
    out = new_run_dir(spark, "bulk_append")
    return sinks.bulk_append(spark, plan.project_parents, f"{out}/parents", "parents")


def keyed_update(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded school's curriculum overwritten by its best match, by
    key, written as a new version of the schools table."""
    plan = _plan(spark, root)
    schools = plan.project_schools
    updated = D.keyed_update(schools, best_match(spark, root, plan), "source_id", "curriculum_id", "school_source_id", "curriculum_id")
    out = new_run_dir(spark, "keyed_update")
    updated.write.mode("errorifexists").parquet(f"{out}/schools/version=2")
    return spark.read.parquet(f"{out}/schools/version=2").select("source_id", "curriculum_id")


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Every source table's schema and data exported with a manifest."""
    out = new_run_dir(spark, "snapshot_export")
    return sinks.snapshot_export(spark, read_tables(spark, root, SOURCE_TABLES), out)


def sample_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Up to n rows per source table in key order, with full counts."""
    return P.sample_rows(read_tables(spark, root, SOURCE_TABLES), n)


def insert_script_export(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """One INSERT statement per sampled school row, written as a script."""
    sampled = P.sampled_table(read_table(spark, root, "school"), n)
    out = new_run_dir(spark, "insert_script_export")
    return sinks.insert_script_export(sampled, "School", f"{out}/School.sql")


# ------------------------------------------------------------------ profiles


def table_census(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every source and target table with its stored row count."""
    return P.table_census(_read(spark, root, SOURCE_TABLES, tables), "source").unionByName(
        P.table_census(_read(spark, root, TARGET_TABLES, tables), "target")
    )


def status_profile(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Total, active and deleted rows of each migrated source table."""
    return P.status_profile(_read(spark, root, ("school", "teacher", "parent", "student"), tables))


def completeness_profile(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """How many active schools have a name, email and code."""
    return P.completeness_profile(_read(spark, root, ("school",), tables)["school"], ("schoolName", "email", "schoolCode"))


def fk_coverage(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Per role: active people, with a school id, with an active school, orphans."""
    t = _read(spark, root, ("teacher", "parent", "student", "school"), tables)
    return P.fk_coverage(_people(spark, root, t), t["school"])


def volume_estimate(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Users to create: active teachers, parents and students, and their sum."""
    return P.volume_estimate(_people(spark, root, tables))


def role_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Existing target users per role type, largest first."""
    return P.role_distribution(read_table(spark, root, "target_users"))


def role_counts(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Target users holding each of the three named roles."""
    return P.role_counts(_read(spark, root, ("target_users",), tables)["target_users"], ROLES)


def table_set_diff(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Source-only, target-only and common tables with their counts."""
    return P.table_set_diff(
        P.table_census(_read(spark, root, SOURCE_TABLES, tables), "source"),
        P.table_census(_read(spark, root, TARGET_TABLES, tables), "target"),
    )


def readiness_report(spark: SparkSession, root: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The pre-migration profile as one long table: section, entity, metric, value."""
    tables = _read(spark, root, SOURCE_TABLES + TARGET_TABLES, tables)
    census = table_census(spark, root, tables).select(
        F.lit("census").alias("section"), F.concat(F.col("database"), F.lit("."), F.col("table_name")).alias("entity"),
        F.lit("row_count").alias("metric"), F.col("row_count").cast("double").alias("value"),
    )
    status = status_profile(spark, root, tables)
    status_rows = status.select(F.col("table_name").alias("entity"), F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("total", "active", "deleted")]
    )).alias("m")).select(F.lit("status").alias("section"), "entity", "m.metric", "m.value")
    comp = completeness_profile(spark, root, tables)
    comp_rows = comp.select(F.explode(F.array(
        F.struct(F.concat(F.col("column_name"), F.lit("_present")).alias("metric"), F.col("present").cast("double").alias("value")),
        F.struct(F.concat(F.col("column_name"), F.lit("_pct")).alias("metric"), F.col("pct").alias("value")),
    )).alias("m")).select(F.lit("completeness").alias("section"), F.lit("school").alias("entity"), "m.metric", "m.value")
    fk = fk_coverage(spark, root, tables)
    metrics = ("total", "with_school", "valid_school", "orphaned", "with_school_pct", "valid_school_pct")
    fk_rows = fk.select("entity", F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )).alias("m")).select(F.lit("fk").alias("section"), "entity", "m.metric", "m.value")
    vol = volume_estimate(spark, root, tables).select(
        F.lit("volume").alias("section"), "entity", F.lit("records").alias("metric"), F.col("records").cast("double").alias("value")
    )
    return census.unionByName(status_rows).unionByName(comp_rows).unionByName(fk_rows).unionByName(vol)


def dump_all(spark: SparkSession, root: str) -> DataFrame:
    """The dump: snapshot, sample insert scripts, census, table comparison
    and readiness report, listed in one manifest written last."""
    out = new_run_dir(spark, "dump_all")
    tables = _all(spark, root)
    sources = {n: tables[n] for n in SOURCE_TABLES}
    snap = sinks.snapshot_export(spark, sources, f"{out}/snapshot")
    rows = []
    for r in snap.collect():  # one manifest row per table
        rows.append(("data", r.table_name, int(r.row_count)))
        rows.append(("schema", r.table_name, 0))
        if r.row_count > 0:
            sampled = P.sampled_table(spark.read.parquet(f"{out}/snapshot/data/{r.table_name}"), 1000)
            stmts = sinks.insert_script_export(sampled, r.table_name, f"{out}/inserts/{r.table_name}.sql")
            rows.append(("inserts", r.table_name, min(1000, int(r.row_count))))
            del stmts
    census = table_census(spark, root, tables)
    census.write.mode("errorifexists").parquet(f"{out}/census")
    diff = table_set_diff(spark, root, tables)
    diff.write.mode("errorifexists").parquet(f"{out}/diff")
    ready = readiness_report(spark, root, tables)
    ready.write.mode("errorifexists").parquet(f"{out}/readiness")
    counts = {
        k: spark.read.parquet(f"{out}/{k}").count() for k in ("census", "diff", "readiness")
    }
    rows += [("census", "*", counts["census"]), ("diff", "*", counts["diff"]), ("readiness", "*", counts["readiness"])]
    manifest = spark.createDataFrame(rows, "kind string, table_name string, rows long")
    return spark.read.parquet(sinks.publish_manifest(spark, manifest, out))


def status_check(spark: SparkSession, root: str) -> DataFrame:
    """Per entity source and target counts with progress, plus role counts."""
    tables = _read(spark, root, ("school", "teacher", "parent", "student", "target_users", "target_schools"), None)
    rec = reconcile_counts(spark, root, tables=tables).select(
        F.lit("reconcile").alias("section"), F.col("entity").alias("name"), "source_count", "target_count", "progress"
    )
    roles = role_counts(spark, root, tables).select(
        F.lit("roles").alias("section"), F.col("role").alias("name"), F.lit(None).cast("long").alias("source_count"),
        F.col("user_count").alias("target_count"), F.lit(None).cast("string").alias("progress"),
    )
    return rec.unionByName(roles)


def reconcile_counts(spark: SparkSession, root: str, active_only: bool = True, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Source and target counts side by side with progress and a match flag."""
    t = _read(spark, root, ("school", "teacher", "parent", "student", "target_users", "target_schools"), tables)
    src = None
    for entity, name in (("schools", "school"), ("teachers", "teacher"), ("parents", "parent"), ("students", "student")):
        df = t[name]
        if active_only:
            df = df.where(P.is_active())
        part = df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(entity).alias("entity"), "count")
        src = part if src is None else src.unionByName(part)
    users = t["target_users"]
    tgt = t["target_schools"].agg(F.count(F.lit(1)).alias("count")).select(F.lit("schools").alias("entity"), "count")
    by_type = users.agg(*[F.count_if(F.col("type") == t).alias(t) for t in ROLES], F.count(F.lit(1)).alias("ALL"))
    tgt_rows = by_type.select(F.explode(F.array(
        F.struct(F.lit("teachers").alias("entity"), F.col("TEACHER").alias("count")),
        F.struct(F.lit("parents").alias("entity"), F.col("PARENT").alias("count")),
        F.struct(F.lit("students").alias("entity"), F.col("STUDENT").alias("count")),
        F.struct(F.lit("users").alias("entity"), F.col("ALL").alias("count")),
    )).alias("s")).select("s.entity", "s.count")
    return R.reconcile_counts(src, tgt.unionByName(tgt_rows), ("users", ["teachers", "parents", "students"]))


# ------------------------------------------------------------------ quality


def extract_active(spark: SparkSession, root: str) -> DataFrame:
    """Listed school columns of rows that are not soft-deleted."""
    cols = ["id", "schoolName", "email", "phone", "schoolCode", "schoolLevel", "schoolMotto", "schoolVision", "country", "county",
            "logo", "password", "type", "schoolAddress", "CreatedAt", "UpdatedAt", "isActive", "isVerified"]
    return P.extract_active(read_table(spark, root, "school"), cols)


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Target defaults where a school's country or county is NULL."""
    s = read_table(spark, root, "school")
    return s.select("id", F.coalesce(F.col("country"), F.lit("Kenya")).alias("country"), F.coalesce(F.col("county"), F.lit("Nairobi")).alias("county"))


def required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Active schools missing a name (error), email or code (warnings)."""
    return Q.required_fields(read_table(spark, root, "school"), "id", [("schoolName", "error"), ("email", "warning"), ("schoolCode", "warning")]).select(
        "source_id", "field", "severity"
    )


def validate_schools(spark: SparkSession, root: str) -> DataFrame:
    """Each active school with corrected values, error and warning counts."""
    return _plan(spark, root).validate_schools


def validate_people(spark: SparkSession, root: str) -> DataFrame:
    """Active teachers, parents and students checked for ids, names and
    school; contacts repaired or dropped."""
    parts = []
    for entity, name in (("teacher", "teacher"), ("parent", "parent"), ("student", "student")):
        df = read_table(spark, root, name).where(P.is_active())
        if entity == "student":
            df = df.dropDuplicates(["id"])
            email, phone = F.lit(None).cast("string"), F.lit(None).cast("string")
        else:
            email = C.email_clean(F.col("email"))
            phone = C.phone_repair(F.col("phoneNumber"), "always")
        valid = ~(C.is_missing(F.col("id")) | C.is_missing(F.col("schoolId")) | C.is_blank(F.col("firstName")) | C.is_blank(F.col("lastName")))
        parts.append(df.select(F.lit(entity).alias("entity"), "id", valid.alias("is_valid"), email.alias("email_clean"), phone.alias("phone_clean")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def validate_role_rules(spark: SparkSession, root: str) -> DataFrame:
    """Role-specific error and warning counts for active people."""
    st = read_table(spark, root, "student").where(P.is_active()).dropDuplicates(["id"])
    st_rows = st.select(
        F.lit("student").alias("entity"), "id",
        C.is_blank(F.col("studentAdmissionNumber")).cast("int").alias("error_count"),
        ((~C.gender_usable(F.col("gender"))).cast("int") + F.lit(1) + C.is_blank(F.col("parentId")).cast("int")).alias("warning_count"),
    )
    pa = read_table(spark, root, "parent").where(P.is_active()).select(
        F.lit("parent").alias("entity"), "id", F.lit(0).alias("error_count"), C.is_blank(F.col("relationship")).cast("int").alias("warning_count")
    )
    te = read_table(spark, root, "teacher").where(P.is_active()).select(
        F.lit("teacher").alias("entity"), "id", F.lit(0).alias("error_count"), (F.lit(1) + F.col("createdAt").isNull().cast("int")).alias("warning_count")
    )
    return st_rows.unionByName(pa).unionByName(te)


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Validated active schools routed to the load or to quarantine; the
    quarantined rows and every issue are written aside."""
    plan = _plan(spark, root)
    out = new_run_dir(spark, "quarantine_split")
    plan.quarantined_schools.write.mode("errorifexists").parquet(f"{out}/quarantine")
    plan.school_issues.write.mode("errorifexists").parquet(f"{out}/issues")
    return plan.quarantine_split


def orphan_check(spark: SparkSession, root: str) -> DataFrame:
    """Each active person's school reference: no_school, dangling or valid."""
    people = {"teacher": read_table(spark, root, "teacher"), "parent": read_table(spark, root, "parent"), "student": read_table(spark, root, "student")}
    return Q.orphan_check(people, read_table(spark, root, "school"))


def optional_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    """Active students whose parent id names no active parent."""
    return Q.optional_orphan_check(read_table(spark, root, "student"), read_table(spark, root, "parent"))


def preflight_report(spark: SparkSession, root: str) -> DataFrame:
    """The five source checks merged into counts with a go/stop verdict."""
    return runner.preflight_report(_all(spark, root))


def issue_sample(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first ten errors and ten warnings of school validation, in load
    order (CreatedAt, id) and rule order."""
    plan = _plan(spark, root)
    issues = plan.school_issues.join(
        plan.active_schools.select(F.col("id").alias("source_id"), F.col("CreatedAt").alias("_created")), "source_id"
    )
    return Q.issue_sample(issues, [F.col("_created").asc_nulls_last(), F.col("source_id").asc(), F.col("rule_pos").asc()], k).select(
        "severity", "sample_rank", "source_id", "rule", "field", "message"
    )


def multi_fk_audit(spark: SparkSession, root: str) -> DataFrame:
    """Target schools whose curriculum, level or grade system is unresolved."""
    return Q.multi_fk_audit(read_table(spark, root, "target_schools"), read_table(spark, root, "target_curriculums"))


def crosswalk_audit(spark: SparkSession, root: str) -> DataFrame:
    """People mapped into unmapped schools (errors) and schools without a
    curriculum (warnings), over the crosswalk of a full run."""
    plan = _plan(spark, root)
    return Q.crosswalk_audit(plan.build_crosswalk, plan.loaded_schools)


# ------------------------------------------------------------------ keys and projections


def project_schools(spark: SparkSession, root: str) -> DataFrame:
    """Each loadable (error-free) school in the target school shape: cleaned
    values, the default curriculum and grade system, country and county
    defaults."""
    return _plan(spark, root).project_schools


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """New school ids: the target's highest school id plus each loaded
    school's position in load order (CreatedAt, then id)."""
    return _plan(spark, root).assign_surrogate_keys.select("source_id", "id")


def uniquify_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Loaded schools' final email and code: a value the target or an earlier
    school already holds is tagged with the school's old id."""
    return _plan(spark, root).uniquify_by_id.select("source_id", "email_final", "government_code_final")


def derive_admins(spark: SparkSession, root: str) -> DataFrame:
    """One admin user per loaded school with an email and a password, named
    after the school's first word."""
    return _plan(spark, root).derive_admins.select(
        "source_id", "school_source_id", "first_name", "last_name", "type", "email", "password", "phone_number", "is_main", "position"
    )


def uniquify_admin_email(spark: SparkSession, root: str) -> DataFrame:
    """Each admin's email: the school address, else an admin-tagged address,
    else that tag with the run's time stamp."""
    return _plan(spark, root).derive_admins.select("source_id", F.col("email").alias("email_final"))


def project_users(spark: SparkSession, root: str) -> DataFrame:
    """Every active teacher, parent and student in the shared user shape,
    before clash renaming; phones reduced to digits."""
    return _plan(spark, root).project_users


def project_teachers(spark: SparkSession, root: str) -> DataFrame:
    """Teacher role rows for active teachers of loaded schools: subjects
    flattened, employment dates imputed."""
    return _plan(spark, root).project_teachers.drop("school_id")


def project_parents(spark: SparkSession, root: str) -> DataFrame:
    """Parent role rows for active parents of loaded schools, with the
    relationship classified."""
    return _plan(spark, root).project_parents.drop("school_id")


def project_students(spark: SparkSession, root: str) -> DataFrame:
    """Student role rows for loadable students: class name, normalised
    gender, imputed birth and enrolment dates."""
    return _plan(spark, root).project_students.drop("school_id", "parent_source_id")


def unify_people(spark: SparkSession, root: str) -> DataFrame:
    """Admins, teachers, parents and students of loaded schools stacked into
    one user population; nobody is merged."""
    return _plan(spark, root).unify_people.select("type", "source_id", "school_source_id", "first_name", "last_name", "email", "phone_number")


def load_order(spark: SparkSession, root: str) -> DataFrame:
    """One total load order over all users to create (admins, teachers,
    parents, students), independent of partitioning."""
    return _plan(spark, root).load_order.select("type", "source_id", "load_rank")


def uniquify_email(spark: SparkSession, root: str) -> DataFrame:
    """Final user emails, unique together with the target's users: later
    holders get local+<role><n>@domain."""
    return _plan(spark, root).unique_contacts.select("type", "source_id", "email", "email_final")


def uniquify_phone(spark: SparkSession, root: str) -> DataFrame:
    """Final user phones (digits), unique together with the target's users:
    later holders get a counter appended."""
    return _plan(spark, root).unique_contacts.select("type", "source_id", "phone_number", "phone_final")


def exists_in_target(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active teacher and parent emails the target already holds."""
    emails = read_table(spark, root, "teacher").where(P.is_active()).select("email").unionByName(
        read_table(spark, root, "parent").where(P.is_active()).select("email")
    )
    return K.exists_in_target(emails, "email", read_table(spark, root, "target_users"), "email").withColumnRenamed("value", "email")


def remap_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Each active person's old school id swapped for the new one; a missing
    id and an unmigrated school are told apart."""
    return _plan(spark, root).remap_foreign_key


def build_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The crosswalk of a full run, persisted and read back."""
    plan = _plan(spark, root)
    out = new_run_dir(spark, "build_crosswalk")
    plan.build_crosswalk.write.mode("errorifexists").partitionBy("entity").parquet(f"{out}/crosswalk")
    return spark.read.parquet(f"{out}/crosswalk").select("entity", "source_id", "target_id", "school_id")


def bridge_links(spark: SparkSession, root: str) -> DataFrame:
    """Student-parent links between new role rows; linked pairs written."""
    plan = _plan(spark, root)
    out = new_run_dir(spark, "bridge_links")
    plan.student_parents.write.mode("errorifexists").parquet(f"{out}/student_parents")
    return plan.bridge_links


def collision_stats(spark: SparkSession, root: str) -> DataFrame:
    """Users created and distinct emails and phones that clashed."""
    u = _plan(spark, root).unique_contacts
    return R.collision_stats(u, "_email_v", "email_final", "phone_number", "phone_final")


# ------------------------------------------------------------------ dimensions


def seed_reference_data(spark: SparkSession, root: str) -> DataFrame:
    """Default curriculum, grade system, grades and levels the target lacks,
    written to a fresh run folder in the order in which they depend on each
    other."""
    out = new_run_dir(spark, "seed_reference_data")
    for name, rows in runner.reference_tables(spark, _plan(spark, root)).items():
        rows.write.mode("errorifexists").parquet(f"{out}/{name}")
    return D.seed_reference_data(spark, read_table(spark, root, "target_curriculums")).orderBy("seq").drop("seq")


def ensure_academic_years(spark: SparkSession, root: str) -> DataFrame:
    """An active academic year for every loaded school: the oldest active one
    it has, else a new one for the run's year."""
    return _plan(spark, root).ensure_academic_years.select("school_ref", "name", "start_date", "end_date", "is_active", "created")


def derive_classes(spark: SparkSession, root: str) -> DataFrame:
    """One class per loaded school and old class id, with the number of
    migrated students placed in it and its academic year."""
    return _plan(spark, root).derive_classes.select("school_source_id", "class_name", "class_template_id", "students", "academic_year")


def active_curricula(spark: SparkSession, root: str) -> DataFrame:
    """Active curricula a school can be assigned, with their grade system, by
    name."""
    return D.active_curricula(read_table(spark, root, "target_curriculums"))


def _school_text(plan: SchoolMigration) -> DataFrame:
    return plan.school_rank.select("source_id", F.col("_school_name").alias("school_name"), F.col("_school_level").alias("school_level"))


def score_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded school scored against every active curriculum."""
    plan = _plan(spark, root)
    cur = D.active_curricula(plan.t["target_curriculums"])
    return D.score_candidates(_school_text(plan), cur)


def best_match(spark: SparkSession, root: str, plan: SchoolMigration | None = None) -> DataFrame:
    """The top-scoring active curriculum per loaded school."""
    plan = plan or _plan(spark, root)
    cur = D.active_curricula(plan.t["target_curriculums"])
    D.report_empty_candidates(cur)
    return D.best_match(D.score_candidates(_school_text(plan), cur), cur)


# ------------------------------------------------------------------ reconciliation


def school_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded school: migrated teachers, parents and students, with warnings."""
    plan = _plan(spark, root)
    people = plan.outcomes.where((F.col("status") == "migrated") & (F.col("entity") != "school"))
    schools_of = plan.remap_foreign_key.select("entity", F.col("id").alias("source_id"), "school_source_id")
    people = people.join(schools_of, ["entity", "source_id"]).select("entity", "source_id", "school_source_id")
    schools = plan.project_schools.select(F.col("source_id").alias("school_source_id"), "curriculum_id")
    return R.school_rollup(schools, people, plan.bridge_links)


def _stats(plan: SchoolMigration) -> DataFrame:
    return R.step_stats(plan.outcomes, ("school", "teacher", "parent", "student"), plan.derive_admins, plan.student_parents)


def step_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per load step: migrated, invalid, failed, admins, links, success rate."""
    return _stats(_plan(spark, root))


def run_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Whether the run succeeded: nothing failed and something migrated."""
    return R.run_verdict(_stats(_plan(spark, root)))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk mappings per entity and issue totals by severity."""
    plan = _plan(spark, root)
    return R.run_summary(spark, plan.build_crosswalk, plan.issues, plan.loaded_schools,
                         ("school", "school_admin", "teacher", "parent", "student"))


# ------------------------------------------------------------------ whole runs


def migrate_all(spark: SparkSession, root: str, on_error: str = "quarantine", run_dir: str | None = None) -> DataFrame:
    """The whole migration written to ``run_dir``, or to a fresh run folder;
    one outcome per active source row. With the folder of an earlier run,
    only rows that it has not loaded yet are written."""
    return runner.write_run(spark, _plan(spark, root), run_dir or new_run_dir(spark, "migrate_all"), on_error)


def migrate_resume(spark: SparkSession, root: str) -> DataFrame:
    """A migration in two sittings: the school step, then all that is left,
    in the same run folder. Outcomes are those of a single run."""
    run_dir = new_run_dir(spark, "migrate_resume")
    runner.write_school_step(spark, _plan(spark, root), run_dir, "quarantine")
    return migrate_all(spark, root, run_dir=run_dir)


def migrate_dry_run(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """The migration's outcomes computed without writing anything. The
    preflight report is evaluated and logged (one row per entity, rule and
    severity); with ``on_error="abort"`` an error in it stops the preview,
    as it would stop a real run."""
    plan = _plan(spark, root)
    report = runner.preflight_report(plan.t).collect()  # a handful of rule counts
    for row in report:
        log.info("preflight %s %s %s: %d (%s)", row["entity"], row["rule"], row["severity"], row["issue_count"], row["verdict"])
    if on_error == "abort" and any(row["verdict"] == "stop" for row in report):
        raise runner.PreflightError("preflight found errors; rerun with on_error='quarantine' to preview the valid rows")
    return plan.outcomes


def migrate_schools(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """School step: seeds, loaded schools, admin users and rows, academic
    years, quarantine and audit, written to a fresh run folder. Returns
    the outcome of every active school and every admin created."""
    return runner.write_school_step(spark, _plan(spark, root), new_run_dir(spark, "migrate_schools"), on_error)


def migrate_people(spark: SparkSession, root: str) -> DataFrame:
    """People step: users written together with their role rows, classes,
    student-parent links and the crosswalk extended, after the school step
    in the same run folder. Returns each person's outcome with the final
    email and phone of the created user."""
    plan = _plan(spark, root)
    run_dir = new_run_dir(spark, "migrate_people")
    # People need their schools loaded first: both steps go to one run folder.
    runner.write_steps(spark, plan, run_dir, runner.STEPS, "people")
    contacts = plan.people.where(F.col("migrated") & (F.col("type") != "SCHOOL_ADMIN")).select(
        F.lower(F.col("type")).alias("entity"), "source_id", F.col("email_final").alias("user_email"), F.col("phone_final").alias("user_phone")
    )
    out = plan.people_outcomes.join(contacts, ["entity", "source_id"], "left")
    return out.select(
        "entity", "source_id", "status",
        F.when(F.col("status") == "migrated", F.col("user_email")).alias("user_email"),
        F.when(F.col("status") == "migrated", F.col("user_phone")).alias("user_phone"),
    )
