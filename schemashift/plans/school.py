"""The school-platform migration, composed from the generic operators.

The old schema keeps schools, teachers, parents and students in separate
tables; the new one has one ``users`` table plus a table per role. A
``SchoolMigration`` takes the old tables, the already-loaded target tables
and a fixed ``as_of`` time, and exposes every intermediate result as a lazy
DataFrame: validation, quarantine, projections, surrogate keys, clash
renaming, derived dimensions, the crosswalk and the outcome of every active
source row. Nothing is written here; ``schemashift.plans.runner`` persists a
plan.

Large inputs stay distributed: the school-side tables are joined to the
people tables with ordinary equi-joins (adaptive execution broadcasts them
when their measured size is small and splits skewed partitions of the one
very large school otherwise), ordered ids come from ``keys.dense_rank`` and
clash counters from ``keys.number_within``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.functions import cleanse as C
from schemashift.operators import keys as K
from schemashift.operators import quality as Q
from schemashift.operators.profile import is_active
from schemashift.session import written

AS_OF = "2024-06-15 12:00:00"

# Load order of the user types: admins first, then teachers, parents, students.
TYPE_ORDER = [("SCHOOL_ADMIN", 0), ("TEACHER", 1), ("PARENT", 2), ("STUDENT", 3)]


def ts(value: str) -> Column:
    """A zone-free timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def class_name() -> Column:
    """The name of the class a student goes to, by its old class id."""
    return F.concat(F.lit("Migrated Class - "), F.coalesce(F.col("classId"), F.lit("Default")))


def highest_id(table: DataFrame) -> Column:
    """The table's highest ``id`` (0 when empty) as a scalar subquery:
    computed once, then read as a constant by every row, with no join."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


class SchoolMigration:
    """A migration plan over source tables ``school``, ``teacher``,
    ``parent``, ``student`` and target tables ``target_users``,
    ``target_schools``, ``target_curriculums``, ``target_academic_years``.

    ``mapped`` is the crosswalk of earlier runs into the same target. Rows it
    holds are not loaded again: they keep their ids, new rows refer to them,
    and new ids continue after theirs. ``tables`` must then hold the target
    as those runs left it, with their ``school_classes`` and ``students``."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        as_of: str = AS_OF,
        student_age: int = 12,
        curriculum_id: int = 1,
        grade_system_id: int = 1,
        class_template_id: int = 1,
        exact_level_first: bool = True,
        mapped: DataFrame | None = None,
    ) -> None:
        self.t = tables
        self.mapped = mapped
        self.as_of = ts(as_of)
        self.as_of_text = as_of
        self.student_age = student_age
        self.curriculum_id = curriculum_id
        self.grade_system_id = grade_system_id
        self.class_template_id = class_template_id
        self.exact_level_first = exact_level_first

    def resumed(self, tables: Mapping[str, DataFrame], mapped: DataFrame) -> SchoolMigration:
        """The same migration, of the rows that ``mapped`` does not hold yet."""
        return SchoolMigration(
            tables, self.as_of_text, self.student_age, self.curriculum_id, self.grade_system_id,
            self.class_template_id, self.exact_level_first, mapped,
        )

    def _mapped_ids(self, entity: str) -> DataFrame | None:
        """Old and new ids of the entity's rows that earlier runs loaded."""
        if self.mapped is None:
            return None
        return self.mapped.where(F.col("entity") == entity).select(F.col("source_id").alias("_old_id"), F.col("target_id").alias("_new_id"))

    def _unmapped(self, df: DataFrame, entity: str) -> DataFrame:
        """The rows of ``df`` (keyed by ``id``) that are still to be loaded."""
        done = self._mapped_ids(entity)
        return df if done is None else df.join(done, F.col("id") == F.col("_old_id"), "left_anti")

    # ------------------------------------------------------------ sources

    @cached_property
    def active_schools(self) -> DataFrame:
        return self.t["school"].where(is_active())

    @cached_property
    def active_teachers(self) -> DataFrame:
        return self.t["teacher"].where(is_active())

    @cached_property
    def active_parents(self) -> DataFrame:
        return self.t["parent"].where(is_active())

    @cached_property
    def active_students(self) -> DataFrame:
        """Active students, one row per id (repeated rows are exact copies)."""
        return self.t["student"].where(is_active()).dropDuplicates(["id"])

    # ------------------------------------------------------------ validation

    @cached_property
    def school_validation(self) -> DataFrame:
        """Every active school with corrected values, its issues, the error
        and warning counts and ``is_valid``."""
        s = self.active_schools.withColumns(
            {
                "_e_clean": C.email_clean(F.col("email")),
                "_e_status": C.email_status(F.col("email")),
                "_p_present": ~C.is_blank(F.col("phone")),
                "_p_valid": C.phone_is_valid(C.phone_cleaned(F.col("phone"))),
                "_p_fix": C.phone_repair(F.col("phone"), "if_invalid"),
                "_lvl": C.level_id(F.col("schoolLevel"), self.exact_level_first),
                "_t_up": F.upper(C.strip_ws(F.col("type"))),
                "_code_blank": C.is_blank(F.col("schoolCode")),
            }
        )
        p_bad = F.col("_p_present") & ~F.col("_p_valid")
        rules = [
            Q.Rule("missing_id", "error", "id", C.is_missing(F.col("id"))),
            Q.Rule("missing_name", "error", "schoolName", C.is_missing(F.col("schoolName"))),
            Q.Rule("missing_email", "error", "email", C.is_missing(F.col("email"))),
            Q.Rule("missing_phone", "error", "phone", C.is_missing(F.col("phone"))),
            Q.Rule("invalid_email", "warning", "email", F.col("_e_status").isin("repaired", "invalid"), F.col("email")),
            Q.Rule("repaired_email", "warning", "email", F.col("_e_status") == "repaired", F.col("_e_clean")),
            Q.Rule("unrepairable_email", "error", "email", F.col("_e_status") == "invalid", F.col("email")),
            Q.Rule("invalid_phone", "warning", "phone", p_bad, F.col("phone")),
            Q.Rule("repaired_phone", "warning", "phone", p_bad & F.col("_p_fix").isNotNull(), F.col("_p_fix")),
            Q.Rule("unrepairable_phone", "error", "phone", p_bad & F.col("_p_fix").isNull(), F.col("phone")),
            Q.Rule("missing_level", "error", "schoolLevel", C.is_blank(F.col("schoolLevel"))),
            Q.Rule("unmapped_level", "error", "schoolLevel", ~C.is_blank(F.col("schoolLevel")) & F.col("_lvl").isNull(), F.col("schoolLevel")),
            Q.Rule("defaulted_type", "warning", "type", ~F.coalesce(F.col("_t_up").isin(*C.SCHOOL_TYPES), F.lit(False))),
            Q.Rule("generated_code", "warning", "schoolCode", F.col("_code_blank")),
        ]
        checked = s.withColumn("issues", Q.issues_column(rules))
        return checked.select(
            "*",
            Q.count_severity(F.col("issues"), "error").alias("error_count"),
            Q.count_severity(F.col("issues"), "warning").alias("warning_count"),
            F.when(F.col("_e_status").isin("kept", "repaired"), F.col("_e_clean")).otherwise(F.col("email")).alias("email_fixed"),
            F.coalesce(F.col("_p_fix"), F.col("phone")).alias("phone_fixed"),
            C.enum_clean(F.col("type")).alias("type_fixed"),
            F.when(F.col("_code_blank"), C.generated_code(F.col("schoolName"), self.as_of)).otherwise(F.col("schoolCode")).alias("code_fixed"),
            F.col("_lvl").alias("level_fixed"),
        ).withColumn("is_valid", F.col("error_count") == 0)

    @cached_property
    def validate_schools(self) -> DataFrame:
        v = self.school_validation
        return v.select(
            "id",
            "is_valid",
            "error_count",
            "warning_count",
            F.col("email_fixed").alias("email"),
            F.col("phone_fixed").alias("phone"),
            F.col("type_fixed").alias("type"),
            F.col("code_fixed").alias("government_code"),
            F.col("level_fixed").alias("level_id"),
        )

    @cached_property
    def quarantine_split(self) -> DataFrame:
        return self.school_validation.select(
            "id", F.when(F.col("is_valid"), "load").otherwise("quarantine").alias("routed"), "error_count", "warning_count"
        )

    @cached_property
    def school_issues(self) -> DataFrame:
        """One row per school error or warning; messages never hold a password."""
        return Q.explode_issues(self.school_validation, "school", "id")

    @cached_property
    def quarantined_schools(self) -> DataFrame:
        return self.school_validation.where(~F.col("is_valid")).drop("password", "_e_clean", "_e_status", "_p_present", "_p_valid", "_p_fix", "_lvl", "_t_up", "_code_blank")

    # ------------------------------------------------------------ schools

    @cached_property
    def project_schools(self) -> DataFrame:
        v = self._unmapped(self.school_validation.where(F.col("is_valid")), "school")
        return v.select(
            F.col("id").alias("source_id"),
            F.col("schoolName").alias("name"),
            F.col("email_fixed").alias("email"),
            F.col("phone_fixed").alias("phone_number"),
            F.col("code_fixed").alias("government_code"),
            F.col("type_fixed").alias("type"),
            F.col("level_fixed").alias("level_id"),
            F.col("schoolAddress").alias("address"),
            "logo",
            F.col("schoolMotto").alias("motto"),
            F.col("schoolVision").alias("vision_statement"),
            F.coalesce(F.col("country"), F.lit("Kenya")).alias("country"),
            F.coalesce(F.col("county"), F.lit("Nairobi")).alias("county"),
            F.lit(self.curriculum_id).cast("long").alias("curriculum_id"),
            F.lit(self.grade_system_id).cast("long").alias("grade_system_id"),
            F.col("isActive").alias("is_active"),
            F.col("isVerified").alias("is_verified"),
            F.col("isDeleted").alias("is_deleted"),
            F.lit(True).alias("onboarded"),
            F.col("CreatedAt").alias("created_at"),
            F.col("UpdatedAt").alias("updated_at"),
        )

    @cached_property
    def school_rank(self) -> DataFrame:
        """Loaded schools with ``load_pos`` 1..N (CreatedAt, then id) and the
        columns later steps need (password, name and level text)."""
        extra = self.school_validation.where(F.col("is_valid")).select(
            F.col("id").alias("source_id"), "password", F.col("schoolName").alias("_school_name"), F.col("schoolLevel").alias("_school_level")
        )
        rows = self.project_schools.join(extra, "source_id")
        return K.dense_rank(rows, [F.col("created_at").asc_nulls_last(), F.col("source_id").asc()], "load_pos")

    @cached_property
    def assign_surrogate_keys(self) -> DataFrame:
        """Loaded schools with ``id`` = the target's highest id + load position."""
        return self.school_rank.withColumn("id", (highest_id(self.t["target_schools"]) + F.col("load_pos")).cast("long"))

    @cached_property
    def uniquify_by_id(self) -> DataFrame:
        """Loaded schools with ``email_final`` and ``government_code_final``:
        a value already in the target or held by an earlier school gets the
        school's old id as a tag."""
        base = self.assign_surrogate_keys
        sid = F.col("source_id")

        def stacked(df: DataFrame, *keep: str) -> DataFrame:
            kinds = F.array(
                F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
                F.struct(F.lit("code").alias("kind"), F.col("government_code").alias("value")),
            )
            return df.select(*keep, F.explode(kinds).alias("_c")).select(*keep, "_c.kind", "_c.value").where(F.col("value").isNotNull())

        value = F.col("value")
        tagged = F.when(F.col("kind") == "email", C.tag_address(value, F.concat(F.lit("+school"), sid))).otherwise(F.concat(value, F.lit("_"), sid))
        # Emails and codes are renamed side by side, each its own name space.
        renamed = K.rename_in_order(
            stacked(base, "load_pos", "source_id"), "load_pos", [value, tagged], stacked(self.t["target_schools"]), "value", "final", scope=["kind"]
        )
        finals = renamed.groupBy("load_pos").agg(
            F.max(F.when(F.col("kind") == "email", F.col("final"))).alias("email_final"),
            F.max(F.when(F.col("kind") == "code", F.col("final"))).alias("government_code_final"),
        )
        return base.join(finals, "load_pos", "left")

    @cached_property
    def loaded_schools(self) -> DataFrame:
        """The new ``schools`` rows, with their new ids."""
        s = self.uniquify_by_id
        return s.select(
            "id",
            "source_id",
            "name",
            F.col("email_final").alias("email"),
            "phone_number",
            F.col("government_code_final").alias("government_code"),
            "type",
            "country",
            "county",
            "address",
            "logo",
            "motto",
            "vision_statement",
            "curriculum_id",
            F.col("level_id").cast("long").alias("level_id"),
            "grade_system_id",
            "is_active",
            "is_verified",
            "is_deleted",
            "onboarded",
            "created_at",
            "updated_at",
        )

    @cached_property
    def school_map(self) -> DataFrame:
        """Old school id to new school id, for all schools loaded so far."""
        new = self.assign_surrogate_keys.select(F.col("source_id").alias("school_source_id"), F.col("id").alias("school_id"))
        done = self._mapped_ids("school")
        # Written once: every table of people is joined with it.
        return written(new if done is None else new.unionByName(done.toDF("school_source_id", "school_id")), "school-map")

    # ------------------------------------------------------------ admins

    @cached_property
    def derive_admins(self) -> DataFrame:
        """One admin per loaded school with a corrected email and a password.
        The email is the school's, else admin-tagged, else tagged with the
        run time, so that it is unique among admins and target users."""
        s = self.assign_surrogate_keys.where(
            ~C.is_blank(F.col("email")) & F.col("password").isNotNull() & (F.col("password") != "")
        )
        users = self.t["target_users"]
        email, stamp = F.col("email"), F.date_format(self.as_of, "MMddHHmm")
        choices = [
            email,
            C.tag_address(email, F.concat(F.lit("+admin"), F.col("source_id"))),
            C.tag_address(email, F.concat(F.lit("+admin"), F.col("source_id"), stamp)),
        ]
        renamed = s.join(K.rename_in_order(s, "load_pos", choices, users, "email", "_final"), "load_pos")
        return renamed.select(
            F.concat(F.lit("school_admin_"), F.col("source_id")).alias("source_id"),
            F.col("source_id").alias("school_source_id"),
            C.first_token(F.col("_school_name")).alias("first_name"),
            F.lit("Admin").alias("last_name"),
            F.lit("SCHOOL_ADMIN").alias("type"),
            F.col("_final").alias("email"),
            "password",
            C.phone_digits(F.col("phone_number")).alias("phone_number"),
            F.lit(True).alias("is_main"),
            F.lit("Principal").alias("position"),
            F.col("id").alias("school_id"),
            F.col("created_at").alias("_school_created"),
            F.col("country").alias("_country"),
            F.col("is_active").alias("_is_active"),
            F.col("is_verified").alias("_is_verified"),
            F.col("email").alias("_base_email"),
        )

    # ------------------------------------------------------------ people

    def _remapped(self, df: DataFrame) -> DataFrame:
        return K.remap_foreign_key(df, "schoolId", self.school_map, "school_source_id", "school_id").withColumnRenamed(
            "new_schoolId", "new_school_id"
        )

    @cached_property
    def remap_foreign_key(self) -> DataFrame:
        parts = []
        for entity, df in (("teacher", self.active_teachers), ("parent", self.active_parents), ("student", self.active_students)):
            parts.append(
                self._remapped(df.select("id", "schoolId")).select(
                    F.lit(entity).alias("entity"), "id", F.col("schoolId").alias("school_source_id"), "outcome", F.col("new_school_id").cast("long")
                )
            )
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def _mapped(self, df: DataFrame) -> DataFrame:
        return self._remapped(df).where(F.col("outcome") == "mapped").drop("outcome").withColumnRenamed("new_school_id", "school_id")

    @cached_property
    def project_teachers(self) -> DataFrame:
        t = self._mapped(self._unmapped(self.active_teachers, "teacher"))
        subjects_type = self.t["teacher"].schema["subjects"].dataType
        return t.select(
            F.col("id").alias("source_id"),
            F.col("schoolId").alias("school_source_id"),
            C.flatten_list(F.col("subjects"), subjects_type).alias("subject_specialization"),
            F.coalesce(F.col("createdAt"), self.as_of).alias("employment_date"),
            _null("string").alias("qualification"),
            (~F.coalesce(F.col("isLoginBarred"), F.lit(False))).alias("is_active"),
            F.lit(False).alias("is_deleted"),
            "school_id",
        )

    @cached_property
    def project_parents(self) -> DataFrame:
        p = self._mapped(self._unmapped(self.active_parents, "parent"))
        return p.select(
            F.col("id").alias("source_id"),
            F.col("schoolId").alias("school_source_id"),
            C.relationship_type(F.col("relationship")).alias("type"),
            _null("string").alias("occupation"),
            _null("string").alias("address"),
            "school_id",
        )

    @cached_property
    def project_students(self) -> DataFrame:
        s = self._mapped(self._unmapped(self.active_students, "student")).where(~C.is_blank(F.col("studentAdmissionNumber")))
        # Written once: admission numbers, classes and role rows are derived from it.
        return written(s.select(
            F.col("id").alias("source_id"),
            F.col("schoolId").alias("school_source_id"),
            F.col("studentAdmissionNumber").alias("admission_number"),
            C.gender_class(F.col("gender")).alias("gender"),
            C.start_of_year(self.as_of, self.student_age).alias("date_of_birth"),
            self.as_of.alias("enrollment_date"),
            class_name().alias("class_name"),
            F.lit(True).alias("is_enrolled"),
            F.lit(True).alias("is_active"),
            F.lit(False).alias("is_deleted"),
            "school_id",
            F.col("parentId").alias("parent_source_id"),
        ), "project-students")

    @staticmethod
    def _user_shape(df: DataFrame, user_type: str, contacts: bool, extra: tuple[Column, ...] = ()) -> DataFrame:
        """The shared user shape of one role, before clash renaming. Students
        carry no email, phone or password."""
        if contacts:
            email, phone, password = F.col("email"), C.phone_digits(F.col("phoneNumber")), F.col("password")
            password_set = password.isNotNull() & (password != "")
        else:
            email, phone, password = _null("string"), _null("string"), _null("string")
            password_set = F.lit(False)
        return df.select(
            F.lit(user_type).alias("type"),
            F.col("id").alias("source_id"),
            F.col("firstName").alias("first_name"),
            F.col("middleName").alias("middle_name"),
            F.col("lastName").alias("last_name"),
            email.alias("email"),
            phone.alias("phone_number"),
            password.alias("password"),
            password_set.alias("is_password_set"),
            F.col("profileImage").alias("profile_picture"),
            F.lit(True).alias("is_active"),
            F.lit(False).alias("is_verified"),
            F.lit("Kenya").alias("country"),
            *extra,
        )

    @cached_property
    def project_users(self) -> DataFrame:
        parts = [
            self._user_shape(self.active_teachers, "TEACHER", True),
            self._user_shape(self.active_parents, "PARENT", True),
            self._user_shape(self.active_students, "STUDENT", False),
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    @cached_property
    def unify_people(self) -> DataFrame:
        """Admins, teachers, parents and students of loaded schools as one
        user population with the sort keys of the load order. Nobody is
        merged: a person in two roles is two users."""
        admins = self.derive_admins.select(
            "type",
            "source_id",
            "school_source_id",
            "school_id",
            "first_name",
            _null("string").alias("middle_name"),
            "last_name",
            "email",
            "phone_number",
            "password",
            (F.col("password").isNotNull() & (F.col("password") != "")).alias("is_password_set"),
            _null("string").alias("profile_picture"),
            F.coalesce(F.col("_is_active"), F.lit(True)).alias("is_active"),
            F.coalesce(F.col("_is_verified"), F.lit(False)).alias("is_verified"),
            F.col("_country").alias("country"),
            F.lit(0).alias("_type_order"),
            F.col("_school_created").alias("_k_ts"),
            F.col("school_source_id").alias("_k1"),
            _null("string").alias("_k2"),
        )
        role_rows = []
        students = self._mapped(self._unmapped(self.active_students, "student")).where(~C.is_blank(F.col("studentAdmissionNumber")))
        for role, order, frame, contacts in (
            ("TEACHER", 1, self._mapped(self._unmapped(self.active_teachers, "teacher")), True),
            ("PARENT", 2, self._mapped(self._unmapped(self.active_parents, "parent")), True),
            ("STUDENT", 3, students, False),
        ):
            # The mapped rows already carry the school keys, so the user
            # shape is a projection of them, with no join back on the id.
            u = self._user_shape(frame, role, contacts, (F.col("schoolId").alias("school_source_id"), F.col("school_id")))
            role_rows.append(
                u.select(
                    "type",
                    "source_id",
                    "school_source_id",
                    "school_id",
                    "first_name",
                    "middle_name",
                    "last_name",
                    "email",
                    "phone_number",
                    "password",
                    "is_password_set",
                    "profile_picture",
                    "is_active",
                    "is_verified",
                    "country",
                    F.lit(order).alias("_type_order"),
                    _null("timestamp_ntz").alias("_k_ts"),
                    F.col("school_source_id").alias("_k1"),
                    F.col("first_name").alias("_k2"),
                )
            )
        out = admins
        for r in role_rows:
            out = out.unionByName(r)
        return out

    @cached_property
    def load_order(self) -> DataFrame:
        """Unified people with ``load_rank`` 1..N: admins (school CreatedAt,
        school id), then teachers, parents, students (schoolId, firstName,
        source id); text in binary order, NULLs last."""
        order = [
            F.col("_type_order").asc(),
            F.col("_k_ts").asc_nulls_last(),
            F.col("_k1").asc_nulls_last(),
            F.col("_k2").asc_nulls_last(),
            F.col("source_id").asc_nulls_last(),
        ]
        return K.dense_rank(self.unify_people, order, "load_rank")

    @cached_property
    def unique_contacts(self) -> DataFrame:
        """People in load order with ``email_final`` and ``phone_final``,
        unique together with the target's users.

        Emails and phones are stacked into one narrow frame (rank, type,
        kind, value) of the contacts people actually have, and renamed in
        one pass with the kind as a separate name space: the rounds that
        settle clashes shuffle and write four columns, skip students
        (who have no contacts) and run once for both kinds. The final values
        are folded back to one row per person and joined back by rank."""
        users = self.t["target_users"]
        ranked = self.load_order.withColumn("_email_v", F.when(~C.is_blank(F.col("email")), F.col("email")))

        def stacked(df: DataFrame, email: str, phone: str, *keep: str) -> DataFrame:
            kinds = F.array(
                F.struct(F.lit("email").alias("kind"), F.col(email).alias("value")),
                F.struct(F.lit("phone").alias("kind"), F.col(phone).alias("value")),
            )
            return df.select(*keep, F.explode(kinds).alias("_c")).select(*keep, "_c.kind", "_c.value").where(F.col("value").isNotNull())

        contacts = stacked(ranked, "_email_v", "phone_number", "load_rank", "type")
        held = stacked(users, "email", "phone_number")
        email_tag = K.email_tagger("type")

        def render(v: Column, n: Column) -> Column:
            return F.when(F.col("kind") == "email", email_tag(v, n)).otherwise(K.counter_suffix(v, n))

        renamed = K.uniquify(contacts, "value", "load_rank", held, "value", render, "final", scope=["kind"])
        # Only people with an altered contact are joined back.
        altered = renamed.where(F.col("final_n") > 0).groupBy("load_rank").agg(
            F.max(F.when(F.col("kind") == "email", F.col("final"))).alias("_email_new"),
            F.max(F.when(F.col("kind") == "phone", F.col("final"))).alias("_phone_new"),
        )
        finals = {"email_final": F.coalesce("_email_new", "_email_v"), "phone_final": F.coalesce("_phone_new", "phone_number")}
        return ranked.join(written(altered, "altered-contacts"), "load_rank", "left").withColumns(finals).drop("_email_new", "_phone_new")

    @cached_property
    def student_clashes(self) -> DataFrame:
        """Students whose admission number an earlier student (load order) of
        the same school already holds."""
        st = self.load_order.where(F.col("type") == "STUDENT").select("source_id", "school_source_id", "school_id", "load_rank")
        st = st.join(self.project_students.select("source_id", "admission_number"), "source_id")
        number = ["school_source_id", "admission_number"]
        st = written(st, "admission-numbers")
        shared = st.groupBy(*number).agg(F.min("load_rank").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        clashes = st.join(written(shared, "shared-numbers"), number).where(F.col("load_rank") > F.col("_first")).select("source_id")
        if "students" not in self.t:
            return written(clashes, "student-clashes")
        # Numbers stay with the students who have them in the target, deleted ones too.
        held = self.t["students"].select("school_id", "admission_number")
        clashes = clashes.union(st.join(held, ["school_id", "admission_number"], "left_semi").select("source_id"))
        return written(clashes.distinct(), "student-clashes")

    @cached_property
    def people(self) -> DataFrame:
        """Unified people with final contacts, ``migrated`` (admission
        clashes fail) and the new user id (target's highest id + rank)."""
        clashes = self.student_clashes.select("source_id", F.lit(True).alias("_clash"))
        df = self.unique_contacts.join(clashes, "source_id", "left")
        df = df.withColumn("migrated", ~(F.coalesce(F.col("_clash"), F.lit(False)) & (F.col("type") == "STUDENT"))).drop("_clash")
        # Written once: users, role rows, classes, links and the crosswalk all
        # read it, each only the columns it needs.
        return written(df.withColumn("user_id", highest_id(self.t["target_users"]) + F.col("load_rank")), "people")

    # ------------------------------------------------------------ outcomes

    @cached_property
    def people_outcomes(self) -> DataFrame:
        remap = self.remap_foreign_key
        students = self.active_students.select(F.col("id"), F.col("studentAdmissionNumber"))
        clash = self.student_clashes.select(F.col("source_id").alias("id"), F.lit(True).alias("_clash"))
        df = remap.join(students.withColumn("entity", F.lit("student")), ["entity", "id"], "left").join(
            clash.withColumn("entity", F.lit("student")), ["entity", "id"], "left"
        )
        status = (
            F.when(F.col("outcome") != "mapped", "failed")
            .when((F.col("entity") == "student") & C.is_blank(F.col("studentAdmissionNumber")), "invalid")
            .when(F.coalesce(F.col("_clash"), F.lit(False)), "failed")
            .otherwise("migrated")
        )
        reason = (
            F.when(F.col("outcome") == "missing_id", "missing_school_id")
            .when(F.col("outcome") == "unmapped", "school_not_migrated")
            .when((F.col("entity") == "student") & C.is_blank(F.col("studentAdmissionNumber")), "missing_admission_number")
            .when(F.coalesce(F.col("_clash"), F.lit(False)), "duplicate_admission_number")
        )
        # Written once, for the outcomes and the issues.
        return written(df.select("entity", F.col("id").alias("source_id"), status.alias("status"), reason.alias("reason")), "people-outcomes")

    @cached_property
    def school_outcomes(self) -> DataFrame:
        v = self.school_validation
        first_error = F.filter(F.col("issues"), lambda i: i["severity"] == "error")
        return v.select(
            F.lit("school").alias("entity"),
            F.col("id").alias("source_id"),
            F.when(F.col("is_valid"), "migrated").otherwise("invalid").alias("status"),
            F.when(~F.col("is_valid"), F.get(first_error, 0)["rule"]).alias("reason"),
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per active (entity, source_id): migrated, invalid or failed.
        Rows that earlier runs loaded stay migrated."""
        now = self.school_outcomes.unionByName(self.people_outcomes)
        if self.mapped is None:
            return now
        done = self.mapped.select("entity", "source_id", F.lit(True).alias("_done"))
        now = now.join(done, ["entity", "source_id"], "left")
        return now.select(
            "entity", "source_id",
            F.when(F.col("_done"), "migrated").otherwise(F.col("status")).alias("status"),
            F.when(F.col("_done").isNull(), F.col("reason")).alias("reason"),
        )

    @cached_property
    def admin_outcomes(self) -> DataFrame:
        return self.derive_admins.select(F.lit("school_admin").alias("entity"), "source_id", F.lit("migrated").alias("status"))

    # ------------------------------------------------------------ derived tables

    @cached_property
    def users(self) -> DataFrame:
        """The new ``users`` rows (migrated people only)."""
        p = self.people.where(F.col("migrated"))
        return p.select(
            F.col("user_id").alias("id"),
            F.sha2(F.concat_ws(":", F.col("type"), F.col("source_id")), 256).substr(1, 32).alias("uuid"),
            "first_name",
            "middle_name",
            "last_name",
            F.col("email_final").alias("email"),
            F.col("phone_final").alias("phone_number"),
            "password",
            "profile_picture",
            "type",
            "country",
            "school_id",
            "is_password_set",
            "is_active",
            "is_verified",
            self.as_of.alias("created_at"),
            self.as_of.alias("updated_at"),
        )

    def _role_ids(self, role: str) -> DataFrame:
        """People loaded now with their user id, which also numbers the role
        row: it stays unique over several runs and is in the crosswalk."""
        return self.people.where((F.col("type") == role) & F.col("migrated")).select(
            "source_id", "user_id", F.col("user_id").alias("role_id")
        )

    @cached_property
    def school_admins(self) -> DataFrame:
        ids = self._role_ids("SCHOOL_ADMIN")
        return self.derive_admins.join(ids, "source_id").select(
            F.col("role_id").alias("id"), "user_id", "school_id", "is_main", "position"
        )

    @cached_property
    def teachers(self) -> DataFrame:
        ids = self._role_ids("TEACHER")
        return self.project_teachers.join(ids, "source_id").select(
            F.col("role_id").alias("id"),
            "user_id",
            "school_id",
            "qualification",
            "subject_specialization",
            "employment_date",
            "is_active",
            "is_deleted",
            self.as_of.alias("created_at"),
            self.as_of.alias("updated_at"),
        )

    @cached_property
    def parents(self) -> DataFrame:
        ids = self._role_ids("PARENT")
        return self.project_parents.join(ids, "source_id").select(
            F.col("role_id").alias("id"), "user_id", "type", "occupation", "address",
            self.as_of.alias("created_at"), self.as_of.alias("updated_at"),
        )

    @cached_property
    def ensure_academic_years(self) -> DataFrame:
        """One active academic year per loaded school: a created one for
        ``as_of``'s calendar year, unless an earlier run gave it one."""
        return ensure_academic_years(
            self.school_map.select(F.col("school_source_id").alias("school_ref"), "school_id"),
            self.t["target_academic_years"],
            self.as_of,
        )

    @cached_property
    def academic_years(self) -> DataFrame:
        """New ``academic_years`` rows with ids after the target's highest."""
        created = self.ensure_academic_years.where(F.col("created"))
        ranked = K.dense_rank(created, [F.col("school_id").asc()], "_pos")
        return ranked.select(
            (highest_id(self.t["target_academic_years"]) + F.col("_pos")).alias("id"), "name", "start_date", "end_date", "school_id", "is_active", "school_ref"
        )

    @cached_property
    def derive_classes(self) -> DataFrame:
        """One class per (loaded school, class name) among the students to
        load, with the count of migrated students placed in it and the
        school's active academic year."""
        st = self.project_students.join(self.people.where(F.col("type") == "STUDENT").select("source_id", "migrated"), "source_id")
        classes = st.groupBy("school_source_id", "school_id", "class_name").agg(
            F.count_if(F.col("migrated")).cast("long").alias("students")
        )
        reused = self.ensure_academic_years.where(~F.col("created")).select("school_ref", F.col("year_id").alias("id"), "name")
        years = self.academic_years.select("school_ref", "id", "name").unionByName(reused)
        years = years.toDF("school_source_id", "academic_year_id", "academic_year")
        return classes.join(years, "school_source_id", "left").select(
            "school_source_id", "class_name", F.lit(self.class_template_id).cast("long").alias("class_template_id"),
            "students", "academic_year", "school_id", "academic_year_id",
        )

    @cached_property
    def school_classes(self) -> DataFrame:
        """New class rows; classes that earlier runs created are reused."""
        wanted, existing = self.derive_classes, self.t.get("school_classes")
        if existing is not None:
            wanted = wanted.join(existing.select("school_id", F.col("name").alias("class_name")), ["school_id", "class_name"], "left_anti")
        ranked = K.dense_rank(wanted, [F.col("school_id").asc(), F.col("class_name").asc()], "id")
        if existing is not None:
            ranked = ranked.withColumn("id", F.col("id") + highest_id(existing))
        return ranked.select("id", F.col("class_name").alias("name"), "school_id", F.col("class_template_id").alias("class_id"), "academic_year_id")

    @cached_property
    def students(self) -> DataFrame:
        ids = self._role_ids("STUDENT")
        classes = self.school_classes
        if "school_classes" in self.t:
            classes = classes.unionByName(self.t["school_classes"])
        classes = classes.select(F.col("id").alias("school_class_id"), F.col("school_id"), F.col("name").alias("class_name"))
        return self.project_students.join(ids, "source_id").join(classes, ["school_id", "class_name"]).select(
            F.col("role_id").alias("id"), "user_id", "school_id", "school_class_id", _null("long").alias("stream_id"), "admission_number", "gender",
            "date_of_birth", "enrollment_date", "is_enrolled", "is_active", "is_deleted",
            self.as_of.alias("created_at"), self.as_of.alias("updated_at"),
        )

    @cached_property
    def bridge_links(self) -> DataFrame:
        """Per migrated student with a parent id: linked to a migrated parent
        (both new role ids) or unresolved."""
        st = self._role_ids("STUDENT").join(self.project_students.select("source_id", "parent_source_id"), "source_id")
        st = st.where(F.col("parent_source_id").isNotNull())
        par = self._role_ids("PARENT").select(F.col("source_id").alias("parent_source_id"), F.col("role_id").alias("parent_id"))
        if self.mapped is not None:
            # New students of earlier parents, and earlier students of new parents.
            earlier = self.active_students.join(self._mapped_ids("student"), F.col("id") == F.col("_old_id")).select(
                F.col("id").alias("source_id"), F.col("_new_id").alias("user_id"), F.col("_new_id").alias("role_id"), F.col("parentId").alias("parent_source_id")
            )
            st = st.unionByName(earlier.join(par, "parent_source_id", "left_semi"))
            par = par.unionByName(self._mapped_ids("parent").toDF("parent_source_id", "parent_id"))
        joined = st.join(par, "parent_source_id", "left")
        linked = F.col("parent_id").isNotNull()
        return joined.select(
            F.col("source_id").alias("student_source_id"),
            "parent_source_id",
            F.when(linked, "linked").otherwise("unresolved").alias("status"),
            F.when(linked, F.col("role_id")).cast("long").alias("student_id"),
            F.col("parent_id").cast("long"),
        )

    @cached_property
    def student_parents(self) -> DataFrame:
        return self.bridge_links.where(F.col("status") == "linked").select("student_id", "parent_id").distinct()

    @cached_property
    def build_crosswalk(self) -> DataFrame:
        """Old id, new id and new school id of every migrated row. For people
        the new id is the user id."""
        schools = self.assign_surrogate_keys.select(
            F.lit("school").alias("entity"), "source_id", F.col("id").alias("target_id"), F.col("id").alias("school_id")
        )
        people = self.people.where(F.col("migrated")).select(
            F.when(F.col("type") == "SCHOOL_ADMIN", "school_admin")
            .when(F.col("type") == "TEACHER", "teacher")
            .when(F.col("type") == "PARENT", "parent")
            .otherwise("student")
            .alias("entity"),
            "source_id",
            F.col("user_id").alias("target_id"),
            "school_id",
        )
        return schools.unionByName(people)

    @cached_property
    def issues(self) -> DataFrame:
        """School validation issues plus one error per person that did not
        migrate. Never holds a password."""
        people = self.people_outcomes.where(F.col("status") != "migrated").select(
            "entity", "source_id", F.col("reason").alias("rule"), F.lit("error").alias("severity"),
            F.when(F.col("reason").contains("admission_number"), "studentAdmissionNumber").otherwise("schoolId").alias("field"),
            F.col("reason").alias("message"), F.lit(0).alias("rule_pos"),
        )
        return self.school_issues.unionByName(people)


def ensure_academic_years(schools: DataFrame, existing: DataFrame, as_of: Column) -> DataFrame:
    """For each school (``school_ref`` and its target ``school_id``, NULL
    for a school not yet in the target), reuse its oldest active year
    (smallest id) or create one for ``as_of``'s calendar year named
    ``Y/Y+1``. Adds ``year_id`` (NULL when created) and ``created``."""
    active = existing.where(F.col("is_active") == F.lit(True)).groupBy("school_id").agg(
        F.min(F.struct("id", "name", "start_date", "end_date")).alias("_y")
    )
    joined = schools.join(active, "school_id", "left")
    year = F.year(as_of)
    created = F.col("_y").isNull()
    return joined.select(
        "school_ref",
        "school_id",
        F.when(created, F.concat(year.cast("string"), F.lit("/"), (year + 1).cast("string"))).otherwise(F.col("_y.name")).alias("name"),
        F.when(created, C.start_of_year(as_of)).otherwise(F.col("_y.start_date")).alias("start_date"),
        F.when(created, C.end_of_year(as_of)).otherwise(F.col("_y.end_date")).alias("end_date"),
        F.lit(True).alias("is_active"),
        created.alias("created"),
        F.col("_y.id").alias("year_id"),
    )
