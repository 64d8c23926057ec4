"""Data-quality jobs: required fields, orphaned references, quarantine,
post-load audits and issue samples.

Rule results are carried as an ``issues`` column of type
``array<struct<rule, severity, field, message>>``: each rule is one
conditional struct, ``array_compact`` drops the rules that passed, and the
error and warning counts are array filters. Everything is a column
expression over the row, so validation costs one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemashift.functions.cleanse import is_missing
from schemashift.operators import keys as K
from schemashift.operators.profile import is_active



@dataclass(frozen=True)
class Rule:
    """A row check: when ``failed`` is true the row gets an issue."""

    rule: str
    severity: str  # "error" or "warning"
    field: str
    failed: Column
    value: Column | None = None  # what the message shows of the row

    @property
    def message(self) -> Column:
        """The rule in words, with the value at fault or its repair."""
        words = F.lit(f"{self.field}: {self.rule.replace('_', ' ')}")
        return words if self.value is None else F.concat_ws(" ", words, F.concat(F.lit("("), self.value.cast("string"), F.lit(")")))


def issues_column(rules: Sequence[Rule]) -> Column:
    """Array of the issues raised by ``rules``, in rule order."""
    structs = [
        F.when(
            F.coalesce(r.failed, F.lit(False)),
            F.struct(
                F.lit(r.rule).alias("rule"),
                F.lit(r.severity).alias("severity"),
                F.lit(r.field).alias("field"),
                r.message.cast("string").alias("message"),
            ),
        )
        for r in rules
    ]
    return F.array_compact(F.array(*structs))


def count_severity(issues: Column, severity: str) -> Column:
    return F.size(F.filter(issues, lambda i: i["severity"] == severity)).cast("int")


def explode_issues(df: DataFrame, entity: str | Column, id_col: str, issues_col: str = "issues") -> DataFrame:
    """One row per issue: entity, source_id, rule, severity, field, message,
    plus ``rule_pos`` (the rule's position on its row)."""
    ent = F.lit(entity) if isinstance(entity, str) else entity
    return df.select(
        ent.alias("entity"), F.col(id_col).alias("source_id"), F.posexplode(issues_col).alias("rule_pos", "i")
    ).select("entity", "source_id", "i.rule", "i.severity", "i.field", "i.message", "rule_pos")


def required_fields(df: DataFrame, id_col: str, fields: Sequence[tuple[str, str]], flag: str = "isDeleted") -> DataFrame:
    """One row per active row and missing field (NULL or empty; white space
    counts as present): source_id, field, severity, message."""
    rules = [Rule(f"missing_{f}", sev, f, is_missing(F.col(f))) for f, sev in fields]
    checked = df.where(is_active(flag)).select(F.col(id_col), issues_column(rules).alias("issues"))
    return checked.select(F.col(id_col).alias("source_id"), F.explode("issues").alias("i")).select(
        "source_id", "i.field", "i.severity", "i.message"
    )


def orphan_check(
    children: Mapping[str, DataFrame],
    parent: DataFrame,
    fk: str = "schoolId",
    key: str = "id",
    child_key: str = "id",
    flag: str = "isDeleted",
    active_only: bool = True,
) -> DataFrame:
    """Class each active child row's reference: no_school (NULL or empty),
    valid (names an active parent; any parent when ``active_only`` is
    false), else dangling. Repeated child rows stay repeated; parent keys
    are unique, so that Spark may split a parent with very many children."""
    live = parent.where(is_active(flag)) if active_only else parent
    keys = live.select(F.col(key).alias("_key"), F.lit(True).alias("_ok"))
    stacked = reduce(
        lambda a, b: a.unionByName(b),
        [
            df.where(is_active(flag)).select(F.lit(name).alias("entity"), F.col(child_key).alias("id"), F.col(fk).alias("school_id"))
            for name, df in children.items()
        ],
    )
    joined = stacked.join(keys, F.col("school_id") == F.col("_key"), "left")
    fkc = F.col("school_id")
    return joined.select(
        "entity",
        "id",
        "school_id",
        F.when(fkc.isNull() | (fkc == ""), "no_school").when(F.col("_ok"), "valid").otherwise("dangling").alias("school_status"),
    )


def optional_orphan_check(
    children: DataFrame,
    parent: DataFrame,
    fk: str = "parentId",
    key: str = "id",
    child_key: str = "id",
    flag: str = "isDeleted",
) -> DataFrame:
    """Distinct active children whose non-NULL reference names no active
    parent: reason missing (no parent row) or deleted (only inactive rows)."""
    kids = children.where(is_active(flag) & F.col(fk).isNotNull()).select(
        F.col(child_key).alias("student_id"), F.col(fk).alias("parent_id")
    ).dropDuplicates(["student_id"])
    parents = parent.groupBy(F.col(key).alias("_key")).agg(F.max(is_active(flag).cast("int")).alias("_live"))
    joined = kids.join(parents, F.col("parent_id") == F.col("_key"), "left")
    return joined.where(F.coalesce(F.col("_live"), F.lit(0)) == 0).select(
        "student_id", "parent_id", F.when(F.col("_key").isNull(), "missing").otherwise("deleted").alias("reason")
    )


def multi_fk_audit(
    schools: DataFrame,
    curricula: DataFrame,
    level_ids: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """One row per school and failed reference: curriculum (no such
    curriculum), level (outside the level ids) or grade_system (set but
    unknown to any curriculum)."""
    cur = curricula.select(F.col("id").alias("_cid")).distinct().withColumn("_c_ok", F.lit(True))
    gs = curricula.select(F.col("grade_system_id").alias("_gid")).distinct().withColumn("_g_ok", F.lit(True))
    joined = (
        schools.select(F.col("id").alias("school_id"), "curriculum_id", "level_id", "grade_system_id")
        .join(cur, F.col("curriculum_id") == F.col("_cid"), "left")
        .join(gs, F.col("grade_system_id") == F.col("_gid"), "left")
    )
    checks = F.array_compact(
        F.array(
            F.when(F.col("_c_ok").isNull(), F.struct(F.lit("curriculum").alias("check"), F.col("curriculum_id").cast("long").alias("value"))),
            F.when(
                F.col("level_id").isNull() | ~F.col("level_id").isin(*level_ids),
                F.struct(F.lit("level").alias("check"), F.col("level_id").cast("long").alias("value")),
            ),
            F.when(
                F.col("grade_system_id").isNotNull() & F.col("_g_ok").isNull(),
                F.struct(F.lit("grade_system").alias("check"), F.col("grade_system_id").cast("long").alias("value")),
            ),
        )
    )
    return joined.select(F.col("school_id").cast("long"), F.explode(checks).alias("c")).select("school_id", "c.check", "c.value")


def crosswalk_audit(crosswalk: DataFrame, school_curricula: DataFrame, school_entity: str = "school") -> DataFrame:
    """Errors: person mappings whose school_id is no mapped school's new id.
    Warnings: mapped schools without a curriculum. One row per (entity,
    severity) with at least one issue."""
    schools = crosswalk.where(F.col("entity") == school_entity).select(F.col("target_id").alias("_sid"))
    people = crosswalk.where(F.col("entity") != school_entity)
    errors = (
        people.join(schools, F.col("school_id") == F.col("_sid"), "left_anti")
        .groupBy("entity")
        .agg(F.count(F.lit(1)).alias("issue_count"))
        .select("entity", F.lit("error").alias("severity"), "issue_count")
    )
    warnings = (
        school_curricula.where(F.col("curriculum_id").isNull())
        .agg(F.count(F.lit(1)).alias("issue_count"))
        .where(F.col("issue_count") > 0)
        .select(F.lit(school_entity).alias("entity"), F.lit("warning").alias("severity"), "issue_count")
    )
    return errors.unionByName(warnings).select("entity", "severity", F.col("issue_count").cast("long"))


def issue_sample(issues: DataFrame, order: Sequence[str | Column], k: int = 10) -> DataFrame:
    """The first ``k`` issues of each severity in the given order. The
    top-k per severity is taken before any window, so no task sees more
    than k rows per partition."""
    parts = []
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    for severity in ("error", "warning"):
        top = issues.where(F.col("severity") == severity).orderBy(*cols).limit(k)
        parts.append(top.withColumn("sample_rank", F.row_number().over(Window.orderBy(*cols))))
    return parts[0].unionByName(parts[1])


def preflight_verdict(issue_counts: DataFrame) -> DataFrame:
    """Attach ``verdict``: stop if any row is an error, else go."""
    stop = issue_counts.agg(F.max((F.col("severity") == "error").cast("int"))).scalar()
    return issue_counts.withColumn("verdict", F.when(F.coalesce(stop, F.lit(0)) == 1, "stop").otherwise("go"))
