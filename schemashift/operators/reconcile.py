"""Reconciliation jobs: counts side by side, per-step statistics, run
summaries and verdicts. All are aggregates over the outcome, crosswalk and
issue tables a run produces, or over the target tables themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.operators.profile import pct


def reconcile_counts(source: DataFrame, target: DataFrame, totals: tuple[str, Sequence[str]] | None = None) -> DataFrame:
    """Source and target counts per entity (inputs: entity, count) with
    difference (target - source), progress ``target/source`` and a match
    flag. ``totals=(name, entities)`` adds a row whose source is the sum of
    those entities' source counts (its target must be in ``target``)."""
    src = source.select("entity", F.col("count").cast("long").alias("source_count"))
    if totals is not None:
        name, members = totals
        extra = src.where(F.col("entity").isin(*members)).agg(F.sum("source_count").alias("source_count")).select(
            F.lit(name).alias("entity"), F.coalesce(F.col("source_count"), F.lit(0)).cast("long").alias("source_count")
        )
        src = src.unionByName(extra)
    tgt = target.select("entity", F.col("count").cast("long").alias("target_count"))
    joined = src.join(tgt, "entity", "full_outer").select(
        "entity",
        F.coalesce(F.col("source_count"), F.lit(0)).alias("source_count"),
        F.coalesce(F.col("target_count"), F.lit(0)).alias("target_count"),
    )
    return joined.select(
        "entity",
        "source_count",
        "target_count",
        (F.col("target_count") - F.col("source_count")).alias("difference"),
        F.concat(F.col("target_count").cast("string"), F.lit("/"), F.col("source_count").cast("string")).alias("progress"),
        (F.col("target_count") == F.col("source_count")).alias("matches"),
    )


def step_stats(outcomes: DataFrame, entities: Sequence[str], admins: DataFrame, links: DataFrame,
               admin_entity: str = "school", link_entity: str = "student") -> DataFrame:
    """Per entity: migrated, invalid, failed, total, admins created, links
    written and success rate = 100 * migrated / (migrated + failed), 0 when
    both are 0. Entities with no outcome still appear with zeros."""
    spark = outcomes.sparkSession
    wanted = spark.createDataFrame([(e, i) for i, e in enumerate(entities)], "entity string, _pos int")
    per = outcomes.groupBy("entity").agg(
        F.count_if(F.col("status") == "migrated").alias("migrated"),
        F.count_if(F.col("status") == "invalid").alias("invalid"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    # Two totals, each a scalar subquery read as a constant.
    n_admins = admins.agg(F.count(F.lit(1))).scalar()
    n_links = links.agg(F.count(F.lit(1))).scalar()
    # The entity list is a parameter of a handful of names.
    joined = F.broadcast(wanted).join(per, "entity", "left")
    m, i, f = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("migrated", "invalid", "failed"))
    return joined.orderBy("_pos").select(
        "entity",
        m.alias("migrated"),
        i.alias("invalid"),
        f.alias("failed"),
        (m + i + f).alias("total"),
        F.when(F.col("entity") == admin_entity, n_admins).otherwise(F.lit(0)).cast("long").alias("admins"),
        F.when(F.col("entity") == link_entity, n_links).otherwise(F.lit(0)).cast("long").alias("links"),
        F.coalesce(pct(m, m + f), F.lit(0.0)).alias("success_rate"),
    )


def run_verdict(stats: DataFrame) -> DataFrame:
    """Success when nothing failed and something migrated; empty input is
    not a success. Invalid rows do not count."""
    agg = stats.agg(F.sum("migrated").alias("m"), F.sum("failed").alias("f"))
    m = F.coalesce(F.col("m"), F.lit(0)).cast("long")
    f = F.coalesce(F.col("f"), F.lit(0)).cast("long")
    return agg.select(m.alias("migrated"), f.alias("failed"), ((f == 0) & (m > 0)).alias("success"))


def collision_stats(users: DataFrame, email: str, email_final: str, phone: str, phone_final: str) -> DataFrame:
    """Users created and the number of distinct original emails and phones
    that were renamed for at least one user."""
    return users.agg(
        F.count(F.lit(1)).cast("long").alias("users_created"),
        F.count_distinct(F.when(F.col(email) != F.col(email_final), F.col(email))).cast("long").alias("email_clashes"),
        F.count_distinct(F.when(F.col(phone) != F.col(phone_final), F.col(phone))).cast("long").alias("phone_clashes"),
    )


def run_summary(spark: SparkSession, crosswalk: DataFrame, issues: DataFrame, schools: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Metric rows: mapped_<entity> per entity (0 if none), errors and
    warnings in the issues table, and schools_with_curriculum."""
    wanted = spark.createDataFrame([(f"mapped_{e}", e) for e in entities], "metric string, entity string")
    per = crosswalk.groupBy("entity").agg(F.count(F.lit(1)).alias("_n"))
    # The entity list is a parameter of a handful of names.
    mapped = F.broadcast(wanted).join(per, "entity", "left").select("metric", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("value"))
    sev = issues.agg(
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(F.col("severity") == "warning").alias("warnings"),
    )
    sev_rows = sev.select(F.explode(F.array(
        F.struct(F.lit("errors").alias("metric"), F.col("errors").cast("long").alias("value")),
        F.struct(F.lit("warnings").alias("metric"), F.col("warnings").cast("long").alias("value")),
    )).alias("s")).select("s.metric", "s.value")
    cur = schools.agg(F.count(F.col("curriculum_id")).cast("long").alias("value")).select(F.lit("schools_with_curriculum").alias("metric"), "value")
    return mapped.unionByName(sev_rows).unionByName(cur)


def school_rollup(schools: DataFrame, people: DataFrame, links: DataFrame, curriculum_col: str = "curriculum_id") -> DataFrame:
    """Per school (``school_source_id``, curriculum): distinct migrated
    teachers, parents and students (``people``: entity, source_id,
    school_source_id), students without a linked parent, and warnings."""
    linked = links.where(F.col("status") == "linked").select(F.col("student_source_id").alias("source_id")).distinct().withColumn("_linked", F.lit(True))
    # Distinct people first (a shuffle on the person key), then plain counts
    # per school: counts combine partially, so a very large school is not
    # funnelled through one task the way a distinct count would be.
    distinct_people = people.dropDuplicates(["entity", "source_id"])
    p = distinct_people.join(linked, "source_id", "left")
    is_student = F.col("entity") == "student"
    per = p.groupBy("school_source_id").agg(
        F.count_if(F.col("entity") == "teacher").alias("teachers"),
        F.count_if(F.col("entity") == "parent").alias("parents"),
        F.count_if(is_student).alias("students"),
        F.count_if(is_student & F.col("_linked").isNull()).alias("students_without_parent"),
    )
    joined = schools.select("school_source_id", F.col(curriculum_col).cast("long").alias("curriculum_id")).join(per, "school_source_id", "left")
    t, pa, s, swp = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("teachers", "parents", "students", "students_without_parent"))
    warnings = F.array_compact(F.array(
        F.when(t == 0, F.lit("no_teachers")),
        F.when(s == 0, F.lit("no_students")),
        F.when(swp > 0, F.lit("students_without_parents")),
    ))
    return joined.select(
        "school_source_id", "curriculum_id", t.alias("teachers"), pa.alias("parents"), s.alias("students"),
        swp.alias("students_without_parent"), warnings.alias("warnings"),
    )
