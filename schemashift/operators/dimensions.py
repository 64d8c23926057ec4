"""Dimension jobs: seeded reference rows, curriculum candidates and scores.

Reference data is inserted only where the target lacks it (an anti join on
the natural key), so reruns insert nothing twice. Curriculum scoring pairs
every loaded school with every active curriculum; the curriculum side is a
small dimension, broadcast after its size is checked, and replicated over
salt buckets instead when it is not small.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# The default grade system and its letter grades (name, min score, max score, remark).
SEED_GRADE_SYSTEM = {"id": 1, "name": "Kenya 8-4-4 Standard", "grade_type": "LETTER", "country": "Kenya", "is_default": True, "is_predefined": True}
SEED_GRADES = [
    ("A", 80.0, 100.0, "Excellent"),
    ("B", 70.0, 79.9, "Good"),
    ("C", 60.0, 69.9, "Average"),
    ("D", 40.0, 59.9, "Below Average"),
    ("E", 0.0, 39.9, "Fail"),
]
# The default curriculum, looked up by id 1.
SEED_CURRICULUM = {"id": 1, "name": "kenya_8_4_4_system", "alias": "Kenya 8-4-4 System", "country": "Kenya", "grade_system_id": 1, "is_active": True}
# Class levels of the default curriculum with their age ranges, in seeding order.
SEED_CLASS_LEVELS = [
    ("NURSERY", 3, 5),
    ("PRE PRIMARY", 5, 7),
    ("PRIMARY", 6, 14),
    ("JUNIOR SECONDARY", 14, 17),
    ("SENIOR SECONDARY", 17, 19),
]
# Their ids, which schools refer to (see ``cleanse.level_id``).
CLASS_LEVEL_IDS = {"PRE PRIMARY": 1, "PRIMARY": 2, "JUNIOR SECONDARY": 3, "SENIOR SECONDARY": 4, "NURSERY": 5}

# Curriculum keywords and their weights: a keyword found in the curriculum
# name or the school name adds its weight once.
CURRICULUM_KEYWORDS = [
    (("kenyan", "8-4-4"), 100),
    (("cambridge", "igcse"), 90),
    (("ib", "international baccalaureate"), 85),
    (("american", "us"), 80),
    (("primary", "elementary"), 70),
    (("secondary", "high school"), 70),
    (("kindergarten", "pre-school"), 60),
]
# School-level terms: each found in the school's level adds half its weight.
LEVEL_TERMS = [
    (("primary", "elementary"), 70),
    (("secondary", "high"), 70),
    (("pre", "kg"), 60),
]

# The largest dimension this module broadcasts without replication.
BROADCAST_ROW_LIMIT = 100_000


def insert_if_absent(seed: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Seed rows whose natural key the existing table does not hold."""
    have = existing.select(*keys).distinct()
    return seed.join(have, list(keys), "left_anti")


def seed_reference_data(spark: SparkSession, curricula: DataFrame, grade_systems: DataFrame | None = None, class_levels: DataFrame | None = None) -> DataFrame:
    """Rows to insert, in dependency order (grade system, grades,
    curriculum, levels): table_name, name, detail, seq. Absent target tables
    count as empty."""
    gs = SEED_GRADE_SYSTEM
    gs_rows = [("grade_systems", 1, gs["name"], f"id {gs['id']}, {gs['grade_type']}, default, predefined", gs["id"])]
    grade_rows = [("grades", 2 + i, g, f"{lo}-{hi} {remark}", gs["id"]) for i, (g, lo, hi, remark) in enumerate(SEED_GRADES)]
    cur = SEED_CURRICULUM
    cur_rows = [("curriculums", 10, cur["name"], f"id {cur['id']}, alias {cur['alias']}, grade system {cur['grade_system_id']}", cur["id"])]
    level_rows = [("class_levels", 20 + i, n, f"ages {lo}-{hi}, curriculum {cur['id']}", cur["id"]) for i, (n, lo, hi) in enumerate(SEED_CLASS_LEVELS)]
    schema = "table_name string, seq int, name string, detail string, ref_id long"

    gs_seed = spark.createDataFrame(gs_rows + grade_rows, schema)
    if grade_systems is not None:
        # Grades are only written together with a new grade system.
        gs_seed = gs_seed.join(grade_systems.select(F.col("id").alias("ref_id")).distinct(), "ref_id", "left_anti")
    cur_seed = insert_if_absent(spark.createDataFrame(cur_rows, schema), curricula.select(F.col("id").alias("ref_id")), ["ref_id"])
    level_seed = spark.createDataFrame(level_rows, schema)
    if class_levels is not None:
        level_seed = insert_if_absent(
            level_seed, class_levels.select("name", F.col("curriculum_id").alias("ref_id")), ["name", "ref_id"]
        )
    return gs_seed.unionByName(cur_seed).unionByName(level_seed).select("table_name", "name", "detail", "seq")


def active_curricula(curricula: DataFrame) -> DataFrame:
    """Active curricula with their grade system, by name (binary order)."""
    return (
        curricula.where(F.col("is_active") == F.lit(True))
        .select("id", "name", "alias", "grade_system_id")
        .orderBy(F.asc_nulls_last("name"), "id")
    )


def pair_with_dimension(facts: DataFrame, dimension: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Every fact row paired with every dimension row. A dimension of at
    most ``BROADCAST_ROW_LIMIT`` rows (counted first) is broadcast; a larger
    one is replicated over salt buckets and joined on the salt, so the
    pairing stays spread over many tasks."""
    size = dimension.count()
    if size <= BROADCAST_ROW_LIMIT:
        return facts.withColumn("_one", F.lit(1)).join(F.broadcast(dimension.withColumn("_one", F.lit(1))), "_one").drop("_one")
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salt_buckets)))
    replicated = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted.join(replicated, "_salt").drop("_salt")


def score_candidates(schools: DataFrame, curricula: DataFrame) -> DataFrame:
    """Score every school (``source_id``, ``school_name``, ``school_level``)
    against every curriculum (``id``, ``name``) on weighted keywords."""
    pairs = pair_with_dimension(
        schools.select("source_id", F.lower(F.col("school_name")).alias("_sn"), F.lower(F.col("school_level")).alias("_sl")),
        curricula.select(F.col("id").alias("curriculum_id"), F.lower(F.col("name")).alias("_cn")),
    )
    score = F.lit(0.0)
    for words, weight in CURRICULUM_KEYWORDS:
        for w in words:
            hit = F.coalesce(F.col("_cn").contains(w), F.lit(False)) | F.coalesce(F.col("_sn").contains(w), F.lit(False))
            score = score + F.when(hit, F.lit(float(weight))).otherwise(F.lit(0.0))
    for words, weight in LEVEL_TERMS:
        for w in words:
            score = score + F.when(F.coalesce(F.col("_sl").contains(w), F.lit(False)), F.lit(weight / 2.0)).otherwise(F.lit(0.0))
    return pairs.select(F.col("source_id").alias("school_source_id"), F.col("curriculum_id").cast("long"), score.alias("score"))


def best_match(scores: DataFrame, curricula: DataFrame) -> DataFrame:
    """Top-scoring curriculum per school; ties (all-zero included) go to the
    curriculum whose name is first in binary order. A per-school aggregate
    (minimum of (-score, name, id)), so partial aggregation applies."""
    named = scores.join(curricula.select(F.col("id").alias("curriculum_id"), "name"), "curriculum_id")
    best = named.groupBy("school_source_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("name").alias("name"), F.col("curriculum_id").alias("cid"))).alias("b")
    )
    return best.select("school_source_id", F.col("b.cid").cast("long").alias("curriculum_id"), (-F.col("b.neg")).alias("score"))


def report_empty_candidates(curricula: DataFrame) -> bool:
    """Log an error and return True when no curriculum can be assigned."""
    if curricula.isEmpty():
        log.error("no active curriculum: schools cannot be matched to a curriculum")
        return True
    return False


def keyed_update(base: DataFrame, updates: DataFrame, key: str, column: str, update_key: str | None = None, update_col: str | None = None) -> DataFrame:
    """Overwrite ``column`` by key where an update exists; other rows and
    columns keep their values, and no row is added or removed."""
    upd = updates.select(F.col(update_key or key).alias("_k"), F.col(update_col or column).alias("_new")).dropDuplicates(["_k"])
    joined = base.join(upd, F.col(key) == F.col("_k"), "left")
    out = joined.withColumn(column, F.when(F.col("_k").isNotNull(), F.col("_new").cast(base.schema[column].dataType)).otherwise(F.col(column)))
    return out.select(*base.columns)
