"""Placing migrated students in the streams of their classes.

An old stream is an id on the student. In the new schema a stream belongs to
one class, and a class history tells which class and stream a student was in
during an academic year.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.functions import cleanse as C
from schemashift.operators import keys as K
from schemashift.plans import runner
from schemashift.plans.school import SchoolMigration, highest_id

STEP = ("streams",)


def _places(spark: SparkSession, plan: SchoolMigration, run_dir: str) -> DataFrame:
    """Migrated students with their class, academic year and old stream."""
    stream = F.when(~C.is_blank(F.col("streamId")), F.col("streamId"))
    source = plan.t["student"].dropDuplicates(["id"]).select(
        F.col("id").alias("source_id"), F.col("schoolId").alias("school_source_id"), stream.alias("stream_source_id"),
        F.concat(F.lit("Migrated Stream - "), stream).alias("stream_name"),
    )
    known = runner.read_crosswalk(spark, run_dir).where("entity = 'student'").select("source_id", F.col("target_id").alias("student_id"))
    students = runner.read_step_table(spark, run_dir, "students").select(F.col("id").alias("student_id"), "school_id", "school_class_id")
    classes = runner.read_step_table(spark, run_dir, "school_classes").select(
        F.col("id").alias("school_class_id"), F.col("name").alias("class_name"), "academic_year_id"
    )
    years = runner.target_table(spark, plan.t, run_dir, "academic_years").select(F.col("id").alias("academic_year_id"), F.col("name").alias("academic_year"))
    return source.join(known, "source_id").join(students, "student_id").join(classes, "school_class_id").join(years, "academic_year_id")


def _numbered(df: DataFrame, keys: list[str], existing: DataFrame | None) -> DataFrame:
    """The rows that ``existing`` lacks by their keys, with ids after its highest."""
    if existing is None:
        return K.dense_rank(df, keys, "id")
    ranked = K.dense_rank(df.join(existing.select(*keys), keys, "left_anti"), keys, "id")
    return ranked.withColumn("id", F.col("id") + highest_id(existing))


def load_streams(spark: SparkSession, plan: SchoolMigration, run_dir: str) -> DataFrame:
    """Write the streams of a migration, then class histories, then the
    students with their stream.

    Students of one class with the same old stream share a new one. Those with
    no old stream get a history without one. A second call adds nothing, and
    moves students whose class changed since the first. Returns source_id,
    school_source_id, class_name, stream_source_id, stream_students (migrated
    students in the new stream) and academic_year of each migrated student.
    """
    attempt = uuid.uuid4().hex[:12]
    out, aside = f"{run_dir}/steps/{STEP[0]}/{attempt}", f"{run_dir}/attempts/{attempt}"
    _places(spark, plan, run_dir).write.parquet(f"{aside}/stream_places")
    places = spark.read.parquet(f"{aside}/stream_places")

    stream = ["school_class_id", "stream_name"]
    streams = runner.read_step_table(spark, run_dir, "streams", STEP)
    sizes = places.where("stream_name is not null").groupBy(*stream).agg(F.count(F.lit(1)).alias("stream_students"))
    existing = None if streams is None else streams.withColumnRenamed("name", "stream_name")
    _numbered(sizes, stream, existing).select(
        "id", F.col("stream_name").alias("name"), "school_class_id", plan.as_of.alias("created_at"), plan.as_of.alias("updated_at")
    ).write.parquet(f"{out}/streams")
    written = spark.read.parquet(f"{out}/streams")
    streams = written if streams is None else streams.unionByName(written)
    ids = streams.select("school_class_id", F.col("name").alias("stream_name"), F.col("id").alias("stream_id"))
    places = places.join(sizes.join(ids, stream), stream, "left")

    histories = runner.read_step_table(spark, run_dir, "student_class_histories", STEP)
    _numbered(places, ["student_id", "academic_year_id"], histories).select(
        "id", "student_id", "school_id", "school_class_id", "stream_id", "academic_year_id", plan.as_of.alias("start_date"),
        F.lit(True).alias("is_active"), plan.as_of.alias("created_at"), plan.as_of.alias("updated_at"),
    ).write.parquet(f"{out}/student_class_histories")
    # Written last: the step's commit. Students name only streams that are there.
    spark.createDataFrame([], runner.CROSSWALK_SCHEMA).write.parquet(f"{out}/_crosswalk")

    now = places.select("student_id", F.col("school_class_id").alias("_class"), F.col("stream_id").alias("_stream"))
    changes = {"students": runner.read_step_table(spark, run_dir, "students").join(now.withColumnRenamed("student_id", "id"), "id")}
    if histories is not None:
        changes["student_class_histories"] = histories.where("is_active").join(now, "student_id")
    moved = ~F.col("stream_id").eqNullSafe(F.col("_stream")) | (F.col("school_class_id") != F.col("_class"))
    values = {"school_class_id": F.col("_class"), "stream_id": F.col("_stream"), "updated_at": plan.as_of}
    changes = {name: df.where(moved).withColumns(values).drop("_class", "_stream") for name, df in changes.items()}
    if not all(df.isEmpty() for df in changes.values()):
        runner.write_changes(spark, run_dir, changes)
    return places.select("source_id", "school_source_id", "class_name", "stream_source_id", "stream_students", "academic_year")
