"""Watching which schools still record attendance in the old system.

Attendance marks arrive as files. A stream takes each file in once and keeps
the few columns that tell who recorded when. Copies of a mark may arrive any
time later, so no point in time allows a stream to forget the ids it has seen.
They are told apart when the entries are counted, not in the stream's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = ("id", "schoolId", "teacherId", "createdAt")


def take_in_entries(spark: SparkSession, register: str, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Add the marks that arrived in ``register`` to those in ``folder``.

    ``register`` is a folder of Parquet files or a pattern that they match.

    Returns all entries so far. ``folder`` also holds the stream's progress: a
    call after a stop goes on where the last one ended, and neither loses a
    file nor takes it in twice.
    """
    schema = spark.read.parquet(register).select(*ENTRY).schema
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(register)
    query = (
        arriving.writeStream.format("parquet").option("path", f"{folder}/entries").option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{folder}/entries")


def use_by_day(entries: DataFrame) -> DataFrame:
    """Marks, teachers and latest entry per school and day of entry.

    Rows that are equal in id are copies and count once. Days without entries
    have no row. Marks are first counted per teacher, so that a large school is
    spread over tasks.
    """
    day = F.to_date("createdAt").alias("day")
    marks = entries.dropDuplicates(["id"]).groupBy(F.col("schoolId").alias("school_source_id"), day, "teacherId")
    teachers = marks.agg(F.count(F.lit(1)).alias("marks"), F.max("createdAt").alias("last_entry"))
    return teachers.groupBy("school_source_id", "day").agg(
        F.sum("marks").alias("marks"), F.count("teacherId").alias("teachers"), F.max("last_entry").alias("last_entry")
    )
