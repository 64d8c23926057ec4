"""Counting the use of the old system from files that arrive over time."""

from __future__ import annotations

import datetime as dt

from schemashift.streaming.cutover import take_in_entries, use_by_day

SCHEMA = "id string, studentId string, schoolId string, teacherId string, createdAt timestamp_ntz"
MORNING, EVENING, NEXT = dt.datetime(2024, 2, 5, 8), dt.datetime(2024, 2, 5, 23, 59), dt.datetime(2024, 2, 6)


def arrive(spark, folder: str, *marks: tuple) -> None:
    rows = [(key, "someone", school, teacher, at) for key, school, teacher, at in marks]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def counts(entries) -> dict:
    found = [tuple(row) for row in use_by_day(entries).collect()]
    assert len(found) == len({row[:2] for row in found})
    return {row[:2]: row[2:] for row in found}


def test_files_count_once_over_several_calls(spark, tmp_path):
    register, folder = str(tmp_path / "register"), str(tmp_path / "watch")
    arrive(spark, register, ("m1", "s1", "t1", MORNING), ("m2", "s1", "t1", EVENING), ("m3", "s2", "t2", MORNING))
    arrive(spark, register, ("m4", "s1", "t2", MORNING), ("m1", "s1", "t1", MORNING))
    first = {("s1", MORNING.date()): (3, 2, EVENING), ("s2", MORNING.date()): (1, 1, MORNING)}
    assert counts(take_in_entries(spark, register, folder, files_per_batch=1)) == first
    assert counts(take_in_entries(spark, register, folder)) == first
    # A copy and an entry of an earlier day that arrive late.
    arrive(spark, register, ("m3", "s2", "t2", MORNING), ("m5", "s2", "t1", MORNING), ("m6", "s2", "t1", NEXT))
    entries = take_in_entries(spark, register, folder)
    assert entries.count() == 8
    assert counts(entries) == first | {("s2", MORNING.date()): (2, 2, MORNING), ("s2", NEXT.date()): (1, 1, NEXT)}


def test_single_file_and_empty_register(spark, tmp_path):
    arrive(spark, str(tmp_path / "register-1.parquet"), ("m1", "s1", "t1", MORNING))
    arrive(spark, str(tmp_path / "register-2.parquet"), ("m2", "s1", "t1", MORNING))
    assert counts(take_in_entries(spark, str(tmp_path / "register*.parquet"), str(tmp_path / "a"))) == {("s1", MORNING.date()): (2, 1, MORNING)}
    arrive(spark, str(tmp_path / "nothing"))
    assert counts(take_in_entries(spark, str(tmp_path / "nothing"), str(tmp_path / "b"))) == {}
