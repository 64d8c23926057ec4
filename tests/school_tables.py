"""A tiny school platform, made up for the tests, in the shape of the real tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from schemashift.sources.tables import SOURCE_TABLES, TARGET_TABLES, read_table

OLD, NEW = dt.datetime(2023, 1, 5), dt.datetime(2024, 3, 5)
SCHOOL = {
    "schoolLevel": "PRIMARY", "type": "PUBLIC", "country": "Kenya", "county": "Nairobi", "schoolAddress": "Hill Road", "logo": "",
    "password": "made-up", "isActive": True, "isVerified": True, "isDeleted": False, "CreatedAt": OLD, "UpdatedAt": OLD, "lastLoggedIn": OLD,
}
PERSON = {"lastName": "Doe", "password": "made-up", "isLoginBarred": False, "isDeleted": False, "createdAt": OLD}


def school(key: str, number: int, **other) -> dict:
    return SCHOOL | {"id": key, "schoolName": f"{key} School", "email": f"{key}@school.test", "phone": f"+25470000000{number}", "schoolCode": f"C{number}"} | other


def teacher(key: str, school: str | None, **other) -> dict:
    return PERSON | {"id": key, "firstName": key, "schoolId": school, "isClassTeacher": False} | other


def parent(key: str, school: str | None, **other) -> dict:
    return PERSON | {"id": key, "firstName": key, "schoolId": school, "isFirstTimePasswordChanged": True} | other


def student(key: str, school: str | None, **other) -> dict:
    row = {"id": key, "firstName": key, "lastName": "Doe", "schoolId": school, "studentAdmissionNumber": f"A-{key}", "gender": "F"}
    return row | {"isDeleted": False, "createdAt": OLD, "updatedAt": OLD, "classId": "c1"} | other


def mark(key: str, student: str, teacher: str, **other) -> dict:
    row = {"id": key, "studentId": student, "teacherId": teacher, "schoolId": "s1", "streamId": "r1", "status": "PRESENT"}
    row |= {"attendancePeriod": "MORNING", "attendanceDate": dt.datetime(2024, 2, 5)}
    return row | {"createdAt": OLD, "updatedAt": OLD} | other


def tables(spark: SparkSession, data_root: str, **rows: list[dict]) -> dict[str, DataFrame]:
    """All tables, holding the given rows; those not named are empty, but for the curriculums."""
    folder, found = os.path.join(data_root, "sf0.001"), {}
    for name in SOURCE_TABLES + TARGET_TABLES:
        real = read_table(spark, folder, name)
        values = [tuple(row.get(c) for c in real.columns) for row in rows.get(name, [])]
        found[name] = real if name == "target_curriculums" else spark.createDataFrame(values, real.schema)
    return found
