"""Hand-worked vectors for the column-cleansing expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from schemashift.functions import cleanse as C


def _map(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_email_clean(spark):
    inputs = ["Ok@Example.org", "a@gmail.co", "A@@Gmail.co", "Jo Ann@Example", "x y@yahoo.co", "a@b.c", "nobody", None, "  ", " ok@x.io "]
    assert _map(spark, inputs, C.email_clean) == [
        "Ok@Example.org", "a@gmail.co", "a@gmail.com", "joann@example.com", "xy@yahoo.com", None, None, None, None, "ok@x.io",
    ]
    assert _map(spark, inputs, C.email_status) == [
        "kept", "kept", "repaired", "repaired", "repaired", "invalid", "invalid", "missing", "missing", "kept",
    ]


def test_phone_repair(spark):
    inputs = ["0712 345-678", "254712345678", "+254 712 345 678", "+1 (415) 555-0100", "712345678", "071234", "n/a"]
    assert _map(spark, inputs, lambda c: C.phone_repair(c, "if_invalid")) == [
        "+254712345678", "254712345678", "+254712345678", "+14155550100", "712345678", None, None,
    ]
    assert _map(spark, inputs, lambda c: C.phone_repair(c, "always")) == [
        "+254712345678", "+254712345678", "+254712345678", "+14155550100", "712345678", None, None,
    ]
    assert _map(spark, inputs, C.phone_digits) == [
        "0712345678", "254712345678", "254712345678", "14155550100", "712345678", "071234", None,
    ]


def test_levels(spark):
    inputs = ["Pre Primary", "PRIMARY", "PP1", "Upper", "Pre-Primary", "Primary School", "Secondary", "JSS",
              "Senior Secondary", "Secondary School", "High School", "Nursery", "College", "", None, "  primary  "]
    assert _map(spark, inputs, lambda c: C.level_id(c, exact_first=False)) == [
        1, 1, 1, 1, 2, 2, 3, 3, 4, 4, 4, 5, None, None, None, 1,
    ]
    assert _map(spark, inputs, lambda c: C.level_id(c, exact_first=True)) == [
        1, 2, 1, 1, 1, 2, 4, 3, 4, 4, 4, 5, None, None, None, 2,
    ]


def test_enum(spark):
    inputs = ["PUBLIC", "public", "Private ", "charter", "", None]
    assert _map(spark, inputs, C.enum_clean) == ["PUBLIC", "PUBLIC", "PRIVATE", "PRIVATE", "PRIVATE", "PRIVATE"]
    assert _map(spark, inputs, C.enum_status) == ["kept", "repaired", "repaired", "imputed", "imputed", "imputed"]


def test_codes_and_tokens(spark):
    as_of = F.lit(dt.datetime(2024, 6, 15, 12)).cast("timestamp_ntz")
    inputs = ["Green Hills Junior Academy", "St. Jo", "  ", None]
    assert _map(spark, inputs, lambda c: C.generated_code(c, as_of)) == ["GREHILJUN0615", "ST.JO0615", None, None]
    assert _map(spark, ["Green Hills", "  Upper Ridge", "", "\t ", None], C.first_token) == [
        "Green", "Upper", "School", "School", "School",
    ]


def test_keyword_classes(spark):
    assert _map(spark, ["Dad", "Grandfather", "Step-mum", "Aunt", None, "MOTHER "], C.relationship_type) == [
        "FATHER", "FATHER", "MOTHER", "GUARDIAN", "GUARDIAN", "MOTHER",
    ]
    assert _map(spark, ["F", "Female", "M", "girl", None, "f "], C.gender_class) == [
        "FEMALE", "FEMALE", "MALE", "MALE", "MALE", "MALE",
    ]
    df = spark.createDataFrame(
        [("F", "Rosemary"), ("x", "Danny"), (None, "Peter"), ("", "Amina"), (" female ", "Peter"), ("boy", None)],
        "g string, n string",
    )
    assert [r[0] for r in df.select(C.gender_imputed(F.col("g"), F.col("n"))).collect()] == [
        "FEMALE", "FEMALE", "MALE", "MALE", "FEMALE", "MALE",
    ]


def test_flatten_and_dates(spark):
    df = spark.createDataFrame([(["Math", "Art"],), ([],), (None,), ([" a", "a"],)], "s array<string>")
    got = [r[0] for r in df.select(C.flatten_list(F.col("s"), ArrayType(StringType()))).collect()]
    assert got == ["Math, Art", None, None, " a, a"]
    as_of = F.lit(dt.datetime(2024, 6, 15, 12)).cast("timestamp_ntz")
    row = spark.range(1).select(C.start_of_year(as_of, 12), C.start_of_year(as_of, 10), C.end_of_year(as_of)).first()
    assert row[0] == dt.datetime(2012, 1, 1) and row[1] == dt.datetime(2014, 1, 1) and row[2] == dt.datetime(2024, 12, 31)


@pytest.mark.parametrize("value,tag,expected", [("a@x.org", "+parent1", "a+parent1@x.org"), ("a@b@c.io", "+t", "a@b+t@c.io"), ("nobody", "+t", "nobody+t")])
def test_tag_address(spark, value, tag, expected):
    assert _map(spark, [value], lambda c: C.tag_address(c, F.lit(tag))) == [expected]
