"""Sinks: constrained and bulk appends, snapshots, INSERT scripts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from schemashift.plans import jobs
from schemashift.plans.reference_sql import PROJECT_SCHOOLS_SQL
from schemashift.sources import sinks
from tests.reference import duck


def test_constrained_append_settles_chains(spark):
    existing = spark.createDataFrame([(1, "old@x.org", "K0")], "id long, email string, code string")
    rows = spark.createDataFrame(
        [
            ("a", 1, "e1@x.org", "K0"),  # code already in the target
            ("b", 2, "e1@x.org", "K2"),  # email free again because a was rejected
            ("c", 3, "e2@x.org", "K2"),  # code taken by b
            ("d", 4, None, "K4"),  # missing email
            ("e", 5, "e5@x.org", None),  # NULL never clashes
            ("f", 6, "e6@x.org", None),
        ],
        "source_id string, pos int, email string, code string",
    )
    spec = sinks.TableSpec(name="t", not_null=("email",), unique=("email", "code"))
    out_path = tempfile.mkdtemp(prefix="append-") + "/t"
    got = {r.source_id: (r.accepted, r.violation) for r in sinks.constrained_append(rows, existing, spec, "pos", out_path).collect()}
    assert got == {
        "a": (False, "unique:code"),
        "b": (True, None),
        "c": (False, "unique:code"),
        "d": (False, "not_null:email"),
        "e": (True, None),
        "f": (True, None),
    }
    written = spark.read.parquet(out_path)
    assert sorted(r.id for r in written.collect()) == [1, 2, 3, 4]


def test_bulk_append_counts_and_skips_empty(spark):
    path = tempfile.mkdtemp(prefix="bulk-") + "/parents"
    rows = spark.createDataFrame([("p1", "MOTHER"), ("p2", "FATHER")], "source_id string, type string")
    first = sinks.bulk_append(spark, rows, path, "parents").first()
    assert (first.rows_before, first.rows_appended, first.rows_after) == (0, 2, 2)
    second = sinks.bulk_append(spark, rows.limit(0), path, "parents").first()
    assert (second.rows_before, second.rows_appended, second.rows_after) == (2, 0, 2)


def test_snapshot_round_trip(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), (None, 2)], "id string, n int")
    folder = tempfile.mkdtemp(prefix="snap-") + "/s"
    manifest = sinks.snapshot_export(spark, {"t": df}, folder).first()
    assert manifest.row_count == 3 and manifest.column_count == 2
    back = spark.read.parquet(f"{folder}/data/t")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_insert_statement_literals(spark):
    # Made-up row: a quote in the text, a NULL, a flag and a timestamp.
    df = spark.createDataFrame(
        [("s1", "O'Brien Academy", None, True, 3, dt.datetime(2024, 1, 2, 3, 4, 5, 6))],
        "id string, name string, motto string, active boolean, n int, at timestamp_ntz",
    )
    stmt = df.select(sinks.insert_statements(df, "School").alias("s")).first().s
    assert stmt == (
        'INSERT INTO "School" ("id", "name", "motto", "active", "n", "at") VALUES '
        "('s1', 'O''Brien Academy', NULL, TRUE, 3, TIMESTAMP '2024-01-02 03:04:05.000006');"
    )


def _accept_in_order(rows, existing, not_null, unique):
    """Plain insert loop: a row lands when its required values are present
    and none of its unique values is already in the table."""
    taken = {c: {e[c] for e in existing if e[c] is not None} for c in unique}
    out = {}
    for r in sorted(rows, key=lambda r: r["pos"]):
        ok = all(r[c] is not None for c in not_null) and not any(r[c] is not None and r[c] in taken[c] for c in unique)
        if ok:
            for c in unique:
                if r[c] is not None:
                    taken[c].add(r[c])
        out[r["source_id"]] = ok
    return out


@pytest.mark.parametrize("seed", [1, 7, 99])
def test_constraint_checks_match_a_plain_insert_loop(spark, seed):
    # Made-up addresses and codes drawn from small pools, so that unique
    # values clash often and acceptance chains run long.
    rng = random.Random(seed)
    emails = [f"e{i}@x.org" for i in range(12)] + [None]
    codes = [f"K{i}" for i in range(12)] + [None]
    rows = [
        {"source_id": f"s{i}", "pos": p, "email": rng.choice(emails), "code": rng.choice(codes)}
        for i, p in enumerate(rng.sample(range(1, 10_000), 250))
    ]
    existing = [{"email": e, "code": c} for e, c in zip(rng.sample(emails[:-1], 3), rng.sample(codes[:-1], 3))]
    df = spark.createDataFrame([(r["source_id"], r["pos"], r["email"], r["code"]) for r in rows], "source_id string, pos int, email string, code string")
    ex = spark.createDataFrame([(e["email"], e["code"]) for e in existing], "email string, code string")
    spec = sinks.TableSpec(name="t", not_null=("email",), unique=("email", "code"))
    checked = sinks.check_constraints(df.repartition(4), ex, spec, "pos")
    got = {r.source_id: r.accepted for r in checked.collect()}
    assert got == _accept_in_order(rows, existing, ("email",), ("email", "code"))
    assert all((r.violation is None) == r.accepted for r in checked.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_school_append_matches_a_plain_insert_loop(spark, data_root, name):
    folder = os.path.join(data_root, name)
    con = duck(folder)
    cols = ["source_id", "name", "email", "phone_number", "government_code", "type", "country", "address", "curriculum_id", "created_at"]
    schools = [dict(zip(cols, r)) for r in con.execute(f"SELECT {', '.join(cols)} FROM ({PROJECT_SCHOOLS_SQL})").fetchall()]
    order = sorted(schools, key=lambda r: (r["created_at"] is None, r["created_at"] or 0, r["source_id"]))
    curricula = {r[0] for r in con.execute("SELECT id FROM target_curriculums").fetchall()}
    existing = [{"email": e, "government_code": c} for e, c in con.execute("SELECT email, government_code FROM target_schools").fetchall()]
    rows = []
    for pos, r in enumerate(order):
        allowed = r["type"] in ("PRIVATE", "PUBLIC", "INTERNATIONAL") and r["curriculum_id"] in curricula
        # A row that breaks a per-row rule is given a NULL name so the plain
        # loop rejects it through its required-field check.
        rows.append({**r, "pos": pos, "name": r["name"] if allowed else None})
    required = ("name", "email", "phone_number", "government_code", "type", "country", "address")
    want = _accept_in_order(rows, existing, required, ("email", "government_code"))
    got = {r.source_id: r.accepted for r in jobs.constrained_append(spark, folder).collect()}
    assert got == want
