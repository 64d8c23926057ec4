"""Dense ids, group numbering and clash renaming."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from schemashift.operators import keys


def test_dense_rank_is_total_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("g"), F.col("id").cast("string").alias("sid"))
    a = keys.dense_rank(df.repartition(7), ["g", "sid"], "r", num_partitions=5)
    b = keys.dense_rank(df.repartition(3), ["g", "sid"], "r", num_partitions=11)
    rows_a = sorted((r.sid, r.r) for r in a.collect())
    rows_b = sorted((r.sid, r.r) for r in b.collect())
    assert rows_a == rows_b
    expected = sorted(sorted((r.g, r.sid) for r in df.collect()))
    by_rank = [x for _, x in sorted((r.r, (r.g, r.sid)) for r in a.collect())]
    assert by_rank == expected
    assert sorted(r for _, r in rows_a) == list(range(1, 5001))


def test_number_within_splits_hot_groups(spark):
    # One value holds most rows; buckets of 7 ranks force it across tasks.
    df = spark.range(1, 201).select(
        F.when(F.col("id") % 10 == 0, F.lit("cold")).when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.lit("hot")).alias("v"),
        F.col("id").alias("rank"),
    )
    got = {r.rank: r.n for r in keys.number_within(df, ["v"], "rank", "n", bucket_rows=7).collect()}
    seen: dict = {}
    for r in sorted(df.collect(), key=lambda r: r.rank):
        if r.v is None:
            assert got[r.rank] is None
            continue
        assert got[r.rank] == seen.get(r.v, 0)
        seen[r.v] = seen.get(r.v, 0) + 1


def _uniq(spark, rows, held, render):
    df = spark.createDataFrame(rows, "rank long, type string, v string")
    h = spark.createDataFrame([(x,) for x in held], "value string")
    out = keys.uniquify(df, "v", "rank", h, "value", render, "final")
    return [r.final for r in out.orderBy("rank").collect()]


def test_uniquify_email_vectors(spark):
    tagger = keys.email_tagger("type")
    rows = [(1, "TEACHER", "a@x.org"), (2, "PARENT", "a@x.org"), (3, "PARENT", "a@x.org")]
    assert _uniq(spark, rows, [], tagger) == ["a@x.org", "a+parent1@x.org", "a+parent2@x.org"]
    assert _uniq(spark, rows[:2], ["a@x.org"], tagger) == ["a+teacher1@x.org", "a+parent2@x.org"]
    rows = [(1, "TEACHER", "a@x.org"), (2, "TEACHER", "A@x.org"), (3, "TEACHER", None), (4, "TEACHER", None)]
    assert _uniq(spark, rows, [], tagger) == ["a@x.org", "A@x.org", None, None]


def test_uniquify_phone_second_order(spark):
    s = keys.counter_suffix
    assert _uniq(spark, [(1, "T", "555"), (2, "T", "555")], [], s) == ["555", "5551"]
    assert _uniq(spark, [(1, "T", "5551"), (2, "T", "555"), (3, "T", "555")], [], s) == ["5551", "555", "5552"]
    assert _uniq(spark, [(1, "T", "555"), (2, "T", "555"), (3, "T", "5551")], [], s) == ["555", "5552", "5551"]
    assert _uniq(spark, [(1, "T", "555"), (2, "T", "555")], ["5551"], s) == ["555", "5552"]


def test_rename_in_order_matches_a_plain_loop(spark):
    random.seed(5)
    for _ in range(3):
        values = [random.choice(["a", "b", "a-1", "a-2", "b-3", "a-1-4", None]) for _ in range(30)]
        held = {"b", "a-7"}
        finals, taken = [], set(held)
        for i, v in enumerate(values):
            tried = [v, v and f"{v}-{i}", v and f"{v}-{i}-x"]
            new = next((t for t in tried[:-1] if t not in taken), tried[-1]) if v else None
            taken.add(new)
            finals.append(new)
        rows = spark.createDataFrame(list(enumerate(values)), "pos long, v string")
        value = F.col("v")
        choices = [value, F.concat(value, F.lit("-"), F.col("pos")), F.concat(value, F.lit("-"), F.col("pos"), F.lit("-x"))]
        found = keys.rename_in_order(rows, "pos", choices, spark.createDataFrame([(h,) for h in held], "h string"), "h", "out")
        assert {r.pos: r.out for r in found.collect()} == {i: f for i, f in enumerate(finals) if f is not None}


def test_ranked_rows_are_read_by_column(spark, capsys):
    rows = spark.range(100).select("id", F.col("id").cast("string").alias("wide"))
    keys.dense_rank(rows, ["id"], "r").select("r").explain()
    shown = capsys.readouterr().out
    assert "FileScan parquet" in shown and "wide" not in shown
