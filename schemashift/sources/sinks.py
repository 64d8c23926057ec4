"""Writing tables: constrained and bulk appends, snapshots, INSERT scripts
and manifests.

Writes go to folders the caller names. A folder is never cleared: a job
that writes several tables writes each into its own folder and publishes a
manifest last, so a reader that trusts only published manifests never sees
half a run.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemashift.operators import keys as K


def path_exists(spark: SparkSession, path: str) -> bool:
    """Does a file or folder exist at ``path`` (any Hadoop file system)?"""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a manifest or schema) through Hadoop's
    file system, so it lands on the same storage as the data."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


# ------------------------------------------------------------------ specs


@dataclass
class TableSpec:
    """Constraints a target table enforces on insert."""

    name: str
    not_null: Sequence[str] = ()
    enums: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique: Sequence[str] = ()
    foreign_keys: Mapping[str, tuple[DataFrame, str]] = field(default_factory=dict)
    key: str = "id"


def _first_violation(checks: Sequence[tuple[Column, str]]) -> Column:
    out = None
    for cond, label in checks:
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) if out is None else out.when(F.coalesce(cond, F.lit(False)), F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def check_constraints(rows: DataFrame, existing: DataFrame, spec: TableSpec, order_col: str, id_col: str = "source_id", max_rounds: int | None = None) -> DataFrame:
    """Decide which rows an insert in ``order_col`` order would accept.

    NOT NULL, enum and foreign-key rules are per row. A unique column
    rejects a value already in ``existing`` or held by an earlier accepted
    row; a NULL never clashes. Because acceptance depends on earlier
    acceptance, undecided rows are settled in rounds: a row is accepted once
    no earlier undecided or accepted row shares one of its unique values,
    and rejected once an earlier accepted row does. Every round settles at
    least the earliest undecided row, so the rounds end; ``max_rounds``
    only bounds them when given. Returns every row with ``accepted`` and
    ``violation``.
    """
    checks: list[tuple[Column, str]] = [(F.col(c).isNull(), f"not_null:{c}") for c in spec.not_null]
    checks += [(~F.col(c).isin(*vals), f"enum:{c}") for c, vals in spec.enums.items()]
    df = rows
    for i, (col, (ref, ref_col)) in enumerate(spec.foreign_keys.items()):
        df = K.flag_in(df, col, ref, ref_col, f"_fk{i}")
        checks.append((F.col(col).isNotNull() & ~F.col(f"_fk{i}"), f"foreign_key:{col}"))
    for i, col in enumerate(spec.unique):
        df = K.flag_in(df, col, existing, col, f"_ex{i}")
        checks.append((F.col(f"_ex{i}"), f"unique:{col}"))
    state = df.withColumn("violation", _first_violation(checks)).withColumn(
        "_state", F.when(F.col("violation").isNotNull(), F.lit("rejected")).otherwise(F.lit("open"))
    )
    state = state.drop(*[c for c in state.columns if c.startswith("_fk") or c.startswith("_ex")]).checkpoint(eager=True)
    for _ in range(max_rounds) if max_rounds is not None else itertools.count():
        # Per unique value: the first open and the first accepted position.
        # Aggregates combine partially per task, so a value held by a third
        # of the rows does not pile up in one task; the joins back bring one
        # row per value.
        step = state
        blocked_by_open = F.lit(False)
        blocked_by_accepted = F.lit(False)
        which = None
        for i, col in enumerate(spec.unique):
            firsts = (
                state.where(F.col(col).isNotNull() & F.col("_state").isin("open", "accepted"))
                .groupBy(F.col(col).alias(f"_u{i}"))
                .agg(
                    F.min(F.when(F.col("_state") == "open", F.col(order_col))).alias(f"_fo{i}"),
                    F.min(F.when(F.col("_state") == "accepted", F.col(order_col))).alias(f"_fa{i}"),
                )
            )
            step = step.join(firsts, F.col(col) == F.col(f"_u{i}"), "left")
            acc = F.coalesce(F.col(f"_fa{i}") < F.col(order_col), F.lit(False))
            opn = F.coalesce(F.col(f"_fo{i}") < F.col(order_col), F.lit(False))
            blocked_by_accepted = blocked_by_accepted | acc
            blocked_by_open = blocked_by_open | opn
            which = F.when(acc, F.lit(f"unique:{col}")) if which is None else which.when(acc, F.lit(f"unique:{col}"))
        step = step.withColumn("_ba", blocked_by_accepted).withColumn("_bo", blocked_by_open)
        step = step.withColumn("_which", which if which is not None else F.lit(None).cast("string"))
        step = step.withColumn(
            "_next",
            F.when(F.col("_state") != "open", F.col("_state"))
            .when(F.col("_ba"), F.lit("rejected"))
            .when(~F.col("_bo"), F.lit("accepted"))
            .otherwise(F.lit("open")),
        ).withColumn(
            "violation", F.when((F.col("_state") == "open") & F.col("_ba"), F.col("_which")).otherwise(F.col("violation"))
        )
        helper = [c for c in step.columns if c.startswith(("_u", "_fo", "_fa"))] + ["_ba", "_bo", "_which", "_state"]
        state = step.drop(*helper).withColumnRenamed("_next", "_state").checkpoint(eager=True)
        if state.where(F.col("_state") == "open").isEmpty():
            break
    else:
        raise RuntimeError("constraint checks did not settle")
    return state.withColumn("accepted", F.col("_state") == "accepted").drop("_state")


def constrained_append(
    rows: DataFrame,
    existing: DataFrame,
    spec: TableSpec,
    order_col: str,
    out_path: str,
    id_col: str = "source_id",
) -> DataFrame:
    """Append the rows that pass ``spec`` to a copy of ``existing`` at
    ``out_path`` (existing rows first, then accepted rows with new ids after
    the highest existing id). Returns ``id_col``, accepted, violation."""
    checked = check_constraints(rows, existing, spec, order_col, id_col)
    accepted = checked.where(F.col("accepted"))
    ranked = K.dense_rank(accepted, [F.col(order_col).asc()], "_pos")
    top = existing.agg(F.coalesce(F.max(spec.key), F.lit(0)).cast("long")).scalar()
    new_rows = ranked.withColumn(spec.key, (top + F.col("_pos")).cast("long"))
    columns = existing.columns
    existing.write.mode("errorifexists").parquet(out_path)
    new_rows.select(*[F.col(c).cast(existing.schema[c].dataType) if c in new_rows.columns else F.lit(None).cast(existing.schema[c].dataType).alias(c) for c in columns]).write.mode("append").parquet(out_path)
    return checked.select(id_col, "accepted", "violation")


def bulk_append(spark: SparkSession, rows: DataFrame, path: str, table_name: str) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``path`` in one write; no
    rows means no write. Returns table_name, rows_before, rows_appended,
    rows_after."""
    before = spark.read.parquet(path).count() if path_exists(spark, path) else 0
    # The rows are computed once, by the write; the emptiness check stops at
    # the first row and the counts come from the written files.
    if rows.isEmpty():
        after = before
    else:
        rows.write.mode("append").parquet(path)
        after = spark.read.parquet(path).count()
    return spark.createDataFrame(
        [(table_name, before, after - before, after)], "table_name string, rows_before long, rows_appended long, rows_after long"
    )


def publish_manifest(spark: SparkSession, rows: DataFrame, folder: str) -> str:
    """Write the manifest table last; its presence marks the folder complete."""
    path = f"{folder}/_manifest"
    rows.coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def snapshot_export(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, include_data: bool = True, include_schema: bool = True) -> DataFrame:
    """Export each table's data and schema under ``folder``, then the
    manifest: table_name, row_count, column_count, schema_json."""
    rows = []
    for name, df in tables.items():
        if include_data:
            df.write.mode("errorifexists").parquet(f"{folder}/data/{name}")
        if include_schema:
            write_text_file(spark, f"{folder}/schema/{name}.json", df.schema.json())
        rows.append((name, len(df.columns), df.schema.json()))
    meta = spark.createDataFrame(rows, "table_name string, column_count int, schema_json string")
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [
            (spark.read.parquet(f"{folder}/data/{n}") if include_data else df).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n, df in tables.items()
        ],
    )
    manifest = meta.join(counts, "table_name").select("table_name", F.col("row_count").cast("long"), "column_count", "schema_json")
    path = publish_manifest(spark, manifest, folder)
    return spark.read.parquet(path)


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """A column value as a SQL literal: NULL, TRUE/FALSE, bare numbers,
    quoted text with doubled single quotes, typed timestamps and dates."""
    if isinstance(dtype, T.StringType):
        body = F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(dtype, T.BooleanType):
        body = F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        body = c.cast("string")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        body = F.concat(F.lit("TIMESTAMP '"), F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))
    elif isinstance(dtype, T.DateType):
        body = F.concat(F.lit("DATE '"), F.date_format(c, "yyyy-MM-dd"), F.lit("'"))
    else:
        body = F.concat(F.lit("'"), F.replace(F.to_json(c), F.lit("'"), F.lit("''")), F.lit("'"))
    return F.when(c.isNull(), F.lit("NULL")).otherwise(body)


def insert_statements(df: DataFrame, target_name: str) -> Column:
    """One INSERT statement per row, columns in stored order, each quoted."""
    cols = ", ".join(f'"{f.name}"' for f in df.schema.fields)
    values = F.concat_ws(", ", *[sql_literal(F.col(f.name), f.dataType) for f in df.schema.fields])
    return F.concat(F.lit(f'INSERT INTO "{target_name}" ({cols}) VALUES ('), values, F.lit(");"))


def insert_script_export(sampled: DataFrame, target_name: str, path: str, key: str = "id", position: str = "_position") -> DataFrame:
    """Write the statements of a bounded sample as one text file in position
    order. Returns id, position, statement."""
    data_cols = [c for c in sampled.columns if c != position]
    stmts = sampled.select(
        F.col(key).cast("string").alias("id"),
        F.col(position).cast("int").alias("position"),
        insert_statements(sampled.select(*data_cols), target_name).alias("statement"),
    )
    # The sample is bounded (at most the sample size), so one file is fine.
    stmts.orderBy("position").select("statement").coalesce(1).write.mode("errorifexists").text(path)
    return stmts

